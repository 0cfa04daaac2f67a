"""Language identification with a byte-level bidirectional GRU.

Each text is lowercased and processed in full, in batches of fixed-length windows. The network
predicts language probabilities for every byte, and these are averaged over the document.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.adam import minimize
from starloom.llm.arrays import (
    byte_lengths,
    expand_group_indices,
    sizes_to_offsets,
    find_runs,
    make_text_udf,
    unpack_column,
)
from starloom.llm.corpus import bounded_sample, random_excerpt, text_of
from starloom.llm.gru import BidirectionalGru

UNDETERMINED = "und"
WINDOW_BYTES = 64

_PADDING_ID = 256
# Digits, symbols and whitespace say little about a language, so they are normalized to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z'\x80-\xff]", b" ", bytes(range(256))), np.uint8
)
_EXCERPT_CHARS = 256
_TRAIN_BATCH_SIZE = 64
# Small enough for the hidden state to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024
_SPANS_SCHEMA = "array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each of its label indices."""

    languages: Sequence[str]
    network: BidirectionalGru

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language (the first on ties) and its mean probability."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, byte_ids, probabilities in self._read(texts):
            probabilities *= (byte_ids != _PADDING_ID)[:, None, :]
            np.add.at(totals, text_indices, probabilities.sum(0).T.astype(np.float64))
        scores = totals.max(1) / np.maximum(totals.sum(1), 1e-9)
        predictions = pa.array(self.languages).take(totals.argmax(1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])

    def segment(self, texts: pa.Array) -> pa.Array:
        """Split each text into single-language spans, labelling each character by its first byte."""
        label_batches = [np.zeros(0, np.intp)]
        for _, byte_ids, probabilities in self._read(texts):
            is_leading_byte = (byte_ids != _PADDING_ID) & (byte_ids & 0xC0 != 0x80)
            label_batches.append(probabilities.argmax(1).T[is_leading_byte.T])
        labels = np.concatenate(label_batches)
        text_indices, positions = expand_group_indices(pc.utf8_length(texts).to_numpy())
        starts, lengths = find_runs(text_indices, labels)
        spans = pa.StructArray.from_arrays(
            [
                pa.array(self.languages).take(labels[starts]),
                positions[starts],
                positions[starts] + lengths,
            ],
            ["lang", "start", "end"],
        )
        offsets = np.searchsorted(text_indices[starts], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, spans)

    def _read(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, byte ids and language probabilities for each batch of windows."""
        text_bytes, offsets = _to_normalized_bytes(texts)
        text_indices, window_indices = expand_group_indices(
            -(-np.diff(offsets) // WINDOW_BYTES)
        )
        starts = offsets[text_indices] + window_indices * WINDOW_BYTES
        ends = offsets[text_indices + 1]
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            byte_ids = _extract_windows(text_bytes, starts[batch], ends[batch])
            yield text_indices[batch], byte_ids, self.network.probabilities(byte_ids)


def train_language_model(
    labelled_documents: DataFrame,
    max_documents: int = 20_000,
    hidden_size: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a ``lang`` classifier on one random ``text`` excerpt each from up to ``max_documents`` rows.

    The sample and the training batches are balanced across languages. Rows with no language or no
    letters are skipped; if none remain, the model predicts ``und``. Many or closely related
    languages need more ``steps`` and a larger ``hidden_size``.
    """
    examples = labelled_documents.filter(
        F.col("lang").isNotNull() & _has_letter()
    ).select(F.col("lang").cast("string"), random_excerpt(_EXCERPT_CHARS).alias("text"))
    sample = (
        bounded_sample(examples, max_documents, by=["lang"]).toArrow().sort_by("lang")
    )
    languages = sample["lang"].unique().to_pylist()
    rng = np.random.default_rng(seed)
    network = BidirectionalGru.untrained(
        _PADDING_ID + 1, hidden_size, max(len(languages), 1), rng
    )
    if len(languages) < 2:
        return LanguageModel(languages or [UNDETERMINED], network)

    text_bytes, offsets = _to_normalized_bytes(sample["text"])
    language_starts, language_counts = find_runs(sample["lang"].to_numpy())

    def compute_batch_gradients() -> list[np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAIN_BATCH_SIZE)
        row_indices = language_starts[labels] + rng.integers(language_counts[labels])
        ends = offsets[row_indices + 1]
        byte_ids = _extract_windows(
            text_bytes, rng.integers(offsets[row_indices], ends), ends
        )
        return network.gradients(byte_ids, labels, byte_ids != _PADDING_ID)

    minimize(network.weights, compute_batch_gradients, steps, rate=0.03)
    return LanguageModel(languages, network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], using the full text and no other columns.

    A text that is null or has no letters gets ``und`` with a score of 0.
    """
    prediction = make_text_udf(model.predict, "lang string, score double")(text_of())
    is_determined = _has_letter() & (prediction["lang"] != UNDETERMINED)
    return documents.withColumns(
        {
            "lang_pred": F.when(is_determined, prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(is_determined, prediction["score"]).otherwise(0.0),
        }
    )


def segment_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans`` covering each text, with ``lang`` and code point offsets ``start`` and ``end``."""
    return documents.withColumn(
        "lang_spans", make_text_udf(model.segment, _SPANS_SCHEMA)(text_of())
    )


def _has_letter() -> Column:
    return text_of().rlike(r"\p{L}")


def _to_normalized_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    lowercased = pc.utf8_lower(texts)
    return _BYTE_NORMALIZATION_TABLE[
        unpack_column(lowercased, np.uint8)
    ], sizes_to_offsets(byte_lengths(lowercased))


def _extract_windows(
    text_bytes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of byte ids per start offset, padded from its end offset onwards."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, text_bytes.take(positions, mode="clip"), np.intp(_PADDING_ID)
    )
