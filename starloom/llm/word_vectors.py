"""Word vectors by random indexing (Kanerva et al., 2000), with per-document pooling.

Each word has a fixed sparse index vector derived from its hash. Its context vector is the sum of
its neighbours' index vectors across the corpus, shifted to distinguish left from right. Context
vectors are stored in hash slots, so the table size is independent of the vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    TokenizedTexts,
    hash_texts,
    expand_group_indices,
    mix64,
    sizes_to_offsets,
    chunk_slices,
    unpack_column,
)
from starloom.llm.corpus import text_of

DIMENSIONS = 64
HASH_SLOTS = 1 << 15
NUM_FEATURES = DIMENSIONS + 3

_NON_ZEROS = 4
_NUM_SLABS = 256
_WORDS_PER_BATCH = 4096
# Unrelated words differ completely in one of their three unit vectors and slightly in the others.
_BASELINE_VARIANCE = 1.5


@dataclass(frozen=True)
class WordVectors:
    """Lookup table of context vectors, each either unit length or zero."""

    contexts: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the sum of each word's context vector, index vector and shape index vector.

        The shape captures case and non-alphanumeric characters, so it also covers unseen words.
        """
        word_hashes = hash_texts(words)
        shapes = pc.replace_substring_regex(
            words, r"[\pL\pN]+", "a"
        ).dictionary_encode()
        shape_hashes = hash_texts(shapes.dictionary)[shapes.indices.to_numpy()]
        shape_hashes = mix64(shape_hashes + np.asarray(pc.utf8_is_upper(words)))
        vectors = self.contexts[_hashes_to_slots(word_hashes)]
        for hashes in (word_hashes, shape_hashes):
            for indices, signs in zip(*_index_vectors(hashes), strict=True):
                vectors[np.arange(len(words)), indices] += signs / np.sqrt(_NON_ZEROS)
        return vectors

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into ``NUM_FEATURES`` values, or zeros if it has no words.

        The features are the mean vector, the log variance, the log mean squared difference between
        consecutive words, and a term that decreases with text length in line with sampling noise.
        """
        tokens = TokenizedTexts.of(texts)
        vectors = self.of(tokens.vocabulary)
        features = np.zeros((len(texts), NUM_FEATURES), np.float32)
        for row, (start, end) in enumerate(
            pairwise(sizes_to_offsets(tokens.counts).tolist())
        ):
            if end > start:
                features[row] = _pool_vectors(vectors, tokens.codes[start:end])
        return features


def learn_word_vectors(documents: DataFrame) -> WordVectors:
    """Learn context vectors for all words in a single pass over the documents.

    Each task builds a partial table, and the tables are merged slab by slab. The sums are
    integers, so the result is independent of the partitioning.
    """
    slabs = (
        documents.select(text_of().alias("text"))
        .mapInArrow(_sum_contexts, "slab int, sums binary")
        .groupBy("slab")
        .applyInArrow(_sum_slabs, "slab int, vectors binary")
        .toArrow()
    )
    contexts = np.zeros((_NUM_SLABS, HASH_SLOTS // _NUM_SLABS, DIMENSIONS), np.float32)
    slab_vectors = unpack_column(slabs["vectors"], np.float32).reshape(
        -1, *contexts.shape[1:]
    )
    contexts[slabs["slab"].to_numpy()] = slab_vectors
    return WordVectors(contexts.reshape(HASH_SLOTS, DIMENSIONS))


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> 32) % HASH_SLOTS).astype(np.intp)


def _index_vectors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of the non-zero components, with one column per hash."""
    hash_bytes = np.stack(
        [(hashes >> 8 * i).astype(np.uint8) for i in range(_NON_ZEROS)]
    )
    return hash_bytes % DIMENSIONS, np.where(hash_bytes & 0x80, 1, -1).astype(np.int32)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(HASH_SLOTS * DIMENSIONS, np.int32)
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            _add_contexts(sums, TokenizedTexts.of(batch["text"][chunk]))
    if sums.any():
        # Compress explicitly: most sums are tiny, which shuffle compression barely exploits.
        slabs = [
            pa.compress(slab, "zstd", asbytes=True)
            for slab in sums.reshape(_NUM_SLABS, -1)
        ]
        yield pa.record_batch(
            {"slab": np.arange(_NUM_SLABS, dtype=np.int32), "sums": slabs}
        )


def _add_contexts(sums: np.ndarray, tokens: TokenizedTexts) -> None:
    hashes = hash_texts(tokens.vocabulary)
    slot_offsets, (indices, signs) = _hashes_to_slots(
        hashes
    ) * DIMENSIONS, _index_vectors(hashes)
    right_positions = np.flatnonzero(expand_group_indices(tokens.counts)[1])
    left = tokens.codes[right_positions - 1]
    right = tokens.codes[right_positions]
    for shift, (word, neighbour) in enumerate([(left, right), (right, left)], start=1):
        row_offsets = slot_offsets.take(word)
        for index, sign in zip((indices + shift) % DIMENSIONS, signs, strict=True):
            np.add.at(sums, row_offsets + index.take(neighbour), sign.take(neighbour))


def _sum_slabs(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(HASH_SLOTS // _NUM_SLABS * DIMENSIONS, np.int64)
    for batch in batches:
        for blob in batch["sums"]:
            sums += np.frombuffer(
                pa.decompress(blob.as_buffer(), 4 * sums.size, "zstd"), np.int32
            )
    vectors = sums.reshape(-1, DIMENSIONS).astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    yield pa.record_batch({"slab": pa.array(key), "vectors": [vectors.tobytes()]})


def _pool_vectors(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    total = np.zeros(DIMENSIONS)
    sum_sq = 0.0
    sum_sq_diffs = 0.0
    for start in range(0, len(codes), _WORDS_PER_BATCH):
        window = vectors.take(codes[start : start + _WORDS_PER_BATCH + 1], axis=0)
        batch = window[:_WORDS_PER_BATCH]
        diffs = window[1:] - window[:-1]
        total += batch.sum(0)
        sum_sq += float(np.einsum("ij,ij->", batch, batch))
        sum_sq_diffs += float(np.einsum("ij,ij->", diffs, diffs))
    mean = total / len(codes)
    # Give the first word the baseline variance, or a one-word text would look like repetition.
    variances = (
        np.maximum([sum_sq - total @ mean, sum_sq_diffs / 2], 0) + _BASELINE_VARIANCE
    ) / len(codes)
    return np.concatenate(
        [mean, np.log2(variances / _BASELINE_VARIANCE), [3 / np.sqrt(len(codes))]]
    )
