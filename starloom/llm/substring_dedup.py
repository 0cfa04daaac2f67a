"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks of words. Each block is greedily factorised against
blocks from earlier documents, each indexed by a suffix array. Long factors are the duplicates.

Each repeated window needs only one earlier block, and blocks with no shared window cannot match, so
an index of all windows selects the block pairs to parse. Hashes are only used to generate candidate
pairs; the spans to remove are determined by comparing the actual words.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    TokenizedTexts,
    expand_group_indices,
    mix64,
    pack_groups,
    chunk_slices,
    find_runs,
    unpack_column,
)
from starloom.llm.corpus import (
    ROW_COLUMN,
    WORD_PATTERN,
    bucket_count,
    document_id,
    text_of,
    unwrap_rows,
    wrap_rows,
)
from starloom.llm.lempel_ziv import ReferenceBlock
from starloom.llm.spans import merge_spans, split_outside_spans
from starloom.operators.skew import join_skewed
from starloom.scratch import Scratch, freeing_shuffles, materialize

# doc_id may not be unique, so texts are keyed by id and hash. Block ids are text hash + block index.
_TEXT_KEY = ["doc_id", "text_hash"]
_TARGET_KEY = ["doc_id", "block"]
_REFERENCE_KEY = ["reference_id", "reference_block"]
_LINK_COLUMNS = [*_TARGET_KEY, *_REFERENCE_KEY]
_ENTRY_COLUMNS = ["window", "holder_id", "holder_block"]
_INDEX_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        *((n, pa.binary()) for n in (*_ENTRY_COLUMNS, *_LINK_COLUMNS)),
    ]
)
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 13, block_words: int = 512
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (word positions, end exclusive) and
    ``kept_text``, which preserves the whitespace of the remaining words. Words must match exactly,
    and comparisons always use the original texts. ``block_words`` only affects performance.

    Passages repeated only within one document, or across rows with the same id, are kept. Rows with
    a null id are neither deduplicated nor used as references. Null text is treated as empty.
    """
    if min(min_words, block_words) < 1:
        raise ValueError("min_words and block_words must be at least 1")
    spans = _find_duplicate_spans(documents, _BlockLayout(min_words, block_words))
    wrapped = wrap_rows(
        documents, doc_id=document_id(), text_hash=F.xxhash64(text_of())
    )
    text = text_of(f"{ROW_COLUMN}.text")
    result_schema = f"n_words bigint, n_removed bigint, removed_spans {_SPANS_SCHEMA}, kept_text string"
    result = F.arrow_udf(_remove_spans, result_schema)(text, "spans")
    return unwrap_rows(
        join_skewed(wrapped, spans, _TEXT_KEY, "left"),
        n_words=result["n_words"],
        n_removed=result["n_removed"],
        removed_spans=result["removed_spans"],
        kept_text=F.coalesce(result["kept_text"], text),
    )


@dataclass(frozen=True)
class _BlockLayout:
    """Layout of overlapping blocks, each with ``size`` complete windows of ``min_words`` words."""

    min_words: int
    size: int

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts into blocks, emitting each block's text key, id, word offset and words."""
        for rows in _iter_chunks(batches):
            blocks = []
            for text in rows["text"].cast(pa.large_binary()).to_pylist():
                words, block_length = text.split(), self.size + self.min_words - 1
                starts = range(0, len(words) - self.min_words + 1, self.size)
                blocks.append(
                    [b" ".join(words[start : start + block_length]) for start in starts]
                )
            text_idx, block_idx = expand_group_indices(
                np.array([len(text_blocks) for text_blocks in blocks])
            )
            yield pa.record_batch(
                {
                    **{name: rows[name].take(text_idx) for name in _TEXT_KEY},
                    "block": rows["text_hash"].to_numpy()[text_idx] + block_idx,
                    "offset": block_idx * self.size,
                    "words": pa.array(
                        [block for text_blocks in blocks for block in text_blocks],
                        pa.binary(),
                    ),
                }
            )

    def entries(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return a ``(3, num_windows)`` array of window hashes, document ids and block ids."""
        windows, counts = TokenizedTexts.of(rows["text"]).ngrams(self.min_words)
        text_idx, positions = expand_group_indices(counts)
        block_ids = rows["text_hash"].to_numpy()[text_idx] + positions // self.size
        return np.stack(
            [windows.view(np.int64), rows["doc_id"].to_numpy()[text_idx], block_ids]
        )

    def parse(self, target_col: str, reference_col: str) -> Column:
        """Return the spans of the target block that also occur in the reference block."""

        def find_shared_spans(targets: pa.Array, references: pa.Array) -> pa.Array:
            reference_blocks = (
                ReferenceBlock(words.as_py().split()) for words in references
            )
            spans = [
                block.shared_spans(words.as_py().split(), self.min_words)
                for words, block in zip(targets, reference_blocks, strict=True)
            ]
            return pa.array(spans, _SPANS_TYPE)

        return F.arrow_udf(find_shared_spans, _SPANS_SCHEMA)(target_col, reference_col)


def _find_duplicate_spans(documents: DataFrame, layout: _BlockLayout) -> DataFrame:
    """Return the possibly overlapping ``spans`` to remove from each text that has duplicates."""
    spark = documents.sparkSession
    texts = documents.select(document_id(), F.xxhash64(text_of()), text_of()).toDF(
        *_TEXT_KEY, "text"
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    blocks = texts.mapInArrow(
        layout.cut,
        "doc_id bigint, text_hash bigint, block bigint, offset bigint, words binary",
    )
    content = F.struct("text_hash", "offset", "words")
    blocks = blocks.groupBy(*_TARGET_KEY).agg(F.first(content).alias("target"))
    with freeing_shuffles(spark), Scratch(spark) as scratch:
        links = scratch.keep(_find_block_links(texts, layout))
        pairs = join_skewed(
            links, blocks.toDF(*_REFERENCE_KEY, "reference"), _REFERENCE_KEY, "inner"
        )
        pairs = join_skewed(pairs, blocks, _TARGET_KEY, "inner", measured_on=links)
        matches = pairs.select(
            "doc_id",
            "target.text_hash",
            "target.offset",
            F.inline(layout.parse("target.words", "reference.words")),
        )
        span = F.struct(
            *(
                (F.col("offset") + F.col(boundary)).alias(boundary)
                for boundary in ("start", "end")
            )
        )
        return materialize(
            matches.groupBy(*_TEXT_KEY).agg(F.collect_set(span).alias("spans"))
        )


def _find_block_links(texts: DataFrame, layout: _BlockLayout) -> DataFrame:
    """Return the candidate pairs of target and reference blocks to compare.

    Duplicate windows are resolved in two stages: first within each input chunk, so that even the
    most frequent window is emitted only once per chunk, and then across chunks in the window's hash
    bucket. Links found within a chunk are shuffled through that bucket too, so task retries are
    safe even if the row order changes.
    """
    num_buckets = bucket_count(
        texts.sparkSession, texts.agg(F.sum(F.octet_length("text"))).first()[0]
    )

    def resolve_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_chunks(batches):
            first_entries, links = _resolve_duplicate_windows(layout.entries(rows))
            links[0] %= num_buckets
            links = _deduplicate_links(links)
            parts = [
                _INDEX_SCHEMA.empty_table(),
                _pack_columns(
                    first_entries[0] % num_buckets, _ENTRY_COLUMNS, first_entries
                ),
                _pack_columns(links[0], _LINK_COLUMNS, links[1:]),
            ]
            yield from pa.concat_tables(parts, promote_options="default").to_batches()

    def resolve_bucket(rows: pa.Table) -> pa.Table:
        _, new_links = _resolve_duplicate_windows(_unpack_columns(rows, _ENTRY_COLUMNS))
        links = _deduplicate_links(
            np.hstack([new_links[1:], _unpack_columns(rows, _LINK_COLUMNS)])
        )
        return _pack_columns(
            mix64((links[0] + links[1]).view(np.uint64)) % num_buckets,
            _LINK_COLUMNS,
            links,
        )

    def unpack_distinct_links(rows: pa.Table) -> pa.Table:
        return pa.table(
            list(_deduplicate_links(_unpack_columns(rows, _LINK_COLUMNS))),
            _LINK_COLUMNS,
        )

    return (
        texts.mapInArrow(
            resolve_chunks,
            f"bucket bigint, {_format_schema([*_ENTRY_COLUMNS, *_LINK_COLUMNS], 'binary')}",
        )
        .groupBy("bucket")
        .applyInArrow(
            resolve_bucket, f"bucket bigint, {_format_schema(_LINK_COLUMNS, 'binary')}"
        )
        .groupBy("bucket")
        .applyInArrow(unpack_distinct_links, _format_schema(_LINK_COLUMNS, "bigint"))
    )


def _resolve_duplicate_windows(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep each window's entries with the minimum ``doc_id`` and link the rest to one of them.

    The links array has five rows: window hash, target document, target block, reference document
    and reference block.
    """
    order = np.argsort(entries[0])
    _, sizes = find_runs(entries[0, order])
    duplicate_idx = order[np.repeat(sizes > 1, sizes)]
    duplicate_idx = duplicate_idx[np.lexsort(entries[::-1, duplicate_idx])]
    duplicates = entries[:, duplicate_idx]
    references = duplicates[:, np.repeat(*find_runs(duplicates[0]))]
    is_later_doc = duplicates[1] > references[1]

    keep_mask = np.ones(entries.shape[1], bool)
    keep_mask[duplicate_idx] = False
    unique_idx, _ = find_runs(*duplicates)
    keep_mask[duplicate_idx[unique_idx[~is_later_doc[unique_idx]]]] = True
    return entries.compress(keep_mask, axis=1), np.vstack(
        [duplicates[:, is_later_doc], references[1:, is_later_doc]]
    )


def _deduplicate_links(links: np.ndarray) -> np.ndarray:
    links = links.take(np.lexsort(links[::-1]), axis=1)
    return links.take(find_runs(*links)[0], axis=1)


def _pack_columns(
    buckets: np.ndarray, names: Sequence[str], values: np.ndarray
) -> pa.Table:
    return pa.table(
        pack_groups("bucket", buckets, **dict(zip(names, values, strict=True)))
    )


def _unpack_columns(rows: pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.stack([unpack_column(rows[name], np.int64) for name in names])


def _format_schema(names: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return word counts, merged spans and the remaining text (null if nothing was removed)."""
    results = []
    for text_scalar, text_spans in zip(texts, spans.to_pylist(), strict=True):
        text, kept_text = text_scalar.as_py(), None
        merged = merge_spans((span["start"], span["end"]) for span in text_spans or ())
        if merged:
            starts = [*map(re.Match.start, re.finditer(WORD_PATTERN, text)), len(text)]
            kept_text = "".join(
                split_outside_spans(
                    text, [(starts[start], starts[end]) for start, end in merged]
                )
            )
        num_removed = sum(end - start for start, end in merged)
        results.append((len(text.encode().split()), num_removed, merged, kept_text))
    count_fields = {"n_words": pa.int64(), "n_removed": pa.int64()}
    fields = {**count_fields, "removed_spans": _SPANS_TYPE, "kept_text": pa.string()}
    return pa.array(results, pa.struct(fields))
