"""Build a set of shingles (word n-grams) for each distinct text, in a global rarest-first order.

Most n-grams occur in only one text and cannot contribute to an overlap, so they are only counted.
To find the shared ones, n-gram counts are pre-aggregated within blocks of texts and shuffled to
hash buckets. Each bucket then sends the global ranks of its shared n-grams back to the blocks.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    CHUNK_BYTES,
    TokenizedTexts,
    byte_lengths,
    expand_group_indices,
    sizes_to_offsets,
    pack_groups,
    chunk_slices,
    find_runs,
    unpack_column,
)
from starloom.llm.corpus import bucket_count, document_id, text_of
from starloom.scratch import Scratch

PARITY_WORDS = 8

# A rank packs an n-gram's log-scaled document frequency into six bits, followed by its hash.
_HASH_BITS = 57
_HASH_MASK = (1 << _HASH_BITS) - 1
_PASSTHROUGH_COLUMNS = ["node", "digest", "doc_id"]
_SETS_SCHEMA = (
    "node bigint, digest binary, doc_id bigint, size bigint, "
    "ranks array<bigint>, parity array<bigint>"
)


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, used to identify exact duplicates."""
    return F.unhex(F.sha2(text_of(), 256))


def build_shingle_sets(
    scratch: Scratch, documents: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id, ``digest`` and minimum ``doc_id``.

    ``size`` is the number of distinct n-grams. ``ranks`` lists the shared ones in ascending order,
    but is empty if their fraction of the set is below ``threshold``. Each rank flips one bit of
    ``parity``, so the Hamming distance between two parities is a lower bound on the number of ranks
    in which the sets differ.
    """
    spark = documents.sparkSession
    distinct_texts = (
        documents.groupBy(text_of().alias("text"))
        .agg(F.min(document_id()).alias("doc_id"))
        .withColumns({"node": F.monotonically_increasing_id(), "digest": text_digest()})
    )
    with Scratch(spark) as local_scratch:
        totals = F.struct(F.count("*"), F.sum(F.octet_length("text") + 1))
        texts, (num_rows, total_bytes) = local_scratch.keep_measured(
            distinct_texts, totals
        )
        rows_per_block = max(1, CHUNK_BYTES * num_rows // (total_bytes or 1))
        texts = texts.withColumn("block", F.expr(f"node div {rows_per_block}"))
        shared_ranks = local_scratch.keep(
            texts.select("block", "text")
            .mapInArrow(
                partial(_emit_shingles, n, bucket_count(spark, total_bytes)),
                "bucket bigint, hashes binary, holders binary, block bigint",
            )
            .groupBy("bucket")
            .applyInArrow(_rank_shared_shingles, "block bigint, ranks binary")
        )
        blocks = texts.groupBy("block").cogroup(shared_ranks.groupBy("block"))
        sets = blocks.applyInArrow(
            lambda block, ranks: _assemble_ordered_sets(n, threshold, block, ranks),
            _SETS_SCHEMA,
        )
        return scratch.keep(sets)


def _hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct n-grams and the text index of each hash."""
    hashes, counts = TokenizedTexts.of(pc.ascii_lower(texts)).ngrams(n, keep_short=True)
    hashes = hashes.view(np.int64) & _HASH_MASK
    for start, end in pairwise(sizes_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    text_idx, _ = expand_group_indices(counts)
    unique_idx, _ = find_runs(hashes, text_idx)
    return hashes[unique_idx], text_idx[unique_idx]


def _emit_shingles(
    n: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, size in zip(*find_runs(batch["block"].to_numpy()), strict=True):
            texts = batch["text"].slice(start, size)
            for chunk in chunk_slices(texts, 2 * CHUNK_BYTES):
                hashes = np.sort(_hash_shingles(texts[chunk], n)[0])
                unique_idx, doc_counts = find_runs(hashes)
                hashes = hashes[unique_idx]
                doc_counts = doc_counts.astype(np.uint32)
                packed = pack_groups(
                    "bucket", hashes % buckets, hashes=hashes, holders=doc_counts
                )
                yield packed.append_column(
                    "block", pa.repeat(batch["block"][start], len(packed))
                )


def _rank_shared_shingles(reports: pa.Table) -> pa.Table:
    hashes = unpack_column(reports["hashes"], np.int64)
    blocks = np.repeat(
        reports["block"].to_numpy(), byte_lengths(reports["hashes"]) // 8
    )
    order = np.argsort(hashes)
    starts, sizes = find_runs(hashes[order])
    doc_counts = np.add.reduceat(
        unpack_column(reports["holders"], np.uint32)[order], starts, dtype=np.int64
    )
    shared_idx = order[np.repeat(doc_counts > 1, sizes)]
    log_frequency = np.minimum(2 * np.log2(doc_counts[doc_counts > 1]), 63).astype(
        np.int64
    )
    ranks = (
        np.repeat(log_frequency, sizes[doc_counts > 1]) << _HASH_BITS
        | hashes[shared_idx]
    )
    return pa.table(pack_groups("block", blocks[shared_idx], ranks=ranks))


def _assemble_ordered_sets(
    n: int, threshold: Fraction, block: pa.Table, shared_ranks: pa.Table
) -> pa.Table:
    # Append a sentinel so that searchsorted always returns a valid index.
    rank_lookup = np.append(unpack_column(shared_ranks["ranks"], np.int64), _HASH_MASK)
    rank_lookup = rank_lookup[np.argsort(rank_lookup & _HASH_MASK)]
    lookup_hashes = rank_lookup & _HASH_MASK
    texts = block["text"].combine_chunks()
    parts = []
    for chunk in chunk_slices(texts):
        rows = block.select(_PASSTHROUGH_COLUMNS)[chunk]
        hashes, text_idx = _hash_shingles(texts[chunk], n)
        ranks = rank_lookup[np.searchsorted(lookup_hashes, hashes)]
        is_shared = ranks & _HASH_MASK == hashes
        sizes = np.bincount(text_idx, minlength=len(rows))
        shared_counts = np.bincount(text_idx[is_shared], minlength=len(rows))
        shared_counts[
            shared_counts * threshold.denominator < sizes * threshold.numerator
        ] = 0
        is_shared &= shared_counts[text_idx] > 0
        ranks = ranks[is_shared]
        text_idx = text_idx[is_shared]
        ranks = ranks[np.lexsort((ranks, text_idx))]
        parts.append(
            rows.append_column("size", pa.array(sizes))
            .append_column(
                "ranks",
                pa.ListArray.from_arrays(sizes_to_offsets(shared_counts), ranks),
            )
            .append_column("parity", _compute_parities(ranks, text_idx, len(rows)))
        )
    return pa.concat_tables(parts)


def _compute_parities(
    ranks: np.ndarray, set_idx: np.ndarray, num_sets: int
) -> pa.Array:
    words = np.zeros(num_sets * PARITY_WORDS, np.int64)
    np.bitwise_xor.at(
        words, set_idx * PARITY_WORDS + (ranks >> 6) % PARITY_WORDS, 1 << (ranks & 63)
    )
    return pa.ListArray.from_arrays(np.arange(num_sets + 1) * PARITY_WORDS, words)
