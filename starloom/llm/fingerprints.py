"""Document fingerprints based on locally consistent parsing.

A text's bytes are grouped into phrases, which are merged level by level up to a single root.
Phrase boundaries are chosen by deterministic coin tossing (Cole and Vishkin, 1986) on a few
neighbours, so two copies of a passage have the same phrases at every level, except near their ends.

A fingerprint is the root hash followed by a bottom-k sketch of the phrase hashes. The root hash
detects exact duplicates, and the sketch is used to estimate similarity.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    byte_lengths,
    hash_texts,
    mix64,
    chunk_slices,
    find_runs,
    make_text_udf,
    unpack_column,
)
from starloom.llm.corpus import text_of

SKETCH_SIZE = 128
# Shorter phrases occur in any two texts in the same language, so they do not indicate duplication.
MIN_PHRASE_BYTES = 8

# Four rounds reduce 64-bit hashes to six labels, which limits a phrase to about ten children.
_COIN_TOSSES = 4
# Small enough for a level's arrays to fit in the CPU cache.
_CHUNK_BYTES = 128 << 10
_ROOT_BYTES = 8


def fingerprint(column: str = "text") -> Column:
    """Compute a fingerprint of up to 696 characters for each full text, treating null as empty."""
    return make_text_udf(_compute_fingerprints, "string", _CHUNK_BYTES)(text_of(column))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate phrase-level Jaccard similarity from two fingerprints; null if either is null.

    Identical texts, including empty ones, score 1, and unrelated texts score about 0.
    """
    return F.arrow_udf(_estimate_similarities, "double")(first, second)


def compare_texts(columns: Sequence[str]) -> Column:
    """Compute each text column's ``fingerprint`` and its similarity (``likeness``) to the first.

    The result is a struct keyed by column name. Document versions are often identical, so
    fingerprints are cached within each batch to avoid parsing the same text twice.
    """

    def compare_batch(*versions: pa.Array) -> pa.Array:
        cache: dict[int, str] = {}
        fingerprints = [
            _compute_fingerprints_cached(texts, cache) for texts in versions
        ]
        fields = ["fingerprint", "likeness"]
        structs = [
            pa.StructArray.from_arrays(
                [fp, _estimate_similarities(fingerprints[0], fp)], fields
            )
            for fp in fingerprints
        ]
        return pa.StructArray.from_arrays(structs, columns)

    return_type = ", ".join(
        f"`{c}` struct<fingerprint: string, likeness: double>" for c in columns
    )
    return F.arrow_udf(compare_batch, return_type)(*map(text_of, columns))


@dataclass(frozen=True)
class PhraseLevel:
    """One parse level as flat arrays of phrase hashes (``names``), byte lengths and text indices."""

    names: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    def coin_toss_starts(self) -> np.ndarray:
        """Return the start indices of the next level's phrases: local minima of coin-toss labels.

        Each round relabels a phrase using the position and value of the lowest bit in which it
        differs from its left neighbour. Distinct adjacent labels remain distinct.
        """
        text_starts, sizes = find_runs(self.texts)
        labels = self.names
        for _ in range(_COIN_TOSSES):
            diff_bits = labels ^ np.roll(labels, 1)
            diff_bits[text_starts] = 1
            lowest_bit = diff_bits & -diff_bits
            labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
        is_start = (labels < np.roll(labels, 1)) & (labels < np.roll(labels, -1))
        is_start[text_starts + sizes - 1] = False
        is_start[text_starts] = True
        return np.flatnonzero(is_start)

    def joined(self, starts: np.ndarray) -> Self:
        """Merge the phrases between consecutive ``starts``. An unmerged phrase keeps its hash."""
        sizes = np.diff(starts, append=len(self.names))
        positions = np.arange(1, len(self.names) + 1) - np.repeat(starts, sizes)
        last_indices = starts + sizes - 1
        terms = mix64(self.names + positions.view(np.uint64) * GOLDEN_GAMMA)
        hashes = np.diff(np.cumsum(terms)[last_indices], prepend=np.uint64(0))
        lengths = np.diff(np.cumsum(self.lengths)[last_indices], prepend=0)
        hashes = np.where(sizes == 1, self.names[starts], hashes)
        return type(self)(hashes, lengths, self.texts[starts])

    def without_runs(self) -> Self:
        """Collapse each run of equal hashes into one phrase, so that adjacent phrases differ."""
        starts, sizes = find_runs(self.names, self.texts)
        hashes = self.names[starts]
        repeated = np.flatnonzero(sizes > 1)
        hashes[repeated] = mix64(
            hashes[repeated] - sizes[repeated].view(np.uint64) * GOLDEN_GAMMA
        )
        return type(self)(hashes, self.lengths[starts] * sizes, self.texts[starts])


def parse(texts: pa.Array) -> Iterator[PhraseLevel]:
    """Yield phrase levels bottom-up, from single bytes to the root of each non-empty text."""
    sizes = byte_lengths(texts)
    symbols = unpack_column(texts, np.uint8)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)
    level = PhraseLevel(
        symbols.astype(np.uint64), np.ones(len(symbols), np.int64), text_indices
    )
    yield level
    while len(level.names) > np.count_nonzero(sizes):
        level = level.without_runs()
        level = level.joined(level.coin_toss_starts())
        yield level


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    keys = []
    for level in parse(texts):
        eligible = np.flatnonzero(level.lengths >= MIN_PHRASE_BYTES)
        keys.append(
            level.texts[eligible].astype(np.uint64) << 32 | level.names[eligible] >> 32
        )
    roots = np.zeros(len(texts), "<u8")
    roots[level.texts] = mix64(level.names + GOLDEN_GAMMA)

    sorted_keys = np.sort(np.concatenate(keys))
    sorted_keys = sorted_keys[find_runs(sorted_keys)[0]]
    offsets = np.searchsorted(
        sorted_keys >> 32, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    hashes = sorted_keys.astype("<u4")
    sketches = (hashes[start:end][:SKETCH_SIZE] for start, end in pairwise(offsets))
    fingerprints = [
        root.tobytes() + sketch.tobytes() for root, sketch in zip(roots, sketches)
    ]
    return pa.array(map(base64.b64encode, fingerprints), pa.string())


def _compute_fingerprints_cached(texts: pa.Array, cache: dict[int, str]) -> pa.Array:
    fingerprints = []
    for chunk in chunk_slices(texts, _CHUNK_BYTES):
        hashes = hash_texts(texts[chunk]).tolist()
        misses = {key: index for index, key in enumerate(hashes) if key not in cache}
        if misses:
            cache.update(
                zip(
                    misses,
                    _compute_fingerprints(
                        texts[chunk].take([*misses.values()])
                    ).to_pylist(),
                )
            )
        fingerprints += [cache[key] for key in hashes]
    return pa.array(fingerprints, pa.string())


def _estimate_similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(
        map(_estimate_similarity, first.to_pylist(), second.to_pylist()), pa.float64()
    )


def _estimate_similarity(first: str | None, second: str | None) -> float | None:
    """Estimate Jaccard similarity from bottom-k sketches. Unequal roots count as one mismatch."""
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    sketch_bytes = b"".join(
        base64.b64decode(fp)[_ROOT_BYTES:] for fp in (first, second)
    )
    hashes = np.sort(np.frombuffer(sketch_bytes, "<u4"))
    match_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
    shared_count = np.count_nonzero(
        match_indices - np.arange(len(match_indices)) < SKETCH_SIZE
    )
    return shared_count / (min(len(hashes) - len(match_indices), SKETCH_SIZE) + 1)
