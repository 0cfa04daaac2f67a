"""Shared executor-side helpers for word tokenization, n-gram hashing and array packing."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text processed at a time, independent of Spark's Arrow batch size.
CHUNK_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    raw_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each value in bytes."""
    return pc.binary_length(texts).to_numpy()


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    starts, _ = find_runs(sizes_to_offsets(byte_lengths(texts))[:-1] // chunk_bytes)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in chunks. Texts must be non-null."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def pack_groups(
    key: str, group_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack each column's values into raw bytes, with one row per non-negative group id.

    This minimizes shuffle overhead; one row per value would double the shuffle size.
    """
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    starts, sizes = find_runs(group_ids[order])
    packed = {key: pa.array(group_ids[order[starts]].astype(np.int64))}
    for name, values in columns.items():
        offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(values[order].view(np.uint8)),
        ]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(packed)


def unpack_column(column: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Concatenate the bytes of a string or binary column and interpret them as ``dtype``."""
    return np.frombuffer(
        b"".join(column.drop_null().cast(pa.large_binary()).to_pylist()), dtype
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: flat ``codes`` into a ``vocabulary``, with ``counts`` per text.

    Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = byte_lengths(tokens.flatten()) > 0
        encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
        counts = np.diff(sizes_to_offsets(is_nonempty)[tokens.offsets.to_numpy()])
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def ngrams(
        self, n: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word n-gram hashes in text order and the number of n-grams per text.

        With ``keep_short``, a non-empty text of fewer than ``n`` words counts as a single n-gram.
        """
        counts = np.maximum(
            self.counts - n + 1, np.minimum(self.counts, int(keep_short))
        )
        # Zero-pad each text so that n-grams do not cross text boundaries.
        offsets = sizes_to_offsets(self.counts + n)
        padded = np.zeros(offsets[-1] + n, np.uint64)
        text_indices, positions = expand_group_indices(self.counts)
        padded[offsets[text_indices] + positions] = hash_texts(self.vocabulary)[
            self.codes
        ]
        hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(n):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + len(hashes)]
        text_indices, positions = expand_group_indices(counts)
        return mix64(hashes[offsets[text_indices] + positions]), counts
