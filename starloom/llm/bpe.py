"""Byte-level BPE encoding and decoding with tiktoken, using a local file of merge ranks."""

import base64
import hashlib
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.llm.arrays import make_text_udf
from starloom.llm.corpus import text_of

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# GPT-2 style pre-tokenization pattern. BPE merges are applied within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches the last character before whitespace, or a letter or digit before punctuation. Splitting
# after it is safe because no SPLIT_PATTERN match spans or looks ahead across that position.
_SAFE_BOUNDARY = re.compile(r"""\S(?=[ \t\r\n])|[^\W_](?=[.,;:!?/"、。，])""")
_CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by merge ranks. Special-token strings are encoded as ordinary text.

    Text is encoded in chunks of about ``chunk_chars`` characters, which does not affect token ids.
    """

    name: str
    ranks: Mapping[bytes, int] = field(repr=False)
    chunk_chars: int = 32_768

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                f"{path} does not rank every byte, so some texts have no encoding"
            )
        return cls(Path(path).stem, ranks)

    @property
    def version(self) -> str:
        """The tokenizer name and a digest of its ranks, used to detect vocabulary changes."""
        digest = hashlib.sha256(repr(sorted(self.ranks.items())).encode()).hexdigest()
        return f"{self.name}@{digest[:12]}"

    def encode_text(self, text: str) -> list[int]:
        """Encode a single text as token ids."""
        chunks = split_at_safe_boundaries(text, self.chunk_chars)
        return list(chain.from_iterable(map(self._encode_chunk, chunks)))

    def decode_ids(self, token_ids: Sequence[int]) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is out of vocabulary."""
        try:
            return self._splitting.decode_bytes(token_ids)
        except (KeyError, OverflowError):
            return None

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self.chunk_chars:
            return self._splitting.encode_ordinary(chunk)
        # A long chunk with no safe boundary can overflow the stack in tiktoken's regex engine.
        matches = (match[0] for match in regex.finditer(SPLIT_PATTERN, chunk))
        return list(chain.from_iterable(map(self._merging.encode_ordinary, matches)))

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            self.name, pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load ``<directory>/<name>.tiktoken``. The directory defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ConfigurationError(
            f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Tokenizer.from_file(Path(directory, f"{name}.tiktoken"))


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def encode(tokenizer: Tokenizer, column: str = "text") -> Column:
    """Encode each full text as an array of token ids. Null or empty text gives an empty array."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(tokenizer.encode_text, texts.to_pylist()), pa.list_(pa.int32())
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it wherever the ids are used.
    return make_text_udf(encode_batch, "array<int>", _CHUNK_BYTES).asNondeterministic()(
        text_of(column)
    )


def count_tokens(tokenizer: Tokenizer, column: str = "text") -> Column:
    """Count the tokens ``encode`` would produce, without sending the ids back to Spark."""

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(len, map(tokenizer.encode_text, texts.to_pylist())), pa.int64()
        )

    return make_text_udf(count_batch, "bigint")(text_of(column))


def decode(tokenizer: Tokenizer, column: str = "ids") -> Column:
    """Decode each array of token ids to raw bytes, which may end in the middle of a character.

    The result is null if the array is null or contains a null or unknown id.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        token_ids = np.asarray(id_lists.values.fill_null(-1))
        decoded = [
            tokenizer.decode_ids(token_ids[start:end].tolist())
            for start, end in pairwise(id_lists.offsets.to_pylist())
        ]
        return pa.array(decoded, pa.binary(), mask=np.asarray(id_lists.is_null()))

    return F.arrow_udf(decode_batch, "binary")(column)
