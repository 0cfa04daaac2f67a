"""Normalization and blocking keys for fuzzy matching of party names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode ranges of accented Latin letters, including Vietnamese.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
# Letters with a stroke, which have no Unicode decomposition.
_STROKED_LETTERS = {"đ": "d", "ł": "l", "ø": "o"}
# In words shorter than five letters, a single edit often produces a different name.
LONG_WORD_MIN_LETTERS = 5


@cache
def _build_accent_map() -> dict[str, str]:
    letters = filter(
        str.islower,
        (chr(codepoint) for block in _ACCENTED_BLOCKS for codepoint in block),
    )
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    return {
        letter: base for letter, base in bases.items() if base != letter
    } | _STROKED_LETTERS


def name_words(name: Column) -> Column:
    """Tokenize a name into sorted, lowercase words without accents or punctuation."""
    accent_map = _build_accent_map()
    without_marks = F.regexp_replace(F.lower(name), r"\p{M}", "")
    normalized = F.translate(
        without_marks, "".join(accent_map), "".join(accent_map.values())
    )
    return F.sort_array(F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0))


def typo_keys(words: Column, min_letters: int = LONG_WORD_MIN_LETTERS) -> Column:
    """Build blocking keys by hashing a name and its single-letter deletion variants.

    Two names share a key if they differ by one insertion, deletion, substitution or adjacent
    transposition. Deletions apply only to words with at least ``min_letters`` letters and no
    digits. Each key is derived from the sum of the word hashes, so a variant can be computed
    without rehashing the whole name.
    """

    def hash_word(word: Column) -> Column:
        return F.xxhash64(word).cast("decimal(30,0)")

    def get_deletion_deltas(word: Column) -> Column:
        def get_delta_at(position: Column) -> Column:
            return hash_word(
                F.overlay(word, F.lit(""), position, F.lit(1))
            ) - hash_word(word)

        return F.transform(F.sequence(F.lit(1), F.length(word)), get_delta_at)

    def add_word_hash(acc: Column, word: Column) -> Column:
        return (acc + hash_word(word)).cast("decimal(30,0)")

    def build_keys(hash_sum: Column) -> Column:
        eligible_words = F.filter(
            words, lambda word: word.rlike(rf"^\p{{L}}{{{min_letters},}}$")
        )
        deltas = F.array_append(
            F.flatten(F.transform(eligible_words, get_deletion_deltas)), F.lit(0)
        )
        return F.array_distinct(
            F.transform(deltas, lambda delta: F.xxhash64(hash_sum + delta))
        )

    return F.aggregate(words, F.lit(0).cast("decimal(30,0)"), add_word_hash, build_keys)
