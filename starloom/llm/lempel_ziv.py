"""Relative Lempel-Ziv parsing (Kuruppu et al., 2010) of one block of words against another."""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import count, pairwise, repeat
from os.path import commonprefix

from starloom.llm.spans import Span, merge_spans

_UNKNOWN_WORD = "\0"


class ReferenceBlock:
    """A block of words with a sorted suffix index for longest-match lookups.

    Each distinct word is encoded as one character, so phrases can be compared as Python strings.
    """

    def __init__(self, words: Sequence[bytes]) -> None:
        self._letters = dict(zip(dict.fromkeys(words), map(chr, count(1))))
        encoded = self._spell(words)
        self._suffixes = sorted([encoded[start:] for start in range(len(encoded))])

    def shared_spans(self, words: Sequence[bytes], min_words: int) -> list[Span]:
        """Return the spans of ``words`` covered by matches of at least ``min_words`` in this block."""
        encoded, spans = self._spell(words), []
        for known_run in re.finditer(f"[^{_UNKNOWN_WORD}]{{{min_words},}}", encoded):
            factors = list(self._factors(encoded, *known_run.span()))
            spans += [
                (start, end) for start, end in factors if end - start >= min_words
            ]
            # Greedy parsing can split a long match. Such a match starts in one factor and ends
            # within the next, because that next factor would otherwise have been longer.
            for (start, boundary), (_, end) in pairwise(factors):
                min_start = max(start, boundary - min_words) + 1
                for match_start in range(min_start, min(boundary, end - min_words + 1)):
                    if (
                        self._longest_match(
                            encoded[match_start : match_start + min_words]
                        )
                        == min_words
                    ):
                        spans.append((match_start, match_start + min_words))
        return merge_spans(spans)

    def _factors(self, encoded: str, start: int, end: int) -> Iterator[Span]:
        """Greedily factorize a run of known words into longest matches, from left to right."""
        while start < end:
            length = self._longest_match(encoded[start:end])
            yield start, start + length
            start += length

    def _longest_match(self, phrase: str) -> int:
        index = bisect_left(self._suffixes, phrase)
        neighbours = self._suffixes[max(index - 1, 0) : index + 1]
        return max(len(commonprefix([phrase, suffix])) for suffix in neighbours)

    def _spell(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat(_UNKNOWN_WORD)))
