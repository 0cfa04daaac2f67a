"""Utilities for text spans, represented as half-open ``[start, end)`` intervals."""

from collections.abc import Iterable, Sequence

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def split_outside_spans(text: str, merged_spans: Sequence[Span]) -> list[str]:
    """Return the substrings before, between and after the merged spans."""
    boundaries = [
        0,
        *(boundary for span in merged_spans for boundary in span),
        len(text),
    ]
    return [
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]
