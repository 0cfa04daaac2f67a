"""Brute-force Python reference implementations of the operators, not intended to scale."""

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken

Document = tuple[int | None, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def remove_duplicate_spans(
    documents: Sequence[Document], ngram_size: int
) -> list[list[str]]:
    """Return each document's words, excluding n-grams also found in a document with a lower ID."""

    def get_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        ]

    min_id_by_ngram: dict[str, int] = {}
    for doc_id, text in documents:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    deduplicated = []
    for doc_id, text in documents:
        words, duplicate_positions = split_words(text), set()
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                duplicate_positions.update(range(i, i + ngram_size))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def get_shingles(text: str | None, n: int) -> set[str]:
    words = split_words((text or "").encode().lower().decode())
    return {
        " ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def find_jaccard_components(
    documents: Sequence[Document], n: int, threshold_percent: int
) -> list[tuple]:
    """Return each document's ID, shingle count and the lowest ID in its connected component.

    Documents are connected when their exact pairwise Jaccard similarity meets the threshold.
    """
    shingle_sets = [get_shingles(text, n) for _, text in documents]
    parents = list(range(len(shingle_sets)))
    inverted_index = defaultdict(list)

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for node, shingles in enumerate(shingle_sets):
        for candidate, overlap in Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[candidate]) - overlap
            ):
                parents[find_root(node)] = find_root(candidate)
        for shingle in shingles:
            inverted_index[shingle].append(node)
    ids_by_root = defaultdict(set)
    for node, (doc_id, _) in enumerate(documents):
        ids_by_root[find_root(node)].add(doc_id)
    return [
        (
            doc_id,
            len(shingle_sets[node]),
            min(ids_by_root[find_root(node)] - {None}, default=None),
        )
        for node, (doc_id, _) in enumerate(documents)
    ]


@cache
def plain_encoding(name: str) -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken").read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    text = text or ""
    lowered = text.encode().lower().decode()
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, lowered)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def find_nearest_neighbours(
    vectors: dict[int, Sequence[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    """Return the IDs and dot-product scores of the query's exact ``k`` nearest neighbours."""
    scores = (np.array(list(vectors.values())) * vectors[query_id]).sum(1).tolist()
    candidates = [
        pair for pair in zip(vectors, scores, strict=True) if pair[0] != query_id
    ]
    return sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[:k]


def compute_mix_targets(
    sizes: dict, weights: dict, total: float, max_copies: int
) -> dict:
    """Allocate ``total`` by weight, redistributing the excess until no source exceeds its cap."""
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: Fraction(w)
            for source, w in weights.items()
            if source not in capped_targets
        }
        remaining = Fraction(total) - sum(capped_targets.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source for source in shares if shares[source] > max_copies * sizes[source]
        ]
        if not sources_over_cap:
            return {
                source: float((capped_targets | shares).get(source, 0))
                for source in sizes
            }
        capped_targets |= {
            source: max_copies * sizes[source] for source in sources_over_cap
        }
