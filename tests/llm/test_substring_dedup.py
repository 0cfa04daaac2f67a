import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from starloom.llm.jobs import substring_dedup
from starloom.llm.lempel_ziv import ReferenceBlock
from starloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import remove_duplicate_spans, sha256, split_words
from tests.llm.corpora import (
    DATA_FOLDER,
    EDGE_CASE_ROWS,
    generate_near_duplicates,
    read_sample_rows,
    create_empty_documents,
    create_edge_case_documents,
    collect_edge_case_results,
    create_texts_df,
)
from tests.support import sort_rows, collect_sorted_rows

WORD_LIST_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


@settings(max_examples=1000)
@for_all(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY, st.integers(1, 6))
def test_shared_spans_cover_exactly_the_matching_windows(reference, target, width):
    spans = ReferenceBlock(reference).shared_spans(target, width)
    window_starts = range(len(target) - width + 1)
    match_starts = [
        pos
        for pos in window_starts
        if b"".join(target[pos : pos + width]) in b"".join(reference)
    ]
    covered_positions = {pos for start, end in spans for pos in range(start, end)}
    assert covered_positions == {
        pos for start in match_starts for pos in range(start, start + width)
    }


def test_finds_match_crossing_greedy_factor_boundary():
    reference = ReferenceBlock(b"a b c - b c d e".split())
    assert reference.shared_spans(b"a b c d e".split(), 4) == [(1, 5)]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (2, "Keep\tthis. one two  three\nAnd this.\n"),
        (1, "one two three one two three"),
    ]
    deduplicated_df = remove_repeated_passages(
        create_texts_df(spark, rows), min_words=3
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text", "removed_spans"
    ) == [
        (1, 6, 0, "one two three one two three", []),
        (2, 7, 3, "Keep\tthis. And this.\n", [{"start": 2, "end": 5}]),
    ]


@pytest.mark.parametrize(
    ("vocabulary", "width", "block"), [(2, 13, 5), (4, 6, 1), (999, 13, 16)]
)
def test_matches_brute_force_across_block_sizes(strained, vocabulary, width, block):
    rows = generate_near_duplicates(vocabulary, vocabulary, length=70, count=150)
    deduplicated_df = remove_repeated_passages(
        create_texts_df(strained, rows), width, block
    )
    actual = [
        (doc_id, split_words(text))
        for doc_id, text in collect_sorted_rows(deduplicated_df, "doc_id", "kept_text")
    ]
    assert actual == sorted(
        zip(dict(rows), remove_duplicate_spans(rows, width), strict=True)
    )


def test_handles_edge_case_rows(strained):
    rows = [row[:2] for row in EDGE_CASE_ROWS]
    deduplicated_df = remove_repeated_passages(create_edge_case_documents(strained))
    assert collect_edge_case_results(
        deduplicated_df, "doc_id", "n_words", "n_removed"
    ) == sort_rows(
        (doc_id, len(split_words(text)), len(split_words(text)) - len(retained_words))
        for (doc_id, text), retained_words in zip(
            rows, remove_duplicate_spans(rows, 13), strict=True
        )
    )


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(remove_repeated_passages(create_empty_documents(spark)))
        == []
    )


def test_job_reports_hashes_of_deduplicated_text(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    assert collect_sorted_rows(substring_dedup(spark, DATA_FOLDER)) == sorted(
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for (doc_id, text), retained_words in zip(
            rows, remove_duplicate_spans(rows, 13), strict=True
        )
    )
