from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.llm import jaccard_join
from starloom.llm.components import merge_components
from starloom.llm.jaccard_join import (
    count_near_duplicates,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from starloom.llm.jobs import near_duplicate_components
from starloom.scratch import Scratch
from tests.llm.brute_force import find_jaccard_components, get_shingles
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

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize(
    ("vocabulary", "n", "percent", "fragments"),
    [(999, 5, 75, 8), (3, 3, 75, 3), (40, 1, 90, 1)],
)
def test_clusters_match_brute_force(strained, vocabulary, n, percent, fragments):
    rows = generate_near_duplicates(vocabulary, vocabulary, length=60, count=400)
    clusters_df = cluster_near_duplicates(
        create_texts_df(strained, rows), n, percent / 100, fragments
    )
    assert collect_sorted_rows(clusters_df, *RESULT_COLUMNS) == sorted(
        find_jaccard_components(rows, n, percent)
    )


def test_join_finds_all_similar_pairs_of_distinct_texts(strained):
    rows = generate_near_duplicates(7, vocabulary=30, length=40, count=300)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    shingle_sets = sorted(
        (doc_id, get_shingles(text, 2))
        for text, doc_id in min_id_by_text.items()
        if text
    )
    pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    ]
    actual = collect_sorted_rows(
        find_similar_pairs(create_texts_df(strained, rows), n=2, threshold=0.6)
    )
    assert actual == [pair for pair in pairs if pair[2] >= 0.6] != []


def count_links_per_row(rows, n, threshold_percent):
    shingle_sets = [get_shingles(text, n) for _, text in rows]
    for (doc_id, text), shingles in zip(rows, shingle_sets, strict=True):
        duplicate_ids = {
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        } - {None}
        num_similar = sum(
            100 * len(shingles & other) >= threshold_percent * len(shingles | other)
            for other in shingle_sets
        )
        yield doc_id, min(duplicate_ids, default=None), (
            num_similar - 1 if shingles else 0
        )


def test_link_counts_include_exact_duplicates_of_both_documents(strained):
    rows = generate_near_duplicates(7, vocabulary=30, length=40, count=200)
    rows += [(1000 + n, rows[n % 9][1]) for n in range(100)]
    counts_df = count_near_duplicates(
        create_texts_df(strained, rows), n=2, threshold=0.6
    )
    expected = sorted(count_links_per_row(rows, 2, 60))
    assert collect_sorted_rows(counts_df, "doc_id", "text_id", "n_links") == expected


def test_link_counts_handle_edge_case_rows(spark):
    actual = collect_edge_case_results(
        count_near_duplicates(create_edge_case_documents(spark)),
        "doc_id",
        "text_id",
        "n_links",
    )
    assert actual == sort_rows(
        count_links_per_row([row[:2] for row in EDGE_CASE_ROWS], 5, 75)
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = ["a b c", "a b c d", "b c d", "p q r s t u", "p q r s t v"]
    clusters_df = cluster_near_duplicates(create_texts_df(spark, enumerate(texts)), n=1)
    assert collect_sorted_rows(clusters_df, *RESULT_COLUMNS) == [
        (0, 3, 0),
        (1, 4, 0),
        (2, 3, 0),
        (3, 6, 3),
        (4, 6, 4),
    ]


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rows = [
        (n, " ".join(f"own{n}" if pos == n % 150 else f"w{pos}" for pos in range(150)))
        for n in range(3000)
    ]
    assert (
        collect_sorted_rows(drop_near_duplicates(create_texts_df(spark, rows)))
        == rows[:1]
    )
    assert sum(comparison_counts) < 20 * len(rows)


def test_merges_components_spanning_multiple_tasks(spark):
    nodes_df = spark.range(400).select("id", F.col("id").alias("label"))
    edges_df = nodes_df.filter("id % 200 != 0").select(
        "label", (F.col("id") - 1).alias("other_label")
    )
    with Scratch(spark) as scratch:
        merged_df = merge_components(scratch, nodes_df, edges_df, links_per_task=60)
        components_df = (
            merged_df.groupBy("label").agg(F.min("id"), F.max("id")).drop("label")
        )
        assert collect_sorted_rows(components_df) == [(0, 199), (200, 399)]


def test_handles_edge_case_rows(strained):
    expected = find_jaccard_components([row[:2] for row in EDGE_CASE_ROWS], 5, 75)
    clusters_df = cluster_near_duplicates(create_edge_case_documents(strained))
    assert collect_edge_case_results(clusters_df, *RESULT_COLUMNS) == sort_rows(
        expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_blank_rows(spark):
    deduplicated = collect_edge_case_results(
        drop_near_duplicates(create_edge_case_documents(spark)), "doc_id"
    )
    assert [doc_id for (doc_id,) in deduplicated] == [
        None,
        -(2**63),
        1,
        1,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(cluster_near_duplicates(create_empty_documents(spark)))
        == []
    )
    assert collect_sorted_rows(find_similar_pairs(create_empty_documents(spark))) == []
    assert (
        collect_sorted_rows(count_near_duplicates(create_empty_documents(spark))) == []
    )


def test_job_assigns_every_document_to_its_component(spark):
    expected = find_jaccard_components(
        read_sample_rows("documents", "doc_id", "text"), 5, 75
    )
    assert collect_sorted_rows(near_duplicate_components(spark, DATA_FOLDER)) == sorted(
        expected
    )
