import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import neighbours
from starloom.llm.jobs import embedding_neighbours
from starloom.llm.multiprobe import HashTables, generate_perturbations
from starloom.llm.neighbours import build_index, nearest_neighbours
from tests.llm.brute_force import find_nearest_neighbours
from tests.llm.corpora import DATA_FOLDER, read_sample_rows
from tests.support import create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(
    results: list[tuple], vectors: dict, query_ids: list[int], k: int
) -> float:
    """Return recall@k, asserting that each query has k correctly ranked and scored results."""
    hits = 0
    for query_id in query_ids:
        ground_truth = find_nearest_neighbours(vectors, query_id, len(vectors))
        query_results = [row[1:] for row in results if row[0] == query_id]
        retrieved_ids = {vec_id for _, vec_id, _ in query_results}
        expected = enumerate(
            (pair for pair in ground_truth if pair[0] in retrieved_ids), start=1
        )
        assert query_results == [
            (rank, vec_id, pytest.approx(score)) for rank, (vec_id, score) in expected
        ]
        assert len(query_results) == k
        hits += len(retrieved_ids & dict(ground_truth[:k]).keys())
    return hits / (k * len(query_ids))


def test_perturbations_are_unique_and_ordered_nearest_first():
    perturbations = generate_perturbations(3, 1000)
    assert (
        len({tuple(perturbation) for perturbation in perturbations})
        == len(perturbations)
        == 27
    )
    assert perturbations[:4] == [[], [0], [1], [0, 1]]


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(3000, 16))
    nearby_vectors = queries + rng.normal(0, 0.3, queries.shape)
    tables = HashTables.draw((2, 8), 16, radius=1.0, width=1.0, seed=0)
    target_buckets = tables.buckets(
        nearby_vectors / np.linalg.norm(nearby_vectors, axis=1, keepdims=True)
    )
    hit_rates = (tables.probe_sequence(queries) == target_buckets[..., None]).mean(
        (0, 1)
    )
    mean_hit_rates = [segment.mean() for segment in np.split(hit_rates, [1, 4, 16, 64])]
    assert mean_hit_rates == sorted(mean_hit_rates, reverse=True)
    assert hit_rates.sum() > 0.9 > 0.3 > hit_rates[0]


def test_finds_clustered_vectors_with_varying_norms_without_full_scan(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(100, 48)).repeat(40, 0) + rng.normal(0, 0.1, (4000, 48))
    points *= rng.uniform(2, 2.2, (4000, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors.items())
    index = build_index(vectors_df, vectors_df.filter("vec_id % 50 = 1"), k=10)
    results = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 10)
    )
    assert compute_recall(results, vectors, list(range(0, 4000, 50)), 10) >= 0.9
    probed = np.isin(
        index.tables.buckets(points), index.tables.probe_sequence(points[:1])
    )
    assert probed.any(1).mean() < 0.1


def test_handles_skewed_bucket_and_breaks_ties_by_lowest_id(strained):
    points = np.random.default_rng(2).normal(size=(300, 8))
    points[::3] = 2.0
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(strained, VECTORS_SCHEMA, vectors.items())
    results = collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 3 = 0"), k=5)
    )
    assert compute_recall(results, vectors, list(range(0, 300, 3)), 5) == 1


def test_search_falls_back_to_all_cells_when_probed_buckets_are_empty(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_ENTRIES_PER_CELL", 100)
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(400, 8)).tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors.items())
    index = build_index(vectors_df, vectors_df, k=5)
    corrupted_index = replace(
        index, entries=index.entries.withColumn("bucket", F.lit(0).cast("bigint"))
    )
    results = collect_sorted_rows(
        corrupted_index.search(vectors_df.filter("vec_id < 10"), 5)
    )
    assert (
        index.cells > 30 and compute_recall(results, vectors, list(range(10)), 5) == 1
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [1.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=4), (None, [1.0, 1.0])]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "0 as id", "0 as vector", "0 as cell"
    )
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id != 3"))
    ) == [
        (1, 1, 3, 2.0),
        (1, 2, 2, -3.0),
        (2, 1, 1, -3.0),
        (2, 2, 3, -6.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    assert (
        collect_sorted_rows(
            nearest_neighbours(vectors_df, vectors_df),
            "query_id",
            "rank",
            "vec_id",
            "score",
        )
        == []
    )


def test_job_meets_recall_target(spark):
    vectors = dict(read_sample_rows("embeddings", "vec_id", "embedding"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        compute_recall(
            collect_sorted_rows(embedding_neighbours(spark, DATA_FOLDER)),
            vectors,
            query_ids,
            20,
        )
        >= 0.9
    )
