import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.corpus import bounded_sample, read_table
from starloom.llm.jobs import held_out, quality_scores
from starloom.llm.quality import (
    Network,
    fit_temperature,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from starloom.llm.word_vectors import DIMENSIONS, WordVectors, learn_word_vectors
from tests.llm.corpora import (
    DATA_FOLDER,
    EDGE_CASE_ROWS,
    read_sample_rows,
    create_empty_documents,
    create_edge_case_documents,
    collect_edge_case_results,
    create_texts_df,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    texts_df = create_texts_df(
        spark, enumerate(["a cat purrs", "a lynx purrs", "purrs engine a"] * 5)
    )
    vectors = learn_word_vectors(texts_df)
    words = pa.array(["cat", "lynx", "engine"])
    assert np.array_equal(
        vectors.contexts, learn_word_vectors(texts_df.coalesce(1)).contexts
    )
    cat, lynx, engine = vectors.of(words) - WordVectors(vectors.contexts * 0).of(words)
    assert cat @ lynx == pytest.approx(1, abs=1e-5)
    assert cat @ engine < 0.5
    (pooled,) = vectors.pooled(pa.array(["cat " * 5000 + "engine " * 15_000]))
    assert pooled[:DIMENSIONS] == pytest.approx(
        [0.25, 0, 0.75] @ vectors.of(words), abs=1e-3
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = points[:, 0] * points[:, 1] > 0
    network = Network.fit(points[:1000], labels[:1000], seed=0)
    assert np.mean((network.logits(points[1000:]) > 0) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-true_logits))
    assert fit_temperature(3 * true_logits, labels) == pytest.approx(3, rel=0.05)


def test_bounded_sample_respects_limit_and_balances_groups(spark):
    def collect_sample(num_partitions: int) -> list[tuple]:
        df = spark.range(0, 20_000, 1, num_partitions).withColumn(
            "rare", F.col("id") < 300
        )
        return collect_sorted_rows(bounded_sample(df, 200, by=["rare"]))

    sampled_rows = collect_sample(3)
    assert len(sampled_rows) == 200 and sampled_rows == collect_sample(7)
    assert 70 < sum(is_rare for _, is_rare in sampled_rows) < 130


def test_handles_edge_case_rows_and_labels(strained):
    documents_df = create_edge_case_documents(strained)
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 1),
        (3, 0),
        (4, None),
        (7, 5),
        (None, 0),
        (99, 1),
        (5, 0),
    ]
    model = train_quality_model(
        documents_df, create_df(strained, LABELS_SCHEMA, labels)
    )
    rows = collect_edge_case_results(
        score_quality(documents_df, model), "text", "score", "predicted"
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows
    )
    assert len({score for text, score, _ in rows if not (text or "").strip()}) == 1
    assert collect_edge_case_results(
        filter_by_quality(documents_df, model), "text"
    ) == [row[:1] for row in rows if row[2]]


def test_accepts_all_documents_without_training_labels(spark):
    model = train_quality_model(
        create_empty_documents(spark), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        collect_sorted_rows(score_quality(create_empty_documents(spark), model)) == []
    )
    assert collect_sorted_rows(
        score_quality(create_texts_df(spark, [(1, "a")]), model)
    ) == [(1, "a", 0.5, 1)]


def test_job_is_accurate_on_holdout_set_without_label_leakage(spark, tmp_path):
    flipped_label = F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df = read_table(spark, DATA_FOLDER, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, DATA_FOLDER, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    true_labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    rows = collect_sorted_rows(quality_scores(spark, str(tmp_path)))
    holdout_rows = [
        (true_labels[doc_id], *rest)
        for doc_id, held_out, *rest in rows
        if held_out and doc_id in true_labels
    ]
    expected, scores, predicted = np.array(holdout_rows).T
    assert len(rows) == len(read_sample_rows("documents", "doc_id"))
    assert np.mean(predicted == expected) > 0.97
    assert np.mean((scores - expected) ** 2) < 0.02
