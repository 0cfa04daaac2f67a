import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table
from starloom.llm.gru import BidirectionalGru, GruLayer
from starloom.llm.jobs import held_out, language_predictions
from starloom.llm.language_id import (
    LanguageModel,
    identify_language,
    segment_languages,
    train_language_model,
)
from tests.llm.corpora import (
    DATA_FOLDER,
    read_sample_rows,
    create_empty_documents,
    create_edge_case_documents,
    collect_edge_case_results,
    create_texts_df,
)
from tests.support import create_df, collect_sorted_rows

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"up": ["ab", "cé", "fg"], "down": ["ba", "éc", "gf"]}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) + " " for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (language, generate_text(language, 30, seed))
        for seed in range(20)
        for language in SYLLABLES
    ]
    return train_language_model(
        create_df(spark, "lang string, text string", rows), steps=150
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = BidirectionalGru.untrained(5, 3, 2, rng).weights
    weights = [weight.astype(np.float64) for weight in initial_weights]
    network = BidirectionalGru(
        GruLayer(*weights[:3]), GruLayer(*weights[3:6]), weights[6]
    )
    symbols = rng.integers(5, size=(7, 4))
    labels = np.array([0, 1, 1, 0])
    loss_mask = symbols != 4

    def compute_loss() -> float:
        return -np.log(network.probabilities(symbols)[:, labels, np.arange(4)])[
            loss_mask
        ].mean()

    for weight, gradient in zip(
        weights, network.gradients(symbols, labels, loss_mask), strict=True
    ):
        for index in np.ndindex(weight.shape):
            baseline_loss = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_prediction_uses_full_text_and_spans_cover_every_position(spark, model):
    texts_df = create_texts_df(
        spark, [(1, generate_text("up", 2048) + generate_text("down", 6144).upper())]
    )
    predictions_df = segment_languages(identify_language(texts_df, model), model)
    ((language, score, spans),) = collect_sorted_rows(
        predictions_df, "lang_pred", "score", "lang_spans"
    )
    assert (language, score) == ("down", pytest.approx(0.75, abs=0.03))
    labels = [span["lang"] for span in spans for _ in range(span["start"], span["end"])]
    assert np.mean(np.array(labels) == ["up"] * 2048 * 5 + ["down"] * 6144 * 5) > 0.98


def test_handles_edge_case_rows(strained):
    documents_df = create_edge_case_documents(strained)
    model = train_language_model(documents_df, steps=20)
    predictions_df = segment_languages(identify_language(documents_df, model), model)
    span_ends_df = predictions_df.withColumn("end", F.array_max("lang_spans.end"))
    for text, language, score, end in collect_edge_case_results(
        span_ends_df, "text", "lang_pred", "score", "end"
    ):
        assert (end or 0) == len(text or "")
        if any(map(str.isalpha, text or "")):
            assert language in ("de", "en", "fr") and 1 / 3 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_language_is_undetermined_without_training_labels(spark):
    model = train_language_model(create_empty_documents(spark))
    assert (
        collect_sorted_rows(identify_language(create_empty_documents(spark), model))
        == []
    )
    assert collect_sorted_rows(
        identify_language(create_texts_df(spark, [(1, "a")]), model)
    ) == [(1, "a", "und", 0)]


def test_job_is_accurate_on_holdout_set_without_label_leakage(spark, tmp_path):
    corrupted_label = F.when(held_out(), "xx").otherwise(F.col("lang"))
    documents_df = read_table(spark, DATA_FOLDER, "documents").withColumn(
        "lang", corrupted_label
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    true_labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    rows = collect_sorted_rows(language_predictions(spark, str(tmp_path)))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        > 0.98
    )
