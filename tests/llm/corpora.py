"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import (
    get_data_folder,
    create_df,
    collect_sorted_rows,
    arrow_to_tuples,
)

DATA_FOLDER = get_data_folder("sf0.01")
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SENTENCE = " ".join(f"word{i}" for i in range(30))
# Nulls in every column, empty and very long texts, unusual whitespace, and duplicate IDs and rows.
EDGE_CASE_ROWS = [
    (1, _SENTENCE, "en", "web"),
    (1, _SENTENCE, "en", "web"),
    (1, f"another text under the same id {_SENTENCE[:150]}", None, "web"),
    (2, _SENTENCE.upper(), "en", None),
    (3, "\t" + _SENTENCE.replace(" ", " \v\r\n\f") + " ", "fr", "books"),
    (None, _SENTENCE, "fr", "books"),
    (None, None, None, None),
    (4, None, "en", "empty"),
    (5, "", "en", "empty"),
    (6, " \n\t ", "de", "web"),
    (7, "déjà vu \x1c 日本語 😀\0end É", "fr", "ünï"),
    (8, "12 + 34", "de", ""),
    (-(2**63), "two words", "en", "web"),
    (2**63 - 1, "Two  words", "en", "web"),
    (
        9,
        " ".join(f"w{n * n % 40_009}" for n in range(60_000)) + f" {_SENTENCE}",
        "en",
        "long",
    ),
    (10, "x" * 300_000, "de", "long"),
]


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    return arrow_to_tuples(
        pq.read_table(f"{DATA_FOLDER}/{table}.parquet", columns=list(columns))
    )


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with operator columns."""
    colliding_names = (
        "row size count draw block node label digest spans level rank n_words kept_text secrets "
        "score predicted lang_pred n_shingles component_id target copies ids tokenizer n_tokens"
    )
    extra_columns = {name: F.lit("mine") for name in colliding_names.split()}
    extra_columns["a.map"] = F.create_map(F.lit("key"), F.lit(1))
    return (
        create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
        .repartition(3)
        .withColumns(extra_columns)
    )


def create_empty_documents(spark: SparkSession) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, [])


def collect_edge_case_results(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` and assert that pass-through columns are preserved.

    ``result`` must be derived from ``create_edge_case_documents``.
    """
    rows = collect_sorted_rows(result, "row", "draw", "digest", "spans", *columns)
    assert {row[:4] for row in rows} == {("mine",) * 4}
    assert "a.map" in result.columns and len(set(result.columns)) == len(result.columns)
    return [row[4:] for row in rows]


def generate_near_duplicates(
    seed: int, vocabulary: int, length: int, count: int
) -> list[tuple[int, str]]:
    """Generate texts with shuffled IDs, mostly copies of earlier texts with a few word edits."""
    rng, texts = random.Random(seed), []

    def generate_words(num_words: int) -> list[str]:
        return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]

    for _ in range(count):
        is_original = not texts or rng.random() < 0.1
        words = (
            generate_words(rng.randint(1, length))
            if is_original
            else list(rng.choice(texts))
        )
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 2)] = generate_words(
                rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts), strict=True))
