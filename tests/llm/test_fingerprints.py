import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.__main__ import main
from starloom.llm.fingerprints import (
    compare_texts,
    fingerprint,
    fingerprint_similarity,
    parse,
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


def generate_random_text(seed: int, length: int, alphabet: str = "abcdefghij ") -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.mark.parametrize("alphabet", ["ab", "aaaaab", "abcdefghij é"])
def test_interior_phrases_are_shift_invariant(alphabet):
    passage = generate_random_text(0, 20_000, alphabet)
    standalone_names = [level.names for level in parse(pa.array([passage]))]
    for offset in (1, 2, 3, 50, 1001):
        shifted_levels = parse(
            pa.array(
                [
                    generate_random_text(1, offset, alphabet)
                    + passage
                    + generate_random_text(2, offset)
                ]
            )
        )
        for names, level in zip(standalone_names, shifted_levels):
            assert names[12:-12].tobytes() in level.names.tobytes()
    assert len(standalone_names[4]) > 24


def test_parse_tree_covers_input_at_every_level_and_has_bounded_depth():
    texts = ["", "a", "a" * 5000, "ab" * 5000, generate_random_text(0, 100_000)]
    levels = list(parse(pa.array(texts)))
    assert {level.lengths.sum() for level in levels} == {sum(map(len, texts))}
    assert levels[-1].texts.tolist() == [1, 2, 3, 4]
    assert len(levels) <= 18


def test_fingerprints_are_unique_per_text_and_stable_across_batches(spark):
    short_texts = [generate_random_text(seed, seed % 14, "ab") for seed in range(3000)]
    texts = [
        *short_texts,
        *(text for (text,) in read_sample_rows("documents", "text")),
    ] * 2
    rows = collect_sorted_rows(
        create_texts_df(spark, enumerate(texts)).select("text", fingerprint())
    )
    assert len(set(rows)) == len(set(texts)) == len({fp for _, fp in rows})


def test_similarity_approximates_text_overlap(spark):
    text = generate_random_text(0, 8000)
    overlaps = [0, 0.25, 0.5, 0.75, 1]
    versions = [
        generate_random_text(1, 8000 - int(8000 * overlap))
        + text[: int(8000 * overlap)]
        for overlap in overlaps
    ]
    pairs_df = create_df(
        spark, "n int, old string, new string", zip(range(5), [text] * 5, versions)
    )
    direct_similarity = compare_texts(["old", "new"])["new"]["likeness"]
    actual = collect_sorted_rows(
        pairs_df.select(
            "n",
            fingerprint_similarity(fingerprint("old"), fingerprint("new")),
            direct_similarity,
        )
    )
    assert [row[1] for row in actual] == pytest.approx(
        [overlap / (2 - overlap) for overlap in overlaps], abs=0.1
    )
    assert [row[1] for row in actual] == [row[2] for row in actual]


def test_handles_edge_case_rows(spark):
    fingerprints_df = create_edge_case_documents(spark).withColumn(
        "print", fingerprint()
    )
    null_fingerprint = F.lit(None).cast("string")
    similarity_columns = {
        "same": fingerprint_similarity("print", "print"),
        "none": fingerprint_similarity("print", null_fingerprint),
    }
    rows = collect_edge_case_results(
        fingerprints_df.withColumns(similarity_columns), "text", "print", "same", "none"
    )
    fingerprints_by_text = {text: fp for text, fp, *_ in rows}
    assert fingerprints_by_text[None] == fingerprints_by_text[""]
    assert len({fp for _, fp, *_ in rows}) == len(fingerprints_by_text) - 1
    assert max(map(len, fingerprints_by_text.values())) == 696
    assert {row[2:] for row in rows} == {(1.0, None)}


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(create_empty_documents(spark).select(fingerprint())) == []
    )


def test_job_runs_from_cli(spark, tmp_path):
    main(
        [
            "document_fingerprints",
            "--sources",
            DATA_FOLDER,
            "--output",
            f"{tmp_path}/prints",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/prints").dropna()
    assert collect_sorted_rows(output_df, "doc_id") == sorted(
        read_sample_rows("documents", "doc_id")
    )
