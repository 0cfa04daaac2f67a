from dataclasses import replace

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.llm.bpe import Tokenizer, count_tokens, decode, encode, load_tokenizer
from starloom.llm.jobs import TOKENIZER, bpe_round_trip
from tests.llm.brute_force import plain_encoding, sha256
from tests.llm.corpora import (
    DATA_FOLDER,
    EDGE_CASE_ROWS,
    read_sample_rows,
    create_empty_documents,
    create_edge_case_documents,
    collect_edge_case_results,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

DEFAULT_TOKENIZER = load_tokenizer(TOKENIZER)
CHUNKED_TOKENIZERS = [
    replace(DEFAULT_TOKENIZER, chunk_chars=size) for size in (1, 3, 10)
]
TEXT_FRAGMENTS = [
    "a",
    "re",
    "s",
    "'",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "1",
    "½",
    ".",
    "。",
    "日",
    "😀",
    "é",
]


def get_reference_token_ids(text: str | None) -> list[int]:
    return plain_encoding(TOKENIZER).encode_ordinary(text or "")


@settings(max_examples=1000)
@for_all(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_chunking_preserves_token_ids(text):
    assert [tokenizer.encode_text(text) for tokenizer in CHUNKED_TOKENIZERS] == [
        get_reference_token_ids(text)
    ] * 3


@pytest.mark.parametrize("unit", [" ", "a", "日"])
def test_large_text_without_boundaries_round_trips(unit):
    text = unit * 1_100_000 + "end"
    assert (
        DEFAULT_TOKENIZER.decode_ids(DEFAULT_TOKENIZER.encode_text(text))
        == text.encode()
    )


def test_handles_edge_case_rows(spark):
    encoded = create_edge_case_documents(spark).withColumn(
        "ids", encode(DEFAULT_TOKENIZER)
    )
    result = encoded.withColumns(
        {
            "bytes": decode(DEFAULT_TOKENIZER),
            "n_tokens": count_tokens(DEFAULT_TOKENIZER),
        }
    )
    assert collect_edge_case_results(result, "ids", "n_tokens", "bytes") == sort_rows(
        (
            get_reference_token_ids(text),
            len(get_reference_token_ids(text)),
            (text or "").encode(),
        )
        for _, text, *_ in EDGE_CASE_ROWS
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # Bytes corrupted on purpose for this test.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert collect_sorted_rows(invalid_df.select(encode(DEFAULT_TOKENIZER))) == [
        (get_reference_token_ids("a�b"),)
    ]


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark):
    partial_char_ids = get_reference_token_ids("😀")[:1]
    id_lists = [partial_char_ids, [], None, [1, None], [50_256], [-1]]
    ids_df = create_df(spark, "n int, ids array<bigint>", enumerate(id_lists))
    decoded = [
        raw
        for _, raw in collect_sorted_rows(ids_df.select("n", decode(DEFAULT_TOKENIZER)))
    ]
    assert decoded == ["😀".encode()[:3], b"", None, None, None, None]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            create_empty_documents(spark).select(encode(DEFAULT_TOKENIZER))
        )
        == []
    )


def test_rejects_incomplete_rank_file_and_unset_tokenizer_dir(tmp_path, monkeypatch):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer.from_file(tmp_path / "short.tiktoken")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError):
        load_tokenizer(TOKENIZER)


def test_round_trip_job_reports_digests_of_ids_and_bytes(spark):
    assert collect_sorted_rows(bpe_round_trip(spark, DATA_FOLDER)) == sorted(
        (
            doc_id,
            len(get_reference_token_ids(text)),
            sha256(" ".join(map(str, get_reference_token_ids(text)))),
            sha256(text),
        )
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    )
