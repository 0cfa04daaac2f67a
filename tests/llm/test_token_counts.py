import random
from collections import defaultdict
from collections.abc import Iterable

import pytest

from starloom.llm.bpe import load_tokenizer
from starloom.llm.jobs import COUNTED_TOKENIZERS, TOKENIZER, token_totals
from starloom.llm.token_counts import TokenLedger, count_document_tokens
from starloom.sources.table import Table
from tests.llm.brute_force import plain_encoding
from tests.llm.corpora import (
    DATA_FOLDER,
    EDGE_CASE_ROWS,
    read_sample_rows,
    create_empty_documents,
    create_edge_case_documents,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)


def aggregate_token_counts(rows: Iterable[tuple]) -> list[tuple]:
    counts_by_group = defaultdict(list)
    for _, *group_key, num_tokens in rows:
        counts_by_group[tuple(group_key)].append(num_tokens or 0)
    return sort_rows(
        (*group_key, len(counts), sum(counts))
        for group_key, counts in counts_by_group.items()
    )


def counted(documents: Iterable[tuple], tokenizer_name: str) -> list[tuple]:
    version = load_tokenizer(tokenizer_name).version
    encoding = plain_encoding(tokenizer_name)
    return [
        (doc_id, source, lang, version, len(encoding.encode_ordinary(text or "")))
        for doc_id, text, lang, source in documents
    ]


def test_totals_reflect_inserts_updates_and_deletes(spark, warehouse):
    rng, ledger, expected_rows = random.Random(1), TokenLedger(warehouse), []
    column_values = (
        [None, *range(9)],
        [None, "web"],
        ["en", "fr"],
        ["v1", "v2"],
        [None, 0, 5, 70],
    )
    for batch_id in range(4):
        upserts = [tuple(map(rng.choice, column_values)) for _ in range(9)]
        deleted_ids = rng.sample([*column_values[0], 99], 3)
        deletes_df = create_df(spark, "doc_id int", zip(deleted_ids))
        ledger.commit(batch_id, create_df(spark, COUNTS_SCHEMA, upserts), deletes_df)
        upsert_keys = {(row[0], row[3]) for row in upserts}
        expected_rows = [row for row in expected_rows if row[0] not in deleted_ids]
        expected_rows = [
            row for row in expected_rows if (row[0], row[3]) not in upsert_keys
        ] + upserts
        assert collect_sorted_rows(ledger.totals()) == aggregate_token_counts(
            expected_rows
        )


def test_commit_is_idempotent_and_rejects_out_of_order_batches(spark, warehouse):
    ledger = TokenLedger(warehouse)
    row = (1, "web", "en", "v1", 10)
    ledger.commit(0, create_df(spark, COUNTS_SCHEMA, [row]))
    ledger.commit(1, deleted=create_df(spark, "doc_id bigint", [(1,)]))
    ledger.commit(0, create_df(spark, COUNTS_SCHEMA, [row]))
    with pytest.raises(ValueError, match="batch 2 has to come"):
        ledger.commit(3, create_df(spark, COUNTS_SCHEMA, [row]))
    assert collect_sorted_rows(ledger.totals()) == []
    assert collect_sorted_rows(ledger.deltas(), "batch", "change", "n_tokens") == [
        (0, 1, 10),
        (1, -1, 10),
    ]


def test_compaction_bounds_changelog_size(spark, warehouse):
    ledger = TokenLedger(warehouse, most_batches=2)
    for batch_id in (0, 1, 2, 1, 3):
        ledger.commit(
            batch_id,
            create_df(spark, COUNTS_SCHEMA, [(1, "web", "en", "v1", 10 + batch_id)]),
        )
    changelog = collect_sorted_rows(ledger.deltas(), "batch", "change", "n_tokens")
    assert changelog == [(2, 1, 12), (3, -1, 12), (3, 1, 13)]
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 13)]


def test_retry_completes_interrupted_commit(spark, warehouse, monkeypatch):
    def interrupt_write(*args, **kwargs):
        raise InterruptedError

    rows = [(1, "web", "en", "v1", 10)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite", interrupt_write)
        TokenLedger(warehouse).commit(0, create_df(spark, COUNTS_SCHEMA, rows))
    TokenLedger(warehouse).commit(0, create_df(spark, COUNTS_SCHEMA, rows))
    assert collect_sorted_rows(
        warehouse.read("token_totals")
    ) == aggregate_token_counts(rows)


def test_handles_edge_case_snapshot_followed_by_empty_snapshot(spark, warehouse):
    ledger = TokenLedger(warehouse)
    tokenizers = [load_tokenizer(TOKENIZER)]
    assert collect_sorted_rows(ledger.totals()) == []
    ledger.commit_snapshot(
        0, count_document_tokens(create_edge_case_documents(spark), tokenizers)
    )
    assert collect_sorted_rows(ledger.totals()) == aggregate_token_counts(
        counted(EDGE_CASE_ROWS, TOKENIZER)
    )
    ledger.commit_snapshot(
        1, count_document_tokens(create_empty_documents(spark), tokenizers)
    )
    assert collect_sorted_rows(ledger.totals()) == []


def test_job_writes_no_deltas_for_unchanged_input(spark, warehouse):
    documents = read_sample_rows("documents", "doc_id", "text", "lang", "source")
    expected = aggregate_token_counts(
        row for name in COUNTED_TOKENIZERS for row in counted(documents, name)
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(token_totals(spark, DATA_FOLDER, warehouse.root))
            == expected
        )
    assert TokenLedger(warehouse).deltas().filter("batch = 1").isEmpty()
