import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom.llm.corpus import read_table
from starloom.llm.jobs import TOKENIZER
from starloom.scratch import materialize
from tests.llm.brute_force import (
    find_jaccard_components,
    find_secrets_by_pattern,
    plain_encoding,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    DATA_FOLDER,
    EDGE_CASE_ROWS,
    read_sample_rows,
)
from tests.support import create_arrow_table, collect_sorted_rows


@pytest.fixture(scope="module")
def outputs(spark) -> list[list[tuple]]:
    """Return the input documents followed by the output rows of each pipeline stage."""
    stage_dfs = [read_table(spark, DATA_FOLDER, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], DATA_FOLDER)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [collect_sorted_rows(df) for df in stage_dfs]


def test_quality_filter_matches_labels(outputs):
    documents, filtered, *_ = outputs
    retained_ids = {row[0] for row in filtered}
    labels = read_sample_rows("labels", "doc_id", "quality")
    assert set(filtered) < set(documents)
    assert sum(
        (doc_id in retained_ids) != quality for doc_id, quality in labels
    ) <= 0.01 * len(labels)


def test_deduplication_keeps_first_document_per_cluster(outputs):
    _, filtered, deduplicated, *_ = outputs
    component_ids = {
        component_id
        for *_, component_id in find_jaccard_components(
            [row[:2] for row in filtered], 5, 75
        )
    }
    assert (
        deduplicated == [row for row in filtered if row[0] in component_ids] != filtered
    )


def test_redaction_masks_secrets_and_preserves_clean_documents(outputs):
    deduplicated, redacted = outputs[2:4]
    assert deduplicated != redacted
    for before, after in zip(deduplicated, redacted, strict=True):
        assert (before != after) == bool(find_secrets_by_pattern(before[1]))
        assert not find_secrets_by_pattern(after[1]) and after[4] == len(after[1])


def test_mixing_upsamples_documents_and_every_copy_is_tokenized(outputs):
    *_, redacted, mixed, encoded = outputs
    assert set(mixed) < set(redacted) and len(set(mixed)) < len(mixed)
    decode = plain_encoding(TOKENIZER).decode
    assert [(row[0], decode(row[3]), row[5]) for row in encoded] == [
        (*r[:2], True) for r in mixed
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    documents = create_arrow_table(DOCUMENTS_SCHEMA, rows)
    for name in ("n_chars", "ids", "size", "score"):
        documents = documents.append_column(name, pa.nulls(len(rows), pa.int64()))
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        create_arrow_table("doc_id bigint, quality int", []),
        tmp_path / "labels.parquet",
    )
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "round_trips"
    )
    assert set(actual) == ({(True,)} if rows else set())
