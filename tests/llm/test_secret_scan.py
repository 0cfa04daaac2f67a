"""Tests for secret scanning. All keys, tokens and passwords are fake test data."""

import random

import pytest

from starloom.llm.corpus import read_table
from starloom.llm.jobs import secret_report
from tests.llm.brute_force import find_secrets_by_pattern, sha256
from tests.llm.corpora import (
    DATA_FOLDER,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def test_job_reports_all_secrets_without_false_positives(spark):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        secret_types = [
            secret_type for secret_type, *_ in find_secrets_by_pattern(text)
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_secrets_by_pattern(text)
        )
        counts = map(secret_types.count, ("assign", "access", "hex"))
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert collect_sorted_rows(secret_report(spark, DATA_FOLDER)) == sorted(expected)
