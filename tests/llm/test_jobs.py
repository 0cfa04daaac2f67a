"""Check that corpus job results match their SQL definitions."""

import pytest

from starloom.definitions import is_defined
from starloom.llm.jobs import JOBS
from tests.llm.corpora import DATA_FOLDER
from tests.support import assert_matches_sql_definition


@pytest.mark.parametrize("name", [name for name in JOBS if is_defined(name)])
def test_job_matches_sql_definition(spark, name):
    assert_matches_sql_definition(
        JOBS[name](spark, DATA_FOLDER).toArrow(), name, DATA_FOLDER
    )
