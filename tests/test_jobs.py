"""Validate every job and example against its SQL definition on sample, edge-case and empty data.

Jobs without a SQL definition are only smoke-tested here; their own test modules cover their output.
"""

import inspect
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from starloom.definitions import SURROGATE_KEY_COLUMNS, is_defined
from starloom.examples import columns, lookups, versioning
from starloom.jobs import JOBS
from starloom.scratch import materialize
from tests.support import (
    assert_matches_sql_definition,
    get_data_folder,
    get_physical_plan,
    write_sources,
)

EXAMPLES = {
    name: function
    for module in (columns, lookups, versioning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
JOBS_AND_EXAMPLES = JOBS | EXAMPLES
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


def check(session, name: str, folder: str) -> int:
    """Run a job, validate its physical plan and output, and return the row count."""
    result_df = JOBS_AND_EXAMPLES[name](session, folder)
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))
    arrow_table = result_df.toArrow()
    if is_defined(name):
        assert_matches_sql_definition(arrow_table, name, folder)
    if name != "fact_balance_load":
        for column in SURROGATE_KEY_COLUMNS.get(name, ()):
            assert len(set(arrow_table[column].to_pylist()) - {None}) == len(
                arrow_table
            )
    return len(arrow_table)


@pytest.fixture(scope="module", autouse=True)
def scalable_writes() -> Iterator[None]:
    """Apply the physical plan check to every table and intermediate result that is written."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield


def test_plan_check_detects_cross_join_in_write(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.fixture(scope="module")
def checks(
    request, spark, strained, awkward, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected checks concurrently, since a single check leaves most cores idle."""
    inputs = {
        "given": (spark, get_data_folder("sf0.001")),
        "awkward": (strained, awkward),
        "empty": (spark, write_sources(tmp_path_factory.mktemp("empty"), {})),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, dataset): pool.submit(
            check, inputs[dataset][0], name, inputs[dataset][1]
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)
