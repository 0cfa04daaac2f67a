"""Shared test helpers to build source tables, query them with DuckDB and compare results."""

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime, time
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.definitions import SURROGATE_KEY_COLUMNS, get_definition
from starloom.sources.catalog import FrameSources, Sources
from starloom.sources.schemas import SOURCE_SCHEMAS


def get_data_folder(dataset_name: str) -> str:
    """Return the path to a test dataset, such as ``sf0.001``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


def get_arrival_time(day: date) -> datetime:
    """Return the default arrival timestamp for a day's rows."""
    return datetime.combine(day, time(19))


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def create_sources(spark: SparkSession, **tables: Iterable[Sequence]) -> Sources:
    """Create all source tables in memory. Unspecified tables are empty."""
    return FrameSources(
        {
            name: create_df(spark, SOURCE_SCHEMAS[name], tables.get(name, []))
            for name in SOURCE_SCHEMAS
        }
    )


def write_sources(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all source tables as Parquet files. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().nextJobId())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    records_written = 0
    for stage_id in stage_ids:
        # Skipped stages may already be evicted from the status store; they wrote no records.
        with suppress(Py4JJavaError):
            records_written += (
                context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
    return records_written


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error only affects ties."""

    def get_sort_key(row: tuple) -> tuple:
        exact_values = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_values, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=get_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance of 1e-9 for floats."""

    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(result: pa.Table, name: str, folder: str) -> None:
    """Assert that ``result`` has the schema and rows of the SQL definition run on ``folder``.

    Surrogate key columns are excluded from the comparison.
    """
    actual = result.drop_columns(list(SURROGATE_KEY_COLUMNS.get(name, ())))
    assert_matches_query(actual, get_definition(name), folder)


def assert_matches_query(actual: pa.Table, query: str, folder: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
