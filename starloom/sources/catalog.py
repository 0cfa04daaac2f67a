"""Source table catalog. Jobs read tables by name through ``Sources``, independently of storage."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.dates import DEFAULT_LOAD_DATE, is_late_arriving, is_on_dates
from starloom.scratch import materialize, compute_aggregate
from starloom.sources.files import HadoopFileSystem
from starloom.sources.parquet import (
    check_files,
    check_types,
    fail_on_missing_columns,
    build_schema_with_sentinels,
)
from starloom.sources.schemas import SNAPSHOT_COLUMNS, SOURCE_SCHEMAS

# Maximum files per micro-batch, so an interruption during a large backlog loses at most one batch.
FILES_PER_DELIVERY = 10_000


def collect_distinct_dates(df: DataFrame, column: str = "snap_dt") -> list[date]:
    """Collect a column's sorted distinct dates. Size is bounded by date range, not row count."""
    return sorted(compute_aggregate(df.select(column), F.collect_set(column)))


class Sources(ABC):
    """A set of named source tables, each with its declared schema."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return all rows of a table."""

    def snapshots(self, name: str, dates: Sequence[date]) -> DataFrame:
        """Return the rows of a daily snapshot table for the given business dates."""
        return self.table(name).filter(is_on_dates(dates))

    def dates(self, name: str) -> list[date]:
        """Return the business dates of a daily snapshot table in ascending order."""
        return collect_distinct_dates(self.table(name))

    def latest_date(self, name: str) -> date:
        """Return the latest business date, or the default load date if the table is empty."""
        return max(self.dates(name), default=DEFAULT_LOAD_DATE)


class FrameSources(Sources):
    """Sources backed by DataFrames that the caller has already read or prepared."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        return self._tables[name]


class OnTimeSources(Sources):
    """A wrapper that drops late-arriving rows from ``tables`` to match each daily load's input."""

    def __init__(
        self, upstream: Sources, tables: Collection[str] = SNAPSHOT_COLUMNS
    ) -> None:
        self._origin = upstream
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        df = self._origin.table(name)
        return df.filter(~is_late_arriving()) if name in self._tables else df

    def dates(self, name: str) -> list[date]:
        return self._origin.dates(name)


class ExtractedSources(Sources):
    """A wrapper that materializes sources to the shared directory on first access.

    A live database is therefore read only once, and all loads in a run see the same rows.
    """

    def __init__(self, upstream: Sources) -> None:
        self._origin = upstream
        self._copies: dict[tuple, DataFrame] = {}
        self._lock = threading.Lock()

    def table(self, name: str) -> DataFrame:
        return self._copy((name,), lambda: self._origin.table(name))

    def snapshots(self, name: str, dates: Sequence[date]) -> DataFrame:
        return self._copy(
            (name, tuple(dates)), lambda: self._origin.snapshots(name, dates)
        )

    def dates(self, name: str) -> list[date]:
        return self._origin.dates(name)

    def _copy(self, cache_key: tuple, read: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            if cache_key not in self._copies:
                self._copies[cache_key] = materialize(read())
            return self._copies[cache_key]


class ParquetSources(Sources):
    """Sources stored at ``<source_dir>/<table>.parquet``, each a single file or a directory.

    A table's dates are cached, so all steps of a run use the same dates. Before rows are first
    returned, every file containing them is validated against the declared columns and types.
    """

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self._spark = spark
        self._folder = source_dir.rstrip("/")
        self._dates: dict[str, list[date]] = {}
        self._is_folder: dict[str, bool] = {}
        self._checked: set[tuple] = set()

    def table(self, name: str) -> DataFrame:
        self.check(name)
        return self._read(name)

    def snapshots(self, name: str, dates: Sequence[date]) -> DataFrame:
        self.check(name, dates)
        return self._read(name).filter(is_on_dates(dates))

    def dates(self, name: str) -> list[date]:
        if name not in self._dates:
            self.check(name, dates=[])
            self._dates[name] = collect_distinct_dates(self._read(name))
        return self._dates[name]

    def check(self, name: str, dates: Sequence[date] | None = None) -> None:
        """Validate the schema of all files, or only of undated files and those for ``dates``."""
        path = self._path(name)
        cache_key = (name, None if dates is None else tuple(dates))
        if name not in self._is_folder:
            check_types(self._spark, name, path, all_files=True)
            self._is_folder[name] = HadoopFileSystem(self._spark, path).is_folder(path)
        if self._is_folder[name] and self._checked.isdisjoint(
            {cache_key, (name, None)}
        ):
            check_files(
                self._spark, name, path, None if dates is None else is_on_dates(dates)
            )
            self._checked.add(cache_key)

    def stream(
        self, name: str, files_per_delivery: int = FILES_PER_DELIVERY
    ) -> DataFrame:
        """Return a stream that reads each of a table's files once and fails on schema mismatch."""
        path = self._path(name)
        check_types(self._spark, name, path, all_files=False)
        if not HadoopFileSystem(self._spark, path).is_folder(path):
            # A file stream requires a directory or a glob, so match a single file with a glob.
            path = f"{self._folder}/{{{name}.parquet}}"
        reader = self._spark.readStream.option("maxFilesPerTrigger", files_per_delivery)
        return fail_on_missing_columns(
            name, reader.schema(build_schema_with_sentinels(name)).parquet(path)
        )

    def _read(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
        return (
            self._spark.read.schema(schema)
            .parquet(self._path(name))
            .select(schema.names)
        )

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
