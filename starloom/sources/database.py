"""JDBC reads and writes of SQL database tables, run on the executors."""

import logging
import re
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from starloom.errors import ConcurrentChange, ConfigurationError
from starloom.sources.catalog import Sources
from starloom.sources.schemas import SOURCE_SCHEMAS, check_schema

logger = logging.getLogger(__name__)

# Prefix of the Spark config keys for the connection, such as ``url``, ``user`` and ``password``.
SETTINGS_PREFIX = "spark.starloom.jdbc."
DEFAULT_RANGES = 8

_JDBC_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)
_MAX_WRITE_ATTEMPTS = 3
# Derby reports a successful database drop by raising an exception with this SQLSTATE.
_DATABASE_DROPPED_SQLSTATE = "08006"
# Derby reads these at startup. Disable its log file and use table-level locking, which is faster
# than locking every inserted row.
_DERBY_STARTUP_PROPERTIES = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}
_SYSTEM_PROPERTIES_LOCK = threading.Lock()


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, both kept out of ``repr`` and logs."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        # Spark passes TIMESTAMP_NTZ values to JDBC as instants, which a database may localise.
        zone = self.spark._jvm.java.time.ZoneId.systemDefault()
        if zone.normalized().getId() != "Z":
            logger.warning(
                "the JVM runs in %s, not UTC: database timestamps can shift", zone
            )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self | None:
        """Build a database from the session config, or return None if no URL is set."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, settings.pop("url"), settings) if "url" in settings else None

    def reader(self) -> DataFrameReader:
        return self.spark.read.options(**{**_JDBC_OPTIONS, **self.properties})

    def schema(self, table: str) -> StructType:
        """Return a table's schema as reported by the database."""
        return self.reader().jdbc(self.url, validate_table_name(table)).schema

    def quoted_columns(self, table: str) -> dict[str, str]:
        """Map a table's lower-case column names to their quoted SQL identifiers."""
        return {
            name.lower(): _quote_identifier(name) for name in self.schema(table).names
        }

    def first_row(self, query: str) -> Row:
        """Push an aggregate query down to the database and return its first row."""
        return self.reader().jdbc(self.url, f"({query}) answer").first()

    def transact(self, *statements: str) -> list[int]:
        """Run statements in one transaction and return the affected row count of each."""
        with closing(self.connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    row_counts = [
                        statement.executeLargeUpdate(sql) for sql in statements
                    ]
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        return row_counts

    def connect(self, url: str | None = None) -> JavaObject:
        """Open a JDBC connection. The caller must close it."""
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            url or self.url, properties
        )


def validate_table_name(name: str) -> str:
    """Check that ``name`` is a plain table name, safe to interpolate into SQL, and return it."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table name")
    return name


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def jdbc_scan(
    database: Database,
    table: str,
    partition_column: str | None = None,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Read a table in parallel ranges of ``partition_column``, lower-casing its column names.

    An integer column is split evenly between its minimum and maximum. A string column is split at
    quantiles computed by the database. The outer ranges are unbounded and the first includes nulls,
    so every row is read exactly once regardless of its value.
    """
    reader, predicates = database.reader(), None
    if partition_column is not None and ranges > 1:
        column = next(
            f
            for f in database.schema(table)
            if f.name.lower() == partition_column.lower()
        )
        compute_bounds = (
            _compute_uniform_bounds
            if isinstance(column.dataType, IntegralType)
            else _compute_quantile_bounds
        )
        name = _quote_identifier(column.name)
        predicates = build_range_predicates(
            name, compute_bounds(database, validate_table_name(table), name, ranges)
        )
    df = reader.jdbc(database.url, validate_table_name(table), predicates=predicates)
    return df.select(
        [F.col(name).alias(name.lower(), metadata={}) for name in df.columns]
    )


def build_range_predicates(column: str, bounds: Sequence[object]) -> list[str] | None:
    """Build range predicates that partition all rows at ``bounds``, given as ascending literals."""
    if not bounds:
        return None
    inner = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]


def _compute_uniform_bounds(
    database: Database, table: str, column: str, ranges: int
) -> list[int]:
    low, high = database.first_row(
        f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    )
    if low is None:
        return []
    return sorted({low + (high - low + 1) * i // ranges for i in range(1, ranges)})


def _compute_quantile_bounds(
    database: Database, table: str, column: str, ranges: int
) -> list[str]:
    """Pick bounds from the column's own values so that they ascend in the database's collation."""
    sorted_query = (
        f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
    )
    with closing(database.connect()) as connection, closing(
        connection.createStatement()
    ) as statement:

        def fetch_scalar(query: str) -> str | None:
            result_set = statement.executeQuery(query)
            return result_set.getString(1) if result_set.next() else None

        count = int(fetch_scalar(f"SELECT COUNT({column}) FROM {table}"))
        offsets = (count * i // ranges for i in range(1, ranges))
        values = [
            fetch_scalar(f"{sorted_query} OFFSET {n} ROWS FETCH FIRST 1 ROW ONLY")
            for n in offsets
        ]
    # Skip values containing a backslash, since its meaning in a literal varies by database.
    safe_values = (value for value in values if value is not None and "\\" not in value)
    return ["'" + value.replace("'", "''") + "'" for value in safe_values]


def jdbc_scan_filtered(
    database: Database,
    table: str,
    condition: Column,
    partition_column: str | None = None,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Read the rows matching ``condition``. Spark pushes down comparisons with literals."""
    return jdbc_scan(database, table, partition_column, ranges).filter(condition)


def create_table(
    database: Database,
    table: str,
    template_df: DataFrame,
    key_lengths: Mapping[str, int] | None = None,
) -> None:
    """Create an empty table with the upper-cased columns of ``template_df``; fail if it exists.

    ``key_lengths`` gives the maximum length of each non-null string column that the database must
    compare and index. Other string columns use the database's unbounded text type.
    """
    key_lengths = key_lengths or {}
    empty_df = template_df.toDF(*(name.upper() for name in template_df.columns)).limit(
        0
    )
    writer = empty_df.write.options(**database.properties)
    if key_lengths:
        types = ", ".join(
            f"{key.upper()} VARCHAR({length:d})" for key, length in key_lengths.items()
        )
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(database.url, validate_table_name(table), mode="errorifexists")
    for i, key in enumerate(key_lengths):
        index_name = f"{table.rpartition('.')[2]}_key{i}"
        database.transact(
            f"CREATE INDEX {index_name} ON {table} ({_quote_identifier(key.upper())})"
        )


def jdbc_overwrite(database: Database, table: str, df: DataFrame) -> None:
    """Truncate an existing table and load ``df`` into it, matching columns by name.

    Each task commits independently, so use this for staging tables and publish the rows with
    ``Database.transact``. A task lost just after committing inserts duplicates when retried, so
    the row count is verified and the table is truncated and reloaded on a mismatch.
    """
    expected_count = df.count()
    writer = df.write.options(**{**_JDBC_OPTIONS, **database.properties})
    for _ in range(_MAX_WRITE_ATTEMPTS):
        database.transact(f"TRUNCATE TABLE {validate_table_name(table)}")
        writer.jdbc(database.url, table, mode="append")
        (actual_count,) = database.first_row(f"SELECT COUNT(*) AS n FROM {table}")
        if actual_count == expected_count:
            return
    raise ConcurrentChange(
        f"{table} holds {actual_count} rows after {expected_count} were written"
    )


class DatabaseSources(Sources):
    """Sources read directly from database tables named ``<prefix><name>``.

    Each use of a table reads it again. For multiple loads, wrap this in ``ExtractedSources``.
    """

    def __init__(
        self, database: Database, prefix: str = "", ranges: int = DEFAULT_RANGES
    ) -> None:
        self._database = database
        self._prefix = prefix
        self._ranges = ranges

    def table(self, name: str) -> DataFrame:
        """Validate a table against its declared schema and read the declared columns."""
        table = self._prefix + name
        expected_ddl = SOURCE_SCHEMAS[name]
        check_schema(table, self._database.schema(table), expected_ddl)
        columns = StructType.fromDDL(expected_ddl).names
        # Partition balances by sub-account to avoid skew: one pooled account can fill a range.
        partition_column = "sub_ac_id" if "sub_ac_id" in columns else columns[0]
        return jdbc_scan(self._database, table, partition_column, self._ranges).select(
            columns
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database in Spark's JVM and drop it on exit."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ConfigurationError(
            "executors in other processes cannot see an embedded database; "
            f"name a shared one in {SETTINGS_PREFIX}url"
        )
    url = f"jdbc:derby:memory:starloom_{uuid.uuid4().hex}"
    database = Database(spark, url)
    with _use_default_system_properties(spark, _DERBY_STARTUP_PROPERTIES):
        database.connect(f"{url};create=true").close()
    try:
        yield database
    finally:
        try:
            database.connect(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise


@contextmanager
def _use_default_system_properties(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to the JVM system properties that are unset."""
    system = spark._jvm.java.lang.System
    with _SYSTEM_PROPERTIES_LOCK:
        unset = [name for name in defaults if system.getProperty(name) is None]
        for name in unset:
            system.setProperty(name, defaults[name])
        try:
            yield
        finally:
            for name in unset:
                system.clearProperty(name)
