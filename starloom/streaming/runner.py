"""Run streaming jobs that write to the warehouse in micro-batches."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.errors import SchemaMismatch
from starloom.sources.catalog import ParquetSources
from starloom.sources.parquet import MISSING_COLUMN_MESSAGE
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse

# Compact a partition after this many appends to limit the number of directories and small files.
MOST_APPENDS = 32


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, Spark may replay the last one with the same batch ID."""

    rows: DataFrame
    number: int

    def is_in(self, table: Table) -> bool:
        """Return whether ``append`` or ``add`` already committed this micro-batch to ``table``."""
        return self.number <= table.properties.get("last_delivery", -1)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table`` unless this micro-batch is already committed to it."""
        if not self.is_in(table):
            table.append(df, last_delivery=self.number).compact(MOST_APPENDS)

    def add(
        self,
        totals: Table,
        partitions: Sequence[object],
        deltas: DataFrame,
        sums: Sequence[str],
    ) -> None:
        """Idempotently add signed ``deltas`` to the ``sums`` columns of ``totals``.

        All deltas must fall within ``partitions``. The first column in ``sums`` is a count, and
        rows whose count drops to zero are deleted.
        """
        if not self.is_in(totals):
            key_columns = [name for name in totals.schema.names if name not in sums]
            grouped = totals.read(partitions).unionByName(deltas).groupBy(*key_columns)
            summed = grouped.agg(*(F.sum(name).alias(name) for name in sums))
            remaining = summed.filter(F.col(sums[0]) != 0)
            totals.replace_partitions(remaining, partitions, last_delivery=self.number)


@dataclass(frozen=True)
class StreamJob:
    """A target table and the logic that applies micro-batches of the ``source`` table to it.

    ``prepare`` selects the required rows and columns, which prunes the file scan. ``apply``
    receives the warehouse, the current target table and a micro-batch, and must be idempotent.
    """

    name: str
    schema: str
    partition_by: str
    source: str
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Warehouse, Table, MicroBatch], object]

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.name, self.schema, self.partition_by)

    def start(
        self, warehouse: Warehouse, stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from this job's checkpoint in ``warehouse``.

        If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running.
        Otherwise, it processes the available data and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(warehouse, self.table(warehouse), MicroBatch(batch_df, batch_id))

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation", f"{warehouse.path(self.name)}/stream_progress"
            )
            .trigger(**trigger)
            .start()
        )

    def run(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None
    ) -> DataFrame:
        """Process new source files and return the contents of the target table."""
        warehouse = Warehouse(spark, warehouse_dir)
        stream = ParquetSources(spark, source_dir).stream(self.source)
        try:
            self.start(warehouse, stream).awaitTermination()
        except StreamingQueryException as exc:
            if missing_column_match := re.search(
                rf"{self.source}: \w+ {MISSING_COLUMN_MESSAGE}", str(exc)
            ):
                raise SchemaMismatch(missing_column_match[0]) from exc
            raise
        return self.table(warehouse).read()
