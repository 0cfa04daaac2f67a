"""Redact customer names from sources to honour erasure (right to be forgotten) requests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import join_small
from starloom.sources.catalog import Sources
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse


def get_erased_customers_table(warehouse: Warehouse) -> Table:
    """Return the table of distinct IDs of customers whose names must not be stored."""
    return warehouse.table("erased_customers", "cst_id string")


def redact_names(
    df: DataFrame, key: str, name_column: str, erased_ids_df: DataFrame
) -> DataFrame:
    """Set ``name_column`` to null in rows whose ``key`` is in ``erased_ids_df``."""
    flagged_df = join_small(
        df, erased_ids_df.toDF(key).withColumn("_erased", F.lit(True)), [key], "left"
    )
    return flagged_df.withColumn(
        name_column, F.when(F.isnull("_erased"), F.col(name_column))
    ).select(df.columns)


def apply_erasure(warehouse: Warehouse, sources: Sources) -> Sources:
    """Return ``sources`` with the names of this warehouse's erased customers redacted."""
    erased_table = get_erased_customers_table(warehouse)
    return (
        _RedactedSources(sources, erased_table.read())
        if erased_table.version
        else sources
    )


class _RedactedSources(Sources):
    def __init__(self, sources: Sources, erased_ids_df: DataFrame) -> None:
        self._origin = sources
        self._erased = erased_ids_df

    def table(self, name: str) -> DataFrame:
        return self._cleaned(name, self._origin.table(name))

    def snapshots(self, name: str, dates: Sequence[date]) -> DataFrame:
        return self._cleaned(name, self._origin.snapshots(name, dates))

    def dates(self, name: str) -> list[date]:
        return self._origin.dates(name)

    def _cleaned(self, name: str, df: DataFrame) -> DataFrame:
        return redact_names(df, "ip_id", "ip_nm", self._erased) if name == "ip" else df
