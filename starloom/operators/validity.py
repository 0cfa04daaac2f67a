"""Operators for effective-dated rows, valid from ``eff_dt`` (inclusive) to ``end_dt`` (exclusive).

A row with a null in either date is never valid.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END_DATE, date_array
from starloom.functions.link_types import LinkType, is_of_type


def is_valid_on(day: date | Column) -> Column:
    """Check ``eff_dt <= day < end_dt``. Used for as-of lookups of versions and links."""
    return (F.col("eff_dt") <= day) & (F.col("end_dt") > day)


def is_open_on(day: date | Column) -> Column:
    """Check that a row is effective by ``day`` and open-ended. Used to select a load's baseline."""
    return (F.col("eff_dt") <= day) & (F.col("end_dt") >= OPEN_END_DATE)


def is_valid_on_inclusive(day: date | Column) -> Column:
    """Check ``eff_dt <= day <= end_dt``. Used to select the versions to close."""
    return (F.col("eff_dt") <= day) & (F.col("end_dt") >= day)


def filter_as_of(rows: DataFrame, day: date) -> DataFrame:
    """Return the rows that are valid on ``day``."""
    return rows.filter(is_valid_on(day))


def filter_open(rows: DataFrame, day: date) -> DataFrame:
    """Return the open-ended rows effective on or before ``day``."""
    return rows.filter(is_open_on(day))


def filter_between(rows: DataFrame, day: date) -> DataFrame:
    """Return the rows that are valid on ``day`` or end on it."""
    return rows.filter(is_valid_on_inclusive(day))


def filter_relation_type(links_df: DataFrame, *link_types: LinkType) -> DataFrame:
    """Return the links that have one of the given types."""
    return links_df.filter(is_of_type(*link_types))


def add_validity_period(rows: DataFrame, day: date | Column) -> DataFrame:
    """Add an open-ended validity period starting on ``day``."""
    return rows.withColumns({"eff_dt": F.lit(day), "end_dt": F.lit(OPEN_END_DATE)})


def clip_to_dates(rows: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Keep rows that overlap the range of ``dates``, clamping ``eff_dt`` to the range start."""
    if not dates:
        return rows.limit(0)
    overlapping_df = rows.filter(
        (F.col("eff_dt") <= max(dates)) & (F.col("end_dt") > min(dates))
    )
    return overlapping_df.withColumn("eff_dt", F.greatest("eff_dt", F.lit(min(dates))))


def explode_valid_dates(rows: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Explode each row into one row per load date (``snap_dt``) on which it is valid.

    This turns an as-of lookup into an equi-join on key and date. A range join would compare
    every row of a key with every period of that key, all in one task.
    """
    exploded_df = clip_to_dates(rows, dates).withColumn(
        "snap_dt", F.explode(date_array(dates))
    )
    return exploded_df.filter(is_valid_on(F.col("snap_dt"))).drop("eff_dt", "end_dt")


def aggregate_min_by_date(
    rows: DataFrame, key: str, dates: Sequence[date]
) -> DataFrame:
    """Return the minimum of each value column over the valid rows, per key and load date.

    Most of a key's rows are valid on all of the dates, so they are pre-aggregated before exploding.
    """
    period_cols = [key, "eff_dt", "end_dt"]
    min_exprs = [
        F.min(name).alias(name) for name in rows.columns if name not in period_cols
    ]
    if len(dates) > 1:
        rows = clip_to_dates(rows, dates).groupBy(*period_cols).agg(*min_exprs)
    return explode_valid_dates(rows, dates).groupBy(key, "snap_dt").agg(*min_exprs)
