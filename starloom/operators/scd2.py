"""Type-2 slowly changing dimensions: one row per version of a business key.

A version is valid from ``eff_dt`` (inclusive) to ``end_dt`` (exclusive). The operators take
snapshots with at most one row per key and ``snap_dt``, for one or more dates; loading dates in a
batch produces the same versions as loading them sequentially. A key's window partition therefore
has at most one row per load date, however often the key is duplicated in the source.

If all rows share one date, and keys are unique and non-null in both the snapshots and the baseline,
callers can pass that date as ``day``. No ordering is then needed, so the window is skipped.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END_DATE
from starloom.operators.skew import is_broadcastable
from starloom.operators.validity import add_validity_period, is_valid_on_inclusive

# Values of ``rec_ind`` in a delta, for new and changed keys respectively.
INSERT = "I"
UPDATE = "U"


def flag_insert_update(previous: Column) -> Column:
    """Return ``I`` if the key has no previous version in the dimension, otherwise ``U``."""
    return F.when(previous.isNull(), INSERT).otherwise(UPDATE)


def with_previous(
    df: DataFrame, key: str, columns: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null if none."""
    window = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn("previous", F.lag(F.struct(*columns)).over(window))


def has_changed(tracked: Sequence[str]) -> Column:
    """Return whether a row has no ``previous`` or differs from it in a tracked column."""
    previous_values = F.struct(
        *(F.col("previous")[name].alias(name) for name in tracked)
    )
    return F.col("previous").isNull() | (F.struct(*tracked) != previous_values)


def filter_changed(df: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Keep new and changed rows, using a null-safe comparison of each tracked column."""
    return df.filter(has_changed(tracked))


def scd2_delta(
    snapshots: DataFrame,
    baseline: DataFrame | None,
    key: str,
    tracked: Sequence[str],
    day: date | None = None,
) -> DataFrame:
    """Return the new versions, effective from their snapshot date and flagged in ``rec_ind``.

    ``baseline`` holds the current version of each known key; none may start after the snapshots.
    Unchanged keys and keys deleted from the source produce no rows.
    """
    incoming = add_validity_period(snapshots, F.col("snap_dt")).drop("snap_dt")
    if day is None or baseline is None:
        comparison_df = _with_previous_version(incoming, baseline, key, tracked)
    else:
        current = baseline.select(key, F.struct(*tracked).alias("previous"))
        comparison_df = incoming.join(current, key, "left")
    change_flag = flag_insert_update(F.col("previous")).alias("rec_ind")
    return filter_changed(comparison_df, tracked).select(*incoming.columns, change_flag)


def _with_previous_version(
    incoming: DataFrame, baseline: DataFrame | None, key: str, tracked: Sequence[str]
) -> DataFrame:
    versions = incoming.withColumn("incoming", F.lit(True))
    if baseline is not None:
        comparison_cols = dict.fromkeys([key, *tracked, "eff_dt"])
        existing = baseline.select(*comparison_cols, F.lit(False).alias("incoming"))
        versions = versions.unionByName(existing, allowMissingColumns=True)
    return with_previous(versions, key, tracked, ["eff_dt", "incoming"]).filter(
        "incoming"
    )


def scd2_track_validity(
    snapshots: DataFrame,
    baseline: DataFrame | None,
    key: str,
    tracked: Sequence[str],
    day: date | None = None,
) -> DataFrame:
    """Like ``scd2_delta``, but also track validity dates, so every key gets a version per date."""
    if day is not None and baseline is not None:
        # Versions from other dates always count as changed, so skip reading their tracked columns.
        is_same_day = F.col("eff_dt").eqNullSafe(day)
        earlier = baseline.filter(~is_same_day).select(key, "eff_dt", "end_dt")
        baseline = baseline.filter(is_same_day).unionByName(
            earlier, allowMissingColumns=True
        )
    return scd2_delta(snapshots, baseline, key, [*tracked, "eff_dt", "end_dt"], day)


def filter_updated_keys(dimension: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Return the dimension versions whose keys are updated by ``delta``."""
    return dimension.join(
        delta.filter(F.col("rec_ind") == UPDATE).select(key), key, "left_semi"
    )


def close_versions_at(versions: DataFrame, day: Column) -> DataFrame:
    """Set ``end_dt`` to ``day`` for versions whose period contains it, and flag them in ``hit``.

    Both period bounds are inclusive here. Versions with a null ``day`` are left unchanged.
    """
    should_close = F.coalesce(is_valid_on_inclusive(day), F.lit(False))
    return versions.withColumns(
        {
            "hit": should_close,
            "end_dt": F.when(should_close, day).otherwise(F.col("end_dt")),
        }
    )


def scd2_close(
    dimension: DataFrame,
    delta: DataFrame,
    key: str,
    day: date | None = None,
    size: int | None = None,
) -> DataFrame:
    """Close the current version of each updated key on the date of its first update in ``delta``.

    If the ``size`` of the updated keys is known and small, they are broadcast to avoid shuffling
    the dimension.
    """
    updates = delta.filter(F.col("rec_ind") == UPDATE)
    if day is None:
        close_dates = updates.groupBy(key).agg(F.min("eff_dt").alias("close_dt"))
    else:
        close_dates = updates.select(key, F.lit(day).alias("close_dt"))
    if size is not None and is_broadcastable(close_dates, size):
        close_dates = F.broadcast(close_dates)
    closed = close_versions_at(
        dimension.join(close_dates, key, "left"), F.col("close_dt")
    )
    return closed.select(dimension.columns)


def derive_end_dates(versions: DataFrame, key: str) -> DataFrame:
    """Set each version's ``end_dt`` to the key's next ``eff_dt``, leaving the latest one open."""
    next_eff_dt = F.lead("eff_dt").over(Window.partitionBy(key).orderBy("eff_dt"))
    return versions.withColumn("end_dt", F.coalesce(next_eff_dt, F.lit(OPEN_END_DATE)))


def scd2_apply(
    dimension: DataFrame,
    delta: DataFrame,
    key: str,
    day: date | None = None,
    size: int | None = None,
) -> DataFrame:
    """Apply ``delta`` to the dimension, closing superseded versions and appending new ones."""
    new_versions = (derive_end_dates(delta, key) if day is None else delta).select(
        dimension.columns
    )
    return scd2_close(dimension, delta, key, day, size).unionByName(new_versions)


def scd2_history(snapshots: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Build the full version history from the snapshots, starting from an empty dimension."""
    return derive_end_dates(scd2_delta(snapshots, None, key, tracked), key).drop(
        "rec_ind"
    )
