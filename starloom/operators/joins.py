"""Lookup joins for star-schema loads.

Daily rows carry their business date in ``snap_dt``, so one join handles any number of load dates.
Results are not deduplicated: each match produces a row, and null keys never match.

Each lookup detects its own hot keys. A load with several lookups can instead detect them all at
once from the corresponding ``*_join_keys`` functions and pass them in as ``hot_keys``.

When ``days`` is given, a lookup's rows, links, targets and result carry a date bitmask instead of
``snap_dt``. Rows that are unchanged across dates are then shuffled and joined only once.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starloom.operators.day_sets import DAYS_COLUMN, DaySets
from starloom.operators.skew import HotKeys, join_skewed, join_small, disable_broadcast
from starloom.operators.validity import explode_valid_dates


def join_inner(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with skew handling, dropping unmatched rows."""
    return join_skewed(left, right, on, "inner")


def join_lookup(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join with skew handling, filling unmatched rows with nulls."""
    return join_skewed(left, right, on, "left")


def as_of_join_keys(
    left: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    dates: Sequence[date],
    days: DaySets | None = None,
) -> list[DataFrame]:
    """Return the two join key DataFrames that ``join_as_of`` checks for hot keys."""
    key_cols = _join_key_columns(on, days)
    return [
        left.select(key_cols),
        _get_valid_versions(versions, dates, days).select(key_cols).dropna(),
    ]


def join_as_of(
    left: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    dates: Sequence[date],
    hot_keys: Sequence[HotKeys] = (),
    days: DaySets | None = None,
) -> DataFrame:
    """Look up the versions valid on each row's ``snap_dt``, which must be one of ``dates``."""
    hot_keys = hot_keys or HotKeys.find_each(
        *as_of_join_keys(left, versions, on, dates, days)
    )
    return _join_dated(left, _get_valid_versions(versions, dates, days), hot_keys, days)


def bridge_join_keys(
    left: DataFrame,
    links: DataFrame,
    link_cols: tuple[str, str],
    days: DaySets | None = None,
) -> list[DataFrame]:
    """Return the two join key DataFrames that ``join_bridge`` checks for hot keys."""
    key_cols = _join_key_columns(link_cols[:1], days)
    return [left.select(key_cols), links.select(key_cols).dropna()]


def join_bridge(
    left: DataFrame,
    links: DataFrame,
    target: DataFrame,
    link_cols: tuple[str, str],
    hot_keys: Sequence[HotKeys] = (),
    days: DaySets | None = None,
) -> DataFrame:
    """Join through a bridge table to a small ``target``, such as products, on the same date.

    ``links`` is the bridge table, dated as by ``explode_valid_dates``. ``link_cols`` names its join
    columns to ``left`` and ``target``, in that order. Rows with a missing or dangling link are kept
    with nulls. The links are resolved first, so ``left`` is joined only once.
    """
    hot_keys = hot_keys or HotKeys.find_each(
        *bridge_join_keys(left, links, link_cols, days)
    )
    links = links.select(*link_cols, DAYS_COLUMN if days else "snap_dt")
    target_keys = _join_key_columns(link_cols[1:], days)
    resolved = _apply_join(
        links,
        [target],
        target_keys,
        days,
        partial(join_small, on=target_keys, how="left"),
    )
    return _join_dated(left, resolved.drop(link_cols[1]), hot_keys, days, links)


def multi_role_join_keys(
    left: DataFrame,
    links: DataFrame,
    link_cols: tuple[str, str],
    days: DaySets | None = None,
) -> list[DataFrame]:
    """Return the three join key DataFrames that ``join_multi_role`` checks for hot keys."""
    return [
        *bridge_join_keys(left, links, link_cols, days),
        links.select(_join_key_columns(link_cols[1:], days)),
    ]


def join_multi_role(
    left: DataFrame,
    links: DataFrame,
    targets: Sequence[DataFrame],
    link_cols: tuple[str, str],
    hot_keys: Sequence[HotKeys] = (),
    days: DaySets | None = None,
) -> DataFrame:
    """Like ``join_bridge``, but look up each link's target key in several tables of any size."""
    *bridge_hot_keys, target_hot_keys = hot_keys or HotKeys.find_each(
        *multi_role_join_keys(left, links, link_cols, days)
    )
    links = links.select(*link_cols, DAYS_COLUMN if days else "snap_dt")
    resolved = _apply_join(
        links,
        targets,
        target_hot_keys.key.names,
        days,
        lambda df, *right_dfs: target_hot_keys.join(df, right_dfs, "left"),
    )
    return _join_dated(left, resolved.drop(link_cols[1]), bridge_hot_keys, days, links)


def _join_key_columns(on: Sequence[str], days: DaySets | None) -> list[str]:
    return list(on) if days else [*on, "snap_dt"]


def _get_valid_versions(
    versions: DataFrame, dates: Sequence[date], days: DaySets | None
) -> DataFrame:
    return days.of_periods(versions) if days else explode_valid_dates(versions, dates)


def _apply_join(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    on: Sequence[str],
    days: DaySets | None,
    join_fn: Callable[..., DataFrame],
    coverage_df: DataFrame | None = None,
) -> DataFrame:
    return (
        days.join(left, right_dfs, on, join_fn, coverage_df)
        if days
        else join_fn(left, *right_dfs)
    )


def _join_dated(
    left: DataFrame,
    right: DataFrame,
    hot_keys: Sequence[HotKeys],
    days: DaySets | None,
    coverage_df: DataFrame | None = None,
) -> DataFrame:
    def join_fn(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return left_hot_keys.join_crowded(
            df, disable_broadcast(lookup_df), right_hot_keys, "left"
        )

    left_hot_keys, right_hot_keys = hot_keys
    return _apply_join(
        left, [right], left_hot_keys.key.names, days, join_fn, coverage_df
    )
