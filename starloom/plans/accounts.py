"""Shared helpers for looking up account balances and links by date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.amounts import sum_amounts
from starloom.functions.link_types import LinkType, is_of_type
from starloom.operators.skew import join_skewed, disable_broadcast
from starloom.operators.validity import (
    filter_relation_type,
    aggregate_min_by_date,
    explode_valid_dates,
)
from starloom.sources.catalog import Sources

ACCOUNT_DATE_KEY = ["ar_id", "snap_dt"]
ACCOUNT_LINK_ENDPOINTS = ("ar_id", "obj_id")

# Maps each role (the output column holding the linked entity's ID) to its link type.
LINK_TYPE_BY_ROLE = {
    "pd_id": LinkType.MAIN_PRODUCT,
    "cst_id": LinkType.HOLDER,
    "ou_id": LinkType.BOOKING_UNIT,
}


def aggregate_account_balances(
    balances_df: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Compute the row count (``balance_rows``) and total (``balance_lcy``) per account and date.

    Reports pre-aggregate balances before any join to remove the skew caused by pooled accounts.
    """
    return balances_df.groupBy(*ACCOUNT_DATE_KEY, *extra_group_cols).agg(
        F.count("*").alias("balance_rows"),
        sum_amounts("cls_bal_lcy").alias("balance_lcy"),
    )


def get_account_links(
    sources: Sources, dates: Sequence[date], *link_types: LinkType
) -> DataFrame:
    """Return account links of the given types, with one row per link and valid date."""
    return explode_valid_dates(
        filter_relation_type(sources.table("arx_rltnp"), *link_types), dates
    )


def get_party_links(
    sources: Sources, dates: Sequence[date], *link_types: LinkType
) -> DataFrame:
    """Return party links of the given types, with one row per link and valid date."""
    return explode_valid_dates(
        filter_relation_type(sources.table("ipx_rltnp"), *link_types), dates
    )


def get_links_for_role(sources: Sources, dates: Sequence[date], role: str) -> DataFrame:
    """Return account, date and ``role`` for valid links with non-null IDs, keeping duplicates."""
    links_df = get_account_links(sources, dates, LINK_TYPE_BY_ROLE[role])
    return links_df.select(*ACCOUNT_DATE_KEY, F.col("obj_id").alias(role)).filter(
        F.col("ar_id").isNotNull() & F.col(role).isNotNull()
    )


def add_role_columns(links_df: DataFrame, *roles: str) -> DataFrame:
    """Return account links with one column per role, populated only for the matching link type."""
    role_cols = [
        F.when(is_of_type(LINK_TYPE_BY_ROLE[role]), F.col("obj_id")).alias(role)
        for role in roles
    ]
    role_links_df = filter_relation_type(
        links_df, *(LINK_TYPE_BY_ROLE[role] for role in roles)
    )
    return role_links_df.select("ar_id", *role_cols, "eff_dt", "end_dt")


def get_primary_links(
    sources: Sources, dates: Sequence[date], *roles: str
) -> DataFrame:
    """Return one row per account and date, with the minimum valid linked ID for each role.

    Picking a single ID avoids double-counting joint accounts and accounts with multiple links.
    """
    links_df = add_role_columns(sources.table("arx_rltnp"), *roles)
    return disable_broadcast(aggregate_min_by_date(links_df, "ar_id", dates))


def join_account_holders(
    sources: Sources, dates: Sequence[date], accounts_df: DataFrame
) -> DataFrame:
    """Join each account-date row to the account's distinct holders (``cst_id``) on that date."""
    links_df = get_links_for_role(sources, dates, "cst_id")
    holders_df = disable_broadcast(links_df.distinct())
    return join_skewed(
        holders_df, accounts_df, ACCOUNT_DATE_KEY, "inner", measured_on=links_df
    )
