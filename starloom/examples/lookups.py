"""Example jobs for the filter and join operators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import DEFAULT_LOAD_DATE
from starloom.functions.link_types import LinkType
from starloom.operators.joins import (
    join_as_of,
    join_bridge,
    join_inner,
    join_lookup,
    join_multi_role,
)
from starloom.operators.snapshots import get_valid_snapshots, project_rename
from starloom.operators.validity import (
    filter_as_of,
    filter_between,
    filter_open,
    filter_relation_type,
)
from starloom.plans.accounts import (
    ACCOUNT_DATE_KEY,
    ACCOUNT_LINK_ENDPOINTS,
    get_account_links,
)
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.schemas import SNAPSHOT_COLUMNS

_PARTY_LINKS = (LinkType.HOLDER, LinkType.BOOKING_UNIT)


def _read_snapshot_table(
    sources: Sources, table: str, key: str, **column_mapping: str
) -> DataFrame:
    """Read a snapshot table with one row per key and date, renaming the selected columns."""
    columns = {key: SNAPSHOT_COLUMNS[table][0], "snap_dt": "snap_dt", **column_mapping}
    return get_valid_snapshots(project_rename(sources.table(table), columns), key)


def _read_accounts(sources: Sources) -> DataFrame:
    return _read_snapshot_table(sources, "ar", "ar_id", ac_nbr="unq_id_in_src_stm")


def valid_account_versions(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the account versions valid as of ``day``."""
    return filter_as_of(ParquetSources(spark, source_dir).table("ac_ar_dim"), day)


def open_account_versions(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the open account versions that a load on ``day`` uses for change detection."""
    return filter_open(ParquetSources(spark, source_dir).table("ac_ar_dim"), day)


def closable_account_versions(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the account versions that can be closed on ``day``, including those ending on it."""
    return filter_between(ParquetSources(spark, source_dir).table("ac_ar_dim"), day)


def holder_and_unit_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full history of links from accounts to their holders and booking units."""
    return filter_relation_type(
        ParquetSources(spark, source_dir).table("arx_rltnp"), *_PARTY_LINKS
    )


def balances_with_account_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join balances to account numbers, keeping accounts with a single number on that date."""
    sources = ParquetSources(spark, source_dir)
    balances = sources.table("ar_tvr_smy").select(
        *ACCOUNT_DATE_KEY, "sub_ac_id", "cls_bal_lcy"
    )
    return join_inner(balances, _read_accounts(sources), ACCOUNT_DATE_KEY)


def customers_with_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each customer row's party name on its snapshot date; null if missing or ambiguous."""
    sources = ParquetSources(spark, source_dir)
    customers = sources.table("cst").select("cst_id", "snap_dt", "cst_tp_id")
    names = _read_snapshot_table(sources, "ip", "cst_id", cst_nm="ip_nm")
    return join_lookup(customers, names, ["cst_id", "snap_dt"])


def accounts_with_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join account snapshots to every dimension version valid on the snapshot date."""
    sources = ParquetSources(spark, source_dir)
    versions = sources.table("ac_ar_dim")
    return join_as_of(
        _read_accounts(sources), versions, ["ac_nbr"], sources.dates("ar")
    )


def account_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per account, date and valid main product link, with the product code."""
    sources = ParquetSources(spark, source_dir)
    links = get_account_links(sources, sources.dates("ar"), LinkType.MAIN_PRODUCT)
    products = _read_snapshot_table(
        sources, "pd", "obj_id", pd_code="unq_id_in_src_stm"
    )
    return join_bridge(_read_accounts(sources), links, products, ACCOUNT_LINK_ENDPOINTS)


def account_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per account, date and valid holder or unit link, with that party's code."""
    sources = ParquetSources(spark, source_dir)
    links = get_account_links(sources, sources.dates("ar"), *_PARTY_LINKS)
    customers = _read_snapshot_table(
        sources, "cst", "obj_id", cst_code="unq_id_in_src_stm"
    )
    units = _read_snapshot_table(sources, "ou", "obj_id", ou_code="ou_code")
    return join_multi_role(
        _read_accounts(sources), links, [customers, units], ACCOUNT_LINK_ENDPOINTS
    )
