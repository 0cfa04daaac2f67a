"""Daily balance fact: each balance with the five dimension keys valid on its date.

The grain is one row per balance and combination of dimension matches. An account with a holder and
a booking unit therefore appears twice, each time with its full balance. ``fact_control_totals``
measures this double counting; use ``fact_account_grain`` for additive balances.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import meanwhile, run_concurrently
from starloom.errors import BackdatedLoad, DimensionsNotReady
from starloom.functions.amounts import cast_measure
from starloom.functions.dates import date_key, batch_dates
from starloom.functions.link_types import LinkType
from starloom.operators.day_sets import DAYS_COLUMN, DaySets
from starloom.operators.joins import (
    as_of_join_keys,
    bridge_join_keys,
    join_as_of,
    join_bridge,
    join_multi_role,
    multi_role_join_keys,
)
from starloom.operators.skew import (
    HotKeys,
    estimate_broadcast_sizes,
    find_hot_keys,
    is_broadcastable,
    join_skewed,
    join_small,
    disable_broadcast,
)
from starloom.operators.snapshots import project_rename, union_all
from starloom.operators.validity import filter_relation_type, explode_valid_dates
from starloom.plans.accounts import (
    ACCOUNT_DATE_KEY,
    ACCOUNT_LINK_ENDPOINTS,
    get_primary_links,
)
from starloom.plans.dimensions.account_versions import (
    ACCOUNT_DIMENSION,
    rename_account_number,
)
from starloom.plans.dimensions.loader import (
    load_pending_snapshots,
    get_dimension_table,
    get_partitions_ending_from,
)
from starloom.plans.dimensions.progress import (
    get_last_checked_date,
    get_last_loaded_date,
)
from starloom.plans.dimensions.specs import (
    CURRENCY,
    CUSTOMER,
    ORG_UNIT,
    PRODUCT,
    Dimension,
)
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.sinks import REPORT_DATE, replace_report_dates, get_report_dates
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse

FACT_TABLE_NAME = "bal_fct"
FACT_JOB = "fact_balance_load"
FACT_DIMENSIONS = (ORG_UNIT, CURRENCY, PRODUCT, CUSTOMER)
AMOUNT_COLUMNS = ("cls_bal_fcy", "cls_bal_lcy")
# Reasons for excluding a report date from the fact table.
CLEARED = "cleared"
ARCHIVED = "archived"

FACT_SCHEMA = (
    "acg_ar_dim_id bigint, cst_dim_id bigint, ccy_dim_id bigint, pd_dim_id bigint, "
    "ou_dim_id bigint, cls_bal_fcy bigint, cls_bal_lcy bigint, rpt_dt_dim_id int"
)
ACCOUNT_GRAIN_SCHEMA = (
    "rpt_dt_dim_id int, ar_id string, ccy_id string, pd_id string, cst_id string, ou_id string, "
    "balance_rows bigint, cls_bal_fcy bigint, cls_bal_lcy bigint"
)


def get_fact_table(warehouse: Warehouse) -> Table:
    """Return the balance fact table."""
    return warehouse.table(FACT_TABLE_NAME, FACT_SCHEMA, partition_by=REPORT_DATE)


def build_fact_columns() -> dict[str, Column]:
    """Build the expressions for a balance row's integer measures and report date key."""
    measures = {name: cast_measure(F.col(name)) for name in AMOUNT_COLUMNS}
    return {**measures, REPORT_DATE: date_key(F.col("snap_dt"))}


@dataclass(frozen=True)
class FactSources:
    """Source DataFrames for a batch of fact dates, with the skewed (``hot``) keys of their joins.

    These do not depend on the dimension loads, so they can be prepared concurrently with them.
    """

    origin: Sources
    dates: Sequence[date]
    balances: DataFrame
    accounts: DataFrame
    customers: DataFrame
    account_versions: DataFrame
    to_products: DataFrame
    to_parties: DataFrame
    hot: Mapping[str, Sequence[HotKeys]]

    @classmethod
    def of(cls, sources: Sources, dates: Sequence[date]) -> Self:
        """Validate the source tables and detect the hot keys of all their joins in one pass."""
        day_sets = DaySets(dates)
        endpoints = ACCOUNT_LINK_ENDPOINTS

        def read_links(*link_types: LinkType) -> DataFrame:
            return day_sets.of_periods(
                filter_relation_type(sources.table("arx_rltnp"), *link_types)
            )

        balances = sources.snapshots("ar_tvr_smy", dates).select(
            *ACCOUNT_DATE_KEY, "ccy_id", *AMOUNT_COLUMNS
        )
        accounts = rename_account_number(sources.snapshots("ar", dates))
        customers = _get_lookup_codes(sources, dates, CUSTOMER, "unq_id_in_src_stm")
        versions = sources.table(ACCOUNT_DIMENSION)
        product_links = read_links(LinkType.MAIN_PRODUCT)
        party_links = read_links(LinkType.HOLDER, LinkType.BOOKING_UNIT)
        hot_keys = find_hot_keys(
            numbers=as_of_join_keys(accounts, versions, ["ac_nbr"], dates, day_sets),
            products=bridge_join_keys(accounts, product_links, endpoints, day_sets),
            parties=multi_role_join_keys(accounts, party_links, endpoints, day_sets)[
                1:
            ],
            customers=[customers.select("code")],
            balances=[balances.select("ar_id")],
        )
        # Both link joins start from the same accounts, so their skew is measured only once.
        hot_keys["parties"].insert(0, hot_keys["products"][0])
        tables = balances, accounts, customers, versions, product_links, party_links
        return cls(sources, dates, *tables, hot_keys)


def _get_lookup_codes(
    sources: Sources, dates: Sequence[date], dimension: Dimension, code_col: str
) -> DataFrame:
    """Return each snapshot entity as ``obj_id``, with the ``code`` used to look up its versions."""
    columns = {"obj_id": dimension.source_key, "code": code_col, "snap_dt": "snap_dt"}
    return project_rename(sources.snapshots(dimension.source, dates), columns)


def build_balance_fact(
    inputs: FactSources, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Build fact rows for the input dates. Failed lookups yield null keys; orphans are dropped.

    Four of the keys depend only on the account. They are resolved first, once for all dates on
    which they are unchanged, so the balances, by far the largest input, are shuffled only once.
    """
    dates = inputs.dates
    hot_keys = inputs.hot
    endpoints = ACCOUNT_LINK_ENDPOINTS
    day_sets = DaySets(inputs.dates)

    def get_versions(dimension: Dimension, code_col: str) -> DataFrame:
        renamed = dimensions[dimension].withColumnRenamed(code_col, "code")
        return renamed.select("code", dimension.surrogate_key, "eff_dt", "end_dt")

    def lookup_surrogate_keys(
        entities: DataFrame, versions: DataFrame, *hot_keys_by_side: HotKeys
    ) -> DataFrame:
        """Add surrogate keys to each entity with an as-of join to ``versions`` on its code."""
        entities = day_sets.of_snapshots(entities, hot_keys_by_side[0])
        return join_as_of(
            entities, versions, ["code"], dates, hot_keys_by_side, day_sets
        ).drop("code")

    def lookup_small_dimension_keys(
        dimension: Dimension, code_col: str, source_code_col: str
    ) -> DataFrame:
        """Look up keys without skew handling, as product and unit counts stay small at any scale."""
        entities = _get_lookup_codes(inputs.origin, dates, dimension, source_code_col)
        no_hot_keys = HotKeys(entities.select("code").schema)
        return lookup_surrogate_keys(
            entities, get_versions(dimension, code_col), no_hot_keys, no_hot_keys
        )

    products = lookup_small_dimension_keys(PRODUCT, "pd_code", "unq_id_in_src_stm")
    units = lookup_small_dimension_keys(ORG_UNIT, "ou_code", "ou_code")
    customer_versions = get_versions(CUSTOMER, "cst_code")
    _, codes = as_of_join_keys(
        inputs.customers, customer_versions, ["code"], dates, day_sets
    )
    customers = lookup_surrogate_keys(
        inputs.customers,
        customer_versions,
        *hot_keys["customers"],
        *HotKeys.find_each(codes),
    )
    accounts = day_sets.of_snapshots(inputs.accounts, hot_keys["numbers"][0])
    keys = join_as_of(
        accounts,
        inputs.account_versions,
        ["ac_nbr"],
        dates,
        hot_keys["numbers"],
        day_sets,
    )
    keys = keys.drop("ac_nbr")
    keys = join_bridge(
        keys, inputs.to_products, products, endpoints, hot_keys["products"], day_sets
    )
    keys = join_multi_role(
        keys,
        inputs.to_parties,
        [customers, units],
        endpoints,
        hot_keys["parties"],
        day_sets,
    )

    currency_date_key = ["ccy_id", "snap_dt"]
    currencies = explode_valid_dates(dimensions[CURRENCY], dates).select(
        *currency_date_key, "ccy_dim_id"
    )
    balances = join_small(inputs.balances, currencies, currency_date_key, "left").drop(
        "ccy_id"
    )
    # An account fans out into many key combinations if it has many rows or many links.
    (balance_skew,), (account_skew, product_link_skew), (_, party_link_skew, _) = (
        hot_keys[join_name] for join_name in ("balances", "products", "parties")
    )
    high_fanout_keys = account_skew | product_link_skew | party_link_skew
    rows = balance_skew.join_crowded(
        balances, disable_broadcast(keys), high_fanout_keys, "inner"
    )
    rows = rows.filter(F.col(DAYS_COLUMN).bitwiseAND(day_sets.of_date()) != 0)
    return rows.withColumns(build_fact_columns()).select(
        F.col("ac_ar_dim_id").alias("acg_ar_dim_id"),
        *(
            "cst_dim_id",
            "ccy_dim_id",
            "pd_dim_id",
            "ou_dim_id",
            *AMOUNT_COLUMNS,
            REPORT_DATE,
        ),
    )


def get_excluded_dates(fact: Table) -> dict[date, str]:
    """Map each intentionally empty report date to its reason, ``CLEARED`` or ``ARCHIVED``."""
    excluded = fact.properties.get("withheld", {})
    return {date.fromisoformat(day): reason for day, reason in excluded.items()}


def get_archive_cutoff(fact: Table) -> date:
    """Return the latest archive cutoff. Dimension versions for earlier dates may be archived."""
    return date.fromisoformat(
        fact.properties.get("archived_before", date.min.isoformat())
    )


def exclude_dates(fact: Table, dates: Collection[date], reason: str = CLEARED) -> Table:
    """Clear report dates and exclude them from any load that does not request them explicitly."""
    excluded = fact.properties.get("withheld", {}) | {
        day.isoformat(): reason for day in dates
    }
    return replace_report_dates(fact, fact.read([]), dates, withheld=excluded)


def find_missing_dates(warehouse: Warehouse, sources: Sources) -> list[date]:
    """Return the dates that have balances but no fact rows and are not excluded."""
    fact = get_fact_table(warehouse)
    return sorted(
        set(sources.dates("ar_tvr_smy"))
        - {*get_report_dates(fact), *get_excluded_dates(fact)}
    )


def fact_rows(
    warehouse: Warehouse, sources: Sources, dates: Sequence[date]
) -> DataFrame:
    """Build fact rows for ``dates`` using the stored dimensions; raise if any is stale."""
    dimensions = _read_dimensions(warehouse, sources, dates)
    batches = (FactSources.of(sources, batch) for batch in batch_dates(set(dates)))
    return union_all(build_balance_fact(batch, dimensions) for batch in batches)


def _read_dimensions(
    warehouse: Warehouse, sources: Sources, dates: Sequence[date]
) -> dict[Dimension, DataFrame]:
    """Read the versions that may be valid on ``dates``; raise if any dimension is stale.

    A dimension is stale if no load has run for the last date, or an extract has arrived since.
    """
    tables = {
        dimension: get_dimension_table(warehouse, dimension)
        for dimension in FACT_DIMENSIONS
    }

    def is_stale(dimension: Dimension, table: Table) -> bool:
        if (get_last_checked_date(table) or date.min) < max(dates):
            return True
        last_loaded = get_last_loaded_date(table) or date.min
        source_dates = (
            sources.dates(dimension.source) if last_loaded < max(dates) else []
        )
        return any(last_loaded < day <= max(dates) for day in source_dates)

    if stale_names := [d.name for d, table in tables.items() if is_stale(d, table)]:
        raise DimensionsNotReady(
            f"not loaded through {max(dates)}: {', '.join(stale_names)}"
        )
    return {
        d: table.read(get_partitions_ending_from(table, min(dates)))
        for d, table in tables.items()
    }


def load_fact_dates(
    warehouse: Warehouse, sources: Sources, dates: Collection[date]
) -> Table:
    """Overwrite the fact rows for ``dates`` in batches, committing each batch atomically."""
    fact = _require_loadable_fact(warehouse, dates)
    for batch in batch_dates(dates):
        fact = _overwrite_fact_dates(fact, fact_rows(warehouse, sources, batch), batch)
    return fact


def _require_loadable_fact(warehouse: Warehouse, dates: Collection[date]) -> Table:
    fact = get_fact_table(warehouse)
    if archived_dates := [
        day for day in dates if get_excluded_dates(fact).get(day) == ARCHIVED
    ]:
        raise BackdatedLoad(f"{min(archived_dates)} has been moved to the archive")
    if closed_dates := [day for day in dates if day < get_archive_cutoff(fact)]:
        raise BackdatedLoad(
            f"{min(closed_dates)} is closed, as its versions may be in the archive"
        )
    return fact


def _overwrite_fact_dates(fact: Table, df: DataFrame, dates: Sequence[date]) -> Table:
    """Overwrite the rows for ``dates`` and remove those dates from the exclusion list."""
    excluded = get_excluded_dates(fact)
    if excluded.keys().isdisjoint(dates):
        return replace_report_dates(fact.unguarded(), df, dates)
    still_excluded = {
        day.isoformat(): reason for day, reason in excluded.items() if day not in dates
    }
    return replace_report_dates(fact, df, dates, withheld=still_excluded)


def load_fact(
    warehouse: Warehouse,
    sources: Sources,
    start_date: date,
    end_date: date | None = None,
) -> Table:
    """Overwrite one report date, or all non-excluded dates in the range through ``end_date``."""
    if end_date is None:
        return load_fact_dates(warehouse, sources, [start_date])
    return load_fact_dates(
        warehouse, sources, get_active_dates(warehouse, sources, start_date, end_date)
    )


def load_prepared_fact(warehouse: Warehouse, inputs: FactSources) -> Table:
    """Overwrite the fact rows for the dates covered by previously prepared sources."""
    fact = _require_loadable_fact(warehouse, inputs.dates)
    dimensions = _read_dimensions(warehouse, inputs.origin, inputs.dates)
    return _overwrite_fact_dates(
        fact, build_balance_fact(inputs, dimensions), inputs.dates
    )


def get_active_dates(
    warehouse: Warehouse, sources: Sources, start_date: date, end_date: date
) -> list[date]:
    """Return the dates in a range that have balances or fact rows and are not excluded or closed."""
    fact = get_fact_table(warehouse)
    candidates = {
        *sources.dates("ar_tvr_smy"),
        *get_report_dates(fact),
    } - get_excluded_dates(fact).keys()
    return sorted(
        day
        for day in candidates
        if max(start_date, get_archive_cutoff(fact)) <= day <= end_date
    )


def load_star_schema(warehouse: Warehouse, sources: Sources) -> Table:
    """Load the dimensions through the latest balance date, then the fact for all active dates."""
    end_date = sources.latest_date("ar_tvr_smy")
    dates = get_active_dates(
        warehouse, sources, min([end_date, *sources.dates("ar_tvr_smy")]), end_date
    )

    def prepare_batches() -> list[FactSources]:
        return [FactSources.of(sources, batch) for batch in batch_dates(dates)]

    with meanwhile(warehouse.spark, prepare_batches) as batches_future:
        run_concurrently(
            warehouse.spark,
            lambda dimension: load_pending_snapshots(
                warehouse, dimension, sources, through=end_date
            ),
            FACT_DIMENSIONS,
        )
    fact = _require_loadable_fact(warehouse, dates)
    for batch in batches_future.result():
        dimensions = _read_dimensions(warehouse, sources, batch.dates)
        fact = _overwrite_fact_dates(
            fact, build_balance_fact(batch, dimensions), batch.dates
        )
    return fact


def with_dimension_attributes(
    warehouse: Warehouse,
    df: DataFrame,
    attributes: Mapping[Dimension, Sequence[str | Column]],
) -> DataFrame:
    """Add the requested ``attributes`` by joining each dimension on its surrogate key."""
    lookups = {
        d.surrogate_key: get_dimension_table(warehouse, d)
        .read()
        .select(d.surrogate_key, *columns)
        for d, columns in attributes.items()
    }
    return with_lookups(df, lookups)


def with_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each table in ``lookups``, which maps surrogate key names to dimension versions."""
    input_df = df
    sizes = estimate_broadcast_sizes(*lookups.values())
    for (key, versions), size in zip(lookups.items(), sizes, strict=True):
        if key != CUSTOMER.surrogate_key or is_broadcastable(versions, size):
            df = join_small(df, versions, [key], "left", input_df, size)
        else:
            # The customer dimension can be too large to broadcast; null-key rows skip the shuffle.
            has_key = F.col(key).isNotNull()
            joined = join_skewed(
                df.filter(has_key), versions, [key], "left", input_df.filter(has_key)
            )
            df = joined.unionByName(df.filter(~has_key), allowMissingColumns=True)
    return df


def with_business_keys(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Add the customer, currency, product and unit business keys to the fact rows."""
    dimensions = CUSTOMER, CURRENCY, PRODUCT, ORG_UNIT
    enriched = with_dimension_attributes(
        warehouse, fact, {dimension: [dimension.key] for dimension in dimensions}
    )
    return enriched.select(*fact.columns, *(dimension.key for dimension in dimensions))


def build_account_grain_rows(sources: Sources, dates: Sequence[date]) -> DataFrame:
    """Build one row per known account, currency and date, with one product, holder and unit."""
    balances = sources.snapshots("ar_tvr_smy", dates).withColumns(build_fact_columns())
    positions = balances.groupBy(*ACCOUNT_DATE_KEY, REPORT_DATE, "ccy_id").agg(
        F.count("*").alias("balance_rows"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in AMOUNT_COLUMNS),
    )
    accounts = sources.snapshots("ar", dates).select(*ACCOUNT_DATE_KEY).distinct()
    links = get_primary_links(sources, dates, "pd_id", "cst_id", "ou_id")
    return positions.join(accounts, ACCOUNT_DATE_KEY, "left_semi").join(
        links, ACCOUNT_DATE_KEY, "left"
    )


def fact_balance_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the balance fact and its dimensions, and return the fact rows with business keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact = load_star_schema(warehouse, ParquetSources(spark, source_dir))
    return with_business_keys(warehouse, fact.read())


def fact_account_grain(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load an account-grain fact that counts each balance once, so it is safe to sum."""
    sources = ParquetSources(spark, source_dir)
    dates = sources.dates("ar_tvr_smy")
    fact = Warehouse(spark, warehouse_dir).table(
        "ac_bal_fct", ACCOUNT_GRAIN_SCHEMA, REPORT_DATE
    )
    return replace_report_dates(
        fact, build_account_grain_rows(sources, dates), dates
    ).read()
