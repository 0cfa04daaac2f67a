"""Apply late-arriving and corrected data to fact tables, rewriting only the affected dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import DEFAULT_LOAD_DATE, is_late_arriving, date_key
from starloom.operators.joins import join_inner
from starloom.operators.skew import join_small
from starloom.plans.accounts import (
    ACCOUNT_DATE_KEY,
    LINK_TYPE_BY_ROLE,
    aggregate_account_balances,
    get_account_links,
)
from starloom.plans.dimensions.account_versions import (
    ACCOUNT_DIMENSION,
    ACCOUNT_KEY,
    rename_account_number,
    with_account_key,
)
from starloom.plans.facts.balance import build_fact_columns
from starloom.scratch import Scratch
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.sinks import (
    REPORT_DATE,
    merge_latest,
    replace_report_date,
    get_affected_partitions,
)
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse

CURRENT_BALANCES_SCHEMA = (
    "sub_ac_id bigint, snap_dt date, ar_id string, ccy_id string, "
    "cls_bal_fcy decimal(18,2), cls_bal_lcy decimal(18,2), ld_ts timestamp_ntz"
)
SUB_ACCOUNT_FACT_SCHEMA = (
    "rpt_dt_dim_id int, ar_id string, sub_ac_id bigint, ccy_id string, "
    "cls_bal_fcy bigint, cls_bal_lcy bigint"
)
KEYED_FACT_SCHEMA = (
    "rpt_dt_dim_id int, sub_ac_id bigint, ac_nbr string, acg_ar_dim_id bigint, "
    "cls_bal_lcy bigint, repaired boolean"
)

# Deduplication order: for each sub-account and date, keep the row that sorts highest.
CORRECTION_ORDER = ("ld_ts", "cls_bal_lcy", "cls_bal_fcy", "ar_id", "ccy_id")
# The date that the reload simulation clears with an empty load.
DEFAULT_CLEARED_DATE = date(2022, 10, 3)


def merge_balances(warehouse: Warehouse, updates: DataFrame) -> Table:
    """Upsert a batch into the current balances table. Older rows never overwrite newer ones."""
    table = warehouse.table(
        "current_balances", CURRENT_BALANCES_SCHEMA, partition_by="snap_dt"
    )
    return merge_latest(
        table, updates, ["sub_ac_id", "snap_dt"], CORRECTION_ORDER
    ).table


def repair_account_keys(fact: Table, versions: DataFrame) -> Table:
    """Backfill null account keys from the next version of the same account number.

    Only account numbers and dates with missing keys are looked up, and only partitions in which a
    key can be filled are rewritten.
    """
    join_keys = ["ac_nbr", REPORT_DATE]
    is_missing_key = F.col("acg_ar_dim_id").isNull()
    earliest_key = F.max(F.struct(-F.unix_date("eff_dt"), ACCOUNT_KEY))[ACCOUNT_KEY]
    with Scratch(fact.spark) as scratch:
        missing_by_account = fact.read().filter(is_missing_key).groupBy("ac_nbr")
        dates_to_repair = scratch.keep(
            missing_by_account.agg(F.collect_set(REPORT_DATE).alias("dates"))
        )
        valid_versions = versions.filter(F.col("eff_dt") < F.col("end_dt"))
        repairs = scratch.keep(
            join_small(valid_versions, dates_to_repair, ["ac_nbr"], "inner")
            .withColumn(REPORT_DATE, F.explode("dates"))
            .filter(F.col(REPORT_DATE) < date_key(F.col("eff_dt")))
            .groupBy(*join_keys)
            .agg(earliest_key.alias("next_key"))
        )
        partitions = get_affected_partitions(fact, repairs)
        if not partitions:
            return fact
        repaired = join_small(
            fact.read(partitions), repairs, join_keys, "left"
        ).withColumns(
            {
                "repaired": F.col("repaired")
                | (is_missing_key & F.col("next_key").isNotNull()),
                "acg_ar_dim_id": F.coalesce("acg_ar_dim_id", "next_key"),
            }
        )
        return fact.replace_partitions(repaired, partitions)


def find_accounts_with_late_links(sources: Sources) -> DataFrame:
    """Return the balances for each account and date whose links arrived after that date."""
    dates = sources.dates("ar_tvr_smy")
    late_links = get_account_links(sources, dates, *LINK_TYPE_BY_ROLE.values()).filter(
        is_late_arriving()
    )
    late_link_stats = late_links.groupBy(*ACCOUNT_DATE_KEY).agg(
        F.count("*").alias("late_links"), F.max("ld_ts").alias("last_ld_ts")
    )
    balances = sources.table("ar_tvr_smy").select(*ACCOUNT_DATE_KEY, "cls_bal_lcy")
    affected = join_small(balances, late_link_stats, ACCOUNT_DATE_KEY, "inner")
    return aggregate_account_balances(affected, "late_links", "last_ld_ts").select(
        "snap_dt", "ar_id", "late_links", "last_ld_ts", "balance_rows", "balance_lcy"
    )


def backdated_link_impact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the fact rows made stale by backdated links, and store the dates to reload."""
    warehouse = Warehouse(spark, warehouse_dir)
    stale_accounts = find_accounts_with_late_links(ParquetSources(spark, source_dir))
    stale_accounts = warehouse.store("stale_fact_accounts", stale_accounts)
    reload_dates = stale_accounts.groupBy("snap_dt").agg(F.count("*").alias("accounts"))
    warehouse.store("report_dates_to_reload", reload_dates)
    return stale_accounts


def balance_correction_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Keep one current balance per sub-account and date.

    Upserts the on-time rows, then the late rows, then the on-time rows again to simulate a replay.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    balances = ParquetSources(spark, source_dir).table("ar_tvr_smy")
    on_time = balances.filter(~is_late_arriving())
    late = balances.filter(is_late_arriving())
    merge_balances(warehouse, on_time)
    merge_balances(warehouse, late)
    return merge_balances(warehouse, on_time).read()


def fact_report_date_reload(
    spark: SparkSession,
    source_dir: str,
    day: date = DEFAULT_LOAD_DATE,
    cleared_day: date = DEFAULT_CLEARED_DATE,
) -> DataFrame:
    """Simulate partition reloads on a fact table of on-time balances.

    ``day`` is reloaded twice with its late rows, and ``cleared_day`` is reloaded from empty input.
    """
    balances = (
        ParquetSources(spark, source_dir)
        .table("ar_tvr_smy")
        .withColumns(build_fact_columns())
    )
    fact = Warehouse(spark).table(
        "sub_ac_bal_fct", SUB_ACCOUNT_FACT_SCHEMA, REPORT_DATE
    )
    fact = fact.overwrite(balances.filter(~is_late_arriving()))
    for _ in range(2):
        fact = replace_report_date(fact, balances.filter(F.col("snap_dt") == day), day)
    return replace_report_date(fact, balances.filter(F.lit(False)), cleared_day).read()


def fact_missing_key_repair(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store balances with their account key, then backfill the keys of early-arriving facts."""
    sources = ParquetSources(spark, source_dir)
    accounts = rename_account_number(sources.table("ar"))
    versions = sources.table(ACCOUNT_DIMENSION)
    account_numbers = accounts.groupBy(*ACCOUNT_DATE_KEY).agg(
        F.min("ac_nbr").alias("ac_nbr")
    )
    keys = with_account_key(
        account_numbers, versions, sources.dates("ar_tvr_smy"), measured_on=accounts
    )
    balances = sources.table("ar_tvr_smy").withColumns(build_fact_columns())
    fact_rows = join_inner(
        balances.select(*ACCOUNT_DATE_KEY, REPORT_DATE, "sub_ac_id", "cls_bal_lcy"),
        keys,
        ACCOUNT_DATE_KEY,
    )
    fact = Warehouse(spark, warehouse_dir).table(
        "keyed_bal_fct", KEYED_FACT_SCHEMA, REPORT_DATE
    )
    fact = fact.overwrite(fact_rows.withColumn("repaired", F.lit(False)))
    return repair_account_keys(fact, versions).read()
