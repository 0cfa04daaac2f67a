"""Streaming jobs that maintain the balance fact and currency totals tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import coalesce_amount
from starloom.operators.joins import join_inner
from starloom.operators.skew import BroadcastKeyFilter
from starloom.plans.accounts import ACCOUNT_DATE_KEY, get_primary_links
from starloom.plans.dimensions.account_versions import (
    ACCOUNT_DIMENSION,
    rename_account_number,
    with_account_key,
)
from starloom.plans.facts.balance import build_fact_columns
from starloom.scratch import Scratch
from starloom.sources.catalog import (
    FrameSources,
    ParquetSources,
    Sources,
    collect_distinct_dates,
)
from starloom.sources.sinks import REPORT_DATE
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import MicroBatch, StreamJob

COUNTED_BALANCES_SCHEMA = (
    "sub_ac_id bigint, snap_dt date, ccy_id string, "
    "cls_bal_fcy decimal(18,2), cls_bal_lcy decimal(18,2), ld_ts timestamp_ntz"
)
# Deduplication keeps the greatest row in this ordering for each sub-account and date.
DEDUPLICATION_ORDER = ("ld_ts", "cls_bal_lcy", "cls_bal_fcy", "ccy_id")

_MEASURE_COLUMNS = ("sub_accounts", "total_fcy", "total_lcy")


def _resolve_account_keys(sources: Sources, balances: DataFrame) -> DataFrame:
    """Return the dimension key and product for each known account and date in ``balances``."""
    dates = collect_distinct_dates(balances)
    account_filter = BroadcastKeyFilter.of(balances, ["ar_id"])
    account_numbers = rename_account_number(
        account_filter.may_match(sources.snapshots("ar", dates))
    )
    versions = BroadcastKeyFilter.of(account_numbers, ["ac_nbr"]).may_match(
        sources.table(ACCOUNT_DIMENSION)
    )
    link_sources = FrameSources(
        {"arx_rltnp": account_filter.may_match(sources.table("arx_rltnp"))}
    )
    return (
        with_account_key(account_numbers, versions, dates)
        .groupBy(*ACCOUNT_DATE_KEY)
        .agg(F.max("acg_ar_dim_id").alias("acg_ar_dim_id"))
        .join(get_primary_links(link_sources, dates, "pd_id"), ACCOUNT_DATE_KEY, "left")
    )


def balance_fact_job(sources: Sources) -> StreamJob:
    """Build a job that appends balances with the account version and product as of their date.

    Lookups are reloaded for each micro-batch, filtered to its dates and accounts. The batch ID
    is committed with the rows, so a replayed micro-batch is skipped.
    """

    def append_batch(
        warehouse: Warehouse, fact_table: Table, delivery: MicroBatch
    ) -> None:
        if not delivery.is_in(fact_table):
            account_keys = _resolve_account_keys(sources, delivery.rows)
            delivery.append(
                fact_table, join_inner(delivery.rows, account_keys, ACCOUNT_DATE_KEY)
            )

    return StreamJob(
        name="streamed_bal_fct",
        schema=(
            "rpt_dt_dim_id int, ar_id string, sub_ac_id bigint, ccy_id string, "
            "acg_ar_dim_id bigint, pd_id string, cls_bal_fcy bigint, cls_bal_lcy bigint"
        ),
        partition_by=REPORT_DATE,
        source="ar_tvr_smy",
        prepare=lambda balances: balances.drop("ld_ts").withColumns(
            build_fact_columns()
        ),
        apply=append_batch,
    )


def _update_totals(warehouse: Warehouse, totals: Table, delivery: MicroBatch) -> None:
    """Subtract superseded rows from the totals, then add and store the new and corrected rows.

    The totals are committed first, so a retry after a failure between the two writes computes
    the same changes.
    """
    counted_table = warehouse.table(
        "counted_balances", COUNTED_BALANCES_SCHEMA, partition_by="snap_dt"
    )
    key_columns = ["sub_ac_id", "snap_dt"]
    row_struct = F.struct(*DEDUPLICATION_ORDER)
    dates = collect_distinct_dates(delivery.rows)
    existing = BroadcastKeyFilter.of(delivery.rows, key_columns).may_match(
        counted_table.read(dates)
    )
    old_and_new = (
        existing.select(*key_columns, row_struct.alias("new"), row_struct.alias("old"))
        .unionByName(
            delivery.rows.select(*key_columns, row_struct.alias("new")),
            allowMissingColumns=True,
        )
        .groupBy(*key_columns)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    with Scratch(warehouse.spark) as scratch:
        changes = scratch.keep(
            old_and_new.filter(~F.col("new").eqNullSafe(F.col("old")))
        )
        retractions = changes.dropna(subset="old").select(
            _build_signed_measures("old", -1)
        )
        delivery.add(
            totals,
            dates,
            changes.select(_build_signed_measures("new", 1)).union(retractions),
            _MEASURE_COLUMNS,
        )
        delivery.append(counted_table, changes.select(*key_columns, "new.*"))


def _build_signed_measures(struct_name: str, sign: int) -> list[Column]:
    amounts = [
        coalesce_amount(F.col(struct_name)[name] * sign)
        for name in ("cls_bal_fcy", "cls_bal_lcy")
    ]
    measures = (
        value.alias(name)
        for value, name in zip([F.lit(sign), *amounts], _MEASURE_COLUMNS, strict=True)
    )
    return [F.col("snap_dt"), F.col(f"{struct_name}.ccy_id"), *measures]


CORRECTED_TOTALS_JOB = StreamJob(
    name="currency_totals",
    schema=(
        "snap_dt date, ccy_id string, sub_accounts bigint, "
        "total_fcy decimal(38,2), total_lcy decimal(38,2)"
    ),
    partition_by="snap_dt",
    source="ar_tvr_smy",
    prepare=lambda balances: balances.drop("ar_id"),
    apply=_update_totals,
)


def stream_balance_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append incoming balances of known accounts to the fact table exactly once."""
    return balance_fact_job(ParquetSources(spark, source_dir)).run(
        spark, source_dir, warehouse_dir
    )


def stream_corrected_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain totals per date and currency, with corrections superseding the original rows."""
    return CORRECTED_TOTALS_JOB.run(spark, source_dir, warehouse_dir)
