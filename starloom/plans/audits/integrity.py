"""Cross-row and cross-table checks: version history, referential integrity and exchange rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import DEFAULT_LOAD_DATE, OPEN_END_DATE, date_array
from starloom.functions.link_types import LinkType, decode_link_type
from starloom.operators.quantiles import exact_median
from starloom.operators.running import OrderedGroups, after, before
from starloom.operators.skew import join_small
from starloom.operators.snapshots import union_all
from starloom.operators.validity import is_open_on, is_valid_on, is_valid_on_inclusive
from starloom.plans.accounts import get_account_links, get_party_links
from starloom.scratch import materialize
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.schemas import SNAPSHOT_COLUMNS
from starloom.sources.warehouse import Warehouse

# Link types used by the dimension and fact loads.
LOADED_LINK_TYPES = (
    LinkType.CUSTOMER_UNIT,
    LinkType.CUSTOMER_LOCATION,
    LinkType.MAIN_PRODUCT,
    LinkType.HOLDER,
    LinkType.BOOKING_UNIT,
)
# Below this foreign currency amount, cent rounding can push the implied rate out of tolerance.
MIN_AUDITED_AMOUNT = 100
RATE_TOLERANCE = 0.01

CHECK_DATE_KEY = ["snap_dt", "check_nm"]


def find_version_violations(
    versions_df: DataFrame, surrogate_key: str, business_key: str
) -> DataFrame:
    """Return one row per dimension version and violation, with the violation type in ``problem``.

    Incomplete, inverted and empty versions are not compared with other versions. For an overlap or
    a gap, ``covered_until`` is the latest end date among the key's earlier versions.
    """
    start = F.col("eff_dt")
    end = F.col("end_dt")
    covered_until = F.col("covered")
    row_violation = (
        F.when(
            F.col(business_key).isNull() | start.isNull() | end.isNull(), "incomplete"
        )
        .when(end < start, "inverted")
        .when(end == start, "empty")
    )
    versions_df = versions_df.select(surrogate_key, business_key, "eff_dt", "end_dt")
    is_open = (end == OPEN_END_DATE).cast("int")
    running_stats = OrderedGroups.of(
        versions_df.filter(row_violation.isNull()),
        [business_key],
        ["eff_dt", "end_dt", surrogate_key],
    ).running(
        covered=before(F.max, end),
        open_before=before(F.sum, is_open),
        open_after=after(F.sum, is_open),
    )
    cross_row_violations = F.array(
        F.when(start < covered_until, "overlap").when(start > covered_until, "gap"),
        F.when(
            is_open * (F.col("open_before") + F.col("open_after")) > 0, "several_open"
        ),
    )
    return (
        running_stats.rows()
        .withColumn("problem", F.explode(cross_row_violations))
        .unionByName(
            versions_df.withColumn("problem", row_violation), allowMissingColumns=True
        )
        .filter(F.col("problem").isNotNull())
        .select(
            surrogate_key,
            "problem",
            business_key,
            F.when(F.col("problem").isin("overlap", "gap"), covered_until).alias(
                "covered_until"
            ),
        )
    )


def account_dim_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report malformed versions, overlaps, gaps and multiple open versions of an account."""
    versions_df = ParquetSources(spark, source_dir).table("ac_ar_dim")
    return find_version_violations(versions_df, "ac_ar_dim_id", "ac_nbr")


def link_type_validity_counts(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Count links by type under each of the three validity rules used by the loads."""
    sources = ParquetSources(spark, source_dir)
    type_text = decode_link_type(LOADED_LINK_TYPES, otherwise="OTHER").alias(
        "type_text"
    )
    links_df = union_all(
        sources.table(name).select(
            F.lit(name).alias("table_nm"), type_text, "eff_dt", "end_dt"
        )
        for name in ("ipx_rltnp", "arx_rltnp")
    )
    return links_df.groupBy("table_nm", "type_text").agg(
        F.count("*").alias("links"),
        F.count_if(is_valid_on(day)).alias("valid_links"),
        F.count_if(is_valid_on_inclusive(day)).alias("inclusive_links"),
        F.count_if(is_open_on(day)).alias("open_links"),
    )


def _count_foreign_key_values(sources: Sources, dates: Sequence[date]) -> DataFrame:
    """Count referencing ``rows`` per date, check and value, flagging values found in the target."""
    balances_df = sources.snapshots("ar_tvr_smy", dates)
    checks = {
        "balance_account": (balances_df, "ar_id", "ar"),
        "balance_currency": (balances_df, "ccy_id", "ccy"),
        "customer_party": (sources.snapshots("cst", dates), "cst_id", "ip"),
        "customer_unit": (
            get_party_links(sources, dates, LinkType.CUSTOMER_UNIT),
            "obj_ip_id",
            "ou",
        ),
        "account_product": (
            get_account_links(sources, dates, LinkType.MAIN_PRODUCT),
            "obj_id",
            "pd",
        ),
        "account_customer": (
            get_account_links(sources, dates, LinkType.HOLDER),
            "obj_id",
            "cst",
        ),
        "account_unit": (
            get_account_links(sources, dates, LinkType.BOOKING_UNIT),
            "obj_id",
            "ou",
        ),
    }

    def select_key_values(
        check_name: str, df: DataFrame, key_col: str, in_target: bool
    ) -> DataFrame:
        columns = ["snap_dt", F.lit(check_name), key_col, F.lit(in_target)]
        return df.select(columns).toDF(*CHECK_DATE_KEY, "value", "in_target")

    # Both sides of all checks share one aggregation, which is not affected by hot keys. The
    # calendar adds uncounted placeholder rows so that checks with no input are still reported.
    calendar_df = balances_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(date_array(dates)).alias("snap_dt"),
        F.lit(None).cast("string").alias("value"),
        F.lit(True).alias("in_target"),
    )
    key_dfs = [calendar_df.withColumn("check_nm", F.explode(F.lit(list(checks))))]
    for check_name, (source_df, foreign_key, target_table) in checks.items():
        target_df = sources.snapshots(target_table, dates)
        key_dfs.append(
            select_key_values(check_name, source_df, foreign_key, in_target=False)
        )
        key_dfs.append(
            select_key_values(
                check_name, target_df, SNAPSHOT_COLUMNS[target_table][0], in_target=True
            )
        )
    return (
        union_all(key_dfs)
        .groupBy(*CHECK_DATE_KEY, "value")
        .agg(
            F.count_if(~F.col("in_target")).alias("rows"),
            F.bool_or("in_target").alias("found"),
        )
    )


def reference_orphan_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count foreign keys missing from the same day's target snapshot, per date and check.

    The orphaned IDs are written to ``unresolved_ids``.
    """
    sources = ParquetSources(spark, source_dir)
    dates = sources.dates("ar_tvr_smy")
    value = F.col("value")
    results_df = materialize(
        _count_foreign_key_values(sources, dates)
        .groupBy(
            *CHECK_DATE_KEY,
            value.isNull().alias("is_null"),
            F.when(~F.col("found"), value).alias("orphan_id"),
        )
        .agg(F.sum("rows").alias("rows"))
    )
    is_orphan = F.col("orphan_id").isNotNull()
    Warehouse(spark, warehouse_dir).store(
        "unresolved_ids", results_df.filter(is_orphan).drop("is_null")
    )
    return results_df.groupBy(*CHECK_DATE_KEY).agg(
        F.sum("rows").alias("checked_rows"),
        F.sum(F.when(F.col("is_null"), F.col("rows")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(is_orphan, F.col("rows")).otherwise(0)).alias("orphan_rows"),
        F.count("orphan_id").alias("orphan_ids"),
    )


def balance_rate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find balances whose implied exchange rate deviates from their currency's daily median."""
    currency_date_key = ["snap_dt", "ccy_id"]
    foreign_amount = F.col("cls_bal_fcy")
    local_amount = F.col("cls_bal_lcy")
    rates_df = (
        ParquetSources(spark, source_dir)
        .table("ar_tvr_smy")
        .select("sub_ac_id", *currency_date_key, foreign_amount, local_amount)
        .dropna()
        .filter(F.abs(foreign_amount) >= MIN_AUDITED_AMOUNT)
        .withColumn(
            "implied_rate",
            F.try_divide(local_amount.cast("double"), foreign_amount.cast("double")),
        )
    )
    median_rates_df = materialize(
        exact_median(rates_df, currency_date_key, "implied_rate", "usual_rate")
    )
    deviation = F.abs(F.col("implied_rate") - F.col("usual_rate"))
    return (
        join_small(rates_df, median_rates_df, currency_date_key, "inner")
        .filter(deviation > RATE_TOLERANCE * F.abs("usual_rate"))
        .select(*rates_df.columns, "usual_rate")
    )
