"""Reports on balances by unit, product, currency and time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import sum_amounts
from starloom.functions.dates import date_position, next_load_date
from starloom.operators.scd2 import with_previous
from starloom.operators.snapshots import get_latest_per_key
from starloom.plans.accounts import (
    ACCOUNT_DATE_KEY,
    aggregate_account_balances,
    get_primary_links,
)
from starloom.sources.catalog import ParquetSources

# A balance that is unchanged for this many consecutive load dates is reported as idle.
MIN_IDLE_DATES = 5


def get_latest_daily_balances(balances: DataFrame, amount_col: str) -> DataFrame:
    """Return the latest non-null ``amount_col`` per sub-account and date, taking the largest on ties.

    Deduplicating ensures that a window over a sub-account has at most one row per date.
    """
    keys = ["sub_ac_id", "snap_dt"]
    order_cols = ["ld_ts", amount_col]
    non_null_balances = balances.select(*keys, *order_cols).filter(
        F.col(amount_col).isNotNull()
    )
    return get_latest_per_key(non_null_balances, keys, order_cols).drop("ld_ts")


def balance_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate daily balances by every combination of booking unit, product and currency.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for unit, 2 for product and 1 for
    currency. An account has one unit and one product, so distinct account counts are additive over
    both. Across currencies, each account is counted only under its first currency. This lets the
    cube run on small, pre-aggregated totals.
    """
    sources = ParquetSources(spark, source_dir)
    dimensions = ["ou_id", "pd_id", "ccy_id"]
    links = get_primary_links(sources, sources.dates("ar_tvr_smy"), "ou_id", "pd_id")
    is_first_currency = (
        F.row_number().over(Window.partitionBy(*ACCOUNT_DATE_KEY).orderBy("ccy_id"))
        == 1
    )
    base_totals = (
        aggregate_account_balances(sources.table("ar_tvr_smy"), "ccy_id")
        .join(links, ACCOUNT_DATE_KEY, "left")
        .withColumn("counted_account", F.when(is_first_currency, F.col("ar_id")))
        .groupBy("snap_dt", *dimensions)
        .agg(
            F.sum("balance_rows").alias("balance_rows"),
            F.count("ar_id").alias("positions"),
            F.count("counted_account").alias("accounts"),
            sum_amounts("balance_lcy").alias("balance_lcy"),
        )
    )
    is_currency_rollup = F.grouping("ccy_id") == 1
    cube = base_totals.cube("snap_dt", *dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("balance_rows").alias("balance_rows"),
        F.when(is_currency_rollup, F.sum("accounts"))
        .otherwise(F.sum("positions"))
        .alias("accounts"),
        sum_amounts("balance_lcy").alias("balance_lcy"),
    )
    return cube.filter(F.col("snap_dt").isNotNull()).select(
        "snap_dt", "rolled_up", *dimensions, "balance_rows", "accounts", "balance_lcy"
    )


def balance_as_was_as_is(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each unit's balances by historical (as-was) and current (as-is) account assignment."""
    sources = ParquetSources(spark, source_dir)
    dates = sources.dates("ar_tvr_smy")
    as_was_links = get_primary_links(sources, dates, "ou_id").withColumnRenamed(
        "ou_id", "then"
    )
    as_is_links = get_primary_links(sources, dates[-1:], "ou_id").select(
        "ar_id", F.col("ou_id").alias("now")
    )
    unit_balances = (
        aggregate_account_balances(sources.table("ar_tvr_smy"))
        .join(as_was_links, ACCOUNT_DATE_KEY, "left")
        .join(as_is_links, "ar_id", "left")
        .groupBy("snap_dt", "then", "now")
        .agg(sum_amounts("balance_lcy").alias("amount"))
        .withColumn("moved", ~F.col("then").eqNullSafe(F.col("now")))
        .unpivot(["snap_dt", "amount", "moved"], ["then", "now"], "view", "ou_id")
    )
    is_historical = F.col("view") == "then"
    is_reassigned = F.col("moved")
    conditions = {
        "as_was_lcy": is_historical,
        "as_is_lcy": ~is_historical,
        "moved_out_lcy": is_historical & is_reassigned,
        "moved_in_lcy": ~is_historical & is_reassigned,
    }
    return unit_balances.groupBy("snap_dt", "ou_id").agg(
        *(
            sum_amounts(F.when(condition, F.col("amount"))).alias(name)
            for name, condition in conditions.items()
        )
    )


def balance_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sub-account's closing, minimum, maximum and average daily balance per month.

    Each balance is carried forward until the next and weighted by the days it covers in each
    month, so weekends and missing dates count without generating a row per day.
    """
    balances = get_latest_daily_balances(
        ParquetSources(spark, source_dir).table("ar_tvr_smy"), "cls_bal_lcy"
    )
    amount = F.col("cls_bal_lcy")
    valid_from = F.col("snap_dt")
    valid_to = F.col("last_day")
    next_date = F.lead("snap_dt").over(
        Window.partitionBy("sub_ac_id").orderBy("snap_dt")
    )
    max_month_offset = _month_index(valid_to) - _month_index(valid_from)
    month = F.col("month_start")
    covered_days = (
        F.date_diff(F.least(valid_to, F.last_day(month)), F.greatest(valid_from, month))
        + 1
    )
    return (
        balances.withColumn(
            "last_day", F.coalesce(F.date_sub(next_date, 1), valid_from)
        )
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn(
            "month_start", F.add_months(F.trunc(valid_from, "month"), "months_on")
        )
        .groupBy("sub_ac_id", "month_start")
        .agg(
            F.sum(covered_days).cast("int").alias("covered_days"),
            F.max_by(amount, valid_from).alias("closing_lcy"),
            F.min(amount).alias("min_lcy"),
            F.max(amount).alias("max_lcy"),
            (F.sum(amount * covered_days).cast("double") / F.sum(covered_days)).alias(
                "avg_daily_lcy"
            ),
        )
    )


def _month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def balance_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each currency's balance change between load dates by type of position movement.

    Each balance is both the closing balance for its date and the opening balance for the next,
    so a single aggregation pairs the two dates for each account and currency.
    """
    sources = ParquetSources(spark, source_dir)
    dates = sources.dates("ar_tvr_smy")
    is_opening = F.col("carried")
    day = F.col("snap_dt")
    amount = F.coalesce("cls_bal_lcy", F.lit(0))
    positions = (
        sources.table("ar_tvr_smy")
        .dropna(subset=["ar_id", "ccy_id"])
        .withColumn("carried", F.explode(F.lit([False, True])))
        .withColumn(
            "snap_dt", F.when(is_opening, next_load_date(day, dates)).otherwise(day)
        )
        .filter(day.isin(dates[1:]))
        .groupBy("snap_dt", "ccy_id", "ar_id")
        .agg(
            F.sum(F.when(is_opening, amount)).alias("old"),
            F.sum(F.when(~is_opening, amount)).alias("new"),
        )
    )
    opening, closing = F.col("old"), F.col("new")
    return positions.groupBy("snap_dt", "ccy_id").agg(
        sum_amounts(opening).alias("opening_lcy"),
        F.count_if(opening.isNull()).alias("opened"),
        sum_amounts(F.when(opening.isNull(), closing)).alias("opened_lcy"),
        F.count_if(closing.isNull()).alias("closed"),
        sum_amounts(F.when(closing.isNull(), opening)).alias("closed_lcy"),
        sum_amounts(F.when(closing > opening, closing - opening)).alias("increase_lcy"),
        sum_amounts(F.when(closing < opening, opening - closing)).alias("decrease_lcy"),
        sum_amounts(closing).alias("closing_lcy"),
    )


def currency_revaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each currency's daily position, with its change split into rate and volume effects."""
    balance_fcy = F.col("cls_bal_fcy")
    balance_lcy = F.col("cls_bal_lcy")
    gross_rate = F.try_divide(
        F.sum(F.abs(balance_lcy)).cast("double"),
        F.sum(F.abs(balance_fcy)).cast("double"),
    )
    positions = (
        ParquetSources(spark, source_dir)
        .table("ar_tvr_smy")
        .dropna(subset=["ccy_id", "cls_bal_fcy", "cls_bal_lcy"])
        .groupBy("ccy_id", "snap_dt")
        .agg(
            sum_amounts(balance_fcy).alias("position_fcy"),
            sum_amounts(balance_lcy).alias("position_lcy"),
            gross_rate.alias("rate"),
        )
    )
    previous = F.col("previous")
    rate_change = F.col("rate") - previous["rate"]
    volume_change = F.col("position_fcy") - previous["position_fcy"]
    lagged_positions = with_previous(
        positions, "ccy_id", ["snap_dt", "position_fcy", "rate"], ["snap_dt"]
    )
    return lagged_positions.select(
        "ccy_id",
        "snap_dt",
        previous["snap_dt"].alias("prev_dt"),
        "position_fcy",
        "position_lcy",
        "rate",
        (previous["position_fcy"].cast("double") * rate_change).alias("rate_effect"),
        (volume_change.cast("double") * F.col("rate")).alias("volume_effect"),
    )


def idle_balance_streaks(
    spark: SparkSession, source_dir: str, least_dates: int = MIN_IDLE_DATES
) -> DataFrame:
    """Find streaks of consecutive load dates where a sub-account's non-zero balance is unchanged."""
    sources = ParquetSources(spark, source_dir)
    dates = sources.dates("ar_tvr_smy")
    streak_keys = ["sub_ac_id", "cls_bal_fcy"]
    # Gaps and islands: date position minus row number is constant across consecutive load dates.
    row_number = F.row_number().over(
        Window.partitionBy(*streak_keys).orderBy("snap_dt")
    )
    return (
        get_latest_daily_balances(sources.table("ar_tvr_smy"), "cls_bal_fcy")
        .filter(F.col("cls_bal_fcy") != 0)
        .withColumn("place", date_position(F.col("snap_dt"), dates))
        .withColumn("streak", F.col("place") - row_number)
        .groupBy(*streak_keys, "streak")
        .agg(
            F.min("snap_dt").alias("first_dt"),
            F.max("snap_dt").alias("last_dt"),
            F.count("*").cast("int").alias("load_dates"),
            (F.max("place") == len(dates)).alias("ongoing"),
        )
        .filter(F.col("load_dates") >= least_dates)
        .select(
            "sub_ac_id", "first_dt", "last_dt", "load_dates", "cls_bal_fcy", "ongoing"
        )
    )
