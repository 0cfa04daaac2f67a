"""Reports on customer holdings, rankings and status transitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import sum_amounts
from starloom.functions.dates import DEFAULT_LOAD_DATE, previous_load_date
from starloom.functions.link_types import LinkType
from starloom.operators.bitsets import assign_bit_positions, pack_bitsets
from starloom.operators.scd2 import with_previous
from starloom.operators.skew import join_small, disable_broadcast
from starloom.operators.snapshots import get_latest_per_key
from starloom.plans.accounts import (
    ACCOUNT_DATE_KEY,
    aggregate_account_balances,
    get_links_for_role,
    get_party_links,
    join_account_holders,
)
from starloom.scratch import create_result_scratch
from starloom.sources.catalog import ParquetSources, Sources

TOP_N = 10
# Each unit's customers are ranked within this many hash buckets before the final ranking.
NUM_RANKING_BUCKETS = 256
# Dividing this type yields shares with 16 decimal places, whose sum is independent of row order.
_ALLOCATED_AMOUNT_TYPE = "decimal(24,2)"


def customer_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's daily account count, product count, deposits and debts.

    Joint account balances are split equally, so customer amounts sum to the bank's total.
    """
    sources = ParquetSources(spark, source_dir)
    dates = sources.dates("ar_tvr_smy")
    is_counted = F.col("counted")
    share = F.col("share")
    partial_totals = (
        join_account_holders(sources, dates, _compute_holder_shares(sources, dates))
        .groupBy("snap_dt", "cst_id", "word")
        .agg(
            F.count_if(is_counted).alias("accounts"),
            F.count_if(is_counted & F.col("joint")).alias("joint_accounts"),
            F.bit_count(F.bit_or("bits")).alias("products"),
            F.sum(F.when(is_counted & (share > 0), share).otherwise(0)).alias(
                "deposit_lcy"
            ),
            F.sum(F.when(is_counted & (share < 0), -share).otherwise(0)).alias(
                "debt_lcy"
            ),
        )
    )
    return partial_totals.groupBy("snap_dt", "cst_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("accounts", "joint_accounts", "products")
        ),
        *(
            F.sum(name).cast("double").alias(name)
            for name in ("deposit_lcy", "debt_lcy")
        ),
    )


def _compute_holder_shares(sources: Sources, dates: Sequence[date]) -> DataFrame:
    """Return the per-holder balance ``share`` and product bitset for each account and date.

    There is one row per bitset word, and nearly always just one word. Only the first is flagged
    as ``counted``, to avoid double counting.
    """
    holder_counts = (
        get_links_for_role(sources, dates, "cst_id")
        .distinct()
        .groupBy(*ACCOUNT_DATE_KEY)
        .count()
    )
    products = get_links_for_role(sources, dates, "pd_id")
    product_bitsets = pack_bitsets(
        products, ACCOUNT_DATE_KEY, assign_bit_positions(products, "pd_id")
    )
    is_first_word = (
        F.row_number().over(Window.partitionBy(*ACCOUNT_DATE_KEY).orderBy("word")) == 1
    )
    return (
        aggregate_account_balances(sources.table("ar_tvr_smy"))
        .join(disable_broadcast(holder_counts), ACCOUNT_DATE_KEY)
        .join(disable_broadcast(product_bitsets), ACCOUNT_DATE_KEY, "left")
        .select(
            *ACCOUNT_DATE_KEY,
            "word",
            F.coalesce("bits", F.lit(0)).alias("bits"),
            is_first_word.alias("counted"),
            (F.col("count") > 1).alias("joint"),
            (F.col("balance_lcy").cast(_ALLOCATED_AMOUNT_TYPE) / F.col("count")).alias(
                "share"
            ),
        )
    )


def get_primary_units(sources: Sources, dates: Sequence[date]) -> DataFrame:
    """Return the lowest linked unit ID for each customer and date."""
    links = get_party_links(sources, dates, LinkType.CUSTOMER_UNIT).dropna(
        subset=["obj_ip_id"]
    )
    grouped_links = links.groupBy(F.col("sbj_ip_id").alias("cst_id"), "snap_dt")
    return grouped_links.agg(F.min("obj_ip_id").alias("ou_id"))


def top_customers_per_unit(
    spark: SparkSession, source_dir: str, places: int = TOP_N
) -> DataFrame:
    """Rank each unit's top customers by daily balance. Joint accounts count in full for each holder.

    One unit can have a large share of all customers, so ranking starts within hash buckets to
    mitigate skew.
    """
    sources = ParquetSources(spark, source_dir)
    dates = sources.dates("ar_tvr_smy")
    customers = (
        join_account_holders(
            sources, dates, aggregate_account_balances(sources.table("ar_tvr_smy"))
        )
        .groupBy("cst_id", "snap_dt")
        .agg(sum_amounts("balance_lcy").alias("balance_lcy"))
        .join(
            disable_broadcast(get_primary_units(sources, dates)), ["cst_id", "snap_dt"]
        )
    )
    rank_order = [F.desc("balance_lcy"), F.asc("cst_id")]
    bucket_window = Window.partitionBy("snap_dt", "ou_id", "heat")
    unit_window = Window.partitionBy("snap_dt", "ou_id")
    candidates = (
        customers.withColumn(
            "heat", F.pmod(F.xxhash64("cst_id"), F.lit(NUM_RANKING_BUCKETS))
        )
        .withColumn(
            "heat_place", F.row_number().over(bucket_window.orderBy(*rank_order))
        )
        .withColumn("heat_size", F.count("*").over(bucket_window))
        .filter(F.col("heat_place") <= places)
    )
    unit_customer_count = F.sum(
        F.when(F.col("heat_place") == 1, F.col("heat_size"))
    ).over(unit_window)
    return candidates.select(
        "snap_dt",
        "ou_id",
        F.row_number().over(unit_window.orderBy(*rank_order)).alias("place"),
        "cst_id",
        "balance_lcy",
        unit_customer_count.alias("unit_customers"),
    ).filter(F.col("place") <= places)


def customer_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers for each status transition between consecutive snapshots."""
    sources = ParquetSources(spark, source_dir)
    keys = ["cst_id", "snap_dt"]
    order_cols = ["ld_ts", "cst_lcs_tp_id"]
    statuses = get_latest_per_key(
        sources.table("cst").select(*keys, *order_cols).dropna(), keys, order_cols
    )
    previous_date = previous_load_date(F.col("snap_dt"), sources.dates("cst"))
    from_status_total = F.sum("customers").over(
        Window.partitionBy("snap_dt", "from_status")
    )
    return (
        with_previous(statuses, "cst_id", ["snap_dt", "cst_lcs_tp_id"], ["snap_dt"])
        .filter(F.col("previous.snap_dt") == previous_date)
        .groupBy(
            "snap_dt",
            F.col("previous.cst_lcs_tp_id").alias("from_status"),
            F.col("cst_lcs_tp_id").alias("to_status"),
        )
        .agg(F.count("*").alias("customers"))
        .withColumn("share", F.col("customers") / from_status_total)
    )


def _build_product_baskets(sources: Sources, day: date) -> DataFrame:
    """Return each distinct set of held products as a sorted ``basket``, with its customer count."""
    products = get_links_for_role(sources, [day], "pd_id")
    bit_positions = assign_bit_positions(products, "pd_id")
    basket_bitsets = (
        join_account_holders(
            sources, [day], pack_bitsets(products, ACCOUNT_DATE_KEY, bit_positions)
        )
        .groupBy("cst_id", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("cst_id")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("packed"))
        .groupBy("packed")
        .agg(F.count("*").alias("customers"), F.min("cst_id").alias("basket_id"))
    )
    bitset_words = basket_bitsets.select("basket_id", "customers", F.inline("packed"))
    return (
        join_small(bitset_words, bit_positions, ["word"], "inner")
        .filter(F.col("bits").bitwiseAND(F.col("bit")) != 0)
        .groupBy("basket_id", "customers")
        .agg(F.sort_array(F.collect_list("pd_id")).alias("basket"))
        .drop("basket_id")
    )


def product_pair_holdings(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Compute the customer count and lift for each pair of products held together.

    To avoid generating pairs per customer, identical baskets are aggregated into weighted rows,
    as are identical basket suffixes. Only those suffixes are exploded into pairs. Basket size is
    bounded by the number of products, regardless of how many accounts a customer has.
    """
    sources = ParquetSources(spark, source_dir)
    basket = F.col("basket")
    customer_count = F.sum("customers").alias("customers")
    scratch = create_result_scratch(spark)
    baskets, total_customers = scratch.keep_measured(
        _build_product_baskets(sources, day), F.sum("customers")
    )
    pairs = (
        baskets.select("*", F.posexplode(basket).alias("at", "pd_id_a"))
        .groupBy(
            "pd_id_a", F.slice(basket, F.col("at") + 2, F.size(basket)).alias("ending")
        )
        .agg(customer_count)
        .select("pd_id_a", F.explode("ending").alias("pd_id_b"), "customers")
        .groupBy("pd_id_a", "pd_id_b")
        .agg(F.sum("customers").alias("customers_both"))
    )
    holder_counts = (
        baskets.withColumn("pd_id", F.explode(basket))
        .groupBy("pd_id")
        .agg(customer_count)
    )
    for side in "ab":
        pairs = pairs.join(
            holder_counts.toDF(f"pd_id_{side}", f"customers_{side}"), f"pd_id_{side}"
        )
    lift_numerator = F.col("customers_both").cast("double") * F.lit(total_customers)
    return pairs.select(
        *("pd_id_a", "pd_id_b", "customers_both", "customers_a", "customers_b"),
        (lift_numerator / F.col("customers_a") / F.col("customers_b")).alias("lift"),
    )
