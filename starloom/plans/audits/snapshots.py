"""Pre-load data quality checks on the daily entity snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import (
    is_late_arriving,
    date_array,
    date_key,
    date_position,
    parse_date,
)
from starloom.functions.digests import row_fingerprint
from starloom.operators.skew import join_small
from starloom.operators.snapshots import union_all
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.schemas import SNAPSHOT_COLUMNS
from starloom.sources.warehouse import Warehouse

TABLE_DATE_KEY = ["table_nm", "snap_dt"]
# Tables that grow with the bank's business and are monitored for key churn.
CHURN_TABLES = ("cst", "ip", "ar", "ri")
# The column that the fact load uses for each entity's dimension lookup.
LOOKUP_CODE_COLUMNS = {
    "cst": "unq_id_in_src_stm",
    "pd": "unq_id_in_src_stm",
    "ou": "ou_code",
    "ar": "unq_id_in_src_stm",
}
FINGERPRINT_COLUMNS = ("cst_id", "unq_id_in_src_stm", "cst_tp_id", "cst_lcs_tp_id")


def normalize_snapshot(sources: Sources, table_name: str) -> DataFrame:
    """Project a snapshot table to the common schema, with a ``key`` and a ``content`` array."""
    key_col, *content_cols = SNAPSHOT_COLUMNS[table_name]
    return sources.table(table_name).select(
        F.lit(table_name).alias("table_nm"),
        "snap_dt",
        F.col(key_col).alias("key"),
        F.array(*content_cols).alias("content"),
        "ld_ts",
    )


def source_key_gate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate business keys and report pass or fail for each table and snapshot date.

    A schema mismatch fails immediately. Late-arriving rows and rows with a null, duplicate or
    conflicting key are written to ``source_offenders`` along with the reason.
    """
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for table_name in SNAPSHOT_COLUMNS:
        sources.check(table_name)
    snapshots_df = union_all(
        normalize_snapshot(sources, table_name) for table_name in SNAPSHOT_COLUMNS
    )

    grouped_by_key = snapshots_df.dropna(subset=["key"]).groupBy(*TABLE_DATE_KEY, "key")
    key_counts_df = grouped_by_key.agg(
        F.count("*").alias("copies"),
        (F.min("content") != F.max("content")).alias("conflicting"),
    )
    duplicate_keys_df = warehouse.store(
        "source_repeated_keys", key_counts_df.filter(F.col("copies") > 1)
    )
    warehouse.store(
        "source_offenders", _find_invalid_rows(snapshots_df, duplicate_keys_df)
    )
    return _summarize_quality_checks(snapshots_df, duplicate_keys_df)


def _find_invalid_rows(
    snapshots_df: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.col("conflicting"), "conflicting_key")
        .when(F.col("copies") > 1, "repeated_key")
        .when(is_late_arriving(), "late")
    )
    joined_df = join_small(
        snapshots_df, duplicate_keys_df, [*TABLE_DATE_KEY, "key"], "left"
    )
    return joined_df.select(*snapshots_df.columns, reason.alias("reason")).dropna(
        subset=["reason"]
    )


def _summarize_quality_checks(
    snapshots_df: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Summarize key quality per table and date.

    Distinct key counts are derived from the few duplicate keys to avoid shuffling the rows again.
    """
    row_stats_df = snapshots_df.groupBy(*TABLE_DATE_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("key").isNull()).alias("null_key_rows"),
        F.count_if(is_late_arriving()).alias("late_rows"),
    )
    duplicate_stats_df = duplicate_keys_df.groupBy(*TABLE_DATE_KEY).agg(
        F.count("*").alias("repeated_keys"),
        F.count_if("conflicting").alias("conflicting_keys"),
        F.sum(F.col("copies") - 1).alias("extra_rows"),
    )
    distinct_keys = F.col("row_count") - F.col("null_key_rows") - F.col("extra_rows")
    passed = (F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0)
    return (
        row_stats_df.join(duplicate_stats_df, TABLE_DATE_KEY, "left")
        .fillna(0)
        .select(
            *row_stats_df.columns,
            distinct_keys.alias("distinct_keys"),
            "repeated_keys",
            "conflicting_keys",
            passed.alias("passed"),
        )
    )


def compute_key_churn(sources: Sources, table_name: str) -> DataFrame:
    """Compute key churn counts between consecutive snapshots of a table.

    A key has changed on a date if any of its distinct rows appears or disappears on that date.
    Tracking each distinct row compares row sets exactly while collecting only sets of dates.
    """
    dates = sources.dates(table_name)
    positions = F.col("places")
    position = F.col("place")
    in_current = F.array_contains(positions, position)
    in_previous = F.array_contains(positions, position - 1)
    current_and_next_positions = F.array_union(
        positions, F.transform(positions, lambda pos: pos + 1)
    )
    key_history_df = (
        normalize_snapshot(sources, table_name)
        .groupBy("key", "content")
        .agg(F.collect_set(date_position(F.col("snap_dt"), dates)).alias("places"))
        .withColumn("place", F.explode(current_and_next_positions))
        .groupBy("key")
        .agg(
            F.collect_set(F.when(in_current, position)).alias("places"),
            F.collect_set(F.when(in_current != in_previous, position)).alias("turns"),
        )
    )
    has_changed = F.array_contains("turns", position)
    churn_conditions = {
        "new_keys": in_current & ~in_previous,
        "returned_keys": in_current
        & ~in_previous
        & (position > F.array_min(positions)),
        "vanished_keys": in_previous & ~in_current,
        "changed_keys": in_current & in_previous & has_changed,
        "unchanged_keys": in_current & in_previous & ~has_changed,
    }
    # Null keys are kept until this point so that a date with only null keys is still reported.
    has_key = F.col("key").isNotNull()
    return (
        key_history_df.withColumn("place", F.explode(current_and_next_positions))
        .filter(position.between(2, len(dates)))
        .groupBy(
            F.lit(table_name).alias("table_nm"),
            F.get(date_array(dates), position - 1).alias("snap_dt"),
            F.get(date_array(dates), position - 2).alias("prev_dt"),
        )
        .agg(
            *(
                F.count_if(has_key & condition).alias(metric)
                for metric, condition in churn_conditions.items()
            )
        )
    )


def snapshot_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, returned, vanished, changed and unchanged keys to detect broken extracts."""
    sources = ParquetSources(spark, source_dir)
    return union_all(
        compute_key_churn(sources, table_name) for table_name in CHURN_TABLES
    )


def shared_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find codes shared by several entities on one date, which fan out or misassign fact rows."""
    sources = ParquetSources(spark, source_dir)
    entity_codes_df = union_all(
        sources.table(table_name).select(
            F.lit(table_name).alias("table_nm"),
            "snap_dt",
            F.col(code_col).alias("code"),
            F.col(SNAPSHOT_COLUMNS[table_name][0]).alias("id"),
        )
        for table_name, code_col in LOOKUP_CODE_COLUMNS.items()
    )
    first_shared_date = F.min("snap_dt").over(Window.partitionBy("table_nm", "code"))
    return (
        entity_codes_df.dropna()
        .distinct()
        .groupBy(*TABLE_DATE_KEY, "code")
        .agg(
            F.count("*").alias("id_count"),
            F.min("id").alias("least_id"),
            F.max("id").alias("greatest_id"),
        )
        .filter(F.col("id_count") > 1)
        .withColumn("first_shared_dt", first_shared_date)
    )


def customer_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint each distinct customer row and flag fingerprint collisions."""
    rows_per_fingerprint = F.count("*").over(Window.partitionBy("fingerprint"))
    return (
        ParquetSources(spark, source_dir)
        .table("cst")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "fingerprint",
            row_fingerprint([F.col(name) for name in FINGERPRINT_COLUMNS]),
        )
        .select(
            *FINGERPRINT_COLUMNS,
            "fingerprint",
            "row_count",
            (rows_per_fingerprint > 1).alias("ambiguous"),
        )
    )


def customer_lifetime_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse customer start and end dates, derive date keys and report each row's first violation."""
    start = F.col("eff_cst_date")
    end = F.col("end_cst_date")
    start_text = F.col("eff_cst_dt")
    end_text = F.col("end_cst_dt")

    def is_unparseable(text: Column, parsed: Column) -> Column:
        return text.isNotNull() & parsed.isNull()

    violation = (
        F.when(is_unparseable(start_text, start), "bad_start")
        .when(is_unparseable(end_text, end), "bad_end")
        .when(start_text.isNull(), "missing_start")
        .when(end < start, "inverted")
    )
    return (
        ParquetSources(spark, source_dir)
        .table("cst")
        .withColumns(
            {
                "eff_cst_date": parse_date(start_text),
                "end_cst_date": parse_date(end_text),
            }
        )
        .select(
            *("cst_id", "snap_dt", start, end),
            date_key(start).alias("eff_date_key"),
            date_key(end).alias("end_date_key"),
            violation.alias("problem"),
        )
    )
