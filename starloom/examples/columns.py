"""Example jobs for the column functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import cast_measure
from starloom.functions.dates import date_key, format_timestamp, parse_date
from starloom.functions.digests import (
    FINGERPRINT_SEPARATOR,
    classification_id,
    concat_separated,
    concat_strings,
    to_string_or_default,
    row_fingerprint,
    sha256_hex,
)
from starloom.sources.catalog import ParquetSources


def hash_party_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash party names so extracts can be compared without exposing the names."""
    parties = ParquetSources(spark, source_dir).table("ip")
    return parties.select(
        "ip_id", "snap_dt", sha256_hex(F.col("ip_nm")).alias("name_digest")
    )


def customer_profile_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concatenate each customer row's type, legal form and status, skipping nulls."""
    columns = [F.col(name) for name in ("cst_tp_id", "cst_tp", "cst_lcs_tp_id")]
    profile = concat_separated(FINGERPRINT_SEPARATOR, columns).alias("profile")
    return (
        ParquetSources(spark, source_dir)
        .table("cst")
        .select("cst_id", "snap_dt", profile)
    )


def balance_position_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a composite id from each balance's account and currency; null if either is null."""
    position_id = concat_strings([F.col("ar_id"), F.lit("|"), F.col("ccy_id")]).alias(
        "position_id"
    )
    balances = ParquetSources(spark, source_dir).table("ar_tvr_smy")
    return balances.select("sub_ac_id", "snap_dt", position_id)


def account_versions_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast each version's account number and dates to strings, with a placeholder for nulls."""
    string_columns = {
        name: to_string_or_default(F.col(name))
        for name in ("ac_nbr", "eff_dt", "end_dt")
    }
    return (
        ParquetSources(spark, source_dir).table("ac_ar_dim").withColumns(string_columns)
    )


def account_version_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint each account version, ignoring the surrogate key so duplicates match."""
    fingerprint = row_fingerprint(
        [F.col(name) for name in ("ac_nbr", "eff_dt", "end_dt")]
    )
    versions = ParquetSources(spark, source_dir).table("ac_ar_dim")
    return versions.select("ac_ar_dim_id", fingerprint.alias("fingerprint"))


def customer_type_classifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count and classification id of each customer type in use."""
    customers = ParquetSources(spark, source_dir).table("cst")
    type_counts = customers.groupBy("cst_tp_id").agg(F.count("*").alias("row_count"))
    return type_counts.withColumn(
        "cl_id", classification_id(F.lit("CST_TP"), F.col("cst_tp_id"))
    )


def customer_start_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each customer row's start date from yyyy-MM-dd or yyyyMMdd."""
    raw_date = F.col("eff_cst_dt")
    start_date = F.coalesce(
        parse_date(raw_date), parse_date(raw_date, "yyyyMMdd")
    ).alias("start_dt")
    return (
        ParquetSources(spark, source_dir)
        .table("cst")
        .select("cst_id", "snap_dt", start_date)
    )


def balance_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count balance rows by report date key and arrival date key."""
    balances = ParquetSources(spark, source_dir).table("ar_tvr_smy")
    return balances.groupBy(
        date_key(F.col("snap_dt")).alias("rpt_dt_dim_id"),
        date_key(F.col("ld_ts").cast("date")).alias("ld_dt_dim_id"),
    ).agg(F.count("*").alias("balance_rows"))


def truncated_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each local-currency balance into its truncated fact measure and the remainder."""
    amount = F.col("cls_bal_lcy")
    truncated = cast_measure(amount)
    remainder = (amount - truncated).cast("decimal(3,2)").alias("lost_lcy")
    balances = ParquetSources(spark, source_dir).table("ar_tvr_smy")
    return balances.select(
        "sub_ac_id", "snap_dt", truncated.alias("whole_lcy"), remainder
    )


def observation_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first and last observation time per job and day, formatted to the second."""
    observations = ParquetSources(spark, source_dir).table("run_status")
    return observations.groupBy("job_nm", "etl_dt").agg(
        format_timestamp(F.min("seen_ts")).alias("first_seen"),
        format_timestamp(F.max("seen_ts")).alias("last_seen"),
    )
