"""Dry run of the row validation applied by the dimension loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.snapshots import union_all
from starloom.plans.dimensions.loader import get_rejected_rows
from starloom.plans.dimensions.specs import DIMENSION_JOBS, Dimension
from starloom.scratch import materialize
from starloom.sources.catalog import ParquetSources


def dim_reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows and keys each dimension job would reject, by date and reason, without loading."""
    sources = ParquetSources(spark, source_dir)

    def get_job_rejects(job_name: str, dimension: Dimension) -> DataFrame:
        candidates_df = dimension.candidates(sources, sources.dates(dimension.source))
        rejected_keys_df = candidates_df.select(
            dimension.key, "snap_dt", "reason"
        ).dropna()
        rejected_df = get_rejected_rows(
            dimension, sources.table(dimension.source), materialize(rejected_keys_df)
        )
        key = F.col(dimension.source_key).alias("key")
        return rejected_df.select(
            F.lit(job_name).alias("job_nm"), "snap_dt", "reason", key
        )

    all_rejected_df = union_all(
        get_job_rejects(job_name, dimension)
        for job_name, dimension in DIMENSION_JOBS.items()
    )
    return all_rejected_df.groupBy("job_nm", "snap_dt", "reason").agg(
        F.count("*").alias("rejected_rows"),
        F.count_distinct("key").alias("rejected_keys"),
    )
