"""Archive old balances and expired dimension versions that are no longer referenced.

Rows are written to the archive before they are removed from the live tables, and fact rows are
removed before their dimension versions. An interrupted run therefore loses no data, and a rerun
creates no duplicates.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.errors import ConfigurationError
from starloom.functions.dates import OPEN_END_DATE, date_key_of, parse_date
from starloom.operators.snapshots import union_all
from starloom.plans.dimensions.loader import load_pending_snapshots, get_dimension_table
from starloom.plans.dimensions.specs import DIMENSION_JOBS, Dimension
from starloom.plans.facts.balance import (
    ARCHIVED,
    FACT_DIMENSIONS,
    FACT_JOB,
    get_archive_cutoff,
    get_fact_table,
    load_star_schema,
    exclude_dates,
)
from starloom.scratch import Scratch
from starloom.sources.catalog import ParquetSources
from starloom.sources.files import HadoopFileSystem
from starloom.sources.sinks import (
    REPORT_DATE,
    merge_distinct,
    replace_report_dates,
    get_report_dates,
)
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_CUT_OFF = date(2022, 10, 5)


def archive_before(warehouse: Warehouse, archive: Warehouse, cutoff: date) -> None:
    """Archive report dates before ``cutoff``, except each month's last, and unreferenced versions.

    A dimension version is archived if it ended on or before ``cutoff`` and no live fact row
    references its key. The period before the cutoff is then closed: backfills and restatements skip
    it, and loads of its dates are rejected. The archive path is recorded in the warehouse so that
    erasures also apply to the archive.
    """
    if (
        _get_absolute_root(archive) == _get_absolute_root(warehouse)
        or cutoff >= OPEN_END_DATE
    ):
        raise ConfigurationError(
            "an archive needs a folder of its own and a cut-off in the past"
        )
    fact = get_fact_table(warehouse)
    month_ends = {(day.year, day.month): day for day in get_report_dates(fact)}.values()
    if dates := [
        day for day in get_report_dates(fact) if day < cutoff and day not in month_ends
    ]:
        replace_report_dates(
            get_fact_table(archive), fact.read(map(date_key_of, dates)), dates
        )
        fact = exclude_dates(fact, dates, ARCHIVED)
    archive_properties = {
        "archived_before": max(cutoff, get_archive_cutoff(fact)).isoformat(),
        "archives": sorted(
            {*fact.properties.get("archives", ()), _get_absolute_root(archive)}
        ),
    }
    if not archive_properties.items() <= fact.properties.items():
        fact.annotate(**archive_properties)
    run_concurrently(
        warehouse.spark,
        lambda dimension: _archive_versions(warehouse, archive, dimension, cutoff),
        FACT_DIMENSIONS,
    )


def list_archives(warehouse: Warehouse) -> list[Warehouse]:
    """Return the recorded archives that still exist, logging a warning for each missing one."""
    archives = []
    for root in get_fact_table(warehouse).properties.get("archives", ()):
        if HadoopFileSystem(warehouse.spark, root).is_folder(root):
            archives.append(Warehouse(warehouse.spark, root))
        else:
            logger.warning(
                "the archive %s is empty, or has been moved or deleted", root
            )
    return archives


def _get_absolute_root(warehouse: Warehouse) -> str:
    return HadoopFileSystem(warehouse.spark, warehouse.root).absolute(warehouse.root)


def _archive_versions(
    warehouse: Warehouse, archive: Warehouse, dimension: Dimension, cutoff: date
) -> None:
    table = get_dimension_table(warehouse, dimension)
    key = dimension.surrogate_key
    expired_df = table.read(
        end for end in table.partitions() if end <= cutoff.isoformat()
    )
    referenced_keys = get_fact_table(warehouse).read().select(key).distinct()
    with Scratch(warehouse.spark) as scratch:
        unreferenced_df = expired_df.join(referenced_keys, key, "left_anti")
        to_archive_df, partitions = scratch.keep_measured(
            unreferenced_df, F.collect_set("end_dt")
        )
        if partitions:
            merge_distinct(get_dimension_table(archive, dimension), to_archive_df)
            watermark = max(
                max(partitions).isoformat(),
                table.properties.get("archived_through", ""),
            )
            retained_df = table.read(partitions).join(to_archive_df, key, "left_anti")
            table.replace_partitions(
                retained_df, partitions, archived_through=watermark
            )


def _build_row_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the job name, business key and date of every fact and dimension row."""
    day = parse_date(F.format_string("%08d", REPORT_DATE), "yyyyMMdd")
    dfs = [
        get_fact_table(warehouse)
        .read()
        .select(F.lit(FACT_JOB), F.lit(None).cast("string"), day)
    ]
    dfs += [
        get_dimension_table(warehouse, dimension)
        .read()
        .select(F.lit(job), dimension.key, "eff_dt")
        for job, dimension in DIMENSION_JOBS.items()
        if dimension in FACT_DIMENSIONS
    ]
    return union_all(df.toDF("job_nm", "business_id", "row_dt") for df in dfs)


def warehouse_retention_archive(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = DEFAULT_CUT_OFF,
    archive_dir: str | None = None,
) -> DataFrame:
    """Load the star schema, archive data before ``day``, and count live and archived rows."""
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    archive = Warehouse(spark, archive_dir or warehouse.path("archive"))
    run_concurrently(
        spark,
        lambda dimension: load_pending_snapshots(warehouse, dimension, sources),
        FACT_DIMENSIONS,
    )
    load_star_schema(warehouse, sources)
    archive_before(warehouse, archive, day)
    live_df = _build_row_inventory(warehouse)
    archived_df = _build_row_inventory(archive)
    df = live_df.withColumn("live", F.lit(True)).union(
        archived_df.withColumn("live", F.lit(False))
    )
    return df.groupBy(live_df.columns).agg(
        F.count_if("live").alias("live_rows"),
        F.count_if(~F.col("live")).alias("archived_rows"),
    )
