"""Shared DataFrame helpers for reading text, deterministic sampling and adding columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.skew import join_small, get_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The struct column in which ``wrap_rows`` stores the input row.
ROW_COLUMN = "row"

# Each Python call sorts the n-grams of this much text, about a million of them.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "4m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    At Spark's default of 64 MB, the input and output batches use most of a worker's memory.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_SIZE)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet`` from any filesystem and configure small Arrow batches."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """Sanitize a text column for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_id() -> Column:
    """Return ``doc_id`` as a 64-bit integer."""
    return F.col("doc_id").cast("bigint")


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a uniform number strictly between 0 and 1, stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2**52


def random_excerpt(length: int) -> Column:
    """Extract ``length`` characters at a random offset in each text, to bound the sample size."""
    max_offset = F.greatest(F.length(text_of()) - length, F.lit(0))
    start = (uniform("text") * (max_offset + 1)).cast("int") + 1
    return F.substring(text_of(), start, length)


def bounded_sample(df: DataFrame, limit: int, by: Sequence[str] = ()) -> DataFrame:
    """Sample up to ``limit`` distinct rows, chosen and ordered by hash regardless of partitioning.

    With ``by``, the sample is stratified into groups of about equal size; those columns must not be
    null. Rows ranked too far down to be selected are filtered out before the shuffle.
    """
    hashed = df.select(
        F.struct("*").alias(ROW_COLUMN), uniform(*df.columns).alias("draw"), *by
    )
    if by:
        hashed = join_small(hashed, df.groupBy(*by).count(), by, "inner")
    else:
        hashed = hashed.withColumn("count", F.lit(df.count()))
    ranked = hashed.select(ROW_COLUMN, (F.col("draw") * F.col("count")).alias("place"))
    candidates = ranked.filter(F.col("place") <= 2 * limit + 32).distinct()
    return candidates.orderBy("place").limit(limit).select(f"{ROW_COLUMN}.*")


def bucket_count(spark: SparkSession, text_bytes: int | None) -> int:
    """Return the number of hash buckets needed for each bucket's n-grams to fit in memory."""
    return max(
        get_parallelism(spark), math.ceil((text_bytes or 0) / _TEXT_BYTES_PER_BUCKET)
    )


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a struct and add working ``columns``, avoiding name collisions."""
    working_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias(ROW_COLUMN), *working_columns)


def unwrap_rows(wrapped: DataFrame, **columns: Column) -> DataFrame:
    """Restore the input columns nested by ``wrap_rows``, adding or overwriting ``columns``."""
    names = wrapped.schema[ROW_COLUMN].dataType.names
    output_columns = {
        name.lower(): F.col(ROW_COLUMN)[name].alias(name) for name in names
    }
    output_columns |= {name: column.alias(name) for name, column in columns.items()}
    return wrapped.select(*output_columns.values())
