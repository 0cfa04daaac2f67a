"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.errors import ConfigurationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releasing", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return context.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory, grouped by Spark application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/starloom/{app_id}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A private directory for materialized intermediate results.

    Materializing a result truncates its lineage, lets several steps reuse it and gives Spark
    accurate size statistics. As a context manager, it deletes its directory on exit. It only
    deletes the uniquely named directory it created, and nothing else in the library deletes files.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = generate_scratch_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def keep(
        self, df: DataFrame, partition_by: str | None = None, **options: Any
    ) -> DataFrame:
        """Write ``df`` to Parquet with the given writer ``options`` and read it back.

        Set ``partition_by`` to read one partition at a time. It must name the last column.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.options(**options).parquet(
            path, partitionBy=partition_by, compression="zstd"
        )
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_measured(self, df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
        """Materialize ``df`` like ``keep``, and compute ``agg_expr`` in the same pass."""
        observation = Observation()
        materialized_df = self.keep(df.observe(observation, agg_expr.alias("measure")))
        return materialized_df, observation.get["measure"]


def compute_aggregate(df: DataFrame, agg_expr: Column) -> Any:
    """Compute an aggregate of bounded size, such as a sum, in a single job without a shuffle."""
    observation = Observation()
    df.observe(observation, agg_expr.alias("measure")).write.save(
        format="noop", mode="append"
    )
    return observation.get["measure"]


def create_result_scratch(spark: SparkSession) -> Scratch:
    """Create a scratch directory for the files backing a lazily evaluated result.

    The directory is retained unless the caller limits its lifetime with ``releasing_results``.
    """
    scratch = Scratch(spark)
    stack = _cleanup_stack.get()
    return scratch if stack is None else stack.enter_context(scratch)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a directory from ``create_result_scratch`` and read it back."""
    return create_result_scratch(df.sparkSession).keep(df)


@contextmanager
def releasing_results() -> Iterator[None]:
    """Delete the block's ``create_result_scratch`` directories on exit. Save results first."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action within the block.

    Otherwise the files remain until the next garbage collection, and a job that materializes
    several steps needs disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
