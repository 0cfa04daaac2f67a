"""Customer segmentation using k-means on standardised log deposits, debts and account counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import total_debts, total_deposits
from starloom.functions.dates import DEFAULT_LOAD_DATE
from starloom.plans.accounts import aggregate_account_balances, join_account_holders
from starloom.scratch import materialize
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.warehouse import Warehouse

MODEL_TABLE_NAME = "segment_model"
FEATURE_COLUMNS = ("accounts", "deposit_lcy", "debt_lcy")
NUM_SEGMENTS = 5
# K-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 3


def compute_customer_positions(sources: Sources, day: date) -> DataFrame:
    """Return each holder's account count, deposits and debts on ``day``.

    Joint accounts count in full for each holder.
    """
    accounts = aggregate_account_balances(sources.snapshots("ar_tvr_smy", [day]))
    holdings = join_account_holders(sources, [day], accounts)
    return holdings.groupBy("cst_id").agg(
        F.count("*").alias("accounts"),
        total_deposits(F.col("balance_lcy")).alias("deposit_lcy"),
        total_debts(F.col("balance_lcy")).alias("debt_lcy"),
    )


def _scale_features(means: Sequence[float], scales: Sequence[float]) -> list[Column]:
    return [
        (F.log1p(name) - mean) * scale
        for name, mean, scale in zip(FEATURE_COLUMNS, means, scales)
    ]


def train_segments(
    warehouse: Warehouse, customers: DataFrame, num_segments: int = NUM_SEGMENTS
) -> None:
    """Fit k-means and store each segment's centroid with the feature scaling parameters.

    Segment IDs follow centroid sort order, so similar data produces similar IDs.
    """
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    means, scales = customers.agg(
        F.array(*(F.coalesce(F.avg(col), F.lit(0.0)) for col in log_features)),
        F.array(
            *(
                F.when(F.min(col) < F.max(col), 1 / F.stddev_pop(col)).otherwise(0.0)
                for col in log_features
            )
        ),
    ).first()
    centroids = [[0.0] * len(FEATURE_COLUMNS)]
    if any(scales):
        feature_vector = array_to_vector(F.array(*_scale_features(means, scales)))
        train_df = customers.select(feature_vector.alias("features"))
        models = [
            KMeans(k=num_segments, seed=seed, tol=0.01).fit(train_df)
            for seed in range(NUM_RESTARTS)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    model_df = warehouse.spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(centroids)).alias("segment", "centre"),
        F.lit(means).alias("means"),
        F.lit(scales).alias("scales"),
    )
    warehouse.store(MODEL_TABLE_NAME, model_df)


def assign_segments(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest stored centroid to customer positions from any date."""

    def build_distance_struct(
        segment: int, centroid: list, means: list, scales: list
    ) -> Column:
        squared_diffs = [
            (value - coord) ** 2
            for value, coord in zip(_scale_features(means, scales), centroid)
        ]
        return F.struct(
            sum(squared_diffs).alias("distance"), F.lit(segment).alias("segment")
        )

    distances = [
        build_distance_struct(*row)
        for row in warehouse.read(MODEL_TABLE_NAME).collect()
    ]
    return customers.withColumn("segment", F.array_min(F.array(*distances))["segment"])


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Cluster the account holders on ``day`` into five segments and store the model for reuse."""
    warehouse = Warehouse(spark, warehouse_dir)
    customers = materialize(
        compute_customer_positions(ParquetSources(spark, source_dir), day)
    )
    train_segments(warehouse, customers)
    return assign_segments(warehouse, customers)
