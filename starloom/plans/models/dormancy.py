"""Predict which active customers will become dormant, using logistic regression on their activity."""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import DEFAULT_LOAD_DATE
from starloom.functions.digests import sha256_hex
from starloom.plans.accounts import join_account_holders
from starloom.scratch import materialize
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.warehouse import Warehouse

MODEL_TABLE_NAME = "dormancy_model"
INTERCEPT = "intercept"
CUSTOMER_TYPES = ("RETAIL", "AFFLUENT", "SME", "CORPORATE")
# Customers whose hashed ID starts with one of these digits are held out from training.
TEST_SPLIT_DIGITS = ("0", "1", "2", "3")
REGULARISATION = 0.001


def label_active_customers(sources: Sources, day: date) -> DataFrame:
    """Return customers active on ``day``, with ``label`` 1 if dormant in any later snapshot."""
    status = F.col("cst_lcs_tp_id")
    on_day = F.col("snap_dt") == day
    is_active = on_day & (status == "ACTIVE")
    becomes_dormant = ~on_day & (status == "DORMANT")
    return (
        sources.table("cst")
        .filter(
            F.col("cst_id").isNotNull()
            & (F.col("snap_dt") >= day)
            & (is_active | becomes_dormant)
        )
        .groupBy("cst_id")
        .agg(
            F.bool_or(is_active).alias("active"),
            F.bool_or(becomes_dormant).cast("int").alias("label"),
            F.min(F.when(is_active, F.col("cst_tp_id"))).alias("customer_type"),
        )
        .filter("active")
        .drop("active")
    )


def compute_account_activity(
    sources: Sources, day: date, look_back: timedelta | None = None
) -> DataFrame:
    """Aggregate balance activity for each account holder as of ``day``.

    ``moves`` counts changes to a new balance value and ``chances`` counts possible changes.
    Uses all balances up to ``day``, limited to the ``look_back`` window if given.
    """
    in_window = (
        F.col("snap_dt").between(day - look_back, day)
        if look_back
        else F.col("snap_dt") <= day
    )
    balances = (
        sources.table("ar_tvr_smy")
        .filter(in_window)
        .dropna(subset=["ar_id", "cls_bal_fcy"])
    )
    # Compare foreign currency amounts, because local amounts also change with the exchange rate.
    sub_accounts = (
        balances.groupBy("ar_id", "sub_ac_id", "snap_dt")
        .agg(F.max(F.struct("ld_ts", "cls_bal_fcy", "cls_bal_lcy")).alias("last"))
        .groupBy("ar_id", "sub_ac_id")
        .agg(
            (F.size(F.collect_set("last.cls_bal_fcy")) - 1).alias("moves"),
            (F.count("*") - 1).alias("chances"),
            F.max_by(F.abs("last.cls_bal_lcy"), "snap_dt").alias("volume"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("moves", "chances", "volume")]
    accounts = (
        sub_accounts.groupBy("ar_id").agg(*sum_exprs).withColumn("snap_dt", F.lit(day))
    )
    holdings = join_account_holders(sources, [day], accounts)
    return holdings.groupBy("cst_id").agg(*sum_exprs, F.count("*").alias("accounts"))


def build_features() -> dict[str, Column]:
    """Return feature expressions by name, for customers joined to their account activity."""
    changes = F.col("moves")
    possible_changes = F.col("chances")
    # Additive smoothing keeps the rate near 0.5 for customers with few observations.
    change_rate = (changes + 0.5) / (possible_changes + 1)
    raw_features = {
        "has_balances": possible_changes.isNotNull(),
        "movement": change_rate,
        "movement_squared": change_rate * change_rate,
        "log_volume": F.log1p("volume"),
        "log_accounts": F.log1p("accounts"),
        **{
            f"is_{type_name.lower()}": F.col("customer_type") == type_name
            for type_name in CUSTOMER_TYPES
        },
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in raw_features.items()
    }


def train_dormancy_model(warehouse: Warehouse, train_df: DataFrame) -> None:
    """Fit and store the feature weights. If either class is missing, fit only the intercept."""
    features = build_features()
    dormant_count, total_count = train_df.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    weights = {
        INTERCEPT: math.log((dormant_count + 0.5) / (total_count - dormant_count + 0.5))
    }
    if 0 < dormant_count < total_count:
        vectors = train_df.select(
            "label", array_to_vector(F.array(*features.values())).alias("x")
        )
        model = LogisticRegression(
            featuresCol="x", regParam=REGULARISATION, tol=1e-5
        ).fit(vectors)
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients.toArray())),
        }
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )
    single_row = warehouse.spark.range(1, numPartitions=1)
    warehouse.store(
        MODEL_TABLE_NAME,
        single_row.select(F.explode(weight_map).alias("feature", "weight")),
    )


def score_dormancy(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Add ``score``, the dormancy probability predicted by the stored model."""
    features = {INTERCEPT: F.lit(1.0), **build_features()}
    weights = sorted(warehouse.read(MODEL_TABLE_NAME).collect())
    log_odds = sum(features[name] * weight for name, weight in weights)
    return customers.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def customer_dormancy_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = DEFAULT_LOAD_DATE,
    look_back: timedelta | None = None,
) -> DataFrame:
    """Train on a 75% split of the customers active on ``day``, then score both splits.

    Features use all balances up to ``day``, limited to the ``look_back`` window if given. To avoid
    data leakage, later rows are used only for labels.
    """
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    is_test = F.substring(sha256_hex(F.col("cst_id")), 1, 1).isin(*TEST_SPLIT_DIGITS)
    customers = materialize(
        label_active_customers(sources, day)
        .join(compute_account_activity(sources, day, look_back), "cst_id", "left")
        .withColumn("is_test", is_test)
    )
    train_dormancy_model(warehouse, customers.filter(~F.col("is_test")))
    return score_dormancy(warehouse, customers).select(
        "cst_id", "is_test", "label", "score"
    )
