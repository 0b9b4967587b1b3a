"""Calibrate scores to fraud probabilities, correcting the distortion introduced by class weighting."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, explode
from pyspark.sql.types import StructType

from txnrisk.operators.ordered import SLICE, slice_by_range
from txnrisk.scratch import ScratchSpace
from txnrisk.sinks.snapshots import SnapshotStore

MAX_STEPS = 1_000_000

_RANGES_PER_MERGE = 16
_STEP_SCHEMA = (
    StructType()
    .add(SLICE, "integer")
    .add("low", "double")
    .add("high", "double")
    .add("txn_count", "long")
    .add("fraud_count", "long")
)


def count_labels_by_score(predictions_df: DataFrame) -> DataFrame:
    """Count labelled transactions and frauds for each distinct `fraud_score`."""
    return predictions_df.groupBy("fraud_score").agg(
        count("*").alias("txn_count"), F.sum("isfraud").alias("fraud_count")
    )


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Pool adjacent steps within one score range until their fraud rates are strictly increasing."""
    sorted_steps = steps.sort_by("low")
    slice_ids, low, high, txn_counts, fraud_counts = (
        sorted_steps[name].to_numpy() for name in _STEP_SCHEMA.names
    )
    while len(
        pool_starts := np.flatnonzero(
            np.diff(fraud_counts / txn_counts, prepend=-1) > 0
        )
    ) < len(txn_counts):
        slice_ids = slice_ids[pool_starts]
        low = low[pool_starts]
        high = np.maximum.reduceat(high, pool_starts)
        txn_counts = np.add.reduceat(txn_counts, pool_starts)
        fraud_counts = np.add.reduceat(fraud_counts, pool_starts)
    return pa.table(
        [slice_ids // _RANGES_PER_MERGE, low, high, txn_counts, fraud_counts],
        _STEP_SCHEMA.names,
    )


def compute_isotonic_steps(counts_df: DataFrame) -> DataFrame:
    """Compute the isotonic steps, each with `low` and `high` score bounds and transaction and fraud counts.

    Score ranges are pooled in parallel, then adjacent ranges are merged in a tree reduction until one remains. The
    steps in a range have distinct fractions as their rates, so n rows produce at most about n^(2/3) steps.
    """
    slices = slice_by_range(counts_df, [], ["fraud_score"])
    steps_df = slices.rows.select(
        SLICE, "fraud_score", "fraud_score", "txn_count", "fraud_count"
    ).toDF(*_STEP_SCHEMA.names)
    for _ in range(1 + math.ceil(math.log(slices.count + 1, _RANGES_PER_MERGE))):
        steps_df = steps_df.groupBy(SLICE).applyInArrow(
            _pool_adjacent_violators, _STEP_SCHEMA
        )
    return steps_df.drop(SLICE)


def fit_calibration(counts_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of labels on scores. The model's `transform` adds `probability` to scored rows.

    Only the two endpoints of each final step are collected. Raises `ValueError` above `MAX_STEPS` steps.
    """
    regression = IsotonicRegression(
        featuresCol="fraud_score", labelCol="fraud_rate", predictionCol="probability"
    )
    endpoints = explode(array_distinct(array("low", "high"))).alias("fraud_score")
    with ScratchSpace(counts_df.sparkSession) as scratch:
        steps_df = scratch.save(compute_isotonic_steps(counts_df))
        if steps_df.count() > MAX_STEPS:
            raise ValueError(
                f"the mapping has more than {MAX_STEPS} steps; round the scores first"
            )
        return regression.fit(
            steps_df.select(
                endpoints, (col("fraud_count") / col("txn_count")).alias("fraud_rate")
            )
        )


def save_calibration(
    spark: SparkSession, calibration: IsotonicRegressionModel, path: str
) -> None:
    """Publish the calibration model as the current snapshot at `path`."""
    SnapshotStore(spark, path).publish(calibration.write().session(spark).save)


def load_calibration(spark: SparkSession, path: str) -> IsotonicRegressionModel:
    """Load the current calibration model from `path`. It supports both batch and streaming DataFrames."""
    return (
        IsotonicRegressionModel.read()
        .session(spark)
        .load(SnapshotStore(spark, path).current())
    )
