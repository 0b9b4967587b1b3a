"""Jobs for feature engineering and training data analysis."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.features import derived_features
from txnrisk.functions.numbers import is_finite
from txnrisk.model import sampling, type_codes
from txnrisk.operators import features
from txnrisk.operators.percentiles import rank_percentile
from txnrisk.plans.common import resolve_job_folder, read_unique_events
from txnrisk.schemas import MODEL_FIELDS
from txnrisk.sinks.snapshots import SnapshotStore
from txnrisk.sources.tables import read_table

AMOUNT_PERCENTILES = (25, 50, 75, 95, 99)


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six derived features for every delivered transaction."""
    enriched = features.add_features(read_table(spark, data_dir, "txn_events"))
    return enriched.select("msg_offset", "event_id", "amount", *derived_features())


def model_input_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ordered, zero-filled model inputs of the labelled live events, ready for retraining."""
    events = features.filter_labelled(
        read_unique_events(spark, data_dir, "isfraud", *MODEL_FIELDS)
    )
    store = SnapshotStore(
        spark, f"{resolve_job_folder(spark, out_dir, 'inputs')}/model_inputs"
    )
    return store.replace(features.build_input_table(events, "event_id", "isfraud"))


def learn_type_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a label encoding for the history's transaction types, then apply the saved encoding to every row."""
    history = read_table(spark, data_dir, "txn_history").select("row_id", "type")
    store = SnapshotStore(
        spark, f"{resolve_job_folder(spark, out_dir, 'type-codes')}/type_codes"
    )
    return type_codes.label_encode(
        history, store.replace(type_codes.learn_type_codes(history))
    )


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deterministic, stratified 80/20 train/test split of the labelled history, partitioned by `split`."""
    split = sampling.stratified_split(
        features.filter_labelled(read_table(spark, data_dir, "txn_history")), "row_id"
    )
    store = SnapshotStore(spark, f"{resolve_job_folder(spark, out_dir, 'split')}/split")
    return store.replace(split, "split").select("row_id", "isfraud", "split")


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows that duplicate training transactions, since this leakage inflates evaluation metrics."""
    history = features.filter_labelled(read_table(spark, data_dir, "txn_history"))
    return sampling.measure_split_leakage(sampling.stratified_split(history, "row_id"))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the labelled history so that the fraud and legitimate classes have equal total weight."""
    history = read_table(spark, data_dir, "txn_history").select("row_id", "isfraud")
    return sampling.balanced_class_weights(features.filter_labelled(history))


def amount_rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of finite amounts for each transaction type."""
    history = read_table(spark, data_dir, "txn_history").filter(is_finite("amount"))
    return rank_percentile(history, ["type"], "amount", AMOUNT_PERCENTILES)


def feature_statistics_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of every model input between fraudulent and legitimate transactions."""
    return features.statistics_by_label(read_table(spark, data_dir, "txn_history"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all percentiles of every numeric model input in one pass, as a baseline for drift checks."""
    return features.input_quantiles(read_table(spark, data_dir, "txn_history"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model input's drift (population stability index) between training history and live traffic."""
    history = read_table(spark, data_dir, "txn_history")
    return features.population_drift(history, read_table(spark, data_dir, "txn_events"))


def zero_balance_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rate and lift by transaction type and the two zero-balance flags."""
    return features.zero_balance_rates(read_table(spark, data_dir, "txn_history"))
