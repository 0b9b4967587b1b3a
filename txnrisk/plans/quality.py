"""Model quality metrics that evaluate stored scores against the labels of live events."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.times import HOUR_MS, period_start
from txnrisk.model import calibration, evaluation
from txnrisk.model.summaries import cumulative_auc, hourly_summaries
from txnrisk.plans.common import resolve_job_folder
from txnrisk.scratch import materialize
from txnrisk.sinks.snapshots import SnapshotStore
from txnrisk.sources.tables import read_table


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    scores = read_table(spark, data_dir, "fraud_events")
    event_log = read_table(spark, data_dir, "txn_events")
    return evaluation.join_scores_with_labels(scores, event_log, *columns)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for the stored predictions."""
    return evaluation.classification_report(_read_labelled_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the stored scores."""
    return evaluation.roc_auc(_read_labelled_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall and ROC curves of the stored scores, with average precision."""
    return evaluation.precision_recall_curve(_read_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and the caught and missed fraud amounts at each candidate threshold."""
    return evaluation.threshold_sweep(_read_labelled_scores(spark, data_dir, "amount"))


def threshold_for_false_alarm_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest threshold with a false positive rate of at most 1%, and its recall, per transaction type."""
    return evaluation.false_alarm_thresholds(
        _read_labelled_scores(spark, data_dir, "type"), ["type"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored scores with the observed fraud rate across ten score bins."""
    return evaluation.calibration_bands(_read_labelled_scores(spark, data_dir))


def hourly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's confusion matrix and ROC AUC by UTC hour and transaction type."""
    scores = _read_labelled_scores(
        spark, data_dir, "type", "is_fraud_pred", "event_time"
    ).dropna(subset=["event_time"])
    group_cols = ["hour_start", "type"]
    metrics = evaluation.compute_metrics_by_group(
        scores.withColumn("hour_start", period_start("event_time", HOUR_MS)), group_cols
    )
    return metrics.select(
        *group_cols, "true_pos", "false_pos", "false_neg", "true_neg", "auc"
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write compact hourly summaries and estimate the cumulative ROC AUC from those summaries alone."""
    table = SnapshotStore(
        spark,
        f"{resolve_job_folder(spark, out_dir, 'score-summaries')}/hourly_summaries",
    )
    return cumulative_auc(
        table.replace(
            hourly_summaries(_read_labelled_scores(spark, data_dir, "event_time"))
        )
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic calibration model, and return the calibrated fraud probability for each score."""
    label_counts = materialize(
        calibration.count_labels_by_score(_read_labelled_scores(spark, data_dir))
    )
    calibrator = calibration.fit_calibration(label_counts)
    calibration.save_calibration(
        spark,
        calibrator,
        f"{resolve_job_folder(spark, out_dir, 'calibration')}/calibration",
    )
    return calibrator.transform(label_counts)
