"""Exact evaluation metrics. `predictions_df` must have a `fraud_score` and an `isfraud` label of 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from txnrisk.functions.numbers import (
    zero_if_null,
    ratio_or_zero,
    sum_finite,
    integer_divide,
)
from txnrisk.operators.events import deduplicate_events, get_latest_scores
from txnrisk.operators.features import filter_labelled
from txnrisk.operators.ordered import before, overall, with_running_aggregates
from txnrisk.scratch import materialize
from txnrisk.settings import ALERT_THRESHOLD

FALSE_ALARM_BUDGET_PCT = 1
SCORE_BANDS = 10


def join_scores_with_labels(
    scores_df: DataFrame, event_log_df: DataFrame, *columns: str
) -> DataFrame:
    """Join each event's latest stored score, and any stored `columns`, with the label from its first delivery."""
    labels_df = filter_labelled(deduplicate_events(event_log_df, "isfraud"))
    return get_latest_scores(scores_df, "fraud_score", *columns).join(
        labels_df, "event_id"
    )


def _is_fraud() -> Column:
    return col("isfraud") == 1


def confusion_counts(is_flagged: Column) -> dict[str, Column]:
    """Return the four confusion matrix aggregates for a boolean prediction."""
    return {
        "true_pos": count_if(is_flagged & _is_fraud()),
        "false_pos": count_if(is_flagged & ~_is_fraud()),
        "false_neg": count_if(~is_flagged & _is_fraud()),
        "true_neg": count_if(~is_flagged & ~_is_fraud()),
    }


def classification_report(
    predictions_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro and weighted averages, and accuracy. 0/0 gives 0."""
    counts = confusion_counts(col("fraud_score") > threshold)
    true_pos, false_pos, false_neg, true_neg = map(col, counts)
    legit_count = true_neg + false_pos
    fraud_count = true_pos + false_neg
    total = legit_count + fraud_count

    def compute_class_metrics(
        correct: Column, predicted: Column, support: Column
    ) -> list[Column]:
        f1 = ratio_or_zero(2 * correct, predicted + support)
        return [ratio_or_zero(correct, predicted), ratio_or_zero(correct, support), f1]

    def build_report_row(name: str, metrics: list[Column], support: Column) -> Column:
        metric_columns = (
            metric.alias(metric_name)
            for metric_name, metric in zip(("precision", "recall", "f1"), metrics)
        )
        return struct(
            lit(name).alias("report_row"), *metric_columns, support.alias("support")
        )

    legit_metrics = compute_class_metrics(true_neg, true_neg + false_neg, legit_count)
    fraud_metrics = compute_class_metrics(true_pos, true_pos + false_pos, fraud_count)
    metric_pairs = list(zip(legit_metrics, fraud_metrics))
    null_metric = lit(None).cast("double")
    report_rows = array(
        build_report_row("0", legit_metrics, legit_count),
        build_report_row("1", fraud_metrics, fraud_count),
        build_report_row(
            "accuracy",
            [null_metric, null_metric, ratio_or_zero(true_pos + true_neg, total)],
            total,
        ),
        build_report_row("macro avg", [(a + b) / 2 for a, b in metric_pairs], total),
        build_report_row(
            "weighted avg",
            [
                ratio_or_zero(a * legit_count + b * fraud_count, total)
                for a, b in metric_pairs
            ],
            total,
        ),
    )
    return predictions_df.agg(
        *(count.alias(name) for name, count in counts.items())
    ).select(inline(report_rows))


def _cumulative_counts_by_score(
    predictions_df: DataFrame, by: Sequence[str], **counts: Column
) -> DataFrame:
    """Count fraudulent and legitimate rows at and above each distinct score in a group, along with the group totals."""
    counts = {
        "frauds": count_if(_is_fraud()),
        "legit": count_if(~_is_fraud()),
        **counts,
    }
    histogram_df = predictions_df.groupBy(*by, "fraud_score").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return with_running_aggregates(
        materialize(histogram_df).withColumn("descending", -col("fraud_score")),
        by,
        ["descending"],
        frauds_above=before(F.sum, "frauds"),
        legit_above=before(F.sum, "legit"),
        fraud_count=overall(F.sum, "frauds"),
        legit_count=overall(F.sum, "legit"),
    ).fillna(0, ["frauds_above", "legit_above"])


def roc_auc(
    predictions_df: DataFrame, by: Sequence[str] = (), **counts: Column
) -> DataFrame:
    """Compute the exact ROC AUC per group, along with `positives`, `negatives` and any additional `counts`.

    AUC is the probability that a fraudulent row scores higher than a legitimate one, with ties counting as half.
    It is null unless both classes are present.
    """
    u_statistic = F.sum(col("legit") * (col("frauds_above") + col("frauds") / 2))
    return (
        _cumulative_counts_by_score(predictions_df, by, **counts)
        .groupBy(*by)
        .agg(
            zero_if_null(F.sum("frauds")).alias("positives"),
            zero_if_null(F.sum("legit")).alias("negatives"),
            *(F.sum(name).alias(name) for name in counts),
            try_divide(
                u_statistic, F.sum("frauds").cast("double") * F.sum("legit")
            ).alias("auc"),
        )
    )


def compute_metrics_by_group(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix of `is_fraud_pred`, precision, recall and ROC AUC for each group."""
    true_pos = col("true_pos")
    return roc_auc(
        predictions_df, by, **confusion_counts(col("is_fraud_pred") == 1)
    ).withColumns(
        {
            "precision": ratio_or_zero(true_pos, true_pos + col("false_pos")),
            "recall": ratio_or_zero(true_pos, "positives"),
        }
    )


def precision_recall_curve(predictions_df: DataFrame) -> DataFrame:
    """Return one precision-recall and ROC curve point per distinct score, with cumulative average precision."""
    true_pos = col("frauds_above") + col("frauds")
    false_pos = col("legit_above") + col("legit")
    precision = true_pos / (true_pos + false_pos)
    points_df = _cumulative_counts_by_score(predictions_df, []).select(
        "fraud_score",
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        precision.alias("precision"),
        ratio_or_zero(true_pos, "fraud_count").alias("recall"),
        ratio_or_zero(false_pos, "legit_count").alias("false_pos_rate"),
        (precision * ratio_or_zero("frauds", "fraud_count")).alias("gain"),
        "descending",
    )
    return (
        with_running_aggregates(
            materialize(points_df),
            [],
            ["descending"],
            earlier_gain=before(F.sum, "gain"),
        )
        .withColumn("average_precision", zero_if_null("earlier_gain") + col("gain"))
        .drop("gain", "earlier_gain", "descending")
    )


def false_alarm_thresholds(
    predictions_df: DataFrame,
    by: Sequence[str],
    budget_pct: int = FALSE_ALARM_BUDGET_PCT,
) -> DataFrame:
    """Return each group's lowest threshold with a false positive rate of at most `budget_pct` percent, and its recall."""
    max_false_pos = integer_divide(col("legit_count") * budget_pct, 100)
    false_pos = col("legit_above")
    return (
        _cumulative_counts_by_score(predictions_df, by)
        .filter(
            (false_pos <= max_false_pos) & (max_false_pos < false_pos + col("legit"))
        )
        .select(
            *by,
            "legit_count",
            "fraud_count",
            col("fraud_score").alias("threshold"),
            false_pos.alias("false_alarms"),
            col("frauds_above").alias("caught"),
            try_divide("frauds_above", "fraud_count").alias("recall"),
        )
    )


def _build_range_df(df: DataFrame, num_rows: int, column_name: str) -> DataFrame:
    return df.sparkSession.range(num_rows, numPartitions=1).select(
        col("id").cast("int").alias(column_name)
    )


def threshold_sweep(predictions_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix and the caught and missed fraud amounts for thresholds from 0 to 100 percent."""
    score = col("fraud_score")
    nearest_pct = rint(score * 100)
    first_unflagged_pct = nearest_pct + (score > nearest_pct / 100).cast("int")
    is_flagged = col("threshold_pct") < col("first_unflagged_pct")
    is_fraud = _is_fraud()

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    metrics_df = (
        predictions_df.groupBy(
            first_unflagged_pct.alias("first_unflagged_pct"), "isfraud"
        )
        .agg(F.count("*").alias("rows"), sum_finite("amount").alias("money"))
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy("threshold_pct")
        .agg(
            sum_if("rows", is_flagged & is_fraud).alias("true_pos"),
            sum_if("rows", is_flagged & ~is_fraud).alias("false_pos"),
            sum_if("rows", ~is_flagged & is_fraud).alias("false_neg"),
            sum_if("rows", ~is_flagged & ~is_fraud).alias("true_neg"),
            sum_if("money", is_flagged & is_fraud).alias("caught_amount"),
            sum_if("money", ~is_flagged & is_fraud).alias("missed_amount"),
        )
    )
    return (
        _build_range_df(predictions_df, 101, "threshold_pct")
        .join(metrics_df, "threshold_pct", "left")
        .fillna(0)
    )


def calibration_bands(
    predictions_df: DataFrame, num_bands: int = SCORE_BANDS
) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score for each equal-width score band."""
    score = col("fraud_score")
    band_stats_df = predictions_df.groupBy(
        least(floor(num_bands * score), lit(num_bands - 1)).cast("int").alias("band")
    ).agg(
        F.count("*").alias("txn_count"),
        count_if(_is_fraud()).alias("fraud_count"),
        avg(score).alias("mean_score"),
        avg("isfraud").alias("fraud_rate"),
        avg((score - col("isfraud")) ** 2).alias("brier"),
    )
    return (
        _build_range_df(predictions_df, num_bands, "band")
        .join(band_stats_df, "band", "left")
        .fillna(0, ["txn_count", "fraud_count"])
    )
