"""Compact hourly summaries of labelled scores, and approximate ROC AUC computed from the summaries alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    col,
    count,
    explode,
    from_json,
    greatest,
    lit,
    percentile_approx,
    size,
    try_divide,
    unix_millis,
    when,
)

from txnrisk.functions.numbers import zero_if_null
from txnrisk.functions.times import HOUR_MS, period_start
from txnrisk.operators.ordered import before, overall, with_running_aggregates
from txnrisk.scratch import materialize

SUMMARY_POINTS = 500
_SKETCH_ACCURACY = 5000


def hourly_summaries(
    predictions: DataFrame, num_quantiles: int = SUMMARY_POINTS
) -> DataFrame:
    """Compute the exact count and `num_quantiles` evenly spaced score quantiles per hour and class.

    Unlike fixed-width bins, quantiles adapt to the score density. Each class's CDF error is at most
    1 / (2 * num_quantiles) plus the sketch error, so with 500 quantiles the AUC is accurate to within 0.0025.
    """
    percentiles = from_json(
        lit(str([(i + 0.5) / num_quantiles for i in range(num_quantiles)])),
        "array<double>",
    )

    def summarize_class(
        label: int, count_column: str, scores_column: str
    ) -> list[Column]:
        score = when(col("isfraud") == label, col("fraud_score"))
        return [
            count(score).alias(count_column),
            percentile_approx(score, percentiles, _SKETCH_ACCURACY).alias(
                scores_column
            ),
        ]

    return (
        predictions.filter(col("event_time").isNotNull())
        .groupBy(period_start("event_time", HOUR_MS).alias("hour_start"))
        .agg(
            *summarize_class(1, "frauds", "fraud_scores"),
            *summarize_class(0, "legit", "legit_scores"),
        )
    )


def _explode_weighted_quantiles(hours: DataFrame) -> DataFrame:
    """Explode quantiles into `score` rows, each weighted by an equal fraction of its class's hourly count."""

    def explode_class(
        count_column: str, other_column: str, scores_column: str
    ) -> DataFrame:
        weight = col(count_column) / size(scores_column)
        return hours.select(
            "hour_no",
            explode(scores_column).alias("score"),
            weight.alias(count_column),
            lit(0.0).alias(other_column),
        )

    return explode_class("frauds", "legit", "fraud_scores").unionByName(
        explode_class("legit", "frauds", "legit_scores")
    )


def _count_concordant_pairs_by_hour(hours: DataFrame) -> DataFrame:
    """Count concordant (fraud, legitimate) pairs, attributing each pair to the later of its two hours.

    Two distinct hour indices have exactly one highest differing bit. So at each `level`, hours with that bit set
    are compared with those in their block that have it unset, and an extra level compares each hour with itself.
    This replicates each summary log(hours) times, whereas a self-join would replicate it once per hour.
    """
    level = col("level")
    hour_no = col("hour_no")
    is_query = col("asks")
    is_reference = col("answers")
    is_same_hour = level < 0
    is_bit_set = bit_get(hour_no, greatest(level, lit(0))) == 1
    replicated = (
        _explode_weighted_quantiles(hours)
        .withColumn(
            "level", explode(lit(list(range(-1, (hours.count() - 1).bit_length()))))
        )
        .withColumns(
            {
                "block": call_function("shiftright", hour_no, level + 1),
                "asks": is_same_hour | is_bit_set,
                "answers": is_same_hour | ~is_bit_set,
            }
        )
    )
    join_keys = ["level", "block", "score"]
    reference_counts = replicated.groupBy(*join_keys).agg(
        *(
            zero_if_null(F.sum(when(is_reference, col(name)))).alias(f"{name}_at")
            for name in ("frauds", "legit")
        )
    )
    cumulative_counts = with_running_aggregates(
        materialize(reference_counts),
        ["level", "block"],
        ["score"],
        legit_below=before(F.sum, "legit_at"),
        frauds_below=before(F.sum, "frauds_at"),
        all_frauds=overall(F.sum, "frauds_at"),
    )
    negatives_below = zero_if_null("legit_below") + col("legit_at") / 2
    positives_above = (
        col("all_frauds") - zero_if_null("frauds_below") - col("frauds_at") / 2
    )
    concordant = col("frauds") * negatives_below + when(is_same_hour, 0).otherwise(
        col("legit") * positives_above
    )
    return (
        replicated.filter(is_query)
        .join(cumulative_counts, join_keys)
        .groupBy("hour_no")
        .agg(F.sum(concordant).alias("wins"))
    )


def cumulative_auc(summaries: DataFrame) -> DataFrame:
    """Return the exact class counts and approximate ROC AUC, cumulative through each hour of the stored summaries."""
    timeline = summaries.withColumn("start_ms", unix_millis("hour_start"))
    indexed = with_running_aggregates(
        timeline, [], ["start_ms"], hour_no=before(F.sum, lit(1))
    )
    hours = materialize(indexed.fillna(0, ["hour_no"]))
    source_columns = {"positives": "frauds", "negatives": "legit", "all_wins": "wins"}
    running_totals = with_running_aggregates(
        materialize(
            hours.join(_count_concordant_pairs_by_hour(hours), "hour_no").select(
                "hour_start", "hour_no", *source_columns.values()
            )
        ),
        [],
        ["hour_no"],
        **{total: before(F.sum, source) for total, source in source_columns.items()},
    ).withColumns(
        {
            total: zero_if_null(total) + col(source)
            for total, source in source_columns.items()
        }
    )
    auc = try_divide("all_wins", col("positives").cast("double") * col("negatives"))
    clamped_auc = when(auc > 1, 1.0).when(auc < 0, 0.0).otherwise(auc)
    return running_totals.select(
        "hour_start", "positives", "negatives", clamped_auc.alias("approx_auc")
    )
