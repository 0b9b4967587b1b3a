"""Unsupervised anomaly detection and ranking over each sender's time windows.

Each window's log-scaled features are compared with a baseline built from the sender's other windows of the same
kind, smoothed towards a population prior. A high-volume merchant is therefore scored against its own history, while
an account seen only once is scored against the population.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    when,
    xxhash64,
)

from txnrisk.functions.features import bounded
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.ordered import with_row_position
from txnrisk.operators.spans import filter_valid_sender_and_time
from txnrisk.operators.windows import aggregate_tumbling_and_sliding
from txnrisk.scratch import materialize
from txnrisk.settings import WindowSettings

WINDOW_FEATURES = ("txn_count", "total_amount", "max_amount", "emptied_count")

# Weight of the population prior, as an equivalent number of the sender's own windows.
PRIOR_WINDOWS = 20
# Variance floor that prevents an infinite score the first time a constant feature changes.
_MIN_VARIANCE = 0.01


def _scale_feature(feature: str) -> Column:
    """Clip and log-scale a feature. The result is finite, so one overflowed sum cannot corrupt the population prior."""
    return log1p(bounded(greatest(col(feature), lit(0.0))))


def compute_window_features(
    events_df: DataFrame, window_settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Compute `WINDOW_FEATURES` over each sender's tumbling and sliding windows."""
    empties_account = (col("oldbalanceorg") > 0) & (col("newbalanceorig") == 0)
    return aggregate_tumbling_and_sliding(
        filter_valid_sender_and_time(events_df),
        window_settings,
        emptied_count=count_if(empties_account),
    )


def compute_sender_baselines(features_df: DataFrame) -> DataFrame:
    """Compute the number of `windows` and each scaled feature's sum and sum of squares, per window kind and sender."""
    return features_df.groupBy("window_kind", "nameorig").agg(
        count("*").alias("windows"),
        *(
            F.sum(_scale_feature(feature) ** power).alias(f"{feature}_{power}")
            for feature in WINDOW_FEATURES
            for power in (1, 2)
        ),
    )


def _excess(feature: str) -> Column:
    """Return the feature's z-score, floored at 0. Uses leave-one-out so a window cannot inflate its own baseline."""

    def smoothed_moment(power: int) -> Column:
        leave_one_out_sum = col(f"{feature}_{power}") - _scale_feature(feature) ** power
        return (
            leave_one_out_sum + PRIOR_WINDOWS * col(f"typical_{feature}_{power}")
        ) / (col("windows") - 1 + PRIOR_WINDOWS)

    variance = greatest(
        smoothed_moment(2) - smoothed_moment(1) ** 2, lit(_MIN_VARIANCE)
    )
    return greatest(
        (_scale_feature(feature) - smoothed_moment(1)) / sqrt(variance), lit(0.0)
    )


def rank_anomalous_windows(
    features_df: DataFrame, baselines_df: DataFrame
) -> DataFrame:
    """Add `anomaly_score`, `main_reason` and `anomaly_rank` to every window. Rank 1 is the most anomalous.

    `baselines_df` must have been computed from the same `features_df`.
    """
    sum_columns = [
        f"{feature}_{power}" for feature in WINDOW_FEATURES for power in (1, 2)
    ]
    # One row per window kind, with all senders weighted equally regardless of volume.
    priors_df = baselines_df.groupBy("window_kind").agg(
        *(
            avg(col(name) / col("windows")).alias(f"typical_{name}")
            for name in sum_columns
        )
    )
    z_scores = [col(f"{feature}_excess") for feature in WINDOW_FEATURES]
    top_feature = greatest(
        *(
            struct(z.alias("excess"), lit(name).alias("trait"))
            for z, name in zip(z_scores, WINDOW_FEATURES)
        )
    )
    scored_df = (
        join_lookup(features_df, baselines_df, ["window_kind", "nameorig"])
        .join(broadcast(priors_df), "window_kind")
        .withColumns(
            {f"{feature}_excess": _excess(feature) for feature in WINDOW_FEATURES}
        )
        .select(
            *features_df.columns,
            sqrt(sum(z * z for z in z_scores)).alias("anomaly_score"),
            when(top_feature["excess"] > 0, top_feature["trait"]).alias("main_reason"),
        )
    )
    keyed_df = materialize(scored_df).withColumns(
        {
            "descending": -col("anomaly_score"),
            "tie_break": xxhash64("window_kind", "window_start", "nameorig"),
        }
    )
    return with_row_position(keyed_df, ["descending", "tie_break"]).select(
        *scored_df.columns, (col("position") + 1).alias("anomaly_rank")
    )
