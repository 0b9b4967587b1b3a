"""Per-sender event-time windows for batch and streaming DataFrames. Windows are epoch-aligned and end-exclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    timestamp_millis,
)

from txnrisk.functions.numbers import (
    finite,
    floor_to_multiple,
    zero_if_null,
    sum_finite,
)
from txnrisk.functions.times import SECOND_MS
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.ordered import before, with_running_aggregates
from txnrisk.scratch import materialize
from txnrisk.settings import WindowSettings

WINDOW_KEY = ("window_start", "nameorig")
CANDIDATE_DELAYS_S = (0, 5, 30, 60, 300, 900, 3600)


def with_watermark(
    events: DataFrame, windows: WindowSettings = WindowSettings()
) -> DataFrame:
    """Add a watermark that closes each window once the maximum event time is `lateness_s` past its end.

    Only aggregations drop late rows, and only those in a closed window; scoring keeps late events.
    """
    return events.withWatermark("event_time", f"{windows.lateness_s} seconds")


def aggregate_by_sender_window(
    events: DataFrame, length_s: int, slide_s: int, **metrics: Column
) -> DataFrame:
    """Aggregate `metrics` by `window_start`, `window_end` and `nameorig`, ignoring rows with a null event time."""
    window = F.window("event_time", f"{length_s} seconds", f"{slide_s} seconds")
    return (
        events.groupBy(window, "nameorig")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "nameorig",
            *metrics,
        )
    )


def tumbling_account_activity(
    events: DataFrame,
    windows: WindowSettings = WindowSettings(),
    **extra_metrics: Column,
) -> DataFrame:
    """Compute the count, total amount, maximum amount and any `extra_metrics` per sender and tumbling window.

    A NaN amount makes both the total and the maximum NaN.
    """
    length_s = windows.tumbling_s
    metrics = {
        "txn_count": count("*"),
        "total_amount": F.sum("amount"),
        "max_amount": F.max("amount"),
    }
    return aggregate_by_sender_window(
        events,
        length_s,
        length_s,
        **{f"{k}_{length_s}s": v for k, v in metrics.items()},
        **extra_metrics,
    )


def sliding_account_velocity(
    events: DataFrame, windows: WindowSettings = WindowSettings()
) -> DataFrame:
    """Compute the count and total amount per sender and sliding window, without normalizing by duration."""
    return aggregate_by_sender_window(
        events,
        windows.sliding_s,
        windows.slide_s,
        txn_velocity=count("*"),
        amount_velocity=F.sum("amount"),
    )


def aggregate_tumbling_and_sliding(
    events: DataFrame,
    windows: WindowSettings = WindowSettings(),
    **extra_metrics: Column,
) -> DataFrame:
    """Aggregate a table over tumbling and sliding windows in one scan and one shuffle, with any `extra_metrics`.

    Non-finite amounts are excluded from `total_amount` and `max_amount`.
    """

    def build_window_struct(
        kind: str, length_s: int, slide_s: int, offset_s: int
    ) -> Column:
        start = (
            floor_to_multiple("timestamp_ms", slide_s * SECOND_MS)
            - offset_s * SECOND_MS
        )
        return struct(
            lit(kind).alias("window_kind"),
            timestamp_millis(start).alias("window_start"),
            timestamp_millis(start + length_s * SECOND_MS).alias("window_end"),
        )

    event_windows = [
        build_window_struct("tumbling", windows.tumbling_s, windows.tumbling_s, 0)
    ] + [
        build_window_struct("sliding", windows.sliding_s, windows.slide_s, offset_s)
        for offset_s in range(0, windows.sliding_s, windows.slide_s)
    ]
    return (
        events.filter(col("timestamp_ms").isNotNull())
        .select("*", inline(array(*event_windows)))
        .groupBy("window_kind", "window_start", "window_end", "nameorig")
        .agg(
            count("*").alias("txn_count"),
            F.sum(finite("amount")).alias("total_amount"),
            F.max(finite("amount")).alias("max_amount"),
            *(metric.alias(name) for name, metric in extra_metrics.items()),
        )
    )


def tumbling_end_ms(windows: WindowSettings) -> Column:
    """Return the end of the tumbling window containing `timestamp_ms`."""
    length_ms = windows.tumbling_s * SECOND_MS
    return floor_to_multiple("timestamp_ms", length_ms) + length_ms


def lateness_tradeoff(
    log: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    windows: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Summarize the late rows that tumbling windows would drop from an event log for each watermark delay.

    A row is dropped if its window ends at or before the maximum event time of earlier batches minus the delay.
    """
    timestamped_events = log.filter(col("timestamp_ms").isNotNull())
    batch_stats = materialize(
        timestamped_events.groupBy("batch_no").agg(
            F.max("timestamp_ms").alias("newest_ms"), count("*").alias("rows")
        )
    )
    prior_max_times = materialize(
        with_running_aggregates(
            batch_stats, [], ["batch_no"], clock_ms=before(F.max, "newest_ms")
        )
    )
    delays = lit(list(delays_s))
    lateness_ms = col("clock_ms") - col("end_ms")
    dropped_stats = (
        join_lookup(
            timestamped_events,
            prior_max_times.select("batch_no", "clock_ms"),
            ["batch_no"],
        )
        .withColumn("end_ms", tumbling_end_ms(windows))
        .filter(lateness_ms >= min(delays_s) * SECOND_MS)
        .withColumn("delay_s", explode(delays))
        .filter(lateness_ms >= col("delay_s").cast("long") * SECOND_MS)
        .groupBy("delay_s")
        .agg(
            count("*").alias("dropped_rows"),
            sum_finite("amount").alias("dropped_amount"),
            count_if(col("isfraud") == 1).alias("dropped_frauds"),
            count_distinct(struct("end_ms", "nameorig")).alias("affected_windows"),
        )
    )
    return (
        batch_stats.agg(zero_if_null(F.sum("rows")).alias("timed_rows"))
        .select(explode(delays).alias("delay_s"), "timed_rows")
        .join(dropped_stats, "delay_s", "left")
        .fillna(0)
    )
