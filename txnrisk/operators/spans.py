"""Sessionization and burst detection for sender activity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    timestamp_millis,
    when,
)

from txnrisk.functions.numbers import floor_to_multiple, sum_finite
from txnrisk.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS
from txnrisk.settings import WindowSettings

SESSION_GAP_MS = MINUTE_MS
BUSY_WINDOW_EVENTS = 5


def merge_spans(
    spans: DataFrame, by: Sequence[str], gap_ms: int, **figures: Column
) -> DataFrame:
    """Merge spans (`start_ms`, `end_ms`) at most `gap_ms` apart and compute the `figures` aggregates over them.

    Each group is sorted in a single task, so pre-aggregate events into a few spans per time bucket.
    """
    ordered_window = Window.partitionBy(*by).orderBy("start_ms")
    max_previous_end = F.max("end_ms").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("start_ms")
    return (
        spans.withColumn(
            "opens_at",
            when(
                max_previous_end.isNull() | (start - max_previous_end > gap_ms), start
            ),
        )
        .withColumn("start_ms", F.max("opens_at").over(ordered_window))
        .groupBy(*by, "start_ms")
        .agg(
            F.max("end_ms").alias("end_ms"),
            *(metric.alias(name) for name, metric in figures.items()),
        )
    )


def filter_valid_sender_and_time(events: DataFrame) -> DataFrame:
    """Keep events with a non-null sender and timestamp."""
    return events.filter(col("nameorig").isNotNull() & col("timestamp_ms").isNotNull())


def session_fragments(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Pre-aggregate events into one span per sender and `gap_ms` time bucket.

    A sender's events in the same bucket always belong to the same session.
    """
    return (
        filter_valid_sender_and_time(events)
        .groupBy("nameorig", floor_to_multiple("timestamp_ms", gap_ms).alias("period"))
        .agg(
            F.min("timestamp_ms").alias("start_ms"),
            F.max("timestamp_ms").alias("end_ms"),
            count("*").alias("txn_count"),
            sum_finite("amount").alias("total_amount"),
            count_if(col("newbalanceorig") == 0).alias("emptied_count"),
        )
        .drop("period")
    )


def merge_sessions(
    fragments: DataFrame, gap_ms: int = SESSION_GAP_MS, **figures: Column
) -> DataFrame:
    """Merge fragments, existing sessions or both into sessions. A gap of exactly `gap_ms` does not end a session."""
    totals = {
        name: F.sum(name) for name in ("txn_count", "total_amount", "emptied_count")
    }
    return merge_spans(fragments, ["nameorig"], gap_ms, **totals, **figures)


def _busy_window_spans(
    events: DataFrame, window_settings: WindowSettings, min_events: int
) -> DataFrame:
    """Return one span per slide interval covered by a window with at least `min_events`, to avoid double counting."""
    slide_ms = window_settings.slide_s * SECOND_MS
    step_indices = list(range(window_settings.sliding_s // window_settings.slide_s))
    step = col("step_no")
    return (
        filter_valid_sender_and_time(events)
        .withColumn("step_no", explode(lit(step_indices)))
        .groupBy(
            "nameorig",
            (floor_to_multiple("timestamp_ms", slide_ms) - step * slide_ms).alias(
                "window_ms"
            ),
        )
        .agg(
            count("*").alias("velocity"),
            array(*(count_if(step == i) for i in step_indices)).alias("counts"),
        )
        .filter(col("velocity") >= min_events)
        .select("*", posexplode("counts").alias("step_no", "events"))
        .groupBy("nameorig", (col("window_ms") + step * slide_ms).alias("start_ms"))
        .agg(
            count_if(step == 0).alias("busy_windows"),
            F.max("velocity").alias("peak_velocity"),
            F.max("events").alias("txn_count"),
        )
        .withColumn("end_ms", col("start_ms") + slide_ms)
    )


def detect_velocity_bursts(
    events: DataFrame,
    window_settings: WindowSettings = WindowSettings(),
    min_events: int = BUSY_WINDOW_EVENTS,
) -> DataFrame:
    """Merge each sender's overlapping or adjacent sliding windows with at least `min_events` into bursts.

    Spans are first merged within each hour. Only those that touch an hour boundary are merged again per
    sender, so even a continuously active sender contributes at most two rows per hour to that task.
    """
    metrics = {
        "busy_windows": F.sum("busy_windows"),
        "peak_velocity": F.max("peak_velocity"),
        "txn_count": F.sum("txn_count"),
    }
    hour_start = col("hour_ms")
    slide_spans = _busy_window_spans(events, window_settings, min_events).withColumn(
        "hour_ms", floor_to_multiple("start_ms", HOUR_MS)
    )
    hourly_spans = merge_spans(slide_spans, ["nameorig", "hour_ms"], 0, **metrics)
    is_inside_hour = (col("start_ms") > hour_start) & (
        col("end_ms") < hour_start + HOUR_MS
    )
    hourly_spans = hourly_spans.withColumn("hour_ms", when(is_inside_hour, hour_start))
    return merge_spans(hourly_spans, ["nameorig", "hour_ms"], 0, **metrics).select(
        "nameorig",
        timestamp_millis("start_ms").alias("burst_start"),
        timestamp_millis("end_ms").alias("burst_end"),
        *metrics,
    )
