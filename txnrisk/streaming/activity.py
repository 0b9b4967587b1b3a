"""Windowed activity aggregations and late event capture for an event stream."""

import sys
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    struct,
    timestamp_millis,
    to_json,
    when,
    xxhash64,
)

from txnrisk import folders
from txnrisk.functions.numbers import sum_finite
from txnrisk.functions.times import MINUTE_MS, SECOND_MS, period_start
from txnrisk.operators.alerts import is_flagged
from txnrisk.operators.windows import (
    WINDOW_KEY,
    sliding_account_velocity,
    tumbling_account_activity,
    tumbling_end_ms,
    with_watermark,
)
from txnrisk.settings import WindowSettings
from txnrisk.sinks.tables import BatchTable, KeyedTable
from txnrisk.streaming.job import Handler, StreamJob

CONSOLE = "console"
ACTIVE_ACCOUNTS_PERIOD_MS = 10 * MINUTE_MS
# 2^14 registers take 16 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def _print_lines(rows: Iterator[Row]) -> None:
    for (line,) in rows:
        sys.stdout.write(f"{line}\n")
        sys.stdout.flush()


def _build_feed_handler(job: StreamJob, updates: DataFrame, target: str) -> Handler:
    if target != CONSOLE:
        return BatchTable(job.spark, target, updates.schema).append
    json_line = to_json(
        struct(*updates.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return job.follower(
        CONSOLE, lambda batch, _: batch.select(json_line).foreachPartition(_print_lines)
    )


def start_minute_totals(
    job: StreamJob,
    events: DataFrame,
    windows: WindowSettings = WindowSettings(),
    feed_target: str | None = None,
) -> KeyedTable:
    """Upsert updated tumbling windows into `activity` after each micro-batch. Closed windows are evicted from state.

    If `feed_target` is set, also write the same rows to that target, as in `write_window_updates`.
    """
    updates = tumbling_account_activity(with_watermark(events, windows), windows)
    return job.upsert(
        "activity",
        updates,
        WINDOW_KEY,
        *([_build_feed_handler(job, updates, feed_target)] if feed_target else []),
    )


def start_velocity(
    job: StreamJob, events: DataFrame, windows: WindowSettings = WindowSettings()
) -> KeyedTable:
    """Upsert updated sliding windows into `velocity` after each micro-batch. Closed windows are evicted from state."""
    return job.upsert(
        "velocity",
        sliding_account_velocity(with_watermark(events, windows), windows),
        WINDOW_KEY,
    )


def write_window_updates(
    job: StreamJob,
    events: DataFrame,
    target: str = CONSOLE,
    windows: WindowSettings = WindowSettings(),
    **aggs: Column,
) -> None:
    """Emit the current values of updated tumbling windows, plus any extra `aggs`, after each micro-batch.

    `target` is a `BatchTable` directory or `CONSOLE`. With `CONSOLE`, each task prints its partition as JSON lines,
    because Spark's built-in console sink would first collect all rows to the driver.
    """
    updates = tumbling_account_activity(
        with_watermark(events, windows), windows, **aggs
    )
    job.process("window_updates", updates, _build_feed_handler(job, updates, target))


def _filter_late_events(
    events: DataFrame, clock_ms: int | None, windows: WindowSettings
) -> DataFrame:
    watermark_ms = lit(clock_ms).cast("long") - windows.lateness_s * SECOND_MS
    end_ms = tumbling_end_ms(windows)
    return (
        events.filter(end_ms <= watermark_ms)
        .withColumn(
            "window_start", timestamp_millis(end_ms - windows.tumbling_s * SECOND_MS)
        )
        .withColumn("behind_ms", watermark_ms - col("timestamp_ms"))
        .drop("timestamp_ms", "event_time")
    )


def start_activity_with_late_events(
    job: StreamJob, events: DataFrame, windows: WindowSettings = WindowSettings()
) -> tuple[KeyedTable, BatchTable]:
    """Upsert tumbling windows into `activity` and append events dropped by the watermark to `late_events`.

    Lateness depends on micro-batch boundaries, so window updates and raw events share one query. Spark does not
    expose its watermark to sinks, so the maximum event time seen is saved to the `clock` directory after each batch.
    """
    updates = tumbling_account_activity(with_watermark(events, windows), windows)
    activity_table = job.keyed_table("activity", WINDOW_KEY, updates.schema)
    late_events_table = job.table(
        "late_events", _filter_late_events(events, None, windows).schema
    )

    def get_clock_path(batch_id: int) -> str:
        return f"{job.folder}/clock/batch-{batch_id}.json"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prior_paths = (
            path
            for path in map(get_clock_path, reversed(range(batch_id)))
            if folders.exists(job.spark, path)
        )
        clock_ms = next(
            (folders.read_json(job.spark, path) for path in prior_paths), None
        )
        activity_table.merge(
            batch.filter(col("update").isNotNull()).select("update.*"), batch_id
        )
        late_events_table.append(
            _filter_late_events(batch.select("event.*"), clock_ms, windows), batch_id
        )
        (max_event_time_ms,) = batch.select(
            greatest(F.max("event.timestamp_ms"), lit(clock_ms))
        ).first()
        folders.write_json(job.spark, get_clock_path(batch_id), max_event_time_ms)

    updates_and_events = updates.select(struct("*").alias("update")).unionByName(
        events.select(struct("*").alias("event")), allowMissingColumns=True
    )
    job.process("activity", updates_and_events, write_batch)
    return activity_table, late_events_table


def alert_rate_per_minute(scored_events: DataFrame) -> DataFrame:
    """Aggregate transaction counts, alerts and flagged amounts per minute of event time, including all late events."""
    return (
        scored_events.filter(col("event_time").isNotNull())
        .groupBy(period_start("event_time", MINUTE_MS).alias("minute_start"))
        .agg(
            count("*").alias("txn_count"),
            count_if(is_flagged()).alias("alert_count"),
            avg("is_fraud_pred").alias("alert_rate"),
            avg("fraud_score").alias("mean_score"),
            sum_finite("amount", is_flagged()).alias("flagged_amount"),
        )
    )


def _estimate_distinct_count(column: str) -> Column:
    # Hash values first so that empty strings, which the sketch would skip, are counted.
    sketch = hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS
    )
    # Union the sketch with itself so the estimate depends only on the registers, not on input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def active_accounts(
    events: DataFrame, period_ms: int = ACTIVE_ACCOUNTS_PERIOD_MS
) -> DataFrame:
    """Count transactions and estimate distinct senders and receivers per event-time period with HyperLogLog."""
    return (
        events.filter(col("event_time").isNotNull())
        .groupBy(period_start("event_time", period_ms).alias("window_start"))
        .agg(
            count("*").alias("txn_count"),
            _estimate_distinct_count("nameorig").alias("senders"),
            _estimate_distinct_count("namedest").alias("receivers"),
        )
    )
