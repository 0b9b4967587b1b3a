"""Per-transaction sender velocity features, computed without self-joining a sender's events."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    lit,
    nullif,
    pmod,
    sequence,
    unix_millis,
    when,
    xxhash64,
)

from txnrisk.functions.numbers import (
    finite,
    floor_to_multiple,
    zero_if_null,
    sum_finite,
)
from txnrisk.functions.times import MINUTE_MS, SECOND_MS
from txnrisk.operators.ordered import (
    SLICE,
    Slices,
    after,
    before,
    slice_by_range,
    with_running_aggregates,
)
from txnrisk.operators.spans import filter_valid_sender_and_time
from txnrisk.scratch import materialize
from txnrisk.settings import WindowSettings

HALF_MINUTE_MS = MINUTE_MS // 2
VELOCITY_INPUTS = ("count_30s", "count_60s")


def _with_adjacent_events(events: DataFrame) -> DataFrame:
    """Add `previous_ms` and `is_seen` from the sender's previous and next events.

    `previous_ms` is set on only one event per timestamp. `is_seen` is true if the next event is within a minute.
    """
    timestamp = col("timestamp_ms")
    order_cols = ["timestamp_ms", "tie_break"]
    adjacent = with_running_aggregates(
        events,
        ["nameorig"],
        order_cols,
        previous_ms=before(F.max, timestamp),
        minus_next=after(F.max, -timestamp),
    )
    return adjacent.select(
        *events.columns,
        nullif("previous_ms", timestamp).alias("previous_ms"),
        (-col("minus_next") - timestamp <= MINUTE_MS).alias("is_seen"),
    )


def _expand_to_time_buckets(events: DataFrame) -> DataFrame:
    """Explode each event into query and data rows in 30-second buckets.

    Every event gets a query row (null `lag`) in its own bucket. Events with `is_seen` also get a data row in that
    bucket and each of the next two.
    """
    lag = col("lag")
    null_lag = lit(None).cast("int")
    lags = when(col("is_seen"), array_prepend(lit([0, 1, 2]), null_lag)).otherwise(
        array(null_lag)
    )
    return events.withColumn("lag", explode(lags)).select(
        "nameorig",
        (
            floor_to_multiple("timestamp_ms", HALF_MINUTE_MS)
            + zero_if_null(lag) * HALF_MINUTE_MS
        ).alias("block_ms"),
        pmod("timestamp_ms", lit(HALF_MINUTE_MS)).alias("phase_ms"),
        # On ties, sort the query row with `previous_ms` first, then the other query rows, then the data rows.
        when(lag.isNotNull(), 2)
        .when(col("previous_ms").isNull(), 1)
        .otherwise(0)
        .alias("turn"),
        "tie_break",
        "lag",
        when(lag.isNull(), col("event_id")).alias("event_id"),
        when(lag.isNull(), col("previous_ms")).alias("previous_ms"),
        when(lag.isNotNull(), col("amount")).alias("amount"),
    )


def trailing_activity(events: DataFrame) -> DataFrame:
    """Return the sender's trailing 30s and 60s counts, 60s amounts and time since the previous event, per event.

    Events with the same timestamp are excluded from each other's windows. Each 30-second bucket also holds the
    data rows of the previous two, ordered by offset within the bucket, so a trailing window is a prefix plus a
    suffix of that order. The cost per event is independent of sender volume, whereas a RANGE frame is quadratic.
    Sums are never subtracted, so a very large amount causes no rounding error in later windows.
    """
    # The tie-breaker lets a large group of events with the same timestamp be split across slices.
    tie_break = F.hash("event_id").alias("tie_break")
    valid_events = filter_valid_sender_and_time(events).select(
        "event_id",
        "nameorig",
        "timestamp_ms",
        tie_break,
        finite("amount").alias("amount"),
    )
    lag, amount = col("lag"), col("amount")
    running_aggregates = with_running_aggregates(
        _expand_to_time_buckets(
            materialize(_with_adjacent_events(materialize(valid_events)))
        ),
        ["nameorig", "block_ms"],
        ["phase_ms", "turn", "tie_break"],
        near_30s=before(F.sum, when(lag == 0, 1)),
        near_60s=before(F.sum, when(lag <= 1, 1)),
        near_sum=before(F.sum, when(lag <= 1, amount)),
        near_max=before(F.max, when(lag <= 1, amount)),
        shared_previous_ms=before(F.max, "previous_ms"),
        far_30s=after(F.sum, when(lag == 1, 1)),
        far_60s=after(F.sum, when(lag >= 1, 1)),
        far_sum=after(F.sum, when(lag >= 1, amount)),
        far_max=after(F.max, when(lag >= 1, amount)),
    )
    previous_ms = coalesce("previous_ms", "shared_previous_ms")
    return running_aggregates.where(lag.isNull()).select(
        "event_id",
        "nameorig",
        (zero_if_null("near_30s") + zero_if_null("far_30s")).alias("count_30s"),
        (zero_if_null("near_60s") + zero_if_null("far_60s")).alias("count_60s"),
        coalesce(col("near_sum") + col("far_sum"), "near_sum", "far_sum").alias(
            "amount_60s"
        ),
        greatest("near_max", "far_max").alias("max_amount_60s"),
        (col("block_ms") + col("phase_ms") - previous_ms).alias("since_previous_ms"),
    )


_SENDER_MINUTE_KEY = ["nameorig", "minute_ms"]


def _count_earlier_arrivals(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum the weights of earlier arrivals in each event's trailing windows, for one bounded group of slices.

    The rows before a position decompose into at most one aligned run per bit of that position. Each pass sorts
    the runs of one length by time and resolves all their range queries with binary searches.
    """
    rows = rows.sort_values([*_SENDER_MINUTE_KEY, SLICE, "is_local", "msg_offset"])
    position = (
        rows.groupby([*_SENDER_MINUTE_KEY, SLICE], sort=False).cumcount().to_numpy()
    )
    at_ms, weight, is_query = (
        rows[name].to_numpy() for name in ("at_ms", "weight", "asks")
    )
    bounds_ms = np.array([0, -HALF_MINUTE_MS - 1, -MINUTE_MS - 1])
    prefix_sums = np.zeros((len(rows), len(bounds_ms)), np.int64)
    for bit in range(int(position.max()).bit_length()):
        run_start = np.arange(len(rows)) - position % (1 << bit)
        keys = run_start * (2 * MINUTE_MS) + at_ms
        order = np.argsort(keys)
        query_indices = np.flatnonzero(is_query & (position >> bit & 1 == 1))
        previous_run_keys = (
            keys[query_indices, None] - (2 * MINUTE_MS << bit) + bounds_ms
        )
        prefix_sums[query_indices] += np.r_[0, weight[order].cumsum()][
            keys[order].searchsorted(previous_run_keys, "right")
        ]
    counts = pd.DataFrame(
        prefix_sums[is_query, :1] - prefix_sums[is_query, 1:], columns=VELOCITY_INPUTS
    )
    return counts.assign(msg_offset=rows["msg_offset"].to_numpy()[is_query])


def _count_prior_slice_rows(slices: Slices) -> DataFrame:
    """For each slice, count the rows from earlier slices at each millisecond of its 120,000 ms range."""
    split_group_rows = slices.rows.where(slices.in_cut_group)
    # Safe to broadcast: this has fewer rows than there are slices.
    last_slices = broadcast(
        split_group_rows.groupBy(*_SENDER_MINUTE_KEY).agg(
            F.max(SLICE).alias("last_slice")
        )
    )
    slice_window = Window.partitionBy(*_SENDER_MINUTE_KEY, "at_ms").orderBy(SLICE)
    return (
        split_group_rows.groupBy(*_SENDER_MINUTE_KEY, "at_ms", SLICE)
        .count()
        .join(last_slices, _SENDER_MINUTE_KEY)
        .withColumn("weight", F.sum("count").over(slice_window))
        .withColumn("until", coalesce(lead(SLICE).over(slice_window), "last_slice"))
        .where(col(SLICE) < col("until"))
        .withColumn(SLICE, explode(sequence(col(SLICE) + 1, "until")))
        .withColumns({"msg_offset": lit(0), "asks": lit(False), "is_local": lit(False)})
    )


def with_counts_on_arrival(events: DataFrame) -> DataFrame:
    """Add point-in-time `count_30s` and `count_60s`, as of each event's arrival.

    These count the sender's events with a lower `msg_offset` and a timestamp up to 30 or 60 seconds earlier, both
    bounds inclusive, and are 0 if the sender or timestamp is missing. `events` is scanned several times, so
    materialize it first.
    """
    lag = col("lag")
    bucketed_events = (
        filter_valid_sender_and_time(events)
        .withColumn("lag", explode(lit([0, 1])))
        .select(
            "nameorig",
            (floor_to_multiple("timestamp_ms", MINUTE_MS) + lag * MINUTE_MS).alias(
                "minute_ms"
            ),
            (pmod("timestamp_ms", lit(MINUTE_MS)) + (1 - lag) * MINUTE_MS).alias(
                "at_ms"
            ),
            "msg_offset",
            (lag == 0).alias("asks"),
        )
    )
    slices = slice_by_range(bucketed_events, _SENDER_MINUTE_KEY, ["msg_offset"])
    rows = slices.rows.withColumns(
        {"weight": lit(1).cast("long"), "is_local": lit(True)}
    )
    if slices.in_cut_group is not None:
        rows = rows.unionByName(_count_prior_slice_rows(slices).select(*rows.columns))
    counts = (
        rows.withColumn(
            "bundle", pmod(xxhash64(*_SENDER_MINUTE_KEY, SLICE), lit(slices.count))
        )
        .groupBy("bundle")
        .applyInPandas(
            _count_earlier_arrivals, "msg_offset long, count_30s long, count_60s long"
        )
    )
    return events.join(counts, "msg_offset", "left").fillna(0, list(VELOCITY_INPUTS))


def add_alert_context(
    alerts: DataFrame, events: DataFrame, windows: WindowSettings = WindowSettings()
) -> DataFrame:
    """Enrich each alert with its sender's tumbling-window totals and peak sliding-window count at the alert time.

    Events are pre-aggregated to one row per sender and tumbling window, so high-volume senders add no join cost
    and Spark can split a window skewed by many alerts. The metrics are null for alerts without a sender or
    timestamp.
    """
    step_ms = windows.slide_s * SECOND_MS
    period_ms = windows.tumbling_s * SECOND_MS
    sliding_steps = windows.sliding_s // windows.slide_s
    tumbling_steps = windows.tumbling_s // windows.slide_s
    margin_ms = (sliding_steps - 1) * step_ms
    timestamp = col("timestamp_ms")
    period_start = col("period_ms")
    step = col("step_no")
    step_no = floor((timestamp - period_start) / step_ms).cast("int")
    overlapping_periods = sequence(
        floor_to_multiple(timestamp - margin_ms, period_ms),
        floor_to_multiple(timestamp + margin_ms, period_ms),
        lit(period_ms),
    )
    in_period = step.between(0, tumbling_steps - 1)
    sliding_counts = (
        count_if(step.between(last_step - sliding_steps + 1, last_step))
        for last_step in range(tumbling_steps + sliding_steps - 1)
    )
    activity = (
        filter_valid_sender_and_time(events)
        .withColumn("period_ms", explode(overlapping_periods))
        .withColumn("step_no", step_no)
        .groupBy("nameorig", "period_ms")
        .agg(
            count_if(in_period).alias("txn_count"),
            sum_finite("amount", in_period).alias("total_amount"),
            array(*sliding_counts).alias("velocities"),
        )
    )
    metrics = {
        f"txn_count_{windows.tumbling_s}s": col("txn_count"),
        f"total_amount_{windows.tumbling_s}s": col("total_amount"),
        "peak_velocity": array_max(F.slice("velocities", step_no + 1, sliding_steps)),
    }
    has_sender_and_time = col("nameorig").isNotNull() & timestamp.isNotNull()
    alert_cols = ["event_id", "nameorig", "fraud_score"]
    join_keys = ["nameorig", "period_ms"]
    timestamped_alerts = alerts.select(
        *alert_cols, unix_millis("event_time").alias("timestamp_ms")
    )
    bucketed_alerts = materialize(
        timestamped_alerts.withColumn(
            "period_ms", floor_to_multiple(timestamp, period_ms)
        )
    )
    alert_activity = materialize(
        activity.join(
            bucketed_alerts.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    )
    return bucketed_alerts.join(alert_activity, join_keys, "left").select(
        *alert_cols,
        *(
            when(has_sender_and_time, zero_if_null(metric)).alias(name)
            for name, metric in metrics.items()
        ),
    )
