"""End-to-end alert latency metrics for load tests and production.

In load tests, `sends` has one row per probe (`event_id`, `run_id`, target `rate`, `sent_ms`) and `receipts`
has one row (`event_id`, `received_ms`) per alert received by the listener.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from txnrisk.functions.numbers import (
    floor_to_multiple,
    zero_if_null,
    round_exact,
    sum_finite,
)
from txnrisk.functions.times import SECOND_MS
from txnrisk.operators.events import deduplicate_events, is_non_empty
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.percentiles import (
    median,
    percentile_position,
    rank_values,
    value_at,
)
from txnrisk.scratch import materialize

TARGET_LATENCY_MS = 1000
PROBE_WAIT_MS = 5000
RESPONSE_DELAYS_S = (0, 1, 10, 60, 600, 3600)


def _with_first_receipt(sends: DataFrame, receipts: DataFrame, how: str) -> DataFrame:
    first_receipts = (
        receipts.filter(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(F.min("received_ms").alias("received_ms"), count("*").alias("receipts"))
    )
    return sends.join(first_receipts, "event_id", how).withColumn(
        "latency_ms", col("received_ms") - col("sent_ms")
    )


def alert_latency(sends: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each answered probe's latency to its first alert and its receipt count. Negative latencies are kept."""
    answered_probes = _with_first_receipt(sends, receipts, "inner")
    return answered_probes.select(
        "event_id", "run_id", "rate", "latency_ms", "receipts"
    )


def topic_latency(alerts: DataFrame) -> DataFrame:
    """Return each event's `event_time` and the `latency_ms` to its first decoded alert message.

    Unlike a load test, this needs no probes. It relies on producer clocks, so clock skew can make a latency negative.
    """
    latency_us = unix_micros("arrived_at") - unix_micros("event_time")
    first_alerts = deduplicate_events(alerts, "event_time", "arrived_at").filter(
        col("event_time").isNotNull()
    )
    return first_alerts.select(
        "event_id", "event_time", (latency_us / 1000).alias("latency_ms")
    )


def with_load_level(events: DataFrame) -> DataFrame:
    """Return each timestamped event's `timestamp_ms` and `load_level`.

    The load level is the number of events sent in the same second, rounded down to a power of two.
    """
    timestamped_events = deduplicate_events(events, "timestamp_ms").dropna()
    sends = materialize(
        timestamped_events.withColumn(
            "second", floor_to_multiple("timestamp_ms", SECOND_MS)
        )
    )
    load_level = (
        F.pow(2, length(F.bin(count("*"))) - 1).cast("long").alias("load_level")
    )
    return join_lookup(
        sends, materialize(sends.groupBy("second").agg(load_level)), ["second"]
    ).drop("second")


def match_receipts(sends: DataFrame, alerts: DataFrame) -> DataFrame:
    """Inner join each sent event to its earliest decoded alert, adding `received_at` and `latency_ms`."""
    receipts = alerts.groupBy("event_id").agg(F.min("arrived_at").alias("received_at"))
    latency_us = unix_micros("received_at") - 1000 * col("timestamp_ms")
    return sends.join(receipts, "event_id").withColumn("latency_ms", latency_us / 1000)


def summarize_latency(latencies: DataFrame, by: str = "rate") -> DataFrame:
    """Return the sample size and exact median, p95, p99 and max (rounded to 0.1 ms) per `by` value, ascending."""
    metrics = {
        "p50_ms": median("latency_ms"),
        "p95_ms": value_at("latency_ms", percentile_position(95)),
        "p99_ms": value_at("latency_ms", percentile_position(99)),
        "max_ms": F.max("latency_ms"),
    }
    return (
        rank_values(latencies, [by], "latency_ms")
        .groupBy(by)
        .agg(
            F.max("n").alias("n"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .withColumns({name: round_exact(name, 1) for name in metrics})
        .orderBy(by)
    )


def summarize_load_levels(sends: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return unanswered, on-time and timed-out probe counts and the achieved send rate per run and target rate."""
    latency = col("latency_ms")
    sent_count = count("*")
    on_time_count = count_if(latency < TARGET_LATENCY_MS)
    return (
        _with_first_receipt(sends, receipts, "left")
        .groupBy("run_id", "rate")
        .agg(
            sent_count.alias("sent"),
            count_if(latency.isNull()).alias("unanswered"),
            on_time_count.alias("under_1s"),
            count_if(latency > PROBE_WAIT_MS).alias("over_5s"),
            (on_time_count / sent_count).alias("under_1s_share"),
            try_divide(
                SECOND_MS * (sent_count - 1), F.max("sent_ms") - F.min("sent_ms")
            ).alias("achieved_rate"),
        )
    )


def backtest_response_delays(
    events: DataFrame, alerts: DataFrame, delays_s: Sequence[int] = RESPONSE_DELAYS_S
) -> DataFrame:
    """For each delay, total the labelled transfers blocked by freezing accounts that long after their first alert.

    Aggregates per sender and then globally, so all delays are computed in one pass without a distinct count.
    """
    alert_accounts = alerts.select(
        explode(array("nameorig", "namedest")).alias("nameorig"), "arrived_at"
    )
    first_alerts = materialize(
        alert_accounts.groupBy("nameorig").agg(
            unix_micros(F.min("arrived_at")).alias("alerted_us")
        )
    )
    labelled_events = materialize(
        events.filter(col("timestamp_ms").isNotNull() & col("isfraud").isin(0, 1))
    )
    since_alert_us = 1000 * col("timestamp_ms") - col("alerted_us")
    is_fraud = col("isfraud") == 1

    def build_metrics(delay_s: int) -> dict[str, Column]:
        is_stopped = (since_alert_us > delay_s * 1_000_000).eqNullSafe(True)
        return {
            "stopped_frauds": count_if(is_stopped & is_fraud),
            "stopped_legit": count_if(is_stopped & ~is_fraud),
            "fraud_amount": sum_finite("amount", is_stopped & is_fraud),
            "legit_amount": sum_finite("amount", is_stopped & ~is_fraud),
            "legit_senders": F.max(is_stopped & ~is_fraud).cast("long"),
            "missed_frauds": count_if(~is_stopped & is_fraud),
        }

    def build_totals(delay_s: int) -> Column:
        sums = (
            zero_if_null(F.sum(f"{name}_{delay_s}")).alias(name)
            for name in build_metrics(delay_s)
        )
        return struct(lit(delay_s).alias("delay_s"), *sums)

    sender_metrics = (
        metric.alias(f"{name}_{delay}")
        for delay in delays_s
        for name, metric in build_metrics(delay).items()
    )
    return (
        join_lookup(labelled_events, first_alerts, ["nameorig"], "left")
        .groupBy(when(col("alerted_us").isNotNull(), col("nameorig")))
        .agg(*sender_metrics)
        .agg(array(*map(build_totals, delays_s)).alias("delays"))
        .select(inline("delays"))
    )
