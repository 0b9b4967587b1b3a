"""Tests that operators return exact results and distribute their work when a hot key skews the data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, spark_partition_id, unix_millis

from tests.support import INF, assert_rows_equal, frame, get_physical_plan, records
from txnrisk.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_lookup,
)
from txnrisk.operators.latency import summarize_latency
from txnrisk.operators.ordered import (
    SLICE,
    after,
    before,
    slice_by_range,
    overall,
    with_running_aggregates,
)
from txnrisk.operators.percentiles import rank_percentile
from txnrisk.operators.spans import detect_velocity_bursts
from txnrisk.operators.throttle import throttle
from txnrisk.operators.velocity import trailing_activity, with_counts_on_arrival
from txnrisk.scratch import ScratchSpace
from txnrisk.session import session_options

pytestmark = pytest.mark.usefixtures("thin_slices")

EVENT_SCHEMA = "event_id string, msg_offset long, nameorig string, timestamp_ms long, amount double"


def make_skewed_events(num_events=900):
    """Generate three minutes of events around the epoch, skewed to one sender, with many on window boundaries."""
    rng = Random(0)
    return [
        (
            f"e{offset}",
            offset,
            rng.choice(["hot", "hot", "hot", f"C{rng.randrange(30)}"]),
            rng.randrange(-12, 24) * 5000
            + rng.choice([0, 0, 1, -1, rng.randrange(5000)]),
            rng.choice(
                [None, rng.random(), rng.random(), 1e17 if offset == 5 else 1.0]
            ),
        )
        for offset in range(num_events)
    ]


def test_slice_size_is_bounded_for_hot_key(spark):
    slices = slice_by_range(
        frame(spark, EVENT_SCHEMA, make_skewed_events(6000)),
        ["nameorig"],
        ["msg_offset"],
    )
    slice_sizes = Counter((row["nameorig"], row[SLICE]) for row in records(slices.rows))
    assert max(slice_sizes.values()) <= 2.5 * 6000 / slices.count


def test_running_aggregates_carry_across_slices(spark):
    rng = Random(0)
    rows = [
        (
            rng.choice([None, None, "hot", f"k{i % 9}"]),
            i,
            rng.choice([None, *range(-9, 9)]),
        )
        for i in range(600)
    ]

    def get_non_null_values(key, indices):
        return [
            value
            for row_key, i, value in rows
            if row_key == key and i in indices and value is not None
        ]

    actual_df = with_running_aggregates(
        frame(spark, "key string, no int, value long", rows),
        ["key"],
        ["no"],
        earlier=before(F.sum, "value"),
        later=after(F.max, "value"),
        size=overall(F.sum, lit(1)),
    )
    key_counts = Counter(key for key, _, _ in rows)
    expected = []
    for key, i, value in rows:
        preceding = get_non_null_values(key, range(i))
        following = get_non_null_values(key, range(i + 1, 600))
        expected.append(
            (
                key,
                i,
                value,
                sum(preceding) if preceding else None,
                max(following, default=None),
                key_counts[key],
            )
        )
    assert_rows_equal(actual_df, expected)


def test_rank_percentiles_with_clustered_tied_and_infinite_values(spark):
    rng = Random(0)
    groups = {
        "one band": [1000 + rng.random() for _ in range(700)],
        "wide": [
            rng.choice([0.0, -INF, INF, rng.gauss(0, 1), rng.gauss(0, 1e200)])
            for _ in range(200)
        ],
        "single": [7.0],
        None: [float(i) for i in range(1, 101)],
    }
    df = frame(
        spark,
        "type string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    percentiles = [0, 25, 50, 95, 99]
    expected = [
        (name, p, len(xs), sorted(xs)[len(xs) * p // 100])
        for name, xs in groups.items()
        for p in percentiles
    ]
    assert_rows_equal(
        rank_percentile(df, ["type"], "x", percentiles), expected, tolerance=0
    )


def test_latency_summary_interpolates_only_median(spark):
    samples_df = frame(
        spark,
        "rate int, latency_ms double",
        [*((500, ms) for ms in range(1, 101)), (100, 0.25)],
    )
    actual = list(map(tuple, summarize_latency(samples_df).collect()))
    assert actual == [(100, 1, 0.2, 0.2, 0.2, 0.2), (500, 100, 50.5, 96, 100, 100)]


def test_trailing_activity_matches_brute_force(spark):
    events, expected = make_skewed_events(), []
    for event_id, _, sender, event_ms, _ in events:
        prior_events = [
            (event_ms - other_ms, amount)
            for _, _, other_sender, other_ms, amount in events
            if other_sender == sender and other_ms < event_ms
        ]
        amounts = [
            amount
            for age, amount in prior_events
            if age <= 60_000 and amount is not None
        ]
        counts = [
            sum(age <= window_ms for age, _ in prior_events)
            for window_ms in (30_000, 60_000)
        ]
        gap_ms = min((age for age, _ in prior_events), default=None)
        expected.append(
            (
                event_id,
                sender,
                *counts,
                sum(amounts) if amounts else None,
                max(amounts, default=None),
                gap_ms,
            )
        )
    assert_rows_equal(trailing_activity(frame(spark, EVENT_SCHEMA, events)), expected)


def test_counts_on_arrival_match_brute_force(spark):
    events = make_skewed_events()
    expected = [("nameless", 0, 0), ("timeless", 0, 0)]
    for event_id, offset, sender, event_ms, _ in events:
        ages = [
            event_ms - other_ms
            for _, _, other_sender, other_ms, _ in events[:offset]
            if other_sender == sender
        ]
        expected.append(
            (
                event_id,
                *(
                    sum(0 <= age <= window_ms for age in ages)
                    for window_ms in (30_000, 60_000)
                ),
            )
        )
    events_with_nulls = [
        ("nameless", 1000, None, 0, 1.0),
        ("timeless", 1001, "hot", None, 1.0),
    ]
    counts_df = with_counts_on_arrival(
        frame(spark, EVENT_SCHEMA, events + events_with_nulls)
    )
    assert_rows_equal(counts_df.select("event_id", "count_30s", "count_60s"), expected)


def test_continuously_active_sender_has_single_burst(spark):
    events_df = (
        spark.range(0, 3 * 3_600_000, 2000)
        .toDF("timestamp_ms")
        .withColumn("nameorig", lit("hot"))
    )
    bursts_df = detect_velocity_bursts(events_df).select(
        unix_millis("burst_start"), "busy_windows", "peak_velocity", "txn_count"
    )
    assert_rows_equal(bursts_df, [(-20_000, 1082, 15, 5400)])


@pytest.mark.parametrize("rows_per_slice", [40, 1000])
def test_sliced_throttling_of_hot_key_matches_sequential_scan(spark, rows_per_slice):
    messages = [
        (i, "hot" if i % 4 else f"C{i % 5}", i // 2 * 1_000_000) for i in range(400)
    ]
    last_notified, expected = {}, []
    for offset, sender, arrived_us in messages:
        if (
            notified := sender not in last_notified
            or arrived_us - last_notified[sender][1] >= 60_000_000
        ):
            last_notified[sender] = offset, arrived_us
        expected.append((offset, notified, last_notified[sender][0]))
    with ScratchSpace(spark) as scratch, session_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        messages_df = frame(
            spark, "msg_offset long, nameorig string, arrived_us long", messages
        )
        throttled_df = throttle(messages_df, scratch, rows_per_slice=rows_per_slice)
        assert_rows_equal(
            throttled_df.select("msg_offset", "notified", "notified_offset"), expected
        )


@pytest.mark.parametrize(
    ("limit_bytes", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit_bytes, join):
    with session_options(spark, {BROADCAST_LIMIT_SETTING: str(limit_bytes)}):
        assert join in get_physical_plan(
            spark.range(1000).join(broadcast_if_small(spark.range(100)), "id")
        )
        assert join in get_physical_plan(
            join_lookup(spark.range(1000), spark.range(100), ["id"])
        )


@pytest.mark.parametrize(
    ("how", "total"), [("inner", 49_500), ("left", 50_000), ("left_semi", 49_500)]
)
def test_hot_key_is_split_when_lookup_is_too_large_to_broadcast(spark, how, total):
    skewed_df = spark.range(50_000, numPartitions=32).withColumn(
        "key", least("id", lit(999))
    )
    options = {BROADCAST_LIMIT_SETTING: "100", "spark.sql.adaptive.enabled": "false"}
    with session_options(spark, {**options, "spark.sql.shuffle.partitions": "16"}):
        original_conf = spark.conf.getAll
        joined_df = join_lookup(
            skewed_df, spark.range(500, 1000).toDF("key"), ["key"], how
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert spark.conf.getAll == original_conf
    assert sum(partition_sizes) == total and max(partition_sizes) < total / 3
