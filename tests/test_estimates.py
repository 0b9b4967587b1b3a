"""Test that approximate and model-fitting jobs match brute-force results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    T0,
    assert_tables_equal,
    frame,
    utc_from_millis,
    pairwise_auc,
    records,
    run_sql,
    write_tables,
)
from txnrisk.functions.features import MODEL_INPUTS
from txnrisk.model.calibration import (
    fit_calibration,
    load_calibration,
    compute_isotonic_steps,
)
from txnrisk.model.summaries import SUMMARY_POINTS, cumulative_auc, hourly_summaries
from txnrisk.operators.accounts import find_heavy_hitter_accounts
from txnrisk.operators.features import build_input_table
from txnrisk.plans import (
    accounts,
    features,
    latency,
    quality,
    quality_sql,
    windows,
    windows_sql,
)
from txnrisk.plans.common_sql import STORED_SCORES, UNIQUE_EVENTS
from txnrisk.scratch import materialize
from txnrisk.sources.tables import read_table
from txnrisk.streaming.activity import active_accounts


@pytest.fixture(params=["data_dir", "odd_data_dir", "empty_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_rank_within_tolerance(values, row, estimate):
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.002 * len(values) + 1
    assert row["n"] == len(values) and min_rank <= max_rank
    assert (
        min_rank - tolerance <= len(values) * row["pct"] / 100 <= max_rank + tolerance
    )


def test_feature_quantiles(spark, folder):
    inputs = (
        build_input_table(read_table(spark, folder, "txn_history"))
        .toArrow()
        .to_pydict()
    )
    actual = records(features.approx_feature_quantiles(spark, folder))
    input_names = [name for name in MODEL_INPUTS[1:] if inputs[name]]
    assert Counter(row["input_name"] for row in actual) == dict.fromkeys(
        input_names, 99
    )
    for row in actual:
        assert_rank_within_tolerance(
            inputs[row["input_name"]], row, row["quantile_value"]
        )


def test_latency_percentiles(spark, folder):
    latencies_by_rate = defaultdict(list)
    for probe in records(latency.alert_latency(spark, folder)):
        latencies_by_rate[probe["rate"]].append(probe["latency_ms"])
    actual = records(latency.approx_latency_percentiles(spark, folder))
    assert Counter(row["rate"] for row in actual) == dict.fromkeys(latencies_by_rate, 4)
    for row in actual:
        assert_rank_within_tolerance(
            latencies_by_rate[row["rate"]], row, row["latency_ms"]
        )


def assert_heavy_hitters(events_df, result_df):
    for side, column in (("sender", "nameorig"), ("receiver", "namedest")):
        counts = Counter(events_df.select(column).toArrow()[0].drop_null().to_pylist())
        total = counts.total()
        heavy_hitters = {
            row["account"]: row for row in records(result_df) if row["side"] == side
        }
        assert {
            account for account, count in counts.items() if count >= 0.01 * total
        } <= heavy_hitters.keys()
        for account, row in heavy_hitters.items():
            assert row["side_rows"] == total
            assert (
                abs(row["approx_count"] - counts[account])
                <= 0.005 * total
                <= counts[account]
            )


def test_heavy_hitter_accounts(spark, folder):
    assert_heavy_hitters(
        read_table(spark, folder, "txn_events"),
        accounts.approx_heavy_accounts(spark, folder),
    )


def test_heavy_hitters_near_thresholds_with_high_cardinality(spark):
    row_id = col("id")
    sender = (
        when(row_id % 100 == 0, "one percent")
        .when(row_id % 250 == 1, "too rare")
        .otherwise(row_id.cast("string"))
    )
    events_df = spark.range(200_000).select(
        sender.alias("nameorig"), (row_id % 100).cast("string").alias("namedest")
    )
    assert_heavy_hitters(events_df, find_heavy_hitter_accounts(events_df))


def test_active_accounts(spark, folder):
    actual = records(
        windows.approx_active_accounts_stream(spark, folder).orderBy("window_start")
    )
    expected = records(
        run_sql(f"{windows_sql.EXACT_ACTIVE_ACCOUNTS} ORDER BY 1", folder)
    )
    sides = ("senders", "receivers")
    assert actual == [
        row | {side: pytest.approx(row[side], rel=0.05, abs=2) for side in sides}
        for row in expected
    ]


def test_active_account_estimate_ignores_duplicate_rows(spark):
    account = col("id").cast("string")
    events_df = spark.range(90_000).withColumns(
        {
            "nameorig": account,
            "namedest": account,
            "event_time": lit(utc_from_millis(T0)),
        }
    )
    baseline, with_duplicates = (
        active_accounts(df).first().senders
        for df in (events_df, events_df.union(events_df).repartition(3))
    )
    assert baseline == with_duplicates == pytest.approx(90_000, rel=0.05)


def test_auc_from_hourly_summaries_is_close_to_exact_auc(spark, folder):
    actual = records(quality.approx_roc_auc(spark, folder).orderBy("hour_start"))
    expected = records(
        run_sql(f"{quality_sql.EXACT_CUMULATIVE_AUC} ORDER BY 1", folder)
    )
    assert [row.pop("approx_auc") for row in actual] == pytest.approx(
        [row.pop("auc") for row in expected], abs=0.005
    )
    assert actual == expected


def test_hourly_summaries_handle_tightly_clustered_scores(spark):
    rng = Random(0)
    labels = [
        (hour, int(hour > 0 and rng.random() < 0.2))
        for hour in (0, 1, 2, 5, 9)
        for _ in range(1500)
    ]
    rows = [
        (
            utc_from_millis(T0 + hour * 3_600_000),
            y,
            0.5 + round(rng.gauss(y + hour / 3, 1), 2) / 1e9,
        )
        for hour, y in labels
    ]
    scored_df = frame(
        spark, "event_time timestamp, isfraud int, fraud_score double", rows
    )
    summaries_df = materialize(hourly_summaries(scored_df))
    assert all(
        len(summary["legit_scores"]) <= SUMMARY_POINTS
        for summary in records(summaries_df)
    )
    first_hour, *later_hours = records(
        cumulative_auc(summaries_df).orderBy("hour_start")
    )
    assert first_hour["approx_auc"] is None
    for hour in later_hours:
        cumulative_rows = [
            row for row in records(scored_df) if row["event_time"] <= hour["hour_start"]
        ]
        assert hour["approx_auc"] == pytest.approx(
            pairwise_auc(cumulative_rows), abs=0.005
        )


def assert_isotonic(calibrated_df):
    """Assert that probabilities match the isotonic regression max-min formula over score-interval fraud rates."""
    rows = records(calibrated_df.orderBy("fraud_score"))
    cum_frauds, cum_txns = (
        np.cumsum([0, *(row[name] for row in rows)])
        for name in ("fraud_count", "txn_count")
    )
    expected = np.zeros(len(rows))
    for start in range(len(rows)):
        rates = (cum_frauds[start + 1 :] - cum_frauds[start]) / (
            cum_txns[start + 1 :] - cum_txns[start]
        )
        expected[start:] = np.maximum(
            expected[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    assert [row["probability"] for row in rows] == pytest.approx(
        expected.tolist(), abs=1e-9
    )


def test_calibration_matches_isotonic_regression(spark, folder):
    calibrated_df = quality.calibrate_scores(spark, folder)
    counts_sql = f"""SELECT fraud_score, count(*) AS txn_count, sum(isfraud)::BIGINT AS fraud_count
        FROM {STORED_SCORES} JOIN {UNIQUE_EVENTS} USING (event_id) WHERE isfraud IN (0, 1) GROUP BY 1"""
    assert_tables_equal(calibrated_df.drop("probability"), run_sql(counts_sql, folder))
    assert_isotonic(calibrated_df)


def test_isotonic_pooling_returns_only_fully_merged_steps(spark, thin_slices):
    rng = Random(0)
    rows = [
        (i / 2000, 3, sum(rng.random() < i / 2000 for _ in range(3)))
        for i in range(2000)
    ]
    counts_df = frame(
        spark, "fraud_score double, txn_count long, fraud_count long", rows
    )
    calibrated_df = fit_calibration(counts_df).transform(counts_df)
    assert_isotonic(calibrated_df)
    assert (
        compute_isotonic_steps(counts_df).count()
        == calibrated_df.select(F.round("probability", 12)).distinct().count()
        < 100
    )


def test_calibration_is_independent_of_partitioning_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    calibrated_df = quality.calibrate_scores(spark, data_dir, str(tmp_path))
    counts_df = calibrated_df.drop("probability")
    assert_tables_equal(
        fit_calibration(counts_df.repartition(13)).transform(counts_df), calibrated_df
    )
    assert_tables_equal(
        load_calibration(spark, f"{tmp_path}/calibration").transform(counts_df),
        calibrated_df,
    )


def test_spending_burst_is_more_anomalous_than_high_volume_merchant(spark, tmp_path):
    rng = Random(0)
    baseline_txns = [
        (f"C{i % 40}", i * 20_000, rng.uniform(20, 80)) for i in range(400)
    ]
    merchant_txns = [("shop", i * 3000, rng.uniform(5000, 9000)) for i in range(2000)]
    burst_txns = [("C7", 600_000 + i * 1000, 5000.0) for i in range(8)]
    edge_case_txns = [
        (None, 0, 1.0),
        ("C1", 0, None),
        ("C2", 0, float("nan")),
        ("C3", 0, -5.0),
        ("C4", None, 1e9),
    ]
    events = [
        {
            "event_id": f"e{i}",
            "msg_offset": i,
            "nameorig": sender,
            "timestamp_ms": timestamp_ms,
            "amount": amount,
        }
        for i, (sender, timestamp_ms, amount) in enumerate(
            baseline_txns + merchant_txns + burst_txns + edge_case_txns
        )
    ]
    ranked_df = windows.unusual_account_windows(
        spark, write_tables(tmp_path, txn_events=events)
    )
    rows = records(ranked_df.orderBy("anomaly_rank"))
    assert [row["anomaly_rank"] for row in rows] == list(range(1, len(rows) + 1))
    assert [row["nameorig"] for row in rows[:4]] == ["C7"] * 4
    scores = [row["anomaly_score"] for row in rows]
    assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_anomaly_scores_stay_finite_when_a_sum_overflows(spark, tmp_path):
    baseline_txns = [(f"C{i % 40}", i * 20_000, 50.0) for i in range(400)]
    events = [
        {
            "event_id": f"e{i}",
            "msg_offset": i,
            "nameorig": sender,
            "timestamp_ms": timestamp_ms,
            "amount": amount,
        }
        for i, (sender, timestamp_ms, amount) in enumerate(
            [*baseline_txns, ("huge", 0, 1e308), ("huge", 1, 1e308)]
        )
    ]
    rows = records(
        windows.unusual_account_windows(
            spark, write_tables(tmp_path, txn_events=events)
        )
    )
    assert np.isfinite([row["anomaly_score"] for row in rows]).all()
    assert [row["nameorig"] for row in rows if row["anomaly_rank"] == 1] == ["huge"]
