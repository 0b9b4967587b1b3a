"""Tests for fraud ring detection, fund tracing and risk PageRank on graphs with long chains and hubs."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.support import assert_rows_equal, frame, utc_from_millis
from txnrisk.operators import components
from txnrisk.operators.graph import find_fraud_rings, compute_risk_pagerank, trace_funds
from txnrisk.operators.joins import BROADCAST_LIMIT_SETTING
from txnrisk.session import session_options


def transfers(spark, rows):
    """Build scored TRANSFER rows from (sender, receiver, prediction, epoch milliseconds) tuples."""
    schema = "nameorig string, namedest string, is_fraud_pred int, event_time timestamp, type string"
    return frame(
        spark, schema, [(*row, utc_from_millis(ms), "TRANSFER") for *row, ms in rows]
    )


@pytest.mark.parametrize(
    ("block_edges", "broadcast_limit"), [(3, 0), (10_000, 1 << 20)]
)
def test_long_chain_and_hub_each_form_one_ring(
    spark, monkeypatch, thin_slices, block_edges, broadcast_limit
):
    monkeypatch.setattr(components, "_FEWEST_EDGES_PER_TASK", block_edges)
    chain = [(f"a{i:03}", f"a{i + 1:03}", 1, 0) for i in range(299)]
    star = [(f"s{i:03}", "hub", 1, 0) for i in range(200)] * 2
    ignored_edges = [("a000", "hub", 0, 0), ("self", "self", 1, 0), (None, "hub", 1, 0)]
    expected = [(f"a{i:03}", "a000", 300, 299) for i in range(300)]
    expected += [
        (account, "hub", 201, 400)
        for account in ["hub", *(f"s{i:03}" for i in range(200))]
    ]
    options = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": block_edges,
        BROADCAST_LIMIT_SETTING: broadcast_limit,
    }
    with session_options(spark, options):
        assert_rows_equal(
            find_fraud_rings(transfers(spark, chain + star + ignored_edges)), expected
        )


@pytest.mark.parametrize("edges_per_shard", [1, 1000])
def test_trace_funds_tracks_earliest_arrival_and_min_hops_independently(
    spark, edges_per_shard
):
    early_long_path = [("thief", "a", 1, 1), ("a", "b", 0, 2), ("b", "c", 0, 3)]
    late_short_path = [("a", "c", 0, 50)]
    downstream_edges = [
        ("c", "only by detour", 0, 10),
        ("c", "by both", 0, 60),
        ("c", "same instant", 0, 3),
        ("c", "a", 0, 70),
    ]
    expected = [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 3, 2),
        ("only by detour", 10, 4),
        ("by both", 60, 3),
    ]
    traced_df = trace_funds(
        transfers(spark, early_long_path + late_short_path + downstream_edges),
        edges_per_shard,
    )
    assert_rows_equal(
        traced_df,
        [(account, utc_from_millis(ms), hops) for account, ms, hops in expected],
    )


def reference_risk_propagation(edges, iterations):
    suspects = {receiver for _, receiver, flagged, _ in edges if flagged}
    out_degree = Counter(sender for sender, *_ in edges)
    risk = defaultdict(float, dict.fromkeys(suspects, 1 / len(suspects)))
    for _ in range(iterations):
        next_risk = defaultdict(float)
        for sender, receiver, *_ in edges:
            next_risk[receiver] += 0.85 * risk[sender] / out_degree[sender]
        restart_mass = 1 - sum(next_risk.values())
        for suspect in suspects:
            next_risk[suspect] += restart_mass / len(suspects)
        risk = next_risk
    return [
        (account, account in suspects, risk[account])
        for account in {account for edge in edges for account in edge[:2]}
    ]


@pytest.mark.parametrize("steps", [1, 7])
def test_pagerank_with_sharded_hub_matches_reference(spark, steps):
    rng = Random(0)
    pairs = (
        (rng.choice(["hub", f"C{rng.randrange(40)}"]), f"C{rng.randrange(60)}")
        for _ in range(200)
    )
    edges = [
        (*pair, int(rng.random() < 0.1), 0) for pair in pairs if pair[0] != pair[1]
    ] + [("C1", "hub", 1, 0)]
    assert_rows_equal(
        compute_risk_pagerank(transfers(spark, edges), steps, edges_per_shard=5),
        reference_risk_propagation(edges, steps),
    )


def test_risk_is_zero_without_suspects(spark):
    assert_rows_equal(
        compute_risk_pagerank(transfers(spark, [("a", "b", 0, 0)])),
        [("a", False, 0.0), ("b", False, 0.0)],
    )
