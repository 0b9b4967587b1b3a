"""Maintenance jobs and fraud investigation queries for the score table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from txnrisk.functions.times import utc_hour_label
from txnrisk.model.scoring import score_first_deliveries
from txnrisk.operators import graph, store
from txnrisk.operators.events import is_non_empty, get_latest_scores
from txnrisk.operators.messages import encode_alerts, parse_alerts
from txnrisk.plans.common import (
    CHALLENGER,
    resolve_job_folder,
    load_saved_forest,
    read_latest_scores,
)
from txnrisk.schemas import ALERT, SCORED_RECORD
from txnrisk.sinks.snapshots import SnapshotStore
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import open_topic

_EDGE_COLUMNS = ("nameorig", "namedest", "is_fraud_pred")


def upsert_rescored_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescore the archived events with the challenger model and upsert the results into the score table.

    The first run seeds the table from `fraud_events`; subsequent runs merge into the latest snapshot.
    """
    table = SnapshotStore(
        spark, f"{resolve_job_folder(spark, out_dir, 'rescore')}/scores"
    )
    target = (
        table.read()
        if table.exists()
        else table.replace(read_latest_scores(spark, data_dir, *SCORED_RECORD.names))
    )
    challenger = load_saved_forest(spark, data_dir, CHALLENGER)
    rescored = score_first_deliveries(
        read_table(spark, data_dir, "txn_events"), challenger, keep=()
    )
    return table.replace(store.merge_scores(target, rescored))


def compact_score_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the score table and rewrite it partitioned by UTC hour, quarantining rows without an event ID."""
    job_dir = resolve_job_folder(spark, out_dir, "compaction")
    scores = read_table(spark, data_dir, "fraud_events")
    SnapshotStore(spark, f"{job_dir}/unidentified").replace(
        scores.filter(~is_non_empty("event_id"))
    )
    event_hour = coalesce(utc_hour_label("event_time"), lit("unknown"))
    compacted = get_latest_scores(scores, *SCORED_RECORD.names, "store_id").withColumn(
        "event_hour", event_hour
    )
    return SnapshotStore(spark, f"{job_dir}/scores").replace(
        compacted.hint("rebalance", "event_hour"), "event_hour"
    )


def reconcile_events_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the score table against the event log to find missing, unknown and duplicate events."""
    return store.reconcile(
        read_table(spark, data_dir, "txn_events"),
        read_table(spark, data_dir, "fraud_events"),
    )


def republish_missing_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Republish alerts whose messages are missing or malformed, and return all alerts on the target topic.

    Alerts already on `target` count as delivered, so reruns are idempotent.
    """
    topic = open_topic(
        target or f"{resolve_job_folder(spark, out_dir, 'republish')}/alerts"
    )
    archived = read_table(spark, data_dir, "alert_messages")
    delivered = archived.select("payload").union(topic.read(spark).select("payload"))
    missing = store.find_missing_alerts(
        read_latest_scores(spark, data_dir, *SCORED_RECORD.names), delivered
    )
    topic.publish(encode_alerts(missing), f"repair-{uuid.uuid4().hex}")
    return parse_alerts(topic.read(spark)).select(*ALERT.names)


def alert_dashboard_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard rollup of transaction counts, alerts and amounts by hour and type, with subtotals."""
    scores = read_latest_scores(
        spark,
        data_dir,
        "nameorig",
        "type",
        "amount",
        "fraud_score",
        "is_fraud_pred",
        "event_time",
    )
    table = SnapshotStore(
        spark, f"{resolve_job_folder(spark, out_dir, 'dashboard')}/dashboard"
    )
    return table.replace(store.dashboard_rollup(scores))


def top_flagged_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a review queue of the top ten senders by alert count for each hour."""
    columns = ("nameorig", "amount", "fraud_score", "is_fraud_pred", "event_time")
    return store.build_review_queue(read_latest_scores(spark, data_dir, *columns))


def suspect_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely mule accounts, which received flagged transfers from multiple senders, and their later outflows."""
    return store.find_likely_mules(
        read_latest_scores(
            spark, data_dir, *_EDGE_COLUMNS, "type", "amount", "event_time"
        )
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud rings as connected components of the flagged transfer graph, so related alerts form one case."""
    return graph.find_fraud_rings(read_latest_scores(spark, data_dir, *_EDGE_COLUMNS))


def trace_flagged_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from flagged transfers to every account reachable along a time-ordered path."""
    return graph.trace_funds(
        read_latest_scores(spark, data_dir, *_EDGE_COLUMNS, "type", "event_time")
    )


def account_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts, even those without alerts, by personalized PageRank seeded from receivers of flagged transfers."""
    return graph.compute_risk_pagerank(
        read_latest_scores(spark, data_dir, *_EDGE_COLUMNS)
    )
