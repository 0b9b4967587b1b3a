"""Jobs that analyse per-account behaviour over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis

from txnrisk.operators import spans
from txnrisk.operators.accounts import find_balance_breaks, find_heavy_hitter_accounts
from txnrisk.operators.alerts import is_flagged
from txnrisk.operators.velocity import add_alert_context, trailing_activity
from txnrisk.plans.common import (
    read_event_log,
    resolve_job_folder,
    replay_log_as_stream,
    read_latest_scores,
    read_unique_events,
)
from txnrisk.sources.tables import read_table
from txnrisk.streaming.accounts import (
    start_account_totals,
    start_cash_out_watch,
    start_sessions,
    start_spike_watch,
)

_TRANSFER_COLUMNS = (
    "msg_offset",
    "event_id",
    "nameorig",
    "namedest",
    "amount",
    "timestamp_ms",
)


def merge_account_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each batch of events into per-account sent and received totals."""
    log = read_event_log(spark, data_dir, *_TRANSFER_COLUMNS)
    return replay_log_as_stream(
        log, resolve_job_folder(spark, out_dir, "account-totals"), start_account_totals
    ).read()


def account_sessions_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each sender's streaming transactions using a one-minute inactivity gap."""
    log = read_event_log(
        spark, data_dir, "nameorig", "timestamp_ms", "amount", "newbalanceorig"
    )
    sessions = replay_log_as_stream(
        log, resolve_job_folder(spark, out_dir, "sessions"), start_sessions
    )
    return sessions.read().select(
        "nameorig",
        timestamp_millis("start_ms").alias("session_start"),
        timestamp_millis("end_ms").alias("session_end"),
        "txn_count",
        "total_amount",
        "emptied_count",
    )


def amount_spike_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag streaming transactions that exceed twice the sender's previous maximum amount."""
    log = read_event_log(
        spark, data_dir, "msg_offset", "event_id", "nameorig", "amount"
    )
    return replay_log_as_stream(
        log, resolve_job_folder(spark, out_dir, "spikes"), start_spike_watch
    ).read()


def transfer_then_cash_out_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect accounts in the stream that cash out within ten minutes of receiving a transfer."""
    log = read_event_log(spark, data_dir, "type", *_TRANSFER_COLUMNS)
    return replay_log_as_stream(
        log, resolve_job_folder(spark, out_dir, "cash-outs"), start_cash_out_watch
    ).read()


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a sender made at least five transactions per 30-second window."""
    return spans.detect_velocity_bursts(
        read_unique_events(spark, data_dir, "nameorig", "timestamp_ms")
    )


def trailing_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30- and 60-second sender activity for each transaction, without lookahead."""
    return trailing_activity(
        read_unique_events(spark, data_dir, "nameorig", "timestamp_ms", "amount")
    )


def alert_window_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored alert with its sender's activity in the windows containing it."""
    scores = read_latest_scores(
        spark, data_dir, "nameorig", "fraud_score", "is_fraud_pred", "event_time"
    )
    return add_alert_context(
        scores.filter(is_flagged()), read_table(spark, data_dir, "txn_events")
    )


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance mismatches between an account's consecutive transactions, a sign of lost events or tampering."""
    account_cols = (
        "nameorig",
        "oldbalanceorg",
        "newbalanceorig",
        "namedest",
        "oldbalancedest",
        "newbalancedest",
    )
    return find_balance_breaks(
        read_unique_events(spark, data_dir, "msg_offset", "timestamp_ms", *account_cols)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the senders and receivers with about 1% of the traffic or more, without counting every account."""
    return find_heavy_hitter_accounts(read_table(spark, data_dir, "txn_events"))
