"""Topic consumers that validate transactions and process alerts."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.messages import parse_alerts, parse_transactions
from txnrisk.plans.common import resolve_job_folder, replay_log_as_stream
from txnrisk.sinks.webhook import Sender, send_nowhere
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.streaming.alerts import start_alert_archive, start_notifier, start_throttle
from txnrisk.streaming.intake import (
    start_deduplication,
    start_validation,
    verdict_counts,
)
from txnrisk.streaming.job import StreamJob


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived transaction messages into typed events, keeping and flagging malformed records."""
    messages = read_table(spark, data_dir, "txn_messages").select(
        "msg_offset", "payload"
    )
    return parse_transactions(messages).drop("payload")


def validate_message_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the message stream into valid and quarantined records, and count validation results per batch."""
    with StreamJob(spark, resolve_job_folder(spark, out_dir, "validation")) as job:
        valid_sink, quarantine_sink = start_validation(
            job, stream_table(spark, data_dir, "txn_messages")
        )
        job.catch_up()
    return verdict_counts(valid_sink.read(), quarantine_sink.read())


def dedupe_event_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once stream, emitting each event once however late it or its duplicates arrive."""
    event_log = read_table(spark, data_dir, "txn_events").select(
        "event_id",
        "msg_offset",
        "batch_no",
        "nameorig",
        "namedest",
        "type",
        "amount",
        "timestamp_ms",
    )
    deduped_sink, _ = replay_log_as_stream(
        event_log, resolve_job_folder(spark, out_dir, "dedupe"), start_deduplication
    )
    return deduped_sink.read()


def notify_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = send_nowhere,
) -> DataFrame:
    """Log each streamed alert, send its webhook message through `sender`, and return the notifications."""
    with StreamJob(spark, resolve_job_folder(spark, out_dir, "notifier")) as job:
        notification_sink, _ = start_notifier(
            job, parse_alerts(stream_table(spark, data_dir, "alert_messages")), sender
        )
        job.catch_up()
    return notification_sink.read().select("msg_offset", "log_line", "webhook_text")


def archive_alert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the alert stream to a typed table with one row per alerted event."""
    alert_log = read_table(spark, data_dir, "alert_messages")
    archive_sink, _ = replay_log_as_stream(
        alert_log,
        resolve_job_folder(spark, out_dir, "alert-archive"),
        start_alert_archive,
    )
    return archive_sink.read()


def throttle_alert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mark which alerts trigger a notification, rate-limited to one per minute per sending account."""
    return replay_log_as_stream(
        read_table(spark, data_dir, "alert_messages").drop("msg_key"),
        resolve_job_folder(spark, out_dir, "throttle"),
        lambda job, messages: start_throttle(
            job, parse_alerts(messages, ["event_id", "nameorig"]).drop("payload")
        ),
    ).read()
