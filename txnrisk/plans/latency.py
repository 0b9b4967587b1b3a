"""Alert latency metrics per load test rate and per hour of production traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from txnrisk.functions.times import HOUR_MS, period_start
from txnrisk.operators import latency
from txnrisk.operators.messages import parse_alerts, parse_transactions
from txnrisk.operators.percentiles import approx_percentiles
from txnrisk.plans.common import resolve_job_folder, read_unique_events
from txnrisk.sinks.snapshots import SnapshotStore
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.sources.topics import open_topic
from txnrisk.streaming.job import StreamJob
from txnrisk.streaming.probes import start_probe_monitor

LATENCY_PERCENTILES = (50, 90, 95, 99)


def _read_probe_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "probe_sends"), read_table(
        spark, data_dir, "probe_receipts"
    )


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each probe to its first alert and compute the end-to-end latency."""
    return latency.alert_latency(*_read_probe_tables(spark, data_dir))


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, p95, p99 and maximum latency per load level."""
    return latency.summarize_latency(alert_latency(spark, data_dir))


def hourly_alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exact production latency, from transaction to alert topic, per UTC hour of event time."""
    alerts = parse_alerts(
        read_table(spark, data_dir, "alert_messages"), ["event_id", "event_time"]
    )
    samples = latency.topic_latency(alerts).withColumn(
        "hour_start", period_start("event_time", HOUR_MS)
    )
    return latency.summarize_latency(samples, "hour_start")


def topic_latency_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transactions: str | DataFrame | None = None,
    alerts: str | DataFrame | None = None,
) -> DataFrame:
    """Join the transaction and alert topics, write the matches, and summarize latency per load level.

    Each source is a Kafka address, a folder-backed topic or a log DataFrame, and defaults to the stored log.
    Transactions may be raw messages or decoded events.
    """

    def read_source(source: str | DataFrame | None, default_table: str) -> DataFrame:
        if source is None:
            return read_table(spark, data_dir, default_table)
        return open_topic(source).read(spark) if isinstance(source, str) else source

    txn_log = read_source(transactions, "txn_events")
    events = (
        parse_transactions(txn_log, ["event_id", "timestamp_ms"])
        if "payload" in txn_log.columns
        else txn_log
    )
    sends = latency.with_load_level(events)
    matches = latency.match_receipts(
        sends, parse_alerts(read_source(alerts, "alert_messages"), ["event_id"])
    )
    snapshot = SnapshotStore(
        spark, f"{resolve_job_folder(spark, out_dir, 'topic-latency')}/matches"
    ).replace(matches)
    sent_counts = sends.groupBy("load_level").agg(count("*").alias("sent"))
    return sent_counts.join(
        latency.summarize_latency(snapshot, "load_level"), "load_level"
    ).orderBy("load_level")


def alert_response_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest account freezes, reporting the fraudulent and legitimate transactions blocked per response delay."""
    alerts = parse_alerts(
        read_table(spark, data_dir, "alert_messages"), ["nameorig", "namedest"]
    )
    events = read_unique_events(
        spark, data_dir, "nameorig", "amount", "timestamp_ms", "isfraud"
    )
    return latency.backtest_response_delays(events.drop("event_id"), alerts)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per load level without sorting the samples."""
    return approx_percentiles(
        alert_latency(spark, data_dir), ["rate"], "latency_ms", LATENCY_PERCENTILES
    )


def load_level_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput, lost alerts and the fraction of probes answered in under a second, per run and load level."""
    return latency.summarize_load_levels(*_read_probe_tables(spark, data_dir))


def probe_deadline_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the probe and receipt streams, and flag the probes answered within the timeout."""
    with StreamJob(spark, resolve_job_folder(spark, out_dir, "probes")) as job:
        sends, receipts = (
            stream_table(spark, data_dir, name)
            for name in ("probe_sends", "probe_receipts")
        )
        probe_sink = start_probe_monitor(job, sends, receipts)
        job.catch_up()
    answered = col("latency_ms").isNotNull().alias("answered")
    return probe_sink.read().select(
        "event_id", "run_id", "rate", answered, "latency_ms"
    )
