"""Streaming and batch aggregations of sender activity over event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from txnrisk.functions.times import utc_date
from txnrisk.model.anomalies import (
    compute_sender_baselines,
    rank_anomalous_windows,
    compute_window_features,
)
from txnrisk.operators import windows
from txnrisk.operators.events import with_event_time
from txnrisk.operators.messages import parse_transactions
from txnrisk.plans.common import (
    read_event_log,
    resolve_job_folder,
    replay_log_as_stream,
    read_unique_events,
)
from txnrisk.schemas import TRAFFIC_FIELDS
from txnrisk.scratch import materialize
from txnrisk.sinks.snapshots import SnapshotStore
from txnrisk.sinks.tables import BatchTable
from txnrisk.sources.replay import LogReplay
from txnrisk.sources.tables import read_table
from txnrisk.streaming.activity import (
    CONSOLE,
    active_accounts,
    start_activity_with_late_events,
    start_minute_totals,
    start_velocity,
    write_window_updates,
)
from txnrisk.streaming.job import StreamJob


def tumbling_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, total and max amount per sender and minute, including late and redelivered archived events."""
    return windows.tumbling_account_activity(
        with_event_time(read_table(spark, data_dir, "txn_events"))
    )


def sliding_account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and total per sender and 30s sliding window, including late and redelivered archived events."""
    return windows.sliding_account_velocity(
        with_event_time(read_table(spark, data_dir, "txn_events"))
    )


def account_activity_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each sender's per-minute totals from the raw message stream. Closed windows are not updated."""
    return replay_log_as_stream(
        read_table(spark, data_dir, "txn_messages").select("batch_no", "payload"),
        resolve_job_folder(spark, out_dir, "activity"),
        lambda job, messages: start_minute_totals(
            job, parse_transactions(messages, TRAFFIC_FIELDS)
        ),
    ).read()


def window_update_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the per-minute totals updated by each micro-batch, then read back and return the full change feed.

    `target` is an output folder, or "console" to print the updates and return an empty DataFrame.
    """
    folder = resolve_job_folder(spark, out_dir, "window-feed")
    target, max_batch_no = target or f"{folder}/window_updates", F.max("batch_no")
    log = read_table(spark, data_dir, "txn_messages").select("batch_no", "payload")

    def start_feed(job: StreamJob, messages: DataFrame) -> None:
        write_window_updates(
            job,
            parse_transactions(messages, TRAFFIC_FIELDS),
            target,
            batch_no=max_batch_no,
        )

    replay_log_as_stream(log, folder, start_feed)
    if target == CONSOLE:
        feed = windows.tumbling_account_activity(
            parse_transactions(log.limit(0)), batch_no=max_batch_no
        )
    else:
        feed = BatchTable(spark, target).read()
    return feed.select("batch_no", *feed.drop("batch_no").columns)


def account_velocity_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each sender's sliding-window aggregates from the event stream. Closed windows are not updated."""
    return replay_log_as_stream(
        read_event_log(spark, data_dir, *TRAFFIC_FIELDS),
        resolve_job_folder(spark, out_dir, "velocity"),
        lambda job, events: start_velocity(job, with_event_time(events)),
    ).read()


def closed_activity_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append finalized per-minute totals in one scheduled run per batch, each resuming from the last checkpoint."""
    folder = resolve_job_folder(spark, out_dir, "closed-windows")
    replay = LogReplay(
        read_event_log(spark, data_dir, *TRAFFIC_FIELDS), f"{folder}/replay"
    )
    events = windows.with_watermark(with_event_time(replay.read_stream(spark)))
    minute_totals = windows.tumbling_account_activity(events).drop("window_end")

    def with_closing_batch(batch_no: int) -> DataFrame:
        return minute_totals.withColumn("closed_after_batch", lit(batch_no))

    for batch_no in replay.deliveries():
        with StreamJob(spark, folder) as job:
            job.append("closed_windows", with_closing_batch(batch_no), mode="append")
            job.catch_up()
    return (
        StreamJob(spark, folder)
        .table("closed_windows", with_closing_batch(0).schema)
        .read()
    )


def capture_late_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write events that arrive after their one-minute window has closed to a side output of the windowing job."""
    _, late_events = replay_log_as_stream(
        read_table(spark, data_dir, "txn_events").select(
            "msg_offset", "batch_no", "event_id", *TRAFFIC_FIELDS
        ),
        resolve_job_folder(spark, out_dir, "late-events"),
        lambda job, events: start_activity_with_late_events(
            job, with_event_time(events)
        ),
    )
    return late_events.read()


def approx_active_accounts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute approximate distinct sender and receiver counts per 10-minute window from the event stream."""
    return replay_log_as_stream(
        read_event_log(spark, data_dir, "nameorig", "namedest", "timestamp_ms"),
        resolve_job_folder(spark, out_dir, "active-accounts"),
        lambda job, events: job.upsert(
            "active_accounts",
            active_accounts(with_event_time(events)),
            ["window_start"],
        ),
    ).read()


def backfill_account_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill tumbling and sliding windows from the deduplicated archive, including late events.

    The output is partitioned by window kind and date.
    """
    aggregates = windows.aggregate_tumbling_and_sliding(
        read_unique_events(spark, data_dir, *TRAFFIC_FIELDS)
    )
    dated_aggregates = aggregates.withColumn("window_date", utc_date("window_start"))
    table = SnapshotStore(
        spark, f"{resolve_job_folder(spark, out_dir, 'backfill')}/account_windows"
    )
    return table.replace_partitions(
        dated_aggregates, "window_kind", "window_date"
    ).drop("window_date")


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each candidate watermark delay would drop from the one-minute windows."""
    return windows.lateness_tradeoff(read_table(spark, data_dir, "txn_events"))


def unusual_account_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and save unsupervised per-sender baselines, then rank all windows by how far they exceed them."""
    events = read_unique_events(
        spark, data_dir, *TRAFFIC_FIELDS, "oldbalanceorg", "newbalanceorig"
    )
    features = materialize(compute_window_features(events))
    baselines = SnapshotStore(
        spark, f"{resolve_job_folder(spark, out_dir, 'unusual-windows')}/habits"
    ).replace(compute_sender_baselines(features))
    return rank_anomalous_windows(features, baselines)
