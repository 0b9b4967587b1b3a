"""Tests for streaming job restarts, failure recovery and late data."""

import json
import os
import time
import uuid
from collections import Counter
from contextlib import redirect_stdout
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    T0,
    assert_rows_equal,
    assert_tables_equal,
    frame,
    records,
    run_sql,
)
from txnrisk.operators.events import with_event_time
from txnrisk.plans import messages, store, windows, windows_sql
from txnrisk.sinks.tables import BatchTable
from txnrisk.sinks.webhook import send_alerts
from txnrisk.sources.replay import LogReplay
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import FolderTopic
from txnrisk.streaming import activity
from txnrisk.streaming.activity import start_minute_totals
from txnrisk.streaming.job import StreamJob
from txnrisk.streaming.monitoring import ProgressLog, delay_report, topic_deliveries
from txnrisk.streaming.probes import start_probe_monitor


def make_event_replay(spark, base_dir, batches):
    """Build a LogReplay from one list of (event ID, seconds after T0) pairs per batch."""
    events = [
        (batch_id, *event) for batch_id, batch in enumerate(batches) for event in batch
    ]
    rows = [
        {
            "msg_offset": offset,
            "batch_no": batch_id,
            "event_id": event_id,
            "timestamp_ms": T0 + 1000 * seconds,
        }
        for offset, (batch_id, event_id, seconds) in enumerate(events)
    ]
    return LogReplay(frame(spark, "txn_events", rows), f"{base_dir}/replay")


def test_emits_only_updated_windows_and_evicts_expired_state(spark, tmp_path):
    event_times = [[0, 59], [60, 64], [30], [65], [10], [200]]
    replay = make_event_replay(
        spark,
        tmp_path,
        [[("e", seconds) for seconds in batch] for batch in event_times],
    )
    emitted, state_row_counts = [], []
    for batch_id in replay.deliveries():
        with StreamJob(spark, str(tmp_path)) as job:
            start_minute_totals(job, with_event_time(replay.read_stream(spark)))
            job.catch_up()
            state_row_counts.append(
                job.queries["activity"].recentProgress[0].stateOperators[0].numRowsTotal
            )
        updated_rows = records(
            spark.read.parquet(f"{tmp_path}/activity/batch-{batch_id}")
        )
        emitted.append(
            [(row["window_start"].minute, row["txn_count_60s"]) for row in updated_rows]
        )
    assert emitted == [[(0, 2)], [(1, 2)], [(0, 3)], [(1, 3)], [], [(3, 1)]]
    assert state_row_counts == [1, 2, 2, 2, 1, 2]


def test_console_sink_prints_all_updated_windows_without_truncation(
    spark, odd_data_dir, tmp_path, monkeypatch
):
    print_lines = activity._print_lines

    def print_to_file(rows):
        with open(
            tmp_path / f"{uuid.uuid4()}.out", "w"
        ) as output_file, redirect_stdout(output_file):
            print_lines(rows)

    monkeypatch.setattr(activity, "_print_lines", print_to_file)
    assert windows.window_update_feed(
        spark, odd_data_dir, str(tmp_path), activity.CONSOLE
    ).isEmpty()
    printed = [
        json.loads(line)
        for file in tmp_path.glob("*.out")
        for line in file.read_bytes().splitlines()
    ]
    comparison_key = itemgetter("batch_no", "nameorig", "txn_count_60s")
    expected = records(run_sql(windows_sql.WINDOW_UPDATE_FEED, odd_data_dir))
    assert (
        Counter(map(comparison_key, printed)) == Counter(map(comparison_key, expected))
        and len(expected) > 80
    )


def test_run_once_job_terminates_while_data_keeps_arriving(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    message = frame(spark, "key string, value string", [("k", "v")])
    topic.publish(message, "first")
    with StreamJob(spark, str(tmp_path), once=True) as job:
        table = job.append(
            "stored",
            topic.read_stream(spark),
            lambda _, batch_id: topic.publish(message, f"after-{batch_id}"),
        )
        job.wait()
    assert (table.read().count(), topic.read(spark).count()) == (1, 2)


def test_batch_callback_skips_completed_batch_after_restart(spark, tmp_path):
    replay = make_event_replay(spark, tmp_path, [[("a", 0)]])
    calls = []

    def run_job(second_callback):
        with StreamJob(spark, str(tmp_path)) as job:
            first_callback = job.follower(
                "first", lambda batch_df, _: calls.append(("first", batch_df.count()))
            )
            job.append(
                "events",
                replay.read_stream(spark),
                first_callback,
                job.follower("second", second_callback),
            )
            replay.play(job.catch_up)

    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_job(lambda *_: 1 / 0)
    run_job(lambda batch_df, _: calls.append(("second", batch_df.count())))
    assert calls == [("first", 1), ("second", 1)]


def test_job_id_persists_on_resume_and_changes_on_fresh_start(spark, tmp_path):
    job_dir = tmp_path / "job"
    initial_id, resumed_id = (StreamJob(spark, str(job_dir)).identity for _ in range(2))
    job_dir.rename(tmp_path / "archived")
    assert initial_id == resumed_id != StreamJob(spark, str(job_dir)).identity


def test_job_stops_when_any_query_fails(spark, tmp_path):
    replay = make_event_replay(spark, tmp_path, [[("a", 0)]])
    replay.play(lambda: None)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"), StreamJob(
        spark, str(tmp_path)
    ) as job:
        job.append("healthy", replay.read_stream(spark))
        job.process("broken", replay.read_stream(spark), lambda *_: 1 / 0)
        job.wait()
    assert not job.queries["healthy"].isActive


def test_stalled_job_reports_backlog_and_wait_time(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")

    def publish(count):
        topic.publish(
            frame(spark, "key string, value string", [("k", "v")] * count),
            f"of-{count}",
        )

    def stall_first_batch(_, batch_id):
        if batch_id == 0:
            publish(2)
            time.sleep(1.5)
            publish(3)

    publish(1)
    with StreamJob(spark, str(tmp_path)) as job:
        job.append("stored", topic.read_stream(spark), stall_first_batch)
        (progress := ProgressLog(job)).catch_up()
    batches = records(
        delay_report(
            progress.read("stored"), topic_deliveries(topic.read(spark))
        ).orderBy("batch_id")
    )
    assert [(row["input_rows"], row["backlog_rows"]) for row in batches] == [
        (1, 5),
        (5, 0),
    ]
    assert (
        batches[1]["delay_ms"] > batches[1]["wait_ms"] >= 1500
        and not batches[1]["meets_delay"]
    )


def test_alerts_are_sent_concurrently_across_tasks_with_one_attempt_each(
    spark, tmp_path
):
    def slow_sender(body, timeout_s):
        start = time.time()
        time.sleep(0.3)
        (tmp_path / f"{uuid.uuid4()}.json").write_text(
            json.dumps([json.loads(body)["text"], os.getpid(), start])
        )

    text_columns = (
        col("id").cast("string").alias(name) for name in ("log_line", "webhook_text")
    )
    alerts = spark.range(96, numPartitions=1).select(
        col("id").alias("msg_offset"), *text_columns
    )
    assert_rows_equal(
        send_alerts(alerts, slow_sender, concurrency=24).select("send_error"),
        [(None,)] * 96,
    )
    sent_texts, pids, start_times = zip(
        *(json.loads(file.read_text()) for file in tmp_path.iterdir())
    )
    peak_concurrency = max(
        sum(start <= other < start + 0.3 for other in start_times)
        for start in start_times
    )
    assert (
        sorted(map(int, sent_texts)) == list(range(96))
        and len(set(pids)) > 1
        and 8 < peak_concurrency <= 24
    )


def test_notifier_attempts_each_alert_once_and_tolerates_send_failures(
    spark, odd_data_dir, tmp_path
):
    send_log_path = str(tmp_path / "outbox")

    def flaky_sender(body, timeout_s):
        with open(send_log_path, "a") as file:
            file.write(f"{body}\n")
        if "HOT" in body:
            raise TimeoutError(timeout_s)

    for _ in range(2):
        notified_rows = records(
            messages.notify_alerts(spark, odd_data_dir, f"{tmp_path}/job", flaky_sender)
        )
    sent_texts = [
        json.loads(line)["text"]
        for line in Path(send_log_path).read_text().splitlines()
    ]
    assert sorted(sent_texts) == sorted(row["webhook_text"] for row in notified_rows)
    notifications, quarantine = (
        BatchTable(spark, f"{tmp_path}/job/{name}")
        for name in ("notifications", "quarantine")
    )
    assert_rows_equal(
        notifications.read().select("send_error").distinct(),
        [(None,), ("TimeoutError(3.0)",)],
    )
    assert (
        len(notified_rows) + quarantine.read().count()
        == read_table(spark, odd_data_dir, "alert_messages").count()
    )


@pytest.mark.parametrize("first", [0, 1])
def test_probes_join_receipts_regardless_of_arrival_order(spark, tmp_path, first):
    probes = [
        (0, name, 1, 100, T0 + 4999.5)
        for name in ("quick", "just in time", "too slow", "lost")
    ]
    delays = [
        (0, "quick", 900),
        (0, "too slow", 5000.5),
        (1, "quick", 200),
        (1, "quick", -1),
        (1, "just in time", 5000),
    ]
    receipts = [
        (batch_id, name, T0 + 4999.5 + delay_ms) for batch_id, name, delay_ms in delays
    ]
    logs = (
        frame(
            spark,
            "batch_no int, event_id string, run_id long, rate int, sent_ms double",
            probes,
        ),
        frame(spark, "batch_no int, event_id string, received_ms double", receipts),
    )
    replays = [LogReplay(log, f"{tmp_path}/replay-{i}") for i, log in enumerate(logs)]
    with StreamJob(spark, str(tmp_path)) as job:
        table = start_probe_monitor(
            job, *(replay.read_stream(spark) for replay in replays)
        )
        replays[first].play(job.catch_up)
        replays[1 - first].play(job.catch_up)
    expected = [
        ("quick", 200.0),
        ("just in time", 5000.0),
        ("too slow", None),
        ("lost", None),
    ]
    assert_rows_equal(table.read().select("event_id", "latency_ms"), expected)


def test_repair_jobs_are_idempotent(spark, odd_data_dir, tmp_path):
    republished = store.republish_missing_alerts(
        spark, odd_data_dir, str(tmp_path)
    ).toArrow()
    assert_tables_equal(
        store.republish_missing_alerts(spark, odd_data_dir, str(tmp_path)), republished
    )
    first_df, second_df = (
        store.upsert_rescored_events(spark, odd_data_dir, str(tmp_path))
        for _ in range(2)
    )
    assert_tables_equal(
        *(df.drop("merge_action", "previous_score") for df in (first_df, second_df))
    )
    assert second_df.filter(col("merge_action") == "inserted").isEmpty()
