"""Tests for reading, loading, publishing and replaying history. The corrupt CSV lines are synthetic."""

import uuid
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    T0,
    assert_rows_equal,
    assert_tables_equal,
    frame,
    records,
    with_read_counter,
)
from txnrisk import folders
from txnrisk.operators.history import parse_history, select_valid_records
from txnrisk.operators.messages import parse_transactions
from txnrisk.plans.history import publish_history
from txnrisk.schemas import LABELLED_TRANSFER
from txnrisk.session import session_options
from txnrisk.sinks.history import HistoryStore
from txnrisk.sources.csv_files import read_csv_lines, read_transactions_csv
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import FolderTopic, open_topic
from txnrisk.streaming import publishing
from txnrisk.streaming.publishing import (
    Pace,
    Publisher,
    publish_transactions,
    replay_transactions,
)

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud"
STATUS_BY_LINE = {
    "1,DEBIT,1.25E7,A,1,2,B,3,4,0": "ok",
    '+1,,"",,,,,,,"1"': "ok",
    "1,DEBIT,5,A,1,2,B,3,4": "cell_count",
    '1,DEBIT,5,"A,1,2,B,3,4,0': "cell_count",
    '1,DEBIT,5,"A"x,1,2,B,3,4,0': "cell_count",
    "2147483648,DEBIT,x,A,1,2,B,3,4,7": "bad_step",
    " 1,DEBIT,5,A,1,2,B,3,4,0": "bad_step",
    "١,DEBIT,5,A,1,2,B,3,4,0": "bad_step",
    "1,DEBIT,x,A,1,2,B,3,4,01": "bad_label",
    "1,DEBIT,$5,A,1,2,B,3,4,0": "bad_number",
    "1,DEBIT,5,A,NaN,2,B,3,4,0": "bad_number",
    "1,DEBIT,5,A,1,2,B,3,4d,0": "bad_number",
}


def make_history_lines(spark, file_name, lines):
    return frame(
        spark,
        "history_lines",
        [(line_no, file_name, line_no, text) for line_no, text in enumerate(lines, 1)],
    )


def test_record_gets_first_matching_status(spark):
    parsed_df = parse_history(
        make_history_lines(spark, "a.csv", [HEADER, *STATUS_BY_LINE, "", HEADER])
    )
    assert_rows_equal(parsed_df.select("line_text", "status"), STATUS_BY_LINE.items())


def test_flags_file_missing_required_column(spark):
    parsed_df = parse_history(
        make_history_lines(spark, "a.csv", ["step,isFraud", "1,0"])
    )
    assert_rows_equal(parsed_df.select("status"), [("missing_column",)])


def test_long_quoted_fields_are_not_truncated(spark):
    name = ' a,"b" ' * 20_000
    line = '1,DEBIT,5,"{}",1,2,B,3,4,0'.format(name.replace('"', '""'))
    assert_rows_equal(
        parse_history(make_history_lines(spark, "a.csv", [HEADER, line])).select(
            "nameorig"
        ),
        [(name,)],
    )


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f"﻿{HEADER}\r\n1,DEBIT,5,A,1,2,B,3,4,0\r\n".encode()
    )
    (tmp_path / "b.csv").write_text(
        ",".join(["memo", *reversed(HEADER.split(","))])
        + "\nhi,0,4,3,B,2,1,A,5,DEBIT,1"
    )
    (tmp_path / "c.csv").write_text(f"{HEADER}\noops")
    parsed_df = read_transactions_csv(spark, str(tmp_path))
    assert_rows_equal(
        select_valid_records(parsed_df).drop("line_id"),
        [(1, "DEBIT", 5.0, "A", 1.0, 2.0, "B", 3.0, 4.0, 0)] * 2,
    )
    assert_rows_equal(
        parsed_df.filter("status <> 'ok'").select("line_no", "line_text", "status"),
        [(2, "oops", "cell_count")],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 501))
        )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = records(read_csv_lines(spark, str(tmp_path)))
    assert all(line["line_no"] == int(line["line_text"][1:]) for line in lines)
    assert len({line["line_id"] for line in lines}) == len(lines) == 1000


def test_load_adds_only_new_files_and_quarantines_raw_invalid_lines(spark, tmp_path):
    first_df, second_df = (
        make_history_lines(spark, name, [HEADER, next(iter(STATUS_BY_LINE)), "oops"])
        for name in ("a.csv", "b.csv")
    )
    store = HistoryStore(spark, str(tmp_path))
    for lines_df in (first_df, first_df, first_df.union(second_df)):
        store.load(lines_df)
    assert_rows_equal(store.valid().select("file_name"), [("a.csv",), ("b.csv",)])
    assert_rows_equal(
        store.quarantined(),
        [(3, name, 3, "oops", "cell_count") for name in ("a.csv", "b.csv")],
    )


def test_line_ids_are_unique_across_loads(spark, tmp_path):
    store = HistoryStore(spark, f"{tmp_path}/store")
    for name in ("b.csv", "a.csv"):
        (tmp_path / name).write_text(f"{HEADER}\n{next(iter(STATUS_BY_LINE))}")
        store.load_files(f"{tmp_path}/*.csv")
    assert (
        store.valid().select("line_id").distinct().count() == store.valid().count() == 2
    )


def test_publishes_each_valid_record_once_when_retried(spark, odd_data_dir, tmp_path):
    publish_history(spark, odd_data_dir, str(tmp_path))
    published_df = publish_history(spark, odd_data_dir, str(tmp_path))
    valid_df = select_valid_records(
        parse_history(read_table(spark, odd_data_dir, "history_lines"))
    )
    assert_tables_equal(
        published_df.select(*LABELLED_TRANSFER.names), valid_df.drop("line_id")
    )
    messages = records(published_df)
    assert len({message["event_id"] for message in messages}) == len(messages)
    assert all(
        str(uuid.UUID(row["event_id"])) == row["event_id"] and row["timestamp_ms"] > T0
        for row in messages
    )


def test_stopped_replay_resumes_within_batch_size_limit(spark, tmp_path):
    history_df = frame(spark, "row_id long", [(7 * i,) for i in reversed(range(10))])
    settings = Pace(rows_per_second=4, start_ms=1000, batch_rows=4)
    events, _ = replay_transactions(
        history_df.filter("row_id < 56"), str(tmp_path), settings, stop_after=0
    )
    assert events.read().count() == 4
    events, batch_sizes = replay_transactions(history_df, str(tmp_path), settings)
    assert_rows_equal(
        events.read(), [(7 * i, f"H{7 * i}", 1000 + 250 * i, i // 4) for i in range(10)]
    )
    assert_rows_equal(batch_sizes.read(), [(0, 4), (1, 4), (2, 2)])


def steps(spark, file_name, step_values):
    return make_history_lines(
        spark,
        file_name,
        [HEADER, *(f"{step},DEBIT,5,A,1,2,B,3,4,0" for step in step_values)],
    )


def test_load_accepts_appended_lines_and_rejects_rewritten_files(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    for num_rows in (0, 5, 5, 9):
        store.load(steps(spark, "a.csv", range(num_rows)))
    for rewritten_steps in (range(1, 12), range(8)):
        with pytest.raises(ValueError, match="a.csv was rewritten"):
            store.load(steps(spark, "a.csv", rewritten_steps))
    assert_rows_equal(store.valid().select("step"), zip(range(9)))
    assert store.loads() == [1, 2, 3]


def test_rate_limited_batches_are_bounded_ordered_and_resumable(spark, tmp_path):
    store = HistoryStore(spark, f"{tmp_path}/history")
    topic = FolderTopic(f"{tmp_path}/topic")
    store.load(
        steps(spark, "b.csv", range(4, 7)).union(steps(spark, "a.csv", range(4)))
    )
    next(Publisher(spark, str(tmp_path), topic).batches(store, Pace(4, 1000, 3)))
    store.load(steps(spark, "b.csv", range(4, 9)))
    resumed_publisher = Publisher(spark, str(tmp_path), topic)
    assert [
        len(publish_transactions(resumed_publisher, store, Pace(4, 0, 5)))
        for _ in range(2)
    ] == [3, 0]
    published_df = (
        parse_transactions(topic.read(spark))
        .orderBy("msg_offset")
        .select("step", "timestamp_ms")
    )
    assert list(map(tuple, published_df.collect())) == [
        (step, 1000 + 250 * step) for step in range(9)
    ]
    assert_rows_equal(
        resumed_publisher.batch_sizes(), [(1, 0, 3), (1, 1, 3), (1, 2, 1), (2, 0, 2)]
    )


def test_parsing_scans_lines_once_for_headers_and_once_for_records(spark):
    rows_read = spark.sparkContext.accumulator(0)
    assert (
        len(
            parse_history(
                with_read_counter(steps(spark, "a.csv", range(9)), rows_read)
            ).collect()
        )
        == 9
    )
    assert rows_read.value == 2 * 10


def test_rate_limited_publish_scans_at_most_five_times_and_never_on_rerun(
    spark, tmp_path, monkeypatch
):
    store = HistoryStore(spark, f"{tmp_path}/history")
    topic = FolderTopic(f"{tmp_path}/topic")
    store.load(steps(spark, "a.csv", range(40)))
    rows_read = spark.sparkContext.accumulator(0)
    original_read_tables = folders.read_tables
    monkeypatch.setattr(
        folders,
        "read_tables",
        lambda *args: with_read_counter(original_read_tables(*args), rows_read),
    )
    for expected_batches, max_scans in ((4, 5), (0, 0)):
        rows_read.value = 0
        assert (
            len(
                publish_transactions(
                    Publisher(spark, str(tmp_path), topic), store, Pace()
                )
            )
            == expected_batches
        )
        assert rows_read.value <= max_scans * 40


def test_multi_task_publish_preserves_order_with_invalid_and_duplicate_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "_LARGE_TASK_ROWS", 3)
    store = HistoryStore(spark, f"{tmp_path}/history")
    topic = FolderTopic(f"{tmp_path}/topic")
    store.load(steps(spark, "empty.csv", []))
    last_file_df = steps(spark, "b.csv", [*range(9, 12), "broken", *range(12, 20)])
    edge_case_df = (
        last_file_df.filter("line_no = 2")
        .union(steps(spark, None, [99]))
        .union(make_history_lines(spark, "c.csv", [HEADER, None, ""]))
    )
    store.load(last_file_df.union(edge_case_df).union(steps(spark, "a.csv", range(9))))
    publish_transactions(
        Publisher(spark, str(tmp_path), topic), store, Pace(1000, 0, 13)
    )
    published_df = (
        parse_transactions(topic.read(spark))
        .orderBy("msg_offset")
        .select("timestamp_ms", "step")
    )
    assert list(map(tuple, published_df.collect())) == list(
        enumerate(sorted([*range(20), 9]))
    )
    assert len(topic.read(spark).inputFiles()) == 5 + 3


def test_kafka_publish_retries_failed_batch_and_skips_completed_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        mock_save := MagicMock(side_effect=[OSError("no broker"), None]),
    )
    store = HistoryStore(spark, f"{tmp_path}/history")
    store.load(steps(spark, "a.csv", range(3)))

    def publish():
        return publish_transactions(
            Publisher(spark, str(tmp_path), open_topic("kafka://a:1/transactions")),
            store,
        )

    with pytest.raises(OSError, match="no broker"):
        publish()
    assert [len(publish()), len(publish()), mock_save.call_count] == [1, 0, 2]
