"""Tests for rerunning jobs in the same directory and for the side outputs they write there."""

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_tables_equal, run_sql, write_tables
from tests.test_against_sql import SQL_STATEMENTS
from txnrisk.operators.messages import encode_transactions
from txnrisk.plans import history, latency, messages, scoring, store
from txnrisk.plans.common_sql import UNIQUE_EVENTS, scored_transfers_sql
from txnrisk.sinks.snapshots import SnapshotStore
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import FolderTopic


@pytest.fixture(scope="module")
def earlier_data_dir(tmp_path_factory) -> str:
    """Write an earlier snapshot of the edge-case tables, with fewer log batches, history lines and history files."""
    tables = generate_edge_case_tables(seed=1)
    for name in ("txn_events", "txn_messages"):
        tables[name] = [row for row in tables[name] if row["batch_no"] <= 3]
    lines = [row for row in tables["history_lines"] if row["line_no"] <= 20]
    tables["history_lines"] = [
        row for row in lines if row["file_name"] != lines[0]["file_name"]
    ]
    return write_tables(tmp_path_factory.mktemp("earlier"), **tables)


def test_rerun_publishes_newly_added_history(
    spark, earlier_data_dir, odd_data_dir, tmp_path
):
    initial_count = history.publish_history(
        spark, earlier_data_dir, str(tmp_path)
    ).count()
    published_df = history.publish_history(spark, odd_data_dir, str(tmp_path))
    valid_records_sql = f"SELECT * EXCLUDE (line_id, status) FROM ({SQL_STATEMENTS['load_history_csv']}) WHERE status = 'ok'"
    assert_tables_equal(
        published_df.drop("event_id", "timestamp_ms"),
        run_sql(valid_records_sql, odd_data_dir),
    )
    assert (
        0
        < initial_count
        < published_df.count()
        == published_df.select("event_id").distinct().count()
    )


def test_validation_resumes_with_new_files(spark, odd_data_dir, tmp_path):
    for batch_filter in ("batch_no <= 3", "batch_no > 3"):
        new_messages_df = read_table(spark, odd_data_dir, "txn_messages").filter(
            batch_filter
        )
        new_messages_df.write.parquet(f"{tmp_path}/txn_messages.parquet", "append")
        validation_df = messages.validate_message_stream(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    assert_tables_equal(
        validation_df, run_sql(SQL_STATEMENTS["validate_message_stream"], odd_data_dir)
    )


def test_rerun_rejects_changes_to_processed_batches(spark, tmp_path):
    events = [
        {"msg_offset": offset, "batch_no": 1, "event_id": f"e{offset}"}
        for offset in range(2)
    ]
    messages.dedupe_event_stream(
        spark, write_tables(tmp_path / "a", txn_events=events[:1]), str(tmp_path)
    )
    with pytest.raises(ValueError, match="batches up to 1 have changed"):
        messages.dedupe_event_stream(
            spark, write_tables(tmp_path / "b", txn_events=events), str(tmp_path)
        )


def test_compare_models_writes_prediction_disagreements(spark, odd_data_dir, tmp_path):
    scoring.compare_models(spark, odd_data_dir, str(tmp_path))
    scoring_subqueries = (
        scored_transfers_sql(UNIQUE_EVENTS, "msg_offset", model)
        for model in ("live", "challenger")
    )
    query_template = """SELECT event_id, a.fraud_score AS live_score, b.fraud_score AS challenger_score
        FROM {} a JOIN {} b USING (event_id) WHERE a.is_fraud_pred <> b.is_fraud_pred"""
    expected = run_sql(query_template.format(*scoring_subqueries), odd_data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(
        SnapshotStore(spark, f"{tmp_path}/disagreements")
        .read()
        .select(*expected.column_names),
        expected,
    )


def test_compaction_is_idempotent_partitions_by_hour_and_quarantines_missing_ids(
    spark, odd_data_dir, tmp_path
):
    first_run_df, second_run_df = (
        store.compact_score_store(spark, odd_data_dir, str(tmp_path)) for _ in range(2)
    )
    assert_tables_equal(second_run_df, first_run_df)
    hour_partitions = {
        f"event_hour={hour}" for (hour,) in second_run_df.select("event_hour").collect()
    }
    assert {
        path.name for path in tmp_path.glob("scores/version=2/event_hour=*")
    } == hour_partitions and len(hour_partitions) > 1
    missing_id_rows = run_sql(
        "SELECT store_id FROM fraud_events WHERE coalesce(event_id, '') = ''",
        odd_data_dir,
    )
    assert_tables_equal(
        SnapshotStore(spark, f"{tmp_path}/unidentified").read().select("store_id"),
        missing_id_rows,
    )
    total_copies = second_run_df.select(F.sum("copies")).first()[0]
    assert (
        missing_id_rows.num_rows
        == read_table(spark, odd_data_dir, "fraud_events").count() - total_copies
        > 0
    )


def test_latency_report_reads_raw_topics_and_writes_all_matches(
    spark, odd_data_dir, tmp_path
):
    events_df = read_table(spark, odd_data_dir, "txn_events").orderBy("msg_offset")
    FolderTopic(f"{tmp_path}/topic").publish(encode_transactions(events_df), "all")
    report_df = latency.topic_latency_report(
        spark, odd_data_dir, str(tmp_path), f"{tmp_path}/topic"
    )
    assert_tables_equal(
        report_df, run_sql(SQL_STATEMENTS["topic_latency_report"], odd_data_dir)
    )
    matches_df = (
        SnapshotStore(spark, f"{tmp_path}/matches")
        .read()
        .select("timestamp_ms", "received_at", "latency_ms")
    )
    assert matches_df.dropna().count() == report_df.select(F.sum("n")).first()[0]
