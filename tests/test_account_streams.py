"""Test that per-account streams avoid extra reads and shuffles and handle edge cases. All events are synthetic."""

from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    assert_tables_equal,
    frame,
    get_physical_plan,
    run_sql,
    write_tables,
)
from txnrisk.operators.accounts import CASH_OUT_WITHIN_MS
from txnrisk.plans import accounts, accounts_sql
from txnrisk.plans.common import replay_log_as_stream
from txnrisk.session import session_options
from txnrisk.sinks.tables import KeyedTable
from txnrisk.streaming.accounts import start_cash_out_watch

PERIOD = CASH_OUT_WITHIN_MS


def make_log_rows(*batches):
    """Build event log rows with one batch per list of events."""
    events = [
        {**event, "batch_no": batch_no}
        for batch_no, batch in enumerate(batches)
        for event in batch
    ]
    return [{**event, "msg_offset": offset} for offset, event in enumerate(events)]


def transfer(event_id, account, timestamp_ms):
    return {
        "event_id": event_id,
        "type": "TRANSFER",
        "namedest": account,
        "timestamp_ms": timestamp_ms,
    }


def make_cash_out_event(event_id, account, timestamp_ms):
    return {
        "event_id": event_id,
        "type": "CASH_OUT",
        "nameorig": account,
        "timestamp_ms": timestamp_ms,
    }


def test_state_lookup_includes_previous_period_for_cash_outs_and_next_for_transfers(
    spark, tmp_path, monkeypatch
):
    lookup_keys, original_read = [], KeyedTable.read

    def spy_read(table, before, matching):
        lookup_keys.extend(map(tuple, matching.collect()))
        return original_read(table, before, matching)

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    log_df = frame(
        spark,
        "txn_events",
        make_log_rows([make_cash_out_event("c", "A", 5), transfer("t", "B", 5)]),
    )
    replay_log_as_stream(log_df, str(tmp_path), start_cash_out_watch)
    assert sorted(lookup_keys) == [("A", -PERIOD), ("A", 0), ("B", 0), ("B", PERIOD)]


def test_cash_outs_match_across_periods_and_batches_with_nulls_and_duplicates(
    spark, tmp_path
):
    first_batch = [
        transfer("early", "A", -1),
        make_cash_out_event("waiting", "B", 2 * PERIOD - 1),
        transfer("closer", "C", PERIOD + 1),
        make_cash_out_event("settled", "C", PERIOD + 2),
        {"event_id": "taken", "type": "PAYMENT"},
        transfer("nameless", None, 0),
    ]
    second_batch = [
        make_cash_out_event("in time", "A", PERIOD - 1),
        make_cash_out_event("in time", "A", 0),
        make_cash_out_event("too slow", "A", PERIOD),
        transfer("late", "B", PERIOD - 1),
        transfer("further", "C", PERIOD - 1),
        *(transfer(event_id, "A", 5) for event_id in ("taken", "early", "", None)),
        make_cash_out_event("nameless too", None, 1),
        make_cash_out_event("timeless", "A", None),
    ]
    data_dir = write_tables(
        tmp_path, txn_events=make_log_rows(first_batch, second_batch)
    )
    result_df = accounts.transfer_then_cash_out_stream(spark, data_dir)
    expected_pairs = [("in time", "early"), ("waiting", "late"), ("settled", "closer")]
    assert_rows_equal(result_df.select("cash_out_id", "transfer_id"), expected_pairs)
    assert_tables_equal(
        result_df, run_sql(accounts_sql.TRANSFER_THEN_CASH_OUT_STREAM, data_dir)
    )


def test_sender_lookup_shuffles_each_join_side_once(spark, tmp_path):
    batches = [[("a", 1), (None, 2), ("", 3), ("b", 4)], [("a", None), (None, 5)]]
    update_dfs = [
        frame(spark, "nameorig string, sent_count long", rows) for rows in batches
    ]
    table = KeyedTable(spark, str(tmp_path), ["nameorig"], update_dfs[0].schema)
    for batch_no, update_df in enumerate(update_dfs):
        table.merge(update_df, batch_no)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = table.read(
            matching=frame(
                spark, "nameorig string", zip(["a", "a", None, None, "unknown"])
            )
        )
        assert [
            get_physical_plan(result_df).count(operator)
            for operator in ("Exchange ", "Sort ")
        ] == [2, 2]
        assert_rows_equal(result_df, [("a", None), (None, 5)])


def test_spike_detection_counts_each_batch_once_and_handles_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    def make_events(sender, *amounts):
        return [
            {"event_id": "same", "nameorig": sender, "amount": amount}
            for amount in amounts
        ]

    batches = [
        make_events("A", 1.0, 1.0)
        + make_events(None, 1.0, 1.0, 1.0)
        + make_events("", 1.0),
        make_events("A", None, NAN, INF, 0.0, -1.0),
        make_events("A", 4.0, 9.0) + make_events(None, 9.0) + make_events("", 1.0, 1.0),
        make_events("A", 18.0, 37.0) + make_events("", 3.0),
    ]
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_count = dataframe_cls.count

    def spy_count(df):
        row_counts.append(original_count(df))
        return row_counts[-1]

    monkeypatch.setattr(dataframe_cls, "count", spy_count)
    result_df = accounts.amount_spike_stream(
        spark, write_tables(tmp_path, txn_events=make_log_rows(*batches))
    )
    assert row_counts == [3, 0, 4, 3]
    expected = [
        ("A", 9.0, 3, 4.0, 2.0),
        ("A", 37.0, 5, 18.0, 6.6),
        ("", 3.0, 3, 1.0, 1.0),
    ]
    assert_rows_equal(result_df.drop("msg_offset", "event_id"), expected)
