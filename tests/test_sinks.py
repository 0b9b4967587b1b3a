"""Tests for atomic, idempotent writes to tables, snapshots, topics, the database and the webhook."""

import json
import logging
import urllib.request
from unittest.mock import MagicMock

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, raise_error
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tests.support import T0, assert_rows_equal, frame, utc_from_millis, records
from txnrisk import folders, scratch
from txnrisk.sinks.snapshots import SnapshotStore
from txnrisk.sinks.tables import BatchTable, KeyedTable
from txnrisk.sinks.webhook import WebhookSender, announce
from txnrisk.sources.topics import FolderTopic, open_topic

KEY_VALUE_SCHEMA = "key string, value int"


def with_task_failure(df):
    """Append rows that raise an error, so the last task writing the DataFrame fails."""
    return df.union(
        df.withColumn("value", raise_error(concat(lit("planned: "), "key")).cast("int"))
    )


def get_scanned_dirs(table, root):
    return {
        path.partition(f"{root}/")[2].partition("/")[0]
        for path in table.read().inputFiles()
    }


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))
    df = frame(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    with pytest.raises(Exception, match="planned"):
        table.append(with_task_failure(scratch.materialize(df)), 0)
    assert_rows_equal(table.read(), [])
    assert [table.append(df, 0), table.append(df, 0)] == [True, False]
    assert_rows_equal(BatchTable(spark, str(tmp_path)).read(), [("a", 1)])


def test_keyed_table_reads_are_unchanged_by_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], StructType.fromDDL(KEY_VALUE_SCHEMA), fan_in=2
    )
    batches = {
        0: [None, "a", "b"],
        1: ["a"],
        2: ["b"],
        4: [None],
        5: ["b", "c"],
        6: ["a"],
        9: ["c"],
    }
    state, states_before = {}, {}
    for batch_id, keys in batches.items():
        states_before[batch_id] = state
        table.merge(
            frame(spark, KEY_VALUE_SCHEMA, [(key, batch_id) for key in keys]), batch_id
        )
        state = state | dict.fromkeys(keys, batch_id)
    for batch_id, prior_state in states_before.items():
        assert_rows_equal(table.read(before=batch_id), prior_state.items())
    assert_rows_equal(table.read(), state.items())
    assert get_scanned_dirs(table, tmp_path) == {"rollup-0-7", "batch-9"}
    assert_rows_equal(
        table.read(matching=frame(spark, "key string", [(None,), (None,), ("a",)])),
        [(None, 4), ("a", 6)],
    )


def test_state_lookup_prunes_files_despite_very_late_row(spark, tmp_path):
    def count_scanned_rows(periods):
        keys = (col("id") % 5000).alias("account"), floor(col("id") / 5000).alias(
            "period"
        )
        state_df = spark.range(5000 * periods).select(*keys, "id")
        path = f"{tmp_path}/{periods}"
        table = KeyedTable(
            spark,
            path,
            ["account", "period"],
            state_df.schema,
            "period",
            fan_in=2,
            cell_rows=2000,
        )
        for batch_id in range(2):
            table.merge(state_df.filter(col("id") % 2 == batch_id), batch_id)
        lookup_keys = [(7, periods - 1), (8, periods - 1), (9, 0)]
        matched_df = table.read(
            before=2, matching=frame(spark, "account long, period long", lookup_keys)
        )
        assert_rows_equal(
            matched_df,
            [
                (account, period, 5000 * period + account)
                for account, period in lookup_keys
            ],
        )
        return spark.read.parquet(*matched_df.inputFiles()).count()

    assert max(count_scanned_rows(periods=10), count_scanned_rows(periods=60)) <= 20_000


def test_compaction_deletes_only_directories_from_current_run(spark, tmp_path):
    for batch_ids in (range(2), range(2, 11)):
        table = BatchTable(
            spark,
            str(tmp_path),
            StructType.fromDDL(KEY_VALUE_SCHEMA),
            fan_in=3,
            keep_replaced_s=0,
        )
        for batch_id in batch_ids:
            table.append(frame(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id)
            assert_rows_equal(table.read_batch(batch_id), [("a", batch_id)])
    assert_rows_equal(table.read(), [("a", batch_id) for batch_id in range(11)])
    assert get_scanned_dirs(table, tmp_path) == {"rollup-0-8", "batch-9", "batch-10"}
    assert {path.name for path in tmp_path.glob("[br]*")} - get_scanned_dirs(
        table, tmp_path
    ) == {"batch-0", "batch-1"}


def test_partial_aggregates_are_merged_on_compaction_and_read(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    table = BatchTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        get_max_per_key,
        fan_in=2,
    )
    for batch_id, keys in enumerate(["ab", "a", "b"]):
        table.append(
            frame(spark, KEY_VALUE_SCHEMA, [(key, batch_id) for key in keys]), batch_id
        )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rollup-0-1"), [("a", 1), ("b", 0)]
    )
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotStore(spark, str(tmp_path))
    previous_df = table.replace(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="planned"):
        table.replace(with_task_failure(previous_df))
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(previous_df.withColumn("value", lit(2)))
    assert_rows_equal(table.read(), [("a", 2)])


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = SnapshotStore(spark, str(tmp_path))
    table.replace_partitions(
        frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b*", 1), ("b*", 2), (None, 1)]),
        "key",
    )
    result_df = table.replace_partitions(
        frame(spark, KEY_VALUE_SCHEMA, [("b*", 3), ("c", 3)]), "key"
    )
    assert_rows_equal(result_df, [("a", 1), ("b*", 3), ("c", 3), (None, 1)])


def test_scratch_tables_use_shared_directory_and_are_deleted_on_exit(spark):
    with scratch.ScratchSpace(spark) as scratch_space:
        (path,) = scratch_space.save(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in path
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)


def test_scratch_scope_deletes_only_tables_materialized_inside_it(spark):
    def materialize_table():
        return scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()[0]

    unscoped_path = materialize_table()
    with scratch.short_lived_tables(spark):
        with pytest.raises(ArithmeticError), scratch.short_lived_tables(spark):
            inner_path = materialize_table()
            raise ArithmeticError
        outer_path = materialize_table()
        assert [folders.exists(spark, path) for path in (inner_path, outer_path)] == [
            False,
            True,
        ]
    assert [
        folders.exists(spark, path)
        for path in (unscoped_path, outer_path, materialize_table())
    ] == [True, False, True]


def test_cluster_never_falls_back_to_local_directory():
    cluster_session = MagicMock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert scratch.get_shared_folder(cluster_session) == "hdfs:///shared"


def test_folder_topic_publish_is_idempotent(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    messages = frame(spark, "key string, value string", [("k", "v")])
    assert [topic.publish(messages, name) for name in ("first", "first", "second")] == [
        True,
        False,
        True,
    ]
    assert_rows_equal(topic.read(spark).select("msg_key", "payload"), [("k", "v")] * 2)


def test_offsets_increase_across_published_batches(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for i, num_partitions in enumerate([3, 1, 2, 1, 5, 1]):
        messages = spark.range(6, numPartitions=num_partitions).select(
            lit("k").alias("key"), lit(str(i)).alias("value")
        )
        topic.publish(messages, f"named-{9 - i}")
    rows = records(topic.read(spark).orderBy("msg_offset"))
    assert [int(row["payload"]) for row in rows] == [i // 6 for i in range(36)]
    assert len({row["msg_offset"] for row in rows}) == 36


def test_kafka_source_reads_committed_messages_from_latest_offset(spark, monkeypatch):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_df = frame(
        spark,
        schema,
        [
            (None, "é".encode(), partition, 1, utc_from_millis(T0))
            for partition in (0, 1)
        ],
    )
    monkeypatch.setattr(
        DataStreamReader, "load", mock_load := MagicMock(return_value=kafka_df)
    )
    messages = open_topic("kafka://a:1,b:2/transactions", batch_limit=500).read_stream(
        spark
    )
    assert_rows_equal(
        messages,
        [(65536 + partition, utc_from_millis(T0), None, "é") for partition in (0, 1)],
    )
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:1,b:2",
        "kafka.isolation.level": "read_committed",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_write_requires_acks_from_all_replicas(spark, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "save", mock_save := MagicMock())
    open_topic("kafka://a:1/alerts").publish(
        frame(spark, "key string, value string", []), "any"
    )
    expected = {
        "topic": "alerts",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.enable.idempotence": "true",
    }
    assert expected.items() <= mock_save.call_args.kwargs.items()
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://a:1")


def test_webhook_posts_json_once_and_logs_failure_without_raising(monkeypatch, caplog):
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        mock_urlopen := MagicMock(side_effect=TimeoutError("too slow")),
    )
    with caplog.at_level(logging.WARNING):
        error = announce(
            "the line",
            json.dumps({"text": "hi"}),
            WebhookSender("https://chat.example/hook"),
        )
    ((request,), options), *retries = mock_urlopen.call_args_list
    assert (request.get_method(), request.data, options, retries) == (
        "POST",
        b'{"text": "hi"}',
        {"timeout": 3},
        [],
    )
    assert (
        "too slow" in error
        and caplog.messages[0] == "the line"
        and "too slow" in caplog.messages[1]
    )
