"""Publish or replay historical transactions as a stream."""

import math
import time
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from txnrisk import folders
from txnrisk.functions.numbers import zero_if_null, integer_divide
from txnrisk.functions.times import SECOND_MS
from txnrisk.operators.events import stable_uuid, to_events
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.messages import encode_transactions
from txnrisk.operators.ordered import with_row_position
from txnrisk.scratch import materialize
from txnrisk.session import core_count
from txnrisk.settings import REPLAY_ROWS_PER_SECOND
from txnrisk.sinks.history import HistoryStore
from txnrisk.sinks.tables import BatchTable
from txnrisk.sources.replay import LogReplay, read_replay_rows
from txnrisk.sources.topics import Topic
from txnrisk.streaming.job import StreamJob

# 2025-01-01T00:00:00Z
REPLAY_START_MS = 1_735_689_600_000
_DEFAULT_BATCHES = 4
# The message count that justifies a separate task and output file, and the maximum sorted by one task.
_SMALL_TASK_ROWS = 20_000
_LARGE_TASK_ROWS = 100_000


@dataclass(frozen=True)
class Pace:
    """Event-time and batching settings for publishing history.

    The rate only spaces event timestamps; it does not throttle publishing. Without `batch_rows`, the data is split
    into up to four batches.
    """

    rows_per_second: int = REPLAY_ROWS_PER_SECOND
    start_ms: int = REPLAY_START_MS
    batch_rows: int | None = None

    def __post_init__(self) -> None:
        if self.rows_per_second < 1 or (
            self.batch_rows is not None and self.batch_rows < 1
        ):
            raise ValueError("the rate and the batch bound must be positive")

    def for_rows(self, rows: int) -> Self:
        """Return a copy of these settings, deriving `batch_rows` from the row count if it is unset."""
        return replace(
            self,
            batch_rows=self.batch_rows or max(1, math.ceil(rows / _DEFAULT_BATCHES)),
        )

    def timestamp_ms(self, position: Column) -> Column:
        """Return the event time for a zero-based row position."""
        return self.start_ms + integer_divide(
            position * SECOND_MS, self.rows_per_second
        )

    def batch_no(self, position: Column) -> Column:
        """Return the batch number for a zero-based row position."""
        return integer_divide(position, self.batch_rows).cast("int")


@dataclass
class _HistoryLoad:
    """The valid records from a single history store load."""

    number: int
    records: DataFrame

    @cached_property
    def files(self) -> DataFrame:
        """The record `count` per file, with a `file_no` that increases in file name order."""
        file_counts_df = self.records.groupBy("file_name").count().orderBy("file_name")
        return materialize(
            file_counts_df.withColumn("file_no", monotonically_increasing_id())
        )


def _number_in_file_order(load: _HistoryLoad, rows: int) -> DataFrame:
    joined_df = join_lookup(load.records, load.files.drop("count"), ["file_name"])
    return with_row_position(joined_df, ["file_no", "line_no"], most_rows=rows)


def _sort_by_position(batch_df: DataFrame, start_position: int, rows: int) -> DataFrame:
    """Sort `rows` consecutive positions from `start_position`, avoiding the range-sampling scan of `orderBy`."""
    min_partitions = min(
        core_count(batch_df.sparkSession), math.ceil(rows / _SMALL_TASK_ROWS)
    )
    num_partitions = max(min_partitions, math.ceil(rows / _LARGE_TASK_ROWS))
    partition_id = integer_divide(
        col("position") - start_position, math.ceil(rows / num_partitions)
    ).cast("int")
    return batch_df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "position"
    )


class Publisher:
    """Publishes each valid record of a history store once, as a JSON message.

    Its folder holds a plan for each load and a commit marker for each completed batch. An interrupted run resumes
    with the same IDs and timestamps, a rerun publishes only new loads, and committed batches are never resent, even
    to Kafka. Event IDs default to a deterministic UUID derived from the folder's identity and the record's `line_id`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        event_id: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._topic = topic
        self._identity = folders.identity(spark, folder)
        self._event_id = (
            stable_uuid(self._identity, col("line_id"))
            if event_id is None
            else event_id
        )
        folders.make_folder(spark, f"{folder}/batches")

    def _plan(self, load: _HistoryLoad, pace: Pace | None, min_start_ms: float) -> dict:
        """Return the load's publish plan, creating and persisting it on the first attempt."""
        path = f"{self._folder}/plans/load-{load.number}.json"
        if not folders.exists(self._spark, path):
            row_count = (
                load.files.select(zero_if_null(F.sum("count"))).first()[0]
                if pace
                else load.records.count()
            )
            plan = {
                "rows": row_count,
                "pace": None,
                "end_ms": time.time_ns() // 1_000_000,
            }
            if pace:
                pace = replace(
                    pace.for_rows(plan["rows"]),
                    start_ms=max(pace.start_ms, min_start_ms),
                )
                end_ms = pace.start_ms + math.ceil(
                    plan["rows"] * SECOND_MS / pace.rows_per_second
                )
                plan |= {"pace": asdict(pace), "end_ms": end_ms}
            folders.write_json(self._spark, path, plan)
        return folders.read_json(self._spark, path)

    def _events(self, load: _HistoryLoad, plan: dict, batch_no: int) -> DataFrame:
        if not plan["pace"]:
            return to_events(load.records, self._event_id, lit(plan["end_ms"]))
        staging_path = f"{self._folder}/staged/load-{load.number}"
        pace = Pace(**plan["pace"])
        position = col("position")
        if not folders.exists(self._spark, staging_path):
            numbered_df = _number_in_file_order(load, plan["rows"]).withColumn(
                "batch_no", pace.batch_no(position)
            )
            folders.commit_table(numbered_df, staging_path, "batch_no")
        schema = StructType(list(load.records.schema)).add("position", "long")
        batch_df = folders.read_tables(
            self._spark, schema, [f"{staging_path}/batch_no={batch_no}"]
        )
        start_position = batch_no * pace.batch_rows
        sorted_df = _sort_by_position(
            batch_df,
            start_position,
            min(pace.batch_rows, plan["rows"] - start_position),
        )
        return to_events(sorted_df, self._event_id, pace.timestamp_ms(position))

    def batches(self, history: HistoryStore, pace: Pace | None = None) -> Iterator[str]:
        """Lazily publish pending batches, yielding each batch's name once it is committed.

        Without `pace`, each load is a single batch timestamped with its send time. With `pace`, records are ordered by
        file name and line number and sent in size-limited batches, with evenly spaced event times that follow those
        of earlier loads.
        """
        plan = {"end_ms": -math.inf}
        for load_no in history.loads():
            load = _HistoryLoad(load_no, history.valid(load_no))
            plan = self._plan(load, pace, plan["end_ms"])
            batch_size = (
                plan["pace"]["batch_rows"] if plan["pace"] else max(1, plan["rows"])
            )
            for batch_no, start_position in enumerate(
                range(0, plan["rows"], batch_size)
            ):
                batch_name = f"{self._identity}-{load_no}-{batch_no}"
                if not folders.exists(
                    self._spark,
                    commit_path := f"{self._folder}/batches/{batch_name}.json",
                ):
                    self._topic.publish(
                        encode_transactions(self._events(load, plan, batch_no)),
                        batch_name,
                    )
                    commit_metadata = {
                        "load": load_no,
                        "batch_no": batch_no,
                        "messages": min(batch_size, plan["rows"] - start_position),
                    }
                    folders.write_json(self._spark, commit_path, commit_metadata)
                    yield batch_name

    def batch_sizes(self) -> DataFrame:
        """Return the `load`, `batch_no` and number of `messages` for each committed batch."""
        return self._spark.read.json(
            f"{self._folder}/batches", "load int, batch_no int, messages long"
        )


def publish_transactions(
    publisher: Publisher, history: HistoryStore, pace: Pace | None = None
) -> list[str]:
    """Publish all pending batches and return their names."""
    return list(publisher.batches(history, pace))


def _extend_replay_log(history: DataFrame, pace: Pace, replay_folder: str) -> DataFrame:
    """Return the replay log with new history rows appended in `row_id` order. Existing rows keep their positions."""
    schema = (
        StructType(list(history.schema))
        .add("event_id", "string")
        .add("timestamp_ms", "long")
    )
    existing_df = read_replay_rows(
        history.sparkSession, schema.add("batch_no", "integer"), replay_folder
    )
    next_position, next_batch_no = existing_df.select(
        count("*"), zero_if_null(F.max("batch_no") + 1)
    ).first()
    position = col("position")
    new_df = with_row_position(
        history.join(existing_df, "row_id", "left_anti"), ["row_id"]
    ).select(
        *history.columns,
        concat(lit("H"), "row_id"),
        pace.timestamp_ms(position + next_position),
        pace.batch_no(position) + next_batch_no,
    )
    return existing_df.union(new_df)


def replay_transactions(
    history: DataFrame, folder: str, pace: Pace = Pace(), stop_after: int | None = None
) -> tuple[BatchTable, BatchTable]:
    """Replay typed history in order into table `events`, recording per-batch row counts in `batch_sizes`.

    If a replay fails or stops after batch number `stop_after`, rerunning it with the same folder resumes it and
    picks up any new history rows. To replay to a topic instead, pass `pace` to `Publisher.batches`.
    """
    spark = history.sparkSession
    replay_folder = f"{folder}/replay"
    replay = LogReplay(
        _extend_replay_log(history, pace.for_rows(history.count()), replay_folder),
        replay_folder,
    )
    stream_df = replay.read_stream(spark)
    with StreamJob(spark, folder) as job:
        record_batch_size, (batch_sizes_table,) = job.router(
            stream_df,
            {"batch_sizes": lambda batch_df: batch_df.groupBy("batch_no").count()},
        )
        events_table = job.append("events", stream_df, record_batch_size)
        replay.play(job.catch_up, stop_after)
    return events_table, batch_sizes_table
