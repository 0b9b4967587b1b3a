"""Monitor a running scoring job against its throughput and latency targets."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    greatest,
    lit,
    unix_millis,
    when,
)

from txnrisk import folders
from txnrisk.functions.numbers import zero_if_null
from txnrisk.functions.times import SECOND_MS
from txnrisk.operators.latency import TARGET_LATENCY_MS
from txnrisk.operators.ordered import before, with_running_aggregates
from txnrisk.scratch import materialize
from txnrisk.streaming.job import StreamJob

TARGET_ROWS_PER_SECOND = 3000

# The subset of StreamingQueryProgress fields read from the progress log.
_PROGRESS_SCHEMA = (
    "batchId long, timestamp timestamp, numInputRows long, batchDuration long,"
    " stateOperators array<struct<numRowsTotal: long>>"
)


class ProgressLog:
    """Persists Spark's progress report for each completed, non-empty micro-batch as JSON in the job's folder."""

    def __init__(self, job: StreamJob) -> None:
        self._job = job
        self._recorded: dict[str, int] = {}

    def _folder(self, query_name: str) -> str:
        return f"{self._job.folder}/progress/{query_name}"

    def record(self) -> None:
        """Persist progress for batches completed since the last call. Spark retains only the last 100 reports."""
        for query_name, query in self._job.queries.items():
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId > self._recorded.get(
                    query_name, -1
                ):
                    path = f"{self._folder(query_name)}/batch-{progress.batchId}.json"
                    folders.write_json(self._job.spark, path, json.loads(progress.json))
                    self._recorded[query_name] = progress.batchId

    def catch_up(self) -> None:
        """Wait for the job to process all available input, then record its progress."""
        self._job.catch_up()
        self.record()

    def read(self, query_name: str) -> DataFrame:
        """Read the recorded progress reports for one query."""
        folders.make_folder(self._job.spark, self._folder(query_name))
        return self._job.spark.read.json(self._folder(query_name), _PROGRESS_SCHEMA)


def topic_deliveries(messages_df: DataFrame) -> DataFrame:
    """Count a topic's messages (`rows`) per arrival time (`delivered_ms`), as input for `delay_report`."""
    return messages_df.groupBy(unix_millis("arrived_at").alias("delivered_ms")).agg(
        count("*").alias("rows")
    )


def delay_report(
    progress_df: DataFrame,
    deliveries_df: DataFrame,
    target_rate: int = TARGET_ROWS_PER_SECOND,
) -> DataFrame:
    """Report each batch's throughput, backlog and latency, and whether it met the targets.

    Assumes the job consumes all of `deliveries_df` in order. `wait_ms` is the time from delivery of the batch's oldest
    message to the batch start. `delay_ms` extends that to the commit, when scores are stored and alerts published.
    `backlog_rows` counts the rows delivered but not yet processed at commit time.
    """
    input_rows = col("numInputRows")
    duration_ms = col("batchDuration")
    started_ms = unix_millis("timestamp")
    timeline_df = progress_df.unionByName(
        deliveries_df, allowMissingColumns=True
    ).withColumns(
        {
            "at_ms": coalesce("delivered_ms", started_ms + duration_ms),
            "is_batch": input_rows.isNotNull().cast("int"),
        }
    )
    running_totals = {
        "delivered": before(F.sum, "rows"),
        "processed": before(F.sum, input_rows),
    }
    totals_df = with_running_aggregates(
        materialize(timeline_df), [], ["at_ms", "is_batch"], **running_totals
    ).fillna(0, list(running_totals))
    start_offset = when(input_rows.isNotNull(), col("processed")).otherwise(
        col("delivered")
    )
    offsets_df = materialize(totals_df.withColumn("first_row", start_offset))
    matched_df = with_running_aggregates(
        offsets_df,
        [],
        ["first_row", "is_batch"],
        oldest_ms=before(F.max, "delivered_ms"),
    )
    # Clamp to zero: a batch starts before it polls for input, so its oldest message may arrive just after the start.
    wait_ms = greatest(started_ms - col("oldest_ms"), lit(0))
    rows_per_second = input_rows * SECOND_MS / greatest(duration_ms, lit(1))
    state_rows = aggregate(
        "stateOperators.numRowsTotal", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return matched_df.filter(input_rows.isNotNull()).select(
        col("batchId").alias("batch_id"),
        col("timestamp").alias("started_at"),
        input_rows.alias("input_rows"),
        rows_per_second.alias("rows_per_second"),
        (col("delivered") - col("processed") - input_rows).alias("backlog_rows"),
        wait_ms.alias("wait_ms"),
        (wait_ms + duration_ms).alias("delay_ms"),
        zero_if_null(state_rows).alias("state_rows"),
        (rows_per_second >= target_rate).alias("meets_rate"),
        (wait_ms + duration_ms < TARGET_LATENCY_MS).alias("meets_delay"),
    )
