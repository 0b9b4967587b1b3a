"""Manage streaming queries that start, stop and fail together, each with its own checkpoint."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial, reduce
from itertools import compress
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txnrisk import folders
from txnrisk.session import cached, core_count, session_options, shuffle_partitions
from txnrisk.sinks.tables import BatchTable, Combiner, KeyedTable
from txnrisk.streaming.batches import MicroBatchStream, Stream

# Idempotent micro-batch writer. Returns False without evaluating the batch if it was already written.
Sink = Callable[[DataFrame, int], bool]
# Callback that takes a micro-batch and its ID. The last batch may be replayed after a crash.
Handler = Callable[[DataFrame, int], object]
# A handler that also receives the batch's row count.
SizedHandler = Callable[[DataFrame, int, int], object]

# Session config key that overrides the shuffle partition count for streaming queries.
STREAM_PARTITIONS_SETTING = "spark.txnrisk.streamPartitions"

_UNLIMITED_TASKS = 2**31 - 1
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_DEFAULT_STREAM_OPTIONS = {
    # Keep state on disk instead of the JVM heap, and checkpoint only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An idle query would otherwise poll its source 100 times per second.
    "spark.sql.streaming.pollingDelay": "40ms",
}


def _cache_batch(batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
    # Spark 4.1 cannot cache a batch that inherits a sort order. This coalesce clears it without merging partitions.
    return cached(batch_df.coalesce(_UNLIMITED_TASKS))


def _with_downstream_handlers(
    sink: Sink, table: BatchTable | KeyedTable, handlers: Sequence[Handler]
) -> Sink:
    def write_and_run_handlers(batch_df: DataFrame, batch_id: int) -> bool:
        is_new = sink(batch_df, batch_id)
        for handler in handlers:
            handler(table.read_batch(batch_id), batch_id)
        return is_new

    return write_and_run_handlers


class StreamJob:
    """A group of streaming outputs and their checkpoints under one folder. Reusing the folder resumes each query.

    Use it as a context manager to stop all queries on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger_interval: str | None = None,
        once: bool = False,
    ) -> None:
        """With `once`, each query processes only the data available at startup and then stops (`availableNow`)."""
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.queries: dict[str, StreamingQuery] = {}
        self._trigger_interval = trigger_interval
        self._once = once
        self._gathered: dict[str, tuple[MicroBatchStream, Sink]] | None = None
        # Batch IDs restart at 0 with a fresh checkpoint, so topics need an ID to tell the new job from the old one.
        self.identity = folders.identity(spark, f"{self.folder}/checkpoints")

    def _query_options(self, mode: str) -> dict[str, str]:
        get_conf = partial(self.spark.conf.get, default=None)
        return {
            key: get_conf(key) or value
            for key, value in _DEFAULT_STREAM_OPTIONS.items()
        } | {
            _SHUFFLE_PARTITIONS_SETTING: get_conf(STREAM_PARTITIONS_SETTING)
            or get_conf(_SHUFFLE_PARTITIONS_SETTING)
            or str(core_count(self.spark)),
            # With chained stateful operators disabled, Spark filters late rows by the watermark of all prior batches.
            # Otherwise that watermark lags one batch, so the rows dropped would depend on when no-data batches ran.
            "spark.sql.streaming.statefulOperator.allowMultiple": "false",
            # No-data micro-batches only emit rows in append mode.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(mode == "append"),
        }

    def start(self, name: str, writer: DataStreamWriter, mode: str = "update") -> None:
        """Start `writer` as a streaming query and register it under `name`."""
        writer = writer.queryName(f"{name}-{self.identity}").outputMode(mode)
        if self._once:
            writer = writer.trigger(availableNow=True)
        elif self._trigger_interval:
            writer = writer.trigger(processingTime=self._trigger_interval)
        with session_options(self.spark, self._query_options(mode)):
            self.queries[name] = writer.start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )

    def write(
        self, name: str, stream: Stream, sink: Sink, mode: str = "update"
    ) -> None:
        """Write each micro-batch to an idempotent sink."""
        batch_stream = MicroBatchStream.of(stream)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not sink(batch_stream.finish(batch_df), batch_id):
                # Force evaluation of the skipped batch so that the state store still advances.
                batch_df.write.save(format="noop", mode="append")

        if self._gathered is None:
            self.start(
                name, batch_stream.stream.writeStream.foreachBatch(write_batch), mode
            )
        else:
            self._gathered[name] = batch_stream, sink

    @contextmanager
    def together(self, name: str) -> Iterator[None]:
        """Combine the update-mode outputs defined in this block into one query so they can use one `shared` stream.

        Each micro-batch is computed once and written to all sinks concurrently. After a crash, each sink checks
        its own commits to decide whether it still needs to write the batch.
        """
        outputs = self._gathered = {}
        try:
            yield
        finally:
            self._gathered = None

        count_exprs = [count(output) for output in outputs]

        def write_output(batch_df: DataFrame, batch_id: int, output: str) -> None:
            batch_stream, sink = outputs[output]
            output_df = batch_df.filter(f"{output} IS NOT NULL").select(f"{output}.*")
            # The filter leaves the other outputs' partitions empty, so coalesce to avoid scheduling tasks for them.
            sink(
                batch_stream.finish(
                    output_df.coalesce(shuffle_partitions(batch_df.sparkSession))
                ),
                batch_id,
            )

        def write_all_outputs(batch_df: DataFrame, batch_id: int) -> bool:
            with _cache_batch(batch_df) as cached_df, ThreadPoolExecutor(
                len(outputs)
            ) as pool:
                non_empty_outputs = compress(
                    outputs, cached_df.select(*count_exprs).collect()[0]
                )
                inherit_context = inheritable_thread_target(cached_df.sparkSession)
                for future in [
                    pool.submit(
                        inherit_context(write_output), cached_df, batch_id, output
                    )
                    for output in non_empty_outputs
                ]:
                    future.result()
            return True

        tagged_dfs = (
            batch_stream.stream.select(struct("*").alias(output))
            for output, (batch_stream, _) in outputs.items()
        )
        self.write(
            name,
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
            ),
            write_all_outputs,
        )

    def process(
        self,
        name: str,
        stream: Stream,
        handler: Handler | SizedHandler,
        with_size: bool = False,
    ) -> None:
        """Call `handler` on each non-empty micro-batch. The batch is cached for reuse across actions.

        With `with_size`, `handler` is a `SizedHandler` and also receives the row count, avoiding a second count.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> bool:
            with _cache_batch(batch_df) as cached_df:
                if row_count := cached_df.count():
                    args = (
                        (cached_df, batch_id, row_count)
                        if with_size
                        else (cached_df, batch_id)
                    )
                    with session_options(
                        cached_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                    ):
                        handler(*args)
            return True

        self.write(name, stream, process_batch)

    def table(
        self, name: str, schema: StructType, fold: Combiner | None = None
    ) -> BatchTable:
        """Return an append-only table in the job's folder."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, fold)

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        schema: StructType,
        period: str | None = None,
    ) -> KeyedTable:
        """Return a table with one row per key in the job's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys, schema, period)

    def append(
        self,
        name: str,
        stream: Stream,
        *handlers: Handler,
        mode: str = "update",
        fold: Combiner | None = None,
    ) -> BatchTable:
        """Append the stream to table `name` exactly once, passing each committed batch to the downstream `handlers`."""
        table = self.table(name, stream.schema, fold)
        self.write(
            name, stream, _with_downstream_handlers(table.append, table, handlers), mode
        )
        return table

    def follower(self, name: str, handler: Handler) -> Handler:
        """Wrap a downstream `handler` with its own commit log so that it skips batches it has already completed."""

        def handle_once(batch_df: DataFrame, batch_id: int) -> None:
            commit_path = f"{self.folder}/checkpoints/{name}/commits/{batch_id}"
            if not folders.exists(self.spark, commit_path):
                handler(batch_df, batch_id)
                folders.write_json(self.spark, commit_path, {"batch_id": batch_id})

        return handle_once

    def upsert(
        self, name: str, updates_df: DataFrame, keys: Sequence[str], *handlers: Handler
    ) -> KeyedTable:
        """Upsert each micro-batch of updated aggregate rows into table `name`."""
        table = self.keyed_table(name, keys, updates_df.schema)
        self.write(
            name, updates_df, _with_downstream_handlers(table.merge, table, handlers)
        )
        return table

    def router(
        self,
        stream_df: DataFrame,
        routes: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> tuple[Handler, list[BatchTable]]:
        """Return a handler and one table per route. The handler appends each route's transformed batch to its table."""
        tables = [
            self.table(name, transform(stream_df).schema)
            for name, transform in routes.items()
        ]

        def write_routes(batch_df: DataFrame, batch_id: int) -> None:
            for table, transform in zip(tables, routes.values()):
                table.append(transform(batch_df), batch_id)

        return write_routes, tables

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for query in self.queries.values():
            query.processAllAvailable()

    def wait(self, on_poll: Callable[[], None] = lambda: None) -> None:
        """Block until any query stops or, with `once`, until all finish. Re-raise the exception of a failed query.

        `on_poll` is called about once per second, and once more when the wait ends.
        """
        queries = list(self.queries.values())
        should_continue = any if self._once else all
        while should_continue(active_flags := [query.isActive for query in queries]):
            queries[active_flags.index(True)].awaitTermination(1)
            on_poll()
        on_poll()
        for query in queries:
            if error := query.exception():
                raise error

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries.values():
            query.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()
