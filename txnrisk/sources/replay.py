"""Replay a stored log to streaming jobs, preserving its original batch boundaries."""

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from txnrisk import folders

_STAGED_PREFIX = "fetch="
_DELIVERED_PREFIX = "batch-"


def read_replay_rows(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    """Read all rows ingested by the replay in `folder`, both staged and delivered."""
    paths = [
        path
        for path in (f"{folder}/staged", f"{folder}/delivered")
        if folders.exists(spark, path)
    ]
    return folders.read_tables(spark, schema, paths, recursiveFileLookup="true")


class LogReplay:
    """A streaming source over a table with a `batch_no` column. Each batch becomes visible only once delivered.

    The log is partitioned by batch in one parallel pass without a shuffle. Delivering a batch renames its directory,
    so delivery is atomic regardless of file count. A replay reopened on the same directory resumes where it left off
    and ingests any batches added to the log since. It raises an error if the row count of earlier batches has changed.
    """

    def __init__(self, log: DataFrame, folder: str) -> None:
        self._spark = log.sparkSession
        self._schema = log.schema
        self._staged = f"{folder}/staged"
        self._delivered = f"{folder}/delivered"
        self._times = f"{folder}/times"
        last_batch = max([*self.waiting(), *self._delivered_numbers()], default=None)
        if last_batch is not None:
            is_ingested = col("batch_no") <= last_batch
            if (
                log.filter(is_ingested).count()
                != read_replay_rows(self._spark, self._schema, folder).count()
            ):
                raise ValueError(
                    f"batches up to {last_batch} have changed since the replay in {folder} took them in"
                )
            log = log.filter(~is_ingested)
        if last_batch is None or not log.isEmpty():
            staging_path = (
                f"{self._staged}/{len(folders.list_names(self._spark, self._staged))}"
            )
            folders.commit_table(
                log.withColumn("fetch", col("batch_no")), staging_path, "fetch"
            )
        for path in (self._delivered, self._times):
            folders.make_folder(self._spark, path)

    def _staged_folders(self) -> dict[int, str]:
        paths = folders.glob_paths(
            self._spark, f"{self._staged}/[0-9]*/{_STAGED_PREFIX}*"
        )
        return {int(path.rpartition(_STAGED_PREFIX)[2]): path for path in paths}

    def _delivered_numbers(self) -> list[int]:
        return folders.list_entry_numbers(
            self._spark, self._delivered, _DELIVERED_PREFIX
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the delivered rows as a stream."""
        return spark.readStream.schema(self._schema).parquet(
            self._delivered, recursiveFileLookup=True
        )

    def waiting(self, max_batch: int | None = None) -> list[int]:
        """Return the sorted numbers of pending batches, up to and including `max_batch`."""
        return sorted(
            batch_no
            for batch_no in self._staged_folders()
            if max_batch is None or batch_no <= max_batch
        )

    def deliveries(self, max_batch: int | None = None) -> Iterator[int]:
        """Deliver pending batches up to and including `max_batch`, yielding each batch number after delivery.

        A resumed replay first yields the last delivered batch, since its processing may have been interrupted.
        """
        yield from self._delivered_numbers()[-1:]
        staged_paths = self._staged_folders()
        for batch_no in self.waiting(max_batch):
            delivery = {
                "batch_no": batch_no,
                "delivered_ms": time.time_ns() // 1_000_000,
            }
            folders.write_json(self._spark, f"{self._times}/{batch_no}.json", delivery)
            folders.move(
                self._spark,
                staged_paths[batch_no],
                f"{self._delivered}/{_DELIVERED_PREFIX}{batch_no}",
            )
            yield batch_no

    def play(
        self, process_available: Callable[[], None], max_batch: int | None = None
    ) -> None:
        """Deliver pending batches up to and including `max_batch`, calling `process_available` after each."""
        for _ in self.deliveries(max_batch):
            process_available()

    def delivery_log(self) -> DataFrame:
        """Return the delivery time (`delivered_ms`) and row count (`rows`) of each delivered batch."""
        delivered = folders.read_tables(
            self._spark, self._schema, [self._delivered], recursiveFileLookup="true"
        )
        times = self._spark.read.json(self._times, "batch_no long, delivered_ms long")
        return times.join(
            delivered.groupBy("batch_no").agg(count("*").alias("rows")), "batch_no"
        ).drop("batch_no")
