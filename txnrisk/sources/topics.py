"""Message topics backed by Kafka or a directory.

Both accept rows of `key` and `value`, and return rows of `msg_offset`, `arrived_at`, `msg_key` and `payload`.
"""

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import count
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
)

from txnrisk import folders
from txnrisk.operators.messages import parse_alerts, parse_transactions

KAFKA_PREFIX = "kafka://"

# Idempotent producer settings: a retried request is written once, in order, on every replica.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
}

_PARTITION_BITS = 16
# Spark numbers each part file after its task, and reserves this many monotonically increasing IDs per task.
_PART = re.compile(r"part-(\d+)")
_OFFSETS_PER_TASK = 1 << 33
_FOLDER_RECORD_SCHEMA = "key string, value string, timestamp timestamp, offset long"


class MessageSource(Protocol):
    """A message source that a job can subscribe to."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream."""


class Topic(MessageSource, Protocol):
    """A message source that also supports publishing and batch reads."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""

    def publish(self, messages: DataFrame, publish_id: str) -> bool:
        """Append messages. Return False without evaluating them if `publish_id` is known to be committed."""


def _to_message_log(records: DataFrame, offset: Column) -> DataFrame:
    return records.select(
        offset.alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def kafka_records_to_log(records: DataFrame) -> DataFrame:
    """Convert Kafka records to a log whose `msg_offset` is unique in the topic and increases within a partition."""
    return _to_message_log(
        records, shiftleft("offset", _PARTITION_BITS) + col("partition")
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Producer retries are idempotent, but a retried Spark task can write duplicates. Messages therefore carry stable
    event IDs, and scoring deduplicates on them.
    """

    brokers: str
    name: str
    starting_offsets: str = "latest"
    messages_per_batch: int | None = None

    def _consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.name,
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream committed messages from `starting_offsets`, or resume from the job's checkpoint."""
        options = self._consumer_options() | {"startingOffsets": self.starting_offsets}
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return kafka_records_to_log(spark.readStream.load(format="kafka", **options))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed messages that the topic retains."""
        return kafka_records_to_log(
            spark.read.load(format="kafka", **self._consumer_options())
        )

    def publish(self, messages: DataFrame, publish_id: str) -> bool:
        """Send messages from all executors in parallel. Ignores `publish_id`; callers must track completed writes."""
        sink_options = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
        messages.select("key", "value").write.save(
            format="kafka", **sink_options, **KAFKA_PRODUCER_OPTIONS
        )
        return True


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports one publisher at a time.

    Each publish is atomic and idempotent.
    """

    path: str
    files_per_batch: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the beginning, or resume from the job's checkpoint."""
        folders.make_folder(spark, self.path)
        reader = spark.readStream.schema(_FOLDER_RECORD_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return _to_message_log(
            reader.parquet(self.path, recursiveFileLookup=True), col("offset")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        folders.make_folder(spark, self.path)
        records = spark.read.schema(_FOLDER_RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return _to_message_log(records, col("offset"))

    def _claim(self, index: int) -> str:
        return f"{self.path}/_offsets/{index}.json"

    def _claims(self, spark: SparkSession) -> int:
        """Count the reserved offset ranges. They are numbered consecutively, so a binary search avoids a listing."""

        def is_unused(index: int) -> bool:
            return not folders.exists(spark, self._claim(index))

        return bisect_left(
            range(next(1 << bit for bit in count() if is_unused(1 << bit))),
            True,
            key=is_unused,
        )

    def publish(self, messages: DataFrame, publish_id: str) -> bool:
        """Append messages unless `publish_id` is already committed. Their offsets exceed all earlier ones."""
        spark = messages.sparkSession

        def write_messages(tmp_path: str) -> None:
            index = self._claims(spark)
            base_offset = (
                folders.read_json(spark, self._claim(index - 1)) if index else 0
            )
            metadata = {
                "timestamp": current_timestamp(),
                "offset": monotonically_increasing_id() + base_offset,
            }
            folders.write_table(
                messages.select("key", "value").withColumns(metadata), tmp_path
            )
            task_counts = (
                int(match[1]) + 1
                for name in folders.list_names(spark, tmp_path)
                if (match := _PART.match(name))
            )
            folders.write_json(
                spark,
                self._claim(index),
                base_offset + max(task_counts, default=0) * _OFFSETS_PER_TASK,
            )

        return folders.commit_if_absent(
            spark, f"{self.path}/sent-{publish_id}", write_messages
        )


def open_topic(
    address: str, starting_offsets: str = "latest", batch_limit: int | None = None
) -> Topic:
    """Open the Kafka topic at `kafka://host:port[,host:port]/name`, treating any other address as a directory path.

    `batch_limit` caps the micro-batch size: in messages for Kafka, in files for a directory.
    """
    if not address.startswith(KAFKA_PREFIX):
        return FolderTopic(address.rstrip("/"), batch_limit)
    brokers, _, name = address.removeprefix(KAFKA_PREFIX).partition("/")
    if not brokers or not name:
        raise ValueError(f"expected {KAFKA_PREFIX}host:port/topic, got {address!r}")
    return KafkaTopic(brokers, name, starting_offsets, batch_limit)


def read_transaction_stream(spark: SparkSession, source: MessageSource) -> DataFrame:
    """Subscribe to transaction messages and parse them with the fixed schema."""
    return parse_transactions(source.read_stream(spark))


def read_alert_stream(spark: SparkSession, source: MessageSource) -> DataFrame:
    """Subscribe to alert messages and parse them with the fixed schema."""
    return parse_alerts(source.read_stream(spark))
