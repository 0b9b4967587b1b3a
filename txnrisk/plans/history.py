"""Jobs that load, profile and publish labelled transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.operators import history
from txnrisk.operators.messages import decode_payloads
from txnrisk.plans.common import resolve_job_folder, load_history_store
from txnrisk.schemas import LABELLED_TRANSFER, PUBLISHED_TRANSACTION
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import open_topic
from txnrisk.streaming.publishing import (
    Pace,
    Publisher,
    publish_transactions,
    replay_transactions,
)


def load_history_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the CSV history into typed columns, quarantine invalid records, and return every record with its status."""
    store = load_history_store(
        spark, data_dir, resolve_job_folder(spark, out_dir, "history")
    )
    valid_records = store.valid().select(
        "line_id", lit("ok").alias("status"), *LABELLED_TRANSFER.names
    )
    return valid_records.unionByName(
        store.quarantined().select("line_id", "status"), allowMissingColumns=True
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each CSV file: row count, plus each column's position, inferred type and populated value count."""
    return history.profile_files(read_table(spark, data_dir, "history_lines"))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the typed history: row count, plus each column's position, type and populated value count."""
    return history.profile_table(read_table(spark, data_dir, "txn_history"))


def publish_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish every valid CSV record as a JSON message with a new ID, and return the messages read from the topic.

    `csv` is a path to files to publish instead of `history_lines`, and `target` is a Kafka address or a folder.
    Rerunning with the same `out_dir` sends only unpublished records, including newly added files and lines.
    """
    folder = resolve_job_folder(spark, out_dir, "publish")
    topic = open_topic(target or f"{folder}/transactions")
    publish_transactions(
        Publisher(spark, f"{folder}/publisher", topic),
        load_history_store(spark, data_dir, folder, csv),
    )
    return decode_payloads(topic.read(spark), PUBLISHED_TRANSACTION).select(
        *PUBLISHED_TRANSACTION.names
    )


def replay_history_bounded(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    publish_settings: Pace = Pace(),
) -> DataFrame:
    """Stream the typed history in bounded batches, with deterministic IDs and evenly spaced event times."""
    columns = ["type", "amount", "nameorig", "namedest", "isfraud"]
    transactions = read_table(spark, data_dir, "txn_history").select("row_id", *columns)
    events, _ = replay_transactions(
        transactions, resolve_job_folder(spark, out_dir, "replay"), publish_settings
    )
    return events.read().select("row_id", "event_id", "timestamp_ms", *columns)
