"""Shared helpers for job setup and input loading."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk import folders
from txnrisk.model.scoring import ForestModel
from txnrisk.operators.events import deduplicate_events, get_latest_scores
from txnrisk.scratch import new_scratch_path
from txnrisk.session import is_local
from txnrisk.sinks.history import HistoryStore
from txnrisk.sources.replay import LogReplay
from txnrisk.sources.tables import read_table
from txnrisk.streaming.job import StreamJob

LIVE, CHALLENGER = "live", "challenger"
DATABASE_URL_SETTING = "spark.txnrisk.database.url"

Outputs = TypeVar("Outputs")


def resolve_job_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return `out_dir` if provided, otherwise a new scratch path."""
    return out_dir.rstrip("/") if out_dir else new_scratch_path(spark, label)


def resolve_database_url(spark: SparkSession, folder: str) -> str:
    """Return the configured JDBC URL. Local sessions fall back to an in-memory Derby database per job folder."""
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a database that every executor can reach"
        )
    return f"jdbc:derby:memory:txnrisk-{folders.fingerprint(folder)};create=true"


def forest_nodes(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Read the given model's nodes from the `forest_nodes` table."""
    return read_table(spark, data_dir, "forest_nodes").filter(
        col("model_name") == model_name
    )


def load_saved_forest(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> ForestModel:
    """Load the given forest model from the `forest_nodes` table."""
    return ForestModel.from_nodes(forest_nodes(spark, data_dir, model_name))


def load_history_store(
    spark: SparkSession, data_dir: str, folder: str, csv_path: str | None = None
) -> HistoryStore:
    """Load CSV history into `<folder>/history` from `csv_path` if provided, otherwise from `history_lines`."""
    store = HistoryStore(spark, f"{folder}/history")
    if csv_path:
        store.load_files(csv_path)
    else:
        store.load(read_table(spark, data_dir, "history_lines"))
    return store


def read_unique_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `event_id` and `columns` from `txn_events`, deduplicated to the first delivery of each event."""
    return deduplicate_events(read_table(spark, data_dir, "txn_events"), *columns)


def read_latest_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `event_id` and `columns` from `fraud_events`, keeping the latest record for each event."""
    return get_latest_scores(
        read_table(spark, data_dir, "fraud_events"), *columns
    ).drop("copies")


def read_event_log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `batch_no` and `columns` from `txn_events`, so that a replay stages only the columns its job needs."""
    return read_table(spark, data_dir, "txn_events").select("batch_no", *columns)


def replay_log_as_stream(
    log: DataFrame, folder: str, start_job: Callable[[StreamJob, DataFrame], Outputs]
) -> Outputs:
    """Set up a streaming job with `start_job`, replay a stored log through it batch by batch, and return its outputs."""
    spark = log.sparkSession
    replay = LogReplay(log, f"{folder}/replay")
    with StreamJob(spark, folder) as job:
        outputs = start_job(job, replay.read_stream(spark))
        replay.play(job.catch_up)
    return outputs
