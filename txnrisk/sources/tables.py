"""Read Parquet tables from a data directory, each stored as `<name>.parquet` (a file or a directory of files)."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schemas import TABLES
from txnrisk.session import core_count

_BYTES_PER_TASK = 128 << 20


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(_table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place, in size-limited micro-batches with no ordering guarantee.

    Jobs that depend on log order should use `LogReplay` instead.
    """
    # The file stream source accepts a single file only as a glob pattern, hence the brackets.
    pattern = f"{_table_path(data_dir, name)[:-1]}[t]"
    batch_bytes = 2 * core_count(spark) * _BYTES_PER_TASK
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
