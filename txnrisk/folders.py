"""File and directory utilities for any Hadoop-compatible file system available to the Spark session."""

import hashlib
import json
import uuid
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# IDs, names and amounts have high cardinality, and attempting dictionary encoding on them nearly doubles write time.
# The _SUCCESS marker is unnecessary when a directory is committed by renaming it.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#type": "true",
    "parquet.enable.dictionary#file_name": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def fingerprint(path: str) -> str:
    """Return a short, deterministic hash of the path string."""
    return hashlib.sha256(path.encode()).hexdigest()[:12]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path)]


def list_entry_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of directory entries named `<prefix><number>`, in ascending order."""
    return sorted(
        int(name.removeprefix(prefix))
        for name in list_names(spark, path)
        if name.startswith(prefix)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    target_path = resolve_hadoop_path(spark, target)[1]
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def commit_if_absent(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> bool:
    """Create `target` atomically. Return False without writing if it already exists.

    `write` populates a hidden sibling staging path that is then renamed, so the file system must support atomic rename.
    """
    if exists(spark, target):
        return False
    staging_path = f"{target.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    write(staging_path)
    move(spark, staging_path, target)
    return True


def write_table(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Write `rows` as Parquet to a new directory, partitioned by `partition_columns`."""
    rows.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_columns).parquet(path)


def commit_table(rows: DataFrame, target: str, *partition_columns: str) -> bool:
    """Write a Parquet table atomically. Return False without evaluating `rows` if `target` exists."""
    return commit_if_absent(
        rows.sparkSession,
        target,
        lambda staging_path: write_table(rows, staging_path, *partition_columns),
    )


def read_tables(
    spark: SparkSession, schema: StructType, paths: Collection[str], **options: str
) -> DataFrame:
    """Read Parquet directories. With no paths, return an empty relation so the optimizer can prune joins and aggregations."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*paths)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document as single-line JSON, unless the file already exists."""

    def write(staging_path: str) -> None:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()

    commit_if_absent(spark, path, write)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a small JSON document."""
    return json.loads(read_bytes(spark, path))


def identity(spark: SparkSession, folder: str) -> str:
    """Get or create a random ID, persisted in `folder` so it has the same lifetime as the checkpoint state there."""
    write_json(spark, f"{folder}/identity.json", uuid.uuid4().hex[:12])
    return read_json(spark, f"{folder}/identity.json")
