"""Versioned snapshot storage for tables and models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnrisk import folders

_VERSION_PREFIX = "version="


class SnapshotStore:
    """A folder of versioned snapshots, where the highest version is current.

    Versions are committed atomically and never deleted, so a failed run leaves the previous snapshot readable
    and a job can read the table it is replacing.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path.rstrip("/")

    def _latest(self) -> int:
        return max(
            folders.list_entry_numbers(self._spark, self._path, _VERSION_PREFIX),
            default=0,
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._latest() > 0

    def current(self) -> str:
        """Return the path of the current version."""
        if not (version := self._latest()):
            raise FileNotFoundError(f"nothing has been published at {self._path}")
        return f"{self._path}/{_VERSION_PREFIX}{version}"

    def folder(self, version: int | None = None) -> str:
        """Return the path of `version`, defaulting to the current version."""
        return (
            self.current()
            if version is None
            else f"{self._path}/{_VERSION_PREFIX}{version}"
        )

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` on a staging folder, commit it as the current version and return the committed path."""
        folder = f"{self._path}/{_VERSION_PREFIX}{self._latest() + 1}"
        if not folders.commit_if_absent(self._spark, folder, write_fn):
            raise FileExistsError(folder)
        return folder

    def replace(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Publish `df` as Parquet, partitioned by `partition_cols`, and return the new snapshot."""
        folder = self.publish(
            lambda staging_path: folders.write_table(df, staging_path, *partition_cols)
        )
        return self._spark.read.schema(df.schema).parquet(folder).select(*df.columns)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._spark.read.parquet(self.current())

    def replace_partitions(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Publish new versions of only the partitions present in `df`, and return the full table.

        The rebalance hint keeps the file count per partition low while letting multiple tasks write large partitions.
        """
        self.replace(df.hint("rebalance", *partition_cols), *partition_cols)
        return self.read_partitions(df.schema, *partition_cols)

    def read_partitions(self, schema: StructType, *partition_cols: str) -> DataFrame:
        """Read the latest version of each partition of a table maintained by `replace_partitions`."""
        partition_glob = "/".join(f"{name}=*" for name in partition_cols)
        latest_paths = {
            tuple(path.split("/")[-len(partition_cols) :]): path
            for version in folders.list_entry_numbers(
                self._spark, self._path, _VERSION_PREFIX
            )
            for path in folders.glob_paths(
                self._spark, f"{self._path}/{_VERSION_PREFIX}{version}/{partition_glob}"
            )
        }
        return folders.read_tables(
            self._spark, schema, latest_paths.values(), basePath=self._path
        ).select(*schema.names)
