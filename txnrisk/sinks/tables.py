"""Parquet tables written incrementally by a stream.

Each micro-batch is committed atomically as one directory. A batch that Spark replays after a crash is skipped because
its directory already exists. A table is therefore tied to the single checkpoint that assigns its batch IDs.

Every `fan_in` batches are compacted into one rollup, as are every `fan_in` rollups, so readers open few directories.
A running job deletes the directories it wrote itself once they have been superseded by a rollup for `keep_replaced_s`.
"""

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from txnrisk import folders

Combiner = Callable[[DataFrame], DataFrame]

_BATCH_PREFIX = "batch-"
_REPLACED_RETENTION_S = 900
_ROWS_PER_BUCKET = 50_000
_MAX_BUCKETS = 100_000


class _StreamTable(ABC):
    _most_levels = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        fan_in: int,
        keep_replaced_s: float,
    ) -> None:
        """Open the table at `path`. If `schema` is given, create the table if it does not exist."""
        if schema is None:
            schema = StructType.fromJson(
                folders.read_json(spark, f"{path}/_schema.json")
            )
        else:
            folders.write_json(spark, f"{path}/_schema.json", schema.jsonValue())
        self.spark = spark
        self.path = path
        self.schema = schema
        self._fan_in = fan_in
        self._keep_replaced_s = keep_replaced_s
        # Maps each directory written by this instance to the time after which no reader should need it.
        self._expiries: dict[str, float] = {}

    def _folder(self, start: int, num_batches: int = 1) -> str:
        return (
            f"{self.path}/{_BATCH_PREFIX}{start}"
            if num_batches == 1
            else f"{self.path}/rollup-{start}-{start + num_batches - 1}"
        )

    def _covering(self, start: int = 0, end: int | None = None) -> list[str]:
        """Return the fewest directories covering batch IDs in [`start`, `end`), by default through the latest."""
        if end is None:
            end = (
                max(
                    folders.list_entry_numbers(self.spark, self.path, _BATCH_PREFIX),
                    default=-1,
                )
                + 1
            )
        if folders.exists(self.spark, range_path := self._folder(start, end - start)):
            return [range_path]
        if end - start <= 1:
            return []
        step = 1
        while step * self._fan_in < end - start:
            step *= self._fan_in
        return [
            path
            for lower in range(start, end, step)
            for path in self._covering(lower, min(lower + step, end))
        ]

    @abstractmethod
    def _write_rollup(self, input_paths: list[str], output_path: str) -> None:
        """Compact `input_paths` into a new directory at `output_path`."""

    def _roll_up(self, end: int) -> None:
        level = 1
        while (
            num_batches := self._fan_in**level
        ) <= end and level <= self._most_levels:
            start = (end // num_batches - 1) * num_batches
            if len(paths := self._covering(start, start + num_batches)) > 1:
                rollup = self._folder(start, num_batches)
                if folders.commit_if_absent(
                    self.spark,
                    rollup,
                    lambda tmp_path: self._write_rollup(paths, tmp_path),
                ):
                    expiry = time.monotonic() + self._keep_replaced_s
                    self._expiries |= {
                        path: expiry for path in paths if path in self._expiries
                    } | {rollup: math.inf}
            level += 1

    def _free_replaced(self) -> None:
        for path in [
            path
            for path, expiry in self._expiries.items()
            if expiry <= time.monotonic()
        ]:
            fs, hadoop_path = folders.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            del self._expiries[path]

    def _add(self, df: DataFrame, batch_id: int) -> bool:
        if is_new := folders.commit_table(df, self._folder(batch_id)):
            self._expiries[self._folder(batch_id)] = math.inf
            self._free_replaced()
        self._roll_up(batch_id + 1)
        return is_new

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a recent batch."""
        return folders.read_tables(self.spark, self.schema, [self._folder(batch_id)])


class BatchTable(_StreamTable):
    """An append-only table. At one batch per second, its directories are compacted every minute and then every hour.

    If `fold` is given, rows are partial aggregates that it combines during compaction and on read. This lets a stream
    maintain totals without reading them back.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        fold: Combiner | None = None,
        fan_in: int = 60,
        keep_replaced_s: float = _REPLACED_RETENTION_S,
    ) -> None:
        super().__init__(spark, path, schema, fan_in, keep_replaced_s)
        self._fold = fold
        self._most_levels = math.inf if fold else 2

    def _rows(self, paths: list[str]) -> DataFrame:
        df = folders.read_tables(self.spark, self.schema, paths)
        return self._fold(df) if self._fold else df

    def _write_rollup(self, input_paths: list[str], output_path: str) -> None:
        folders.write_table(self._rows(input_paths), output_path)

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without evaluating `df` if the batch is already committed."""
        return self._add(df, batch_id)

    def read(self) -> DataFrame:
        """Read all rows committed so far."""
        return self._rows(self._covering())


class KeyedTable(_StreamTable):
    """An upsert table with one row per key. Null is a valid key value.

    Each batch stores only its changed rows, and reads return the latest row per key. Rollups are hash-partitioned
    into about `cell_rows` rows each, by a bucket of the first key column and the optional `period` key column. A key
    lookup therefore scans one partition per rollup, regardless of the table's size or the key's age.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        period: str | None = None,
        fan_in: int = 30,
        cell_rows: int = _ROWS_PER_BUCKET,
        keep_replaced_s: float = _REPLACED_RETENTION_S,
    ) -> None:
        super().__init__(spark, path, schema, fan_in, keep_replaced_s)
        self.keys = list(keys)
        self._period = col(period) if period else lit(0)
        self._cell_rows = cell_rows

    def _versions(self, paths: Sequence[str]) -> DataFrame:
        storage_schema = StructType(list(self.schema)).add("_batch", "long")
        return folders.read_tables(
            self.spark, storage_schema, paths, recursiveFileLookup="true"
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, "_batch").alias(name)
            for name in versions.columns
            if name not in self.keys
        )
        return versions.groupBy(*self.keys).agg(*latest_values)

    def _latest_of(self, versions: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the latest row for each key in `keys`, which must contain all key columns.

        Each key has few versions, so the distinct, join and aggregation can share one partitioning. Comparing keys
        as structs makes the join null-safe.
        """
        key = struct(*self.keys)
        matched = versions.join(
            keys.select(key.alias("_wanted")).distinct(),
            key == col("_wanted"),
            "left_semi",
        )
        return (
            matched.groupBy(key)
            .agg(max_by(struct(*self.schema.names), "_batch").alias("row"))
            .select("row.*")
        )

    def _cell(self, cells: int, buckets: int) -> Column:
        return pmod(
            xxhash64(self._period, pmod(xxhash64(self.keys[0]), lit(buckets))),
            lit(cells),
        )

    def _write_rollup(self, input_paths: list[str], output_path: str) -> None:
        versions = self._versions(input_paths)
        num_rows, num_periods = versions.select(
            count("*"), approx_count_distinct(self._period)
        ).first()
        num_partitions = min(_MAX_BUCKETS, num_rows // self._cell_rows + 1)
        layout = {
            "cells": num_partitions,
            "buckets": math.ceil(num_partitions / max(1, num_periods)),
        }
        partitioned = (
            self._latest(versions)
            .withColumn("_cell", self._cell(**layout))
            .hint("rebalance", "_cell")
        )
        folders.write_table(partitioned, output_path, "_cell")
        if num_partitions > 1:
            folders.write_json(self.spark, f"{output_path}/_layout.json", layout)

    def _holding(self, folder: str, keys: DataFrame) -> list[str]:
        """Prune `folder` to the partition paths that may contain `keys`."""
        if not folders.exists(self.spark, f"{folder}/_layout.json"):
            return [folder]
        partition_ids = keys.select(
            self._cell(**folders.read_json(self.spark, f"{folder}/_layout.json"))
        ).distinct()
        paths = (
            f"{folder}/_cell={partition_id}"
            for (partition_id,) in partition_ids.collect()
        )
        return [path for path in paths if folders.exists(self.spark, path)]

    def merge(self, changes: DataFrame, batch_id: int) -> bool:
        """Upsert rows by key. Return False without evaluating `changes` if the batch is already committed."""
        return self._add(
            changes.withColumn("_batch", lit(batch_id).cast("long")), batch_id
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot prior to the recent batch `before`.

        If given, `matching` holds the first key column and any period column, and only rows with those values are read.
        """
        paths = self._covering(0, before)
        if matching is None:
            versions = self._versions(paths)
        else:
            candidates = self._versions(
                [
                    partition
                    for path in paths
                    for partition in self._holding(path, matching)
                ]
            )
            if matching.columns == self.keys:
                return self._latest_of(candidates, matching)
            lookup_keys = matching.distinct().select(struct("*").alias("_wanted"))
            versions = candidates.join(
                lookup_keys, struct(*matching.columns) == col("_wanted"), "left_semi"
            )
        return self._latest(versions).select(*self.schema.names)
