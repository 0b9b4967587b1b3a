"""Exact running aggregates over ordered groups of any size.

A standard window processes each group in a single task, which fails when the data is skewed towards one account
or transfer type. This module range-partitions large groups into slices. Each slice is aggregated independently,
and a small table of per-slice totals propagates the running values across slice boundaries.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from txnrisk.functions.numbers import ColumnOrName, zero_if_null
from txnrisk.session import core_count

SLICE = "_slice"
# Spark config key for the minimum number of rows per slice.
SLICE_ROWS_SETTING = "spark.txnrisk.minSliceRows"

_MIN_SLICES = 4
_MAX_SLICES = 50_000
_SMALL_SLICE_ROWS = 5000
_LARGE_SLICE_ROWS = 2_000_000
_SAMPLES_PER_SLICE = 20


class Slices(NamedTuple):
    """Rows with a `SLICE` column that is non-decreasing in each group's sort order."""

    rows: DataFrame
    count: int
    in_cut_group: Column | None


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_SMALL_SLICE_ROWS)))


def _slice_count(spark: SparkSession, row_count: int) -> int:
    target_parallelism = min(
        4 * core_count(spark), row_count // get_min_slice_rows(spark)
    )
    return min(
        _MAX_SLICES, max(target_parallelism, math.ceil(row_count / _LARGE_SLICE_ROWS))
    )


def _sample_slice_boundaries(
    keys: DataFrame, row_count: int, num_slices: int
) -> list[dict[str, float]]:
    """Return quantiles of the sampled keys as slice boundaries, for groups that contain more than one quantile."""
    sample = sorted(
        keys.sample(
            min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
        ).collect()
    )
    quantiles = (
        [sample[len(sample) * i // num_slices] for i in range(1, num_slices)]
        if sample
        else []
    )
    boundaries_per_group = Counter(boundary["_group"] for boundary in quantiles)
    return [
        boundary.asDict()
        for boundary in quantiles
        if boundaries_per_group[boundary["_group"]] > 1
    ]


def _with_slice(
    rows: DataFrame, key: Column, boundaries: Column, num_boundaries: int
) -> DataFrame:
    """Add a `SLICE` column with the number of sorted `boundaries` at or below `key`, or 0 for a null key.

    Uses a binary search with one projection per step, because Spark has no codegen for lambda expressions.
    """
    slice_index = col(SLICE)
    sliced = rows.withColumns({"_key": key, SLICE: lit(0)})
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate_index = slice_index + (1 << bit)
        reaches_boundary = try_element_at(boundaries, candidate_index) <= col("_key")
        sliced = sliced.withColumn(
            SLICE, when(reaches_boundary, candidate_index).otherwise(slice_index)
        )
    return sliced.drop("_key")


def slice_by_range(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    most_rows: int | None = None,
) -> Slices:
    """Range-partition large groups so that no (group, slice) holds more than about `2 / Slices.count` of all rows.

    The `order` columns must be numeric and non-null. Boundaries come from a bounded sample and affect only load
    balancing. They are embedded in the plan as literals, so a recomputed task produces the same slices.
    `most_rows` is the row count or a tight upper bound on it; if omitted, an extra scan counts the rows.
    """
    group_hash = xxhash64(*by) if by else lit(0)
    sort_key = struct(group_hash.alias("_group"), *order)
    keys = rows.select(group_hash.alias("_group"), *order)
    row_count = rows.count() if most_rows is None else most_rows
    # Grouping keys distribute small inputs well enough, but ungrouped input is sliced regardless of size.
    num_slices = max(
        _slice_count(rows.sparkSession, row_count), 1 if by else _MIN_SLICES
    )
    boundaries = (
        _sample_slice_boundaries(keys, row_count, num_slices)
        if row_count and num_slices >= _MIN_SLICES
        else []
    )
    if not boundaries:
        return Slices(rows.withColumn(SLICE, lit(0)), num_slices, None)
    in_sliced_group = group_hash.isin(
        sorted({boundary["_group"] for boundary in boundaries})
    )
    boundary_array = from_json(lit(json.dumps(boundaries)), ArrayType(keys.schema))
    return Slices(
        _with_slice(
            rows, when(in_sliced_group, sort_key), boundary_array, len(boundaries)
        ),
        num_slices,
        in_sliced_group,
    )


Aggregate = Callable[[ColumnOrName], Column]
Frame = Literal["before", "after", "overall"]

# Functions that merge two partial results of each supported aggregate. Null means there were no input values.
_COMBINE: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.max: greatest,
}


class RunningAggregate(NamedTuple):
    """Specification of an `F.sum` or `F.max` over a window frame within a row's group."""

    frame: Frame
    aggregate: Aggregate
    value: ColumnOrName


def before(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Define an aggregate over the preceding rows; the result is null if they have no non-null values."""
    return RunningAggregate("before", aggregate, value)


def after(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Define an aggregate over the following rows; the result is null if they have no non-null values."""
    return RunningAggregate("after", aggregate, value)


def overall(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Define an aggregate over the entire group."""
    return RunningAggregate("overall", aggregate, value)


def _window(frame: Frame, by: Sequence[str], order: Sequence[str]) -> WindowSpec:
    group_window = Window.partitionBy(*by)
    if frame == "overall":
        return group_window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    # Spark recomputes a shrinking frame for every row, so "after" uses a growing frame in reverse order.
    direction = asc if frame == "before" else desc
    return group_window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    most_rows: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per `by` group (null is a valid key), sorted by the numeric `order` columns.

    Rows that tie on `order` share a slice, so append a tie-breaker column if ties are common. `rows` is
    shuffled once but scanned several times, so pass a table scan or a materialized or cached DataFrame.
    Passing `most_rows` (see `slice_by_range`) saves one scan.
    """
    slices = slice_by_range(rows, by, order, most_rows)
    partial_aggregates = slices.rows.withColumns(
        {
            name: aggregate(value).over(_window(frame, [*by, SLICE], order))
            for name, (frame, aggregate, value) in columns.items()
        }
    )
    if slices.in_cut_group is None:
        return partial_aggregates.drop(SLICE)

    join_key = struct(*by, SLICE)
    cross_slice_aggregates = (
        slices.rows.filter(slices.in_cut_group)
        .groupBy(*by, SLICE)
        .agg(
            *(
                aggregate(value).alias(name)
                for name, (_, aggregate, value) in columns.items()
            )
        )
        .select(
            join_key.alias("_place"),
            *(
                aggregate(name)
                .over(_window(frame, by, [SLICE]))
                .alias(f"_carried_{name}")
                for name, (frame, aggregate, _) in columns.items()
            ),
        )
    )

    def combine_across_slices(name: str, spec: RunningAggregate) -> Column:
        combine = coalesce if spec.frame == "overall" else _COMBINE[spec.aggregate]
        return combine(col(f"_carried_{name}"), col(name)).alias(name)

    # Safe to broadcast: one row per slice of each sliced group, so always fewer than 2 * _MAX_SLICES rows.
    return partial_aggregates.join(
        broadcast(cross_slice_aggregates), join_key == col("_place"), "left"
    ).select(
        *rows.columns,
        *(combine_across_slices(name, spec) for name, spec in columns.items()),
    )


def with_row_position(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    most_rows: int | None = None,
) -> DataFrame:
    """Add each row's zero-based `position` in its group, and the group's size as `group_rows`."""
    one = lit(1)
    ranked = with_running_aggregates(
        rows,
        by,
        order,
        most_rows,
        position=before(F.sum, one),
        group_rows=overall(F.sum, one),
    )
    return ranked.withColumn("position", zero_if_null("position"))
