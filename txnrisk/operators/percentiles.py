"""Exact and approximate percentiles in groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    explode,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    rint,
    struct,
    transform,
    when,
)

from txnrisk.functions.numbers import zero_if_null, signed_log, integer_divide
from txnrisk.operators.joins import broadcast_if_small
from txnrisk.operators.ordered import before, overall, with_running_aggregates
from txnrisk.scratch import materialize

# Limits the sketch's relative rank error to 1/2000.
SKETCH_ACCURACY = 2000

# Log-scale histogram buckets about 3% wide. Fewer than 46,000 buckets cover the full range of doubles.
_BANDS_PER_LOG_UNIT = 32


def rank_values(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Rank the distinct non-null values in each group.

    Each row has the value's frequency (`copies`), the count of smaller values (`below`) and the group size (`n`).
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("copies"))
    )
    ranked = with_running_aggregates(
        materialize(value_counts),
        by,
        [value_col],
        below=before(F.sum, "copies"),
        n=overall(F.sum, "copies"),
    )
    return ranked.withColumn("below", zero_if_null("below"))


def holds_position(position: Column) -> Column:
    """Check whether a `rank_values` row covers the zero-based `position` in its group's ascending order."""
    return (col("below") <= position) & (position < col("below") + col("copies"))


def rank_values_near(
    df: DataFrame, by: Sequence[str], value_col: str, positions: Column
) -> DataFrame:
    """Return the `rank_values` rows near an array of `positions`, which may depend on the group size `n`.

    A bounded-size histogram identifies the buckets that contain the positions. Only rows in those buckets are
    shuffled and ranked, at the cost of scanning `df` twice.
    """
    bucketed = df.filter(col(value_col).isNotNull()).withColumn(
        "band", rint(signed_log(value_col) * _BANDS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*by)
    join_key = struct(*by, "band")
    target_buckets = materialize(
        bucketed.groupBy(*by, "band")
        .agg(count("*").alias("copies"))
        .withColumn(
            "below", F.sum("copies").over(group_window.orderBy("band")) - col("copies")
        )
        .withColumn("n", F.sum("copies").over(group_window))
        .filter(exists(positions, holds_position))
        .select(join_key, "below", "n")
        .toDF("place", "below_band", "group_n")
    )
    candidates = bucketed.join(
        broadcast_if_small(target_buckets), join_key == col("place")
    )
    return rank_values(candidates, [*by, "below_band", "group_n"], value_col).select(
        *by,
        value_col,
        "copies",
        (col("below_band") + col("below")).alias("below"),
        col("group_n").alias("n")
    )


def median_positions() -> Column:
    """Return the two middle positions of a `rank_values` group, which are equal when `n` is odd."""
    return array(*(integer_divide(col("n") - offset, 2) for offset in (1, 0)))


def percentile_position(pct: Column | int) -> Column:
    """Return position floor(n * pct / 100) in a `rank_values` group, capped at the last position."""
    return least(integer_divide(col("n") * pct, 100), col("n") - 1)


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate expression for the value at a zero-based position in a `rank_values` group."""
    return F.max(when(holds_position(position), col(value_col)))


def median(value_col: str) -> Column:
    """Return an aggregate expression for a `rank_values` group's median, averaging the middle two if `n` is even."""
    lower, upper = (value_at(value_col, median_positions()[i]) for i in (0, 1))
    return lower / 2 + upper / 2


def rank_percentile(
    df: DataFrame, by: Sequence[str], value_col: str, pcts: Sequence[int]
) -> DataFrame:
    """Return the group size `n` and the value at zero-based position floor(n * pct / 100) per group and `pct`.

    Values are not interpolated. For 1 to 100, the 95th percentile is 96, one rank above SQL's `percentile_disc`.
    """
    pct_array = lit(list(pcts))
    matching_pcts = F.filter(
        pct_array, lambda pct: holds_position(percentile_position(pct))
    )
    ranked = rank_values_near(
        df, by, value_col, transform(pct_array, percentile_position)
    )
    return ranked.select(*by, explode(matching_pcts).alias("pct"), "n", value_col)


def approx_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, pcts: Sequence[int]
) -> DataFrame:
    """Approximate `rank_percentile` in one pass using mergeable sketches. Each returned value occurs in the input."""
    estimates = percentile_approx(
        value_col, [pct / 100 for pct in pcts], SKETCH_ACCURACY
    )
    return (
        df.groupBy(*by)
        .agg(
            count(value_col).alias("n"),
            map_from_arrays(lit(list(pcts)), estimates).alias("found"),
        )
        .select(*by, "n", explode("found").alias("pct", value_col))
        .select(*by, "pct", "n", value_col)
    )
