"""Stratified splits, folds and class weights for rows whose `isfraud` is 0 or 1.

Each row gets a seeded hash of its unique id, and each class is split at exact ranks of those hashes. The cutoff
hashes are found from small histograms, so the rows are never shuffled or sorted, and the result does not
depend on row order or partitioning.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    get,
    inline,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from txnrisk.schemas import LABELLED_TRANSFER
from txnrisk.settings import SEED

TEST_FRACTION = 0.2

# Each pass resolves up to 12 more leading bits of a cutoff hash: at most 4,096 buckets per class and cutoff.
_SHIFTS = (52, 40, 28, 16, 4, 0)


@dataclass
class _CutoffSearch:
    """Radix selection state for finding the hash at a given rank within a class."""

    label: int
    still_below: int
    draw: int = -(1 << 63)

    def narrow(self, histogram: list[tuple[int, int]], shift: int) -> None:
        """Advance to the lower bound of the bucket that contains the cutoff."""
        for bucket, count in histogram:
            if bucket << shift < self.draw:
                continue
            if count > self.still_below:
                self.draw = bucket << shift
                return
            self.still_below -= count
        self.draw = (1 << 63) - 1


def _histograms(
    df: DataFrame, row_hash: Column, shift: int
) -> dict[int, list[tuple[int, int]]]:
    histograms = defaultdict(list)
    for label, bucket, count in sorted(
        df.groupBy("isfraud", shiftright(row_hash, shift)).count().collect()
    ):
        histograms[label].append((bucket, count))
    return histograms


def _split_index(
    df: DataFrame, id_column: str, seed: int, cutoff_ranks: Callable[[int], list[int]]
) -> Column:
    """Return the number of cutoffs at or below each row's hash. A class of n rows is split at `cutoff_ranks(n)`."""
    row_hash = xxhash64(lit(seed), id_column)
    histograms = _histograms(df, row_hash, _SHIFTS[0])
    cutoffs = [
        _CutoffSearch(label, rank)
        for label, histogram in histograms.items()
        for rank in cutoff_ranks(sum(count for _, count in histogram))
    ]
    for cutoff in cutoffs:
        cutoff.narrow(histograms[cutoff.label], _SHIFTS[0])
    for coarse_shift, fine_shift in zip(_SHIFTS, _SHIFTS[1:]):
        unresolved = [cutoff for cutoff in cutoffs if cutoff.still_below]
        if not unresolved:
            break
        in_cutoff_bucket = shiftright(row_hash, coarse_shift).isin(
            [cutoff.draw >> coarse_shift for cutoff in unresolved]
        )
        histograms = _histograms(df.filter(in_cutoff_bucket), row_hash, fine_shift)
        for cutoff in unresolved:
            cutoff.narrow(histograms[cutoff.label], fine_shift)
    return sum(
        (
            ((col("isfraud") == cutoff.label) & (row_hash >= cutoff.draw)).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )


def stratified_split(
    df: DataFrame,
    id_column: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`: 'test' for exactly `test_fraction` of each class, to the nearest row, and 'train' for the rest."""
    split_idx = _split_index(
        df, id_column, seed, lambda size: [int(size * test_fraction + 0.5)]
    )
    return df.withColumn("split", when(split_idx == 0, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame, id_column: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold` column. Within a class, fold sizes differ by at most one row."""
    return df.withColumn(
        "fold",
        _split_index(
            df,
            id_column,
            seed,
            lambda size: [size * i // num_folds for i in range(1, num_folds)],
        ),
    )


def measure_split_leakage(split_df: DataFrame) -> DataFrame:
    """Count the `test_rows` per label of a `stratified_split`, and how many have a duplicate in the training set.

    Duplicates match on every transfer field except the label. Those with the same label (`leaked_rows`) inflate the
    holdout metrics, and those with the opposite label (`contradicted_rows`) indicate a labelling error.
    """
    is_test = col("split") == "test"
    key_columns = [name for name in LABELLED_TRANSFER.names if name != "isfraud"]

    def aggregate_leakage(label: int) -> Column:
        has_label = col("isfraud") == label
        return struct(
            lit(label).alias("isfraud"),
            count_if(is_test & has_label).alias("tested"),
            bool_or(~is_test & has_label).cast("int").alias("leaked"),
            bool_or(~is_test & ~has_label).cast("int").alias("contradicted"),
        )

    test_count = col("tested")
    return (
        split_df.groupBy(*key_columns)
        .agg(array(aggregate_leakage(0), aggregate_leakage(1)).alias("by_label"))
        .select(inline("by_label"))
        .filter(test_count > 0)
        .groupBy("isfraud")
        .agg(
            F.sum(test_count).alias("test_rows"),
            F.sum(test_count * col("leaked")).alias("leaked_rows"),
            F.sum(test_count * col("contradicted")).alias("contradicted_rows"),
        )
    )


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the legitimate and fraudulent row counts."""
    legit_count, fraud_count = df.select(
        *(count_if(col("isfraud") == label) for label in (0, 1))
    ).first()
    return legit_count, fraud_count


def balanced_class_weights(
    df: DataFrame, class_counts: tuple[int, int] | None = None
) -> DataFrame:
    """Add `class_rows` and a `weight` such that each class has the same total weight and the mean weight is 1."""
    class_counts = class_counts or class_sizes(df)
    num_classes = sum(count > 0 for count in class_counts)
    class_count = get(lit(list(class_counts)), col("isfraud")).cast("long")
    return df.withColumns(
        {
            "class_rows": class_count,
            "weight": sum(class_counts) / (num_classes * class_count),
        }
    )
