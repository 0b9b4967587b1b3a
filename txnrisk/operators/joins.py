"""Broadcast and salted joins for lookup tables whose size is only known at runtime."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from txnrisk.operators.ordered import get_min_slice_rows
from txnrisk.session import shuffle_partitions

# Session config key for the maximum size of a broadcast lookup table, in bytes.
BROADCAST_LIMIT_SETTING = "spark.txnrisk.broadcastLimitBytes"

_BROADCAST_LIMIT_BYTES = 64 << 20
_MAX_HOT_KEYS = 1000


def fits_broadcast(lookup: DataFrame) -> bool:
    """Measure `lookup` and check whether its uncompressed size is within the session's broadcast limit."""
    limit_bytes = int(
        lookup.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT_BYTES)
        )
    )
    return (
        lookup.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= limit_bytes


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a broadcast join if `lookup` fits, otherwise a sort-merge join. Use `join_lookup` if keys may be skewed.

    Pass a scan or a materialized table, because it is read twice.
    """
    return broadcast(lookup) if fits_broadcast(lookup) else lookup.hint("merge")


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `df` across tasks and replicates their `lookup` rows per salt.

    The 1,000 most frequent keys are candidates for salting, so any other key has at most 0.1% of the rows.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*join_keys)
    hot_key_counts = (
        df.groupBy(key_hash.alias("key"))
        .count()
        .filter(col("count") > get_min_slice_rows(spark))
    )
    hot_keys = [
        row["key"] for row in hot_key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]
    if not hot_keys:
        return df.join(lookup.hint("merge"), list(join_keys), how)
    num_salts = when(key_hash.isin(hot_keys), shuffle_partitions(spark)).otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting `lookup` if it fits and otherwise using `salted_join`.

    Either side may be read twice, so pass scans or materialized tables.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, how)
