"""Assign event IDs and timestamps, and deduplicate redelivered events."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    lit,
    max_by,
    md5,
    min_by,
    regexp_replace,
    struct,
    timestamp_millis,
    unix_millis,
    uuid,
)
from pyspark.sql.types import NumericType, TimestampType

from txnrisk.schemas import LABELLED_TRANSFER


def is_non_empty(column: str) -> Column:
    """Check that a string column is neither null nor empty. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_time` by converting `timestamp_ms` to a timestamp without losing precision."""
    return events.withColumn("event_time", timestamp_millis("timestamp_ms"))


def stable_uuid(namespace: str, record_key: Column) -> Column:
    """Build a name-based UUID for a record. Task retries produce the same ID, so consumers can deduplicate."""
    digest = md5(concat_ws(":", lit(namespace), record_key.cast("string")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-a$4-$5"
    )


def to_events(
    history: DataFrame,
    event_id: Column | None = None,
    timestamp_ms: Column | None = None,
) -> DataFrame:
    """Convert labelled transfers to events, defaulting to a random ID and the current time."""
    event_id = uuid() if event_id is None else event_id
    timestamp_ms = (
        unix_millis(current_timestamp()) if timestamp_ms is None else timestamp_ms
    )
    return history.select(
        event_id.alias("event_id"),
        *LABELLED_TRANSFER.names,
        timestamp_ms.cast("long").alias("timestamp_ms")
    )


def _fields(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns or df.columns if name != "event_id"]


def _select_struct_by(
    df: DataFrame, fields: Sequence[str], agg_func: Callable[..., Column], order_by: str
) -> Column:
    """Aggregate to a struct of `fields` from the row that `F.min_by` or `F.max_by` selects by `order_by`."""
    if all(
        isinstance(df.schema[name].dataType, (NumericType, TimestampType))
        for name in fields
    ):
        # Aggregating fixed-width fields individually lets Spark use hash aggregation, which avoids two sorts.
        return struct(*(agg_func(name, order_by).alias(name) for name in fields))
    return agg_func(struct(*fields), order_by)


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return `event_id` and `columns` (default: all) from the row with the lowest `msg_offset` for each event.

    Rows without an ID are dropped. Partial aggregation collapses the duplicates of a frequent ID before the
    shuffle. For a stream, use `streaming.intake.first_arrivals`.
    """
    earliest = _select_struct_by(
        events, _fields(events, columns), min_by, "msg_offset"
    ).alias("first")
    return (
        events.filter(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(earliest)
        .select("event_id", "first.*")
    )


def get_latest_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Return `event_id` and `columns` (default: all) from each event's latest write, plus its number of `copies`."""
    latest = _select_struct_by(scores, _fields(scores, columns), max_by, "store_id")
    return (
        scores.filter(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(latest.alias("last"), count("*").alias("copies"))
        .select("event_id", "last.*", "copies")
    )
