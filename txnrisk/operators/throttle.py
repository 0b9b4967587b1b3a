"""Throttle notifications to one per sender per cooldown period."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from txnrisk import folders
from txnrisk.functions.numbers import integer_divide
from txnrisk.operators.ordered import with_row_position
from txnrisk.scratch import ScratchSpace

NOTIFY_EVERY_S = 60
ROWS_PER_SLICE = 1_000_000

_GROUP_COLUMNS = ["nameorig", "slice_no"]
_ORDER_COLUMNS = ["arrived_us", "msg_offset"]


def _select_notified_messages(messages: pa.Table, wait_us: int) -> np.ndarray:
    """Return a boolean mask of the sorted messages that trigger a notification, assuming the first one does.

    The loop visits only notified messages and skips suppressed ones.
    """
    is_same_group = pc.and_(
        *(pc.equal(messages[name][1:], messages[name][:-1]) for name in _GROUP_COLUMNS)
    ).to_numpy()
    gaps_us = np.where(
        is_same_group,
        np.minimum(np.diff(messages["arrived_us"].to_numpy()), wait_us),
        wait_us,
    )
    cumulative_us = np.append(0, np.cumsum(gaps_us))
    next_eligible_indices = np.searchsorted(cumulative_us, cumulative_us + wait_us)
    notified_mask = np.zeros(len(cumulative_us), bool)
    i = 0
    while i < len(cumulative_us):
        notified_mask[i] = True
        i = max(i + 1, next_eligible_indices[i])
    return notified_mask


def _walk(batches: Iterator[pa.RecordBatch], wait_us: int) -> Iterator[pa.RecordBatch]:
    """Throttle sorted Arrow batches, prepending the last notified message to the next batch to preserve state."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        messages = pa.Table.from_batches(
            [*carryover, batch.select([*_GROUP_COLUMNS, *_ORDER_COLUMNS])]
        )
        notified_mask = _select_notified_messages(messages, wait_us)
        last_notified_indices = np.flatnonzero(notified_mask)[
            np.cumsum(notified_mask) - 1
        ]
        output_batch = batch.append_column(
            "notified", pa.array(notified_mask[-len(batch) :])
        )
        offsets = messages["msg_offset"].to_numpy()[
            last_notified_indices[-len(batch) :]
        ]
        yield output_batch.append_column("notified_offset", pa.array(offsets))
        carryover = messages.take(last_notified_indices[-1:]).to_batches()


def _throttle_slices(sliced: DataFrame, wait_us: int) -> DataFrame:
    schema = (
        StructType(list(sliced.schema))
        .add("notified", "boolean")
        .add("notified_offset", "long")
    )
    sorted_messages = sliced.repartition(*_GROUP_COLUMNS).sortWithinPartitions(
        *_GROUP_COLUMNS, *_ORDER_COLUMNS
    )
    return sorted_messages.mapInArrow(partial(_walk, wait_us=wait_us), schema)


def last_notified(decisions: DataFrame) -> DataFrame:
    """Return each sender's latest notified message, the only state needed to resume throttling."""
    return (
        decisions.filter("notified")
        .groupBy("nameorig")
        .agg(
            F.max("arrived_us").alias("arrived_us"),
            max_by("msg_offset", "arrived_us").alias("msg_offset"),
        )
    )


def _prepend_carried_notifications(
    sliced: DataFrame, num_slices: int, wait_us: int, scratch: ScratchSpace
) -> DataFrame:
    """Prepend to each slice its sender's last notified message from earlier slices, marked `is_carried`."""
    spark = sliced.sparkSession
    path = scratch.new_path()
    folders.write_table(sliced, path, "slice_no")
    schema = sliced.select(*_GROUP_COLUMNS, *_ORDER_COLUMNS).schema
    carryover_paths = []
    for slice_no in range(num_slices - 1):
        current_slice = folders.read_tables(
            spark, schema, [f"{path}/slice_no={slice_no}"], basePath=path
        )
        decisions = _throttle_slices(
            current_slice.unionByName(
                folders.read_tables(spark, schema, carryover_paths[-1:])
            ),
            wait_us,
        )
        carryover_paths.append(scratch.new_path())
        folders.write_table(
            last_notified(decisions).withColumn("slice_no", lit(slice_no + 1)),
            carryover_paths[-1],
        )
    carryover = folders.read_tables(spark, schema, carryover_paths).withColumn(
        "is_carried", lit(True)
    )
    return folders.read_tables(spark, sliced.schema, [path]).unionByName(
        carryover, allowMissingColumns=True
    )


def throttle(
    messages: DataFrame,
    scratch: ScratchSpace,
    wait_s: int = NOTIFY_EVERY_S,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Throttle messages per sender, adding `notified` and `notified_offset`.

    A sender's first message is notified, then the next to arrive at least `wait_s` seconds later, and so on.
    `notified_offset` is the message's own `msg_offset` if notified, otherwise that of the message that suppressed it.

    No task processes more than `rows_per_slice` messages from one sender. Larger senders are ranked and sliced once,
    and only the last notified message is carried between slices, so the cost stays linear.
    """
    wait_us = wait_s * 1_000_000
    max_sender_rows = (
        messages.groupBy("nameorig").count().select(F.max("count")).first()[0] or 0
    )
    if max_sender_rows <= rows_per_slice:
        return _throttle_slices(messages.withColumn("slice_no", lit(0)), wait_us).drop(
            "slice_no"
        )
    slice_no = (
        integer_divide(col("position"), rows_per_slice).cast("int").alias("slice_no")
    )
    sliced = with_row_position(messages, _ORDER_COLUMNS, by=["nameorig"]).select(
        *messages.columns, slice_no
    )
    decisions = _throttle_slices(
        _prepend_carried_notifications(
            sliced, math.ceil(max_sender_rows / rows_per_slice), wait_us, scratch
        ),
        wait_us,
    )
    return decisions.filter(col("is_carried").isNull()).drop("slice_no", "is_carried")
