"""Helpers for applying per-micro-batch transforms and reusing a stream across query branches."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline_outer, struct, xxhash64
from pyspark.sql.types import StructType

BatchTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MicroBatchStream:
    """A stream with a `finish` transform applied to each micro-batch, which can aggregate without streaming state."""

    stream: DataFrame
    finish: BatchTransform

    @classmethod
    def of(cls, stream: DataFrame | Self) -> Self:
        """Wrap a DataFrame with an identity transform, or return an existing instance unchanged."""
        return stream if isinstance(stream, cls) else cls(stream, lambda batch: batch)

    @property
    def schema(self) -> StructType:
        """The schema of a transformed micro-batch."""
        return self.finish(self.stream).schema

    def transform(self, func: BatchTransform) -> Self:
        """Return a new stream that applies `func` after the existing per-batch transform."""
        return type(self)(self.stream, lambda batch: func(self.finish(batch)))


Stream = DataFrame | MicroBatchStream


def shared(messages: DataFrame) -> DataFrame:
    """Return the same rows, computed once per batch and reused across all branches of a query.

    Spark reuses a shuffle exchange only if its plan is identical in every branch. Wrapping the rows in a generator
    blocks each branch's filter and projection pushdown. An outer generator also stops Spark from inferring a filter.
    """
    packed = messages.select(array(struct("*")).alias("row"))
    return packed.repartition(xxhash64("row")).select(inline_outer("row"))
