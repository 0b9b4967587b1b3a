"""Inject a failure between a write and its checkpoint commit to verify that a restart loses or duplicates no data."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by

from txnrisk.streaming.batches import Stream
from txnrisk.streaming.job import Sink, StreamJob


class DrillCrash(Exception):
    """Raised by `FaultInjectingJob` to simulate a crash."""


class FaultInjectingJob(StreamJob):
    """A job whose outputs, once `is_armed` is set, write their next batch and fail before the checkpoint commit."""

    is_armed = False

    def write(
        self, name: str, stream: Stream, sink: Sink, mode: str = "update"
    ) -> None:
        """Write each micro-batch to `sink`, then raise `DrillCrash` if `is_armed` is set."""

        def write_then_fail(batch_df: DataFrame, batch_id: int) -> bool:
            is_new = sink(batch_df, batch_id)
            if self.is_armed:
                raise DrillCrash(f"output {name} stops after writing batch {batch_id}")
            return is_new

        super().write(name, stream, write_then_fail, mode)

    def catch_up(self) -> None:
        """Block until each query processes all available input or hits the injected failure. Re-raise other errors."""
        for query in self.queries.values():
            try:
                query.processAllAvailable()
            except StreamingQueryException as error:
                if DrillCrash.__name__ not in str(error):
                    raise


def count_copies(scores_df: DataFrame, alert_messages_df: DataFrame) -> DataFrame:
    """Return the lowest-offset stored row, `stored_copies` and `alert_copies` for each event in either output."""
    value_columns = [name for name in scores_df.columns if name != "event_id"]
    stored_counts_df = scores_df.groupBy("event_id").agg(
        *(min_by(name, "msg_offset").alias(name) for name in value_columns),
        count("*").alias("stored_copies"),
    )
    alert_counts_df = alert_messages_df.groupBy(col("msg_key").alias("event_id")).agg(
        count("*").alias("alert_copies")
    )
    return stored_counts_df.join(alert_counts_df, "event_id", "full").fillna(
        0, ["stored_copies", "alert_copies"]
    )
