"""Measure latency during a load test by matching probe events to their alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    explode,
    rint,
    struct,
    transform,
)

from txnrisk.operators.events import is_non_empty
from txnrisk.operators.latency import PROBE_WAIT_MS
from txnrisk.sinks.tables import BatchTable
from txnrisk.streaming.job import StreamJob

_PROBE_COLUMNS = ["run_id", "rate", "sent_ms"]


def _min_latency_per_probe(answers: DataFrame) -> DataFrame:
    return answers.groupBy("event_id", *_PROBE_COLUMNS).agg(
        F.min("latency_ms").alias("latency_ms")
    )


def start_probe_monitor(
    job: StreamJob,
    sent_df: DataFrame,
    received_df: DataFrame,
    timeout_ms: int = PROBE_WAIT_MS,
) -> BatchTable:
    """Write each probe to table `probes` with its minimum `latency_ms`, or null if no alert arrives in `timeout_ms`.

    The streams are unioned and aggregated in the state store by event ID and a time bucket longer than the timeout,
    so state for a frequently repeated ID is split across buckets. Unlike a stream-stream join, this tolerates
    unbounded lag between the streams and needs no later traffic to flush the final probes.
    """

    def to_time_bucket(time_ms: Column) -> Column:
        return rint(time_ms / (timeout_ms + 2))

    sent_ms = col("sent_ms")
    received_ms = col("received_ms")
    candidate_bucket = explode(
        array_distinct(
            array(to_time_bucket(sent_ms), to_time_bucket(sent_ms + timeout_ms + 1))
        )
    )
    probes_df = sent_df.select(
        "event_id",
        candidate_bucket.alias("period"),
        struct(*_PROBE_COLUMNS).alias("probe"),
    )
    alerts_df = received_df.filter(is_non_empty("event_id")).select(
        "event_id", to_time_bucket(received_ms).alias("period"), received_ms
    )
    latencies = transform("times", lambda time_ms: time_ms - col("probe.sent_ms"))
    min_latency = array_min(
        F.filter(latencies, lambda latency: latency.between(0, timeout_ms))
    )
    latencies_df = (
        probes_df.unionByName(alerts_df, allowMissingColumns=True)
        .groupBy("event_id", "period")
        .agg(F.max("probe").alias("probe"), collect_set(received_ms).alias("times"))
        .filter(col("probe").isNotNull())
        .select("event_id", "probe.*", min_latency.alias("latency_ms"))
    )
    return job.append("probes", latencies_df, fold=_min_latency_per_probe)
