"""Per-account aggregation and pattern detection on an event stream.

A stateful Python function would send all of an account's rows to one task, so these jobs reuse the batch operators
instead. Totals and sessions are mergeable, so each batch appends partial aggregates without reading state. Spike and
cash-out detection read only the state partitions a batch touches, as of before that batch, so retries are
deterministic.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.types import StructType

from txnrisk.functions.numbers import floor_to_multiple
from txnrisk.operators.accounts import (
    CASH_OUT_WITHIN_MS,
    account_totals,
    detect_amount_spikes,
    combine_account_totals,
    to_transaction_legs,
    detect_quick_cash_outs,
    to_spending_entries,
    aggregate_spending_by_sender,
)
from txnrisk.operators.spans import SESSION_GAP_MS, merge_sessions, session_fragments
from txnrisk.session import cached
from txnrisk.sinks.tables import BatchTable, KeyedTable
from txnrisk.streaming.batches import MicroBatchStream
from txnrisk.streaming.intake import first_arrivals
from txnrisk.streaming.job import StreamJob

_SPIKE_SCHEMA = (
    "msg_offset long, event_id string, nameorig string, amount double,"
    " earlier_count long, earlier_max double, earlier_mean double"
)
_CASH_OUT_SCHEMA = (
    "cash_out_id string, transfer_id string, account string, gap_ms long,"
    " transfer_amount double, cash_out_amount double"
)


def start_account_totals(job: StreamJob, events: DataFrame) -> BatchTable:
    """Maintain each account's sent and received totals in `account_totals`, ignoring duplicate deliveries."""
    deduplicated = first_arrivals(
        events, "nameorig", "namedest", "amount", "timestamp_ms"
    )
    return job.append(
        "account_totals",
        deduplicated.transform(account_totals),
        fold=combine_account_totals,
    )


def start_sessions(
    job: StreamJob, events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> BatchTable:
    """Maintain each sender's `sessions`. Late events are never dropped and may extend a session or merge two.

    A sender's rows in a batch are pre-aggregated to one session fragment per `gap_ms`, regardless of row count.
    """
    fragments = MicroBatchStream(events, partial(session_fragments, gap_ms=gap_ms))
    return job.append(
        "sessions", fragments, fold=partial(merge_sessions, gap_ms=gap_ms)
    )


def start_spike_watch(job: StreamJob, events: DataFrame) -> BatchTable:
    """Append transfers far larger than all of their sender's previous ones to `spikes`. State is one row per sender."""
    entries = to_spending_entries(events)
    spending_state = job.keyed_table(
        "spending", ["nameorig"], aggregate_spending_by_sender(entries).schema
    )
    spikes = job.table("spikes", StructType.fromDDL(_SPIKE_SCHEMA))

    def process_batch(batch: DataFrame, batch_id: int, batch_size: int) -> None:
        prior_state = spending_state.read(
            before=batch_id, matching=batch.select("nameorig")
        )
        with cached(
            batch.unionByName(prior_state, allowMissingColumns=True)
        ) as combined:
            spending_state.merge(aggregate_spending_by_sender(combined), batch_id)
            # Each input row adds at most one state row.
            spikes.append(
                detect_amount_spikes(combined, most_rows=2 * batch_size), batch_id
            )

    job.process("spikes", entries, process_batch, with_size=True)
    return spikes


def start_cash_out_watch(
    job: StreamJob, events: DataFrame, within_ms: int = CASH_OUT_WITHIN_MS
) -> KeyedTable:
    """Upsert into `cash_outs` each cash-out that follows a transfer into its account, regardless of arrival order.

    A late-arriving transfer that is closer in event time to a cash-out replaces the previous match. Each batch reads
    only the stored legs of its own accounts in two periods of `within_ms`: the current and previous period for a
    cash-out, and the current and next period for a transfer.
    """
    deduplicated = first_arrivals(
        events, "type", "nameorig", "namedest", "amount", "timestamp_ms", "msg_offset"
    )
    legs = deduplicated.transform(
        lambda batch: to_transaction_legs(batch).withColumn(
            "period", floor_to_multiple("timestamp_ms", within_ms)
        )
    )
    leg_history = job.keyed_table(
        "legs", ["account", "period", "event_id"], legs.schema, period="period"
    )
    matches = job.keyed_table(
        "cash_outs", ["cash_out_id"], StructType.fromDDL(_CASH_OUT_SCHEMA)
    )
    period = col("period")
    offset_ms = when(col("is_cash_out") == 1, -within_ms).otherwise(within_ms)
    lookup_periods = explode(array(period, period + offset_ms)).alias("period")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prior_legs = leg_history.read(
            before=batch_id, matching=batch.select("account", lookup_periods)
        )
        with cached(
            batch.withColumn("is_new", lit(True)).unionByName(
                prior_legs, allowMissingColumns=True
            )
        ) as combined:
            matches.merge(
                detect_quick_cash_outs(
                    combined, within_ms, involving=col("is_new").isNotNull()
                ),
                batch_id,
            )
        leg_history.merge(batch, batch_id)

    job.process("cash_outs", legs, process_batch)
    return matches
