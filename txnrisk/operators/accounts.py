"""Per-account aggregates and anomaly detection over transfer history."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    timestamp_millis,
    when,
)

from txnrisk.functions.numbers import finite, is_finite, sum_finite
from txnrisk.functions.times import MINUTE_MS
from txnrisk.operators.ordered import before, with_running_aggregates
from txnrisk.scratch import materialize

BALANCE_TOLERANCE = 0.015
SPIKE_FACTOR = 2.0
SPIKE_MIN_HISTORY = 3
CASH_OUT_WITHIN_MS = 10 * MINUTE_MS
HEAVY_HITTER_SHARE = 0.01


def account_totals(events: DataFrame) -> DataFrame:
    """Compute each account's sent and received totals, and when it was first and last seen in either role."""
    is_sender = col("role") == 0
    return (
        events.select(
            "amount",
            "timestamp_ms",
            posexplode(array("nameorig", "namedest")).alias("role", "account"),
        )
        .filter(col("account").isNotNull())
        .groupBy("account")
        .agg(
            count_if(is_sender).alias("sent_count"),
            sum_finite("amount", is_sender).alias("sent_amount"),
            count_if(~is_sender).alias("received_count"),
            sum_finite("amount", ~is_sender).alias("received_amount"),
            timestamp_millis(F.min("timestamp_ms")).alias("first_seen"),
            timestamp_millis(F.max("timestamp_ms")).alias("last_seen"),
        )
    )


def combine_account_totals(parts: DataFrame) -> DataFrame:
    """Merge the `account_totals` of disjoint sets of events into one row per account."""
    sums = (
        F.sum(name).alias(name)
        for name in ("sent_count", "sent_amount", "received_count", "received_amount")
    )
    return parts.groupBy("account").agg(
        *sums,
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _to_ledger_entries(events: DataFrame) -> DataFrame:
    """Explode each event into sender (`side_no` 0) and receiver entries, keeping those with reported balances."""

    def build_entry(
        side_no: int, account_column: str, opening_column: str, closing_column: str
    ) -> Column:
        return struct(
            lit(side_no).alias("side_no"),
            col(account_column).alias("account"),
            col(opening_column).alias("opening"),
            col(closing_column).alias("closing"),
        )

    entries = array(
        build_entry(0, "nameorig", "oldbalanceorg", "newbalanceorig"),
        build_entry(1, "namedest", "oldbalancedest", "newbalancedest"),
    )
    is_unreported = (
        (col("side_no") == 1) & (col("opening") == 0) & (col("closing") == 0)
    )
    return (
        events.filter(col("timestamp_ms").isNotNull())
        .select("event_id", "timestamp_ms", "msg_offset", inline(entries))
        .filter(
            col("account").isNotNull()
            & is_finite("opening")
            & is_finite("closing")
            & ~is_unreported
        )
    )


def find_balance_breaks(
    events: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Find entries whose opening balance differs from the account's previous closing balance by event time."""
    order_by = ["timestamp_ms", "msg_offset", "side_no"]
    previous = before(F.max, struct(*order_by, "event_id", "closing"))
    return (
        with_running_aggregates(
            materialize(_to_ledger_entries(events)),
            ["account"],
            order_by,
            previous=previous,
        )
        .filter(F.abs(col("opening") - col("previous.closing")) > tolerance)
        .select(
            "event_id",
            get(lit(["sender", "receiver"]), col("side_no")).alias("side"),
            "account",
            col("previous.event_id").alias("previous_event_id"),
            col("previous.closing").alias("previous_closing"),
            "opening",
        )
    )


def to_spending_entries(events: DataFrame) -> DataFrame:
    """Convert each transfer with a sender and a finite, positive amount to a single-transfer spending record."""
    amount = col("amount")
    return events.filter(col("nameorig").isNotNull() & (finite(amount) > 0)).select(
        "msg_offset",
        "event_id",
        "nameorig",
        "amount",
        lit(1).cast("long").alias("sent_count"),
        amount.alias("sent_amount"),
        amount.alias("sent_max"),
    )


def aggregate_spending_by_sender(entries: DataFrame) -> DataFrame:
    """Aggregate spending entries, previous aggregates or both into one record per sender."""
    return entries.groupBy("nameorig").agg(
        F.sum("sent_count").alias("sent_count"),
        F.sum("sent_amount").alias("sent_amount"),
        F.max("sent_max").alias("sent_max"),
    )


def detect_amount_spikes(
    entries: DataFrame,
    factor: float = SPIKE_FACTOR,
    min_history: int = SPIKE_MIN_HISTORY,
    most_rows: int | None = None,
) -> DataFrame:
    """Find spending entries that exceed `factor` times the sender's previous maximum in arrival order.

    A row with a null `msg_offset` holds the sender's aggregates from before all the entries. `most_rows` is
    passed to `with_running_aggregates`.
    """
    offset = col("msg_offset")
    running_stats = with_running_aggregates(
        entries.withColumns(
            {
                "is_new": offset.isNotNull().cast("int"),
                "arrival": coalesce(offset, lit(0)),
            }
        ),
        ["nameorig"],
        ["is_new", "arrival"],
        most_rows,
        earlier_count=before(F.sum, "sent_count"),
        earlier_max=before(F.max, "sent_max"),
        earlier_amount=before(F.sum, "sent_amount"),
    )
    is_spike = (col("earlier_count") >= min_history) & (
        col("amount") > factor * col("earlier_max")
    )
    return running_stats.filter(is_spike).select(
        "msg_offset",
        "event_id",
        "nameorig",
        "amount",
        "earlier_count",
        "earlier_max",
        (col("earlier_amount") / col("earlier_count")).alias("earlier_mean"),
    )


def to_transaction_legs(events: DataFrame) -> DataFrame:
    """Select incoming transfers and outgoing cash-outs (`is_cash_out` 1), keyed by `account`."""
    txn_type = col("type")
    account = when(txn_type == "TRANSFER", col("namedest")).when(
        txn_type == "CASH_OUT", col("nameorig")
    )
    return events.select(
        account.alias("account"),
        "timestamp_ms",
        (txn_type == "CASH_OUT").cast("int").alias("is_cash_out"),
        "msg_offset",
        "event_id",
        "amount",
    ).dropna(subset=["account", "timestamp_ms"])


def detect_quick_cash_outs(
    legs: DataFrame,
    within_ms: int = CASH_OUT_WITHIN_MS,
    involving: Column | None = None,
) -> DataFrame:
    """As-of join each cash-out to the latest transfer into its account at most `within_ms` earlier.

    Transfers with the same timestamp as the cash-out can match, and ties are broken by earliest arrival. If
    `involving` is given, only pairs in which either leg satisfies that condition are returned.
    """
    involving = lit(True) if involving is None else involving
    is_cash_out = col("is_cash_out") == 1
    candidate = struct(
        "timestamp_ms",
        (-col("msg_offset")).alias("earliness"),
        "event_id",
        "amount",
        involving.alias("wanted"),
    )
    transfer = before(F.max, when(~is_cash_out, candidate))
    return (
        with_running_aggregates(
            legs,
            ["account"],
            ["timestamp_ms", "is_cash_out", "msg_offset"],
            transfer=transfer,
        )
        .filter(is_cash_out & (involving | col("transfer.wanted")))
        .select(
            col("event_id").alias("cash_out_id"),
            col("transfer.event_id").alias("transfer_id"),
            "account",
            (col("timestamp_ms") - col("transfer.timestamp_ms")).alias("gap_ms"),
            col("transfer.amount").alias("transfer_amount"),
            col("amount").alias("cash_out_amount"),
        )
        .filter(col("gap_ms") <= within_ms)
    )


def find_heavy_hitter_accounts(
    events: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find, per side, every account with at least `share` of the rows and none with less than half that share.

    A single scan builds a mergeable frequent-items sketch per side, with an error below a tenth of `share`.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)

    def summarize_side(side: str, column: str) -> Column:
        top_accounts = expr(
            f"approx_top_k({column}, {top_k}, {max_items_tracked}) FILTER (WHERE {column} IS NOT NULL)"
        )
        return struct(
            lit(side).alias("side"),
            top_accounts.alias("top"),
            count(column).alias("side_rows"),
        )

    return (
        events.agg(
            array(
                summarize_side("sender", "nameorig"),
                summarize_side("receiver", "namedest"),
            ).alias("sides")
        )
        .select(inline("sides"))
        .select("side", inline("top").alias("account", "approx_count"), "side_rows")
        .filter(col("approx_count") >= 0.75 * share * col("side_rows"))
    )
