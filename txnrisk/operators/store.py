"""Score table maintenance and analyst reports.

Unless stated otherwise, `scores` has one row per event, as returned by `events.get_latest_scores`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from txnrisk.functions.numbers import sum_finite
from txnrisk.functions.times import HOUR_MS, period_start
from txnrisk.operators.alerts import is_flagged, select_alerts
from txnrisk.operators.events import is_non_empty
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.messages import parse_alerts
from txnrisk.schemas import SCORED_RECORD
from txnrisk.scratch import materialize

REVIEW_QUEUE_LENGTH = 10
MULE_MIN_SENDERS = 2


def merge_scores(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert `source` into `target` by event ID, adding `merge_action` and `previous_score` to each row.

    A source row overwrites every field, even where its value is null.
    """
    fields = struct(*(name for name in SCORED_RECORD.names if name != "event_id"))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    return (
        target.select("event_id", fields.alias("old"))
        .join(source.select("event_id", fields.alias("new")), "event_id", "full")
        .withColumn("merged", coalesce(new, old))
        .select(
            "event_id",
            "merged.*",
            action.alias("merge_action"),
            old["fraud_score"].alias("previous_score"),
        )
    )


def reconcile(event_log: DataFrame, raw_scores: DataFrame) -> DataFrame:
    """Reconcile the raw event log with the raw score table.

    Returns one `finding` per event that is absent from the log or not stored exactly once.
    """
    delivery_counts = (
        event_log.filter(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(count("*").alias("deliveries"), F.min("batch_no").alias("first_batch_no"))
    )
    stored_counts = (
        raw_scores.filter(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(
            count("*").alias("stored_copies"),
            count_distinct("fraud_score").alias("distinct_scores"),
        )
    )
    count_cols = ["deliveries", "stored_copies", "distinct_scores"]
    finding = (
        when(col("stored_copies") == 0, "missing")
        .when(col("deliveries") == 0, "unknown")
        .when(col("distinct_scores") > 1, "conflicting")
        .when(col("stored_copies") > 1, "duplicated")
    )
    return (
        delivery_counts.join(stored_counts, "event_id", "full")
        .fillna(0, count_cols)
        .select("event_id", finding.alias("finding"), *count_cols, "first_batch_no")
        .filter(col("finding").isNotNull())
    )


def find_missing_alerts(scores: DataFrame, alert_messages: DataFrame) -> DataFrame:
    """Return alerts for flagged events whose ID is not in any parseable payload. Message keys are ignored."""
    published_ids = (
        parse_alerts(alert_messages, ["event_id"]).select("event_id").distinct()
    )
    return select_alerts(scores).join(published_ids, "event_id", "left_anti")


def dashboard_rollup(scores: DataFrame) -> DataFrame:
    """Aggregate transaction, alert and amount metrics in a cube over hour and type; `grain` identifies the level.

    Events are pre-aggregated to one row per hour, type and alerted sender, so the four grouping sets and the
    exact distinct count of senders expand only those rows.
    """
    partial_aggregates = scores.groupBy(
        period_start("event_time", HOUR_MS).alias("hour_start"),
        "type",
        when(is_flagged(), col("nameorig")).alias("alerted_sender"),
    ).agg(
        count("*").alias("txn_count"),
        count_if(is_flagged()).alias("alert_count"),
        sum_finite("amount").alias("total_amount"),
        sum_finite("amount", is_flagged()).alias("flagged_amount"),
        F.sum("fraud_score").alias("score_sum"),
    )
    metrics = {
        "txn_count": F.sum("txn_count"),
        "alert_count": F.sum("alert_count"),
        "alerted_senders": count_distinct("alerted_sender"),
        "total_amount": F.sum("total_amount"),
        "flagged_amount": F.sum("flagged_amount"),
        "mean_score": F.sum("score_sum") / F.sum("txn_count"),
    }
    grain = get(lit(["hour_type", "hour", "type", "total"]), grouping_id().cast("int"))
    return (
        partial_aggregates.cube("hour_start", "type")
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("grain", "hour_start", "type", *metrics)
    )


def build_review_queue(
    scores: DataFrame, top_n: int = REVIEW_QUEUE_LENGTH
) -> DataFrame:
    """Return each hour's `top_n` senders by alert count, breaking ties by highest score, then by name ascending.

    Spark applies the limit in each task before the shuffle, so no task has to rank all of an hour's senders.
    """
    rank_window = Window.partitionBy("hour_start").orderBy(
        desc("alert_count"), desc("max_score"), "nameorig"
    )
    return (
        scores.filter(is_flagged())
        .dropna(subset=["nameorig", "event_time"])
        .groupBy(period_start("event_time", HOUR_MS).alias("hour_start"), "nameorig")
        .agg(
            count("*").alias("alert_count"),
            F.max("fraud_score").alias("max_score"),
            sum_finite("amount").alias("flagged_amount"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "hour_start",
            "place",
            "nameorig",
            "alert_count",
            "max_score",
            "flagged_amount",
        )
    )


def filter_inter_account_transfers(scores: DataFrame) -> DataFrame:
    """Keep transfers between two different, non-null accounts."""
    return scores.filter(col("nameorig") != col("namedest"))


def find_likely_mules(
    scores: DataFrame, min_senders: int = MULE_MIN_SENDERS
) -> DataFrame:
    """Find accounts that received flagged transfers from at least `min_senders` distinct senders.

    Includes the amount each account transferred or cashed out from its first flagged transfer onwards.
    """
    transfers = materialize(
        filter_inter_account_transfers(scores)
        .filter(col("event_time").isNotNull())
        .drop("event_id")
    )
    suspect_accounts = materialize(
        transfers.filter(is_flagged())
        .groupBy(col("namedest").alias("account"))
        .agg(
            count_distinct("nameorig").alias("flagged_senders"),
            count("*").alias("flagged_count"),
            sum_finite("amount").alias("flagged_amount"),
            F.min("event_time").alias("first_flagged_at"),
        )
        .filter(col("flagged_senders") >= min_senders)
    )
    is_sender = col("role") == 0
    is_onward_transfer = col("type").isin("TRANSFER", "CASH_OUT") & (
        col("event_time") >= col("first_flagged_at")
    )
    account_transfers = transfers.select(
        "*", posexplode(array("nameorig", "namedest")).alias("role", "account")
    )
    return (
        join_lookup(account_transfers, suspect_accounts, ["account"])
        .groupBy(*suspect_accounts.columns)
        .agg(
            count_if(~is_sender).alias("received_count"),
            sum_finite("amount", is_sender & is_onward_transfer).alias(
                "sent_on_amount"
            ),
        )
        .select(
            "account",
            "flagged_senders",
            "flagged_count",
            "received_count",
            "flagged_amount",
            "first_flagged_at",
            "sent_on_amount",
        )
    )
