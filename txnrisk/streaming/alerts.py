"""Consumers of the alert topic. Each uses its own job directory, so they track progress independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, unix_micros
from pyspark.sql.types import StructType

from txnrisk.functions.alert_text import alert_chat_text, alert_log_line, is_reportable
from txnrisk.operators.events import is_non_empty
from txnrisk.operators.messages import parse_alerts
from txnrisk.operators.throttle import NOTIFY_EVERY_S, last_notified, throttle
from txnrisk.schemas import ALERT
from txnrisk.scratch import ScratchSpace
from txnrisk.session import cached
from txnrisk.settings import CONCURRENT_SENDS
from txnrisk.sinks.tables import BatchTable, KeyedTable
from txnrisk.sinks.webhook import Sender, send_alerts
from txnrisk.streaming.intake import quarantine_unidentified
from txnrisk.streaming.job import Handler, StreamJob

_DECISION_SCHEMA = "msg_offset long, event_id string, nameorig string, notified boolean, notified_offset long"
_THROTTLE_STATE_SCHEMA = "nameorig string, arrived_us long, msg_offset long"


def start_notifier(
    job: StreamJob,
    alerts: DataFrame,
    sender: Sender,
    cooldown_s: int | None = None,
    concurrency: int = CONCURRENT_SENDS,
) -> tuple[BatchTable, BatchTable]:
    """Log, send and record each parsed alert in `notifications`. Alerts that cannot be formatted go to `quarantine`.

    Committed batches are not resent after a restart. If `cooldown_s` is set, only alerts that pass
    `start_throttle` are processed.
    """
    base_columns = ["msg_offset", "event_id", "fraud_score"]

    def send_notifications(batch: DataFrame) -> DataFrame:
        text_columns = [
            alert_log_line().alias("log_line"),
            alert_chat_text().alias("webhook_text"),
        ]
        return send_alerts(
            batch.filter(is_reportable()).select(*base_columns, *text_columns),
            sender,
            concurrency,
        )

    def select_invalid(batch: DataFrame) -> DataFrame:
        return batch.filter(~is_reportable()).select(*base_columns, "payload")

    handler, (notifications, quarantine) = job.router(
        alerts, {"notifications": send_notifications, "quarantine": select_invalid}
    )
    if cooldown_s:
        start_throttle(job, alerts, cooldown_s, handler)
    else:
        job.process("notifier", alerts, handler)
    return notifications, quarantine


def start_alert_archive(
    job: StreamJob, messages: DataFrame
) -> tuple[KeyedTable, BatchTable]:
    """Upsert each event's first alert, delivery count, and first and last arrival times into `alert_archive`."""
    first_alert = min_by(
        struct(*(name for name in ALERT.names if name != "event_id")), "msg_offset"
    )
    archive = (
        parse_alerts(messages)
        .filter(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(
            first_alert.alias("first"),
            count("*").alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .select(
            "event_id", "first.*", "deliveries", "first_arrived_at", "last_arrived_at"
        )
    )
    table = job.upsert("alert_archive", archive, ["event_id"])
    return table, quarantine_unidentified(job, parse_alerts(messages, ["event_id"]))


def start_throttle(
    job: StreamJob,
    alerts: DataFrame,
    cooldown_s: int = NOTIFY_EVERY_S,
    notify: Handler | None = None,
) -> BatchTable:
    """Record in `decisions` whether each parsed alert is `notified` or suppressed by its sender's cooldown.

    Each sender's state is its last notified message, which is ordered before its new alerts. `notify` receives each
    batch's notified alerts, plus any alerts without a sender, which bypass throttling.
    """
    decisions = job.table("decisions", StructType.fromDDL(_DECISION_SCHEMA))
    throttle_state = job.keyed_table(
        "last_notified", ["nameorig"], StructType.fromDDL(_THROTTLE_STATE_SCHEMA)
    )
    has_sender = col("nameorig").isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.filter(has_sender).withColumns(
            {"arrived_us": unix_micros("arrived_at"), "is_new": lit(True)}
        )
        prior_state = throttle_state.read(
            before=batch_id, matching=keyed.select("nameorig")
        )
        combined = keyed.unionByName(prior_state, allowMissingColumns=True)
        with ScratchSpace(job.spark) as scratch, cached(combined), cached(
            throttle(combined, scratch, cooldown_s)
        ) as results:
            new_alerts = results.filter("is_new")
            decisions.append(new_alerts.select(*decisions.schema.names), batch_id)
            throttle_state.merge(last_notified(new_alerts), batch_id)
            if notify:
                notify(
                    new_alerts.filter("notified")
                    .select(*batch.columns)
                    .union(batch.filter(~has_sender)),
                    batch_id,
                )

    # Reuse the notifier's query name so that enabling or disabling throttling preserves its checkpointed progress.
    job.process("notifier", alerts, process_batch)
    return decisions
