"""DuckDB SQL equivalents of the `windows` outputs."""

from txnrisk.plans.common_sql import DECODED_MESSAGES, FINITE_AMOUNT, UNIQUE_EVENTS


def _with_max_event_time(relation: str) -> str:
    """Build a subquery that adds `clock_ms`, the maximum event time across all preceding batches, to each row."""
    return f"""(SELECT * FROM {relation} JOIN (
        SELECT batch_no,
            max(max(timestamp_ms)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
        FROM {relation} GROUP BY batch_no) USING (batch_no))"""


def tumbling(relation: str) -> str:
    """Build a subquery that assigns each row with a non-null timestamp to its one-minute tumbling window."""
    return f"""(SELECT *, timestamp_ms // 60000 * 60000 AS start_ms, start_ms + 60000 AS end_ms
        FROM {relation} WHERE timestamp_ms IS NOT NULL)"""


def sliding(relation: str) -> str:
    """Build a subquery that explodes each row with a non-null timestamp into its three sliding windows."""
    return f"""(SELECT *, start_ms + 30000 AS end_ms FROM (
        SELECT *, (timestamp_ms // 10000 - unnest([0, 1, 2])) * 10000 AS start_ms
        FROM {relation} WHERE timestamp_ms IS NOT NULL))"""


_WINDOW_BOUNDS = "epoch_ms(start_ms) AS window_start, epoch_ms(end_ms) AS window_end"
_ACTIVITY_AGGREGATES = "count(*) AS txn_count_60s, sum(amount) AS total_amount_60s, max(amount) AS max_amount_60s"
_VELOCITY_AGGREGATES = "count(*) AS txn_velocity, sum(amount) AS amount_velocity"
_WITHIN_WATERMARK = "(clock_ms IS NULL OR end_ms > clock_ms - 5000)"

TUMBLING_ACCOUNT_ACTIVITY = f"SELECT {_WINDOW_BOUNDS}, nameorig, {_ACTIVITY_AGGREGATES} FROM {tumbling('txn_events')} GROUP BY ALL"

SLIDING_ACCOUNT_VELOCITY = f"SELECT {_WINDOW_BOUNDS}, nameorig, {_VELOCITY_AGGREGATES} FROM {sliding('txn_events')} GROUP BY ALL"

ACCOUNT_ACTIVITY_STREAM = f"""
SELECT {_WINDOW_BOUNDS}, nameorig, {_ACTIVITY_AGGREGATES} FROM {tumbling(_with_max_event_time(DECODED_MESSAGES))} WHERE {_WITHIN_WATERMARK} GROUP BY ALL
"""

WINDOW_UPDATE_FEED = f"""
SELECT batch_no, {_WINDOW_BOUNDS}, nameorig, (sum(count(*)) OVER so_far)::BIGINT AS txn_count_60s,
    sum(sum(amount)) OVER so_far AS total_amount_60s, max(max(amount)) OVER so_far AS max_amount_60s
FROM {tumbling(_with_max_event_time(DECODED_MESSAGES))} WHERE {_WITHIN_WATERMARK} GROUP BY batch_no, start_ms, end_ms, nameorig
WINDOW so_far AS (PARTITION BY start_ms, nameorig ORDER BY batch_no)
"""

ACCOUNT_VELOCITY_STREAM = f"""
SELECT {_WINDOW_BOUNDS}, nameorig, {_VELOCITY_AGGREGATES} FROM {sliding(_with_max_event_time("txn_events"))} WHERE {_WITHIN_WATERMARK} GROUP BY ALL
"""

CLOSED_ACTIVITY_WINDOWS = f"""
WITH batches AS (SELECT batch_no, max(timestamp_ms) - 5000 AS watermark_ms FROM txn_events GROUP BY batch_no)
SELECT epoch_ms(start_ms) AS window_start, * EXCLUDE (start_ms, end_ms),
    (SELECT min(batch_no) FROM batches WHERE watermark_ms >= end_ms) AS closed_after_batch
FROM (SELECT start_ms, end_ms, nameorig, {_ACTIVITY_AGGREGATES}
    FROM {tumbling(_with_max_event_time("txn_events"))} WHERE {_WITHIN_WATERMARK} GROUP BY ALL)
WHERE end_ms <= (SELECT max(watermark_ms) FROM batches)
"""

CAPTURE_LATE_EVENTS = f"""
SELECT msg_offset, batch_no, event_id, nameorig, amount, epoch_ms(start_ms) AS window_start,
    clock_ms - 5000 - timestamp_ms AS behind_ms
FROM {tumbling(_with_max_event_time("txn_events"))} WHERE NOT {_WITHIN_WATERMARK}
"""

_BACKFILL_COLUMNS = f"""{_WINDOW_BOUNDS}, nameorig, count(*) AS txn_count, sum({FINITE_AMOUNT}) AS total_amount,
    max({FINITE_AMOUNT}) AS max_amount"""

BACKFILL_ACCOUNT_WINDOWS = f"""
SELECT 'tumbling' AS window_kind, {_BACKFILL_COLUMNS} FROM {tumbling(UNIQUE_EVENTS)} GROUP BY ALL
UNION ALL
SELECT 'sliding', {_BACKFILL_COLUMNS} FROM {sliding(UNIQUE_EVENTS)} GROUP BY ALL
"""

WATERMARK_DELAY_TRADEOFF = f"""
SELECT delay_s, count(end_ms) AS timed_rows, count(*) FILTER (dropped) AS dropped_rows,
    coalesce(sum({FINITE_AMOUNT}) FILTER (dropped), 0) AS dropped_amount,
    count(*) FILTER (dropped AND isfraud = 1) AS dropped_frauds,
    count(DISTINCT (end_ms, nameorig)) FILTER (dropped) AS affected_windows
FROM (SELECT *, end_ms <= clock_ms - delay_s * 1000 AS dropped
    FROM (SELECT unnest([0, 5, 30, 60, 300, 900, 3600]) AS delay_s)
    LEFT JOIN {tumbling(_with_max_event_time("txn_events"))} ON true)
GROUP BY delay_s
"""

EXACT_ACTIVE_ACCOUNTS = """
SELECT epoch_ms(timestamp_ms // 600000 * 600000) AS window_start, count(*) AS txn_count,
    count(DISTINCT nameorig) AS senders, count(DISTINCT namedest) AS receivers
FROM txn_events WHERE timestamp_ms IS NOT NULL GROUP BY 1
"""
