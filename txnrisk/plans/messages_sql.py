"""DuckDB SQL equivalents of the `messages` plans."""

from txnrisk.plans.common_sql import (
    DECODED_ALERTS,
    DECODED_MESSAGES,
    LOG_LINE,
    TYPE_CODE,
    UNIQUE_EVENTS,
)

DECODE_MESSAGES = f"""
SELECT msg_offset, is_malformed, event_id, step, type, amount, nameorig, oldbalanceorg, newbalanceorig, namedest,
    oldbalancedest, newbalancedest, timestamp_ms, epoch_ms(timestamp_ms) AS event_time
FROM {DECODED_MESSAGES}
"""

VALIDATE_MESSAGE_STREAM = f"""
SELECT batch_no,
    CASE WHEN is_malformed THEN 'malformed'
        WHEN coalesce(event_id, '') = '' THEN 'no_id'
        WHEN timestamp_ms IS NULL THEN 'no_time'
        WHEN coalesce(nameorig, '') = '' OR coalesce(namedest, '') = '' THEN 'no_account'
        WHEN {TYPE_CODE} IS NULL THEN 'unknown_type'
        WHEN isfinite(amount) AND isfinite(oldbalanceorg) AND isfinite(newbalanceorig)
            AND isfinite(oldbalancedest) AND isfinite(newbalancedest) THEN 'ok'
        ELSE 'bad_number' END AS verdict,
    count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM {DECODED_MESSAGES} GROUP BY 1, 2
"""

DEDUPE_EVENT_STREAM = f"""
SELECT event_id, msg_offset, batch_no, nameorig, namedest, type, amount, timestamp_ms FROM {UNIQUE_EVENTS}
"""

NOTIFY_ALERTS = f"""
SELECT msg_offset, {LOG_LINE} AS log_line,
    concat_ws(chr(10), ':rotating_light: *FRAUD DETECTED*', printf('Account `%s` → `%s`', nameorig, namedest),
        printf('Amount: *$%,.2f*  |  Score: *%.3f*', amount, fraud_score)) AS webhook_text
FROM {DECODED_ALERTS} WHERE log_line IS NOT NULL
"""

ARCHIVE_ALERT_STREAM = f"""
SELECT event_id, nameorig, namedest, type, amount, fraud_score, event_time, count(*) OVER copies AS deliveries,
    min(arrived_at) OVER copies AS first_arrived_at, max(arrived_at) OVER copies AS last_arrived_at
FROM {DECODED_ALERTS} WHERE event_id <> ''
WINDOW copies AS (PARTITION BY event_id) QUALIFY msg_offset = min(msg_offset) OVER copies
"""

THROTTLE_ALERT_STREAM = f"""
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY nameorig ORDER BY msg_offset) AS turn
    FROM {DECODED_ALERTS} WHERE nameorig IS NOT NULL),
walk AS (
    SELECT nameorig, turn, msg_offset AS notified_offset, arrived_at + INTERVAL 60 SECOND AS ready_at
    FROM alerts WHERE turn = 1
    UNION ALL
    SELECT a.nameorig, a.turn, if(arrived_at >= ready_at, msg_offset, notified_offset),
        if(arrived_at >= ready_at, arrived_at + INTERVAL 60 SECOND, ready_at)
    FROM walk JOIN alerts a ON a.nameorig = walk.nameorig AND a.turn = walk.turn + 1)
SELECT msg_offset, event_id, nameorig, msg_offset = notified_offset AS notified, notified_offset
FROM walk JOIN alerts USING (nameorig, turn)
"""
