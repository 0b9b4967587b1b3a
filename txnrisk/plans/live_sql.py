"""DuckDB SQL equivalents of the `live` plans."""

from txnrisk.plans.common_sql import (
    FINITE_AMOUNT,
    LOG_LINE,
    SCORED_MESSAGES,
    UNIQUE_EVENTS,
    scored_transfers_sql,
)
from txnrisk.plans.history_sql import LOAD_HISTORY_CSV

SCORE_TRANSACTION_STREAM = f"""
SELECT event_id, nameorig, namedest, type, amount, fraud_score, is_fraud_pred, epoch_ms(timestamp_ms) AS event_time
FROM {SCORED_MESSAGES}
"""

PUBLISH_ALERT_STREAM = f"""
SELECT event_id AS msg_key,
    concat_ws(',', 'event_id', if(nameorig IS NULL, NULL, 'nameOrig'), if(namedest IS NULL, NULL, 'nameDest'),
        if(type IS NULL, NULL, 'type'), if(amount IS NULL, NULL, 'amount'), 'fraud_score',
        if(timestamp_ms IS NULL, NULL, 'event_time')) AS json_keys,
    nameorig, namedest, type, amount, fraud_score,
    strftime(epoch_ms(timestamp_ms), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time_text
FROM {SCORED_MESSAGES} WHERE is_fraud_pred = 1
"""

RESTART_SCORING_STREAM = f"""
SELECT event_id, msg_offset, if(batch_no <= 3, 1, 2) AS run_no, fraud_score, 1::BIGINT AS stored_copies,
    is_fraud_pred::BIGINT AS alert_copies
FROM {SCORED_MESSAGES}
"""

SWAP_MODEL_ON_RESTART = f"""
SELECT event_id, batch_no, 'live' AS model_name, fraud_score, is_fraud_pred
FROM {scored_transfers_sql(f"{UNIQUE_EVENTS} WHERE batch_no <= 3", "msg_offset")}
UNION ALL
SELECT event_id, batch_no, 'challenger', fraud_score, is_fraud_pred
FROM {scored_transfers_sql(f"{UNIQUE_EVENTS} WHERE batch_no > 3", "msg_offset", "challenger")}
"""

WRITE_SCORES_DATABASE = f"""
SELECT event_id, nameorig, namedest, type, {FINITE_AMOUNT} AS amount, fraud_score, is_fraud_pred,
    epoch_ms(timestamp_ms) AS event_time
FROM {scored_transfers_sql(UNIQUE_EVENTS, "msg_offset")}
"""

LIVE_ALERT_RATE_STREAM = f"""
SELECT epoch_ms(timestamp_ms // 60000 * 60000) AS minute_start, count(*) AS txn_count,
    count(*) FILTER (is_fraud_pred = 1) AS alert_count, avg(is_fraud_pred) AS alert_rate,
    avg(fraud_score) AS mean_score, coalesce(sum({FINITE_AMOUNT}) FILTER (is_fraud_pred = 1), 0) AS flagged_amount
FROM {scored_transfers_sql("txn_events", "msg_offset")} WHERE timestamp_ms IS NOT NULL GROUP BY 1
"""

_VALID_HISTORY_RECORDS = f"({LOAD_HISTORY_CSV}) WHERE status = 'ok'"

HISTORY_TO_NOTIFICATIONS = f"""
SELECT 'L' || line_id AS event_id, fraud_score, {LOG_LINE} AS log_line
FROM {scored_transfers_sql(_VALID_HISTORY_RECORDS, "line_id")} WHERE is_fraud_pred = 1
"""

FEED_LIVE_JOB_AT_RATE = f"""
SELECT 'L' || line_id AS event_id, nameorig, epoch_ms(timestamp_ms) AS event_time, fraud_score,
    is_fraud_pred::BIGINT AS alert_copies, count(*) OVER (PARTITION BY nameorig, timestamp_ms // 60000) AS txn_count_60s
FROM (SELECT *, 1735689599750 + 2 * (row_number() OVER (ORDER BY file_name, line_no) - 1) AS timestamp_ms
    FROM {scored_transfers_sql(_VALID_HISTORY_RECORDS, "line_id")} JOIN history_lines USING (line_id))
"""
