"""DuckDB SQL equivalents of the `store` plans."""

from txnrisk.plans.common_sql import (
    DECODED_ALERTS,
    FINITE_AMOUNT,
    STORED_SCORES,
    UNIQUE_EVENTS,
    scored_transfers_sql,
)

_RECORD_COLUMNS = (
    "event_id, nameorig, namedest, type, amount, fraud_score, is_fraud_pred, event_time"
)

UPSERT_RESCORED_EVENTS = f"""
WITH source AS MATERIALIZED (
    SELECT *, epoch_ms(timestamp_ms) AS event_time FROM {scored_transfers_sql(UNIQUE_EVENTS, "msg_offset", "challenger")})
SELECT {_RECORD_COLUMNS}, if(previous_score IS NULL, 'inserted', 'updated') AS merge_action, previous_score
FROM source LEFT JOIN (SELECT event_id, fraud_score AS previous_score FROM {STORED_SCORES}) USING (event_id)
UNION ALL
SELECT {_RECORD_COLUMNS}, 'kept', fraud_score FROM {STORED_SCORES} ANTI JOIN source USING (event_id)
"""

COMPACT_SCORE_STORE = f"""
SELECT {_RECORD_COLUMNS}, store_id, copies, coalesce(strftime(event_time, '%Y-%m-%d-%H'), 'unknown') AS event_hour
FROM {STORED_SCORES}
"""

RECONCILE_EVENTS_WITH_STORE = """
SELECT event_id,
    CASE WHEN count(fraud_score) = 0 THEN 'missing' WHEN count(batch_no) = 0 THEN 'unknown'
        WHEN count(DISTINCT fraud_score) > 1 THEN 'conflicting' WHEN count(fraud_score) > 1 THEN 'duplicated'
    END AS finding,
    count(batch_no) AS deliveries, count(fraud_score) AS stored_copies, count(DISTINCT fraud_score) AS distinct_scores,
    min(batch_no) AS first_batch_no
FROM (SELECT event_id, batch_no FROM txn_events UNION ALL BY NAME SELECT event_id, fraud_score FROM fraud_events)
WHERE event_id <> '' GROUP BY event_id HAVING finding IS NOT NULL
"""

REPUBLISH_MISSING_ALERTS = f"""
SELECT event_id, nameorig, namedest, type, amount, fraud_score, date_trunc('millisecond', event_time) AS event_time
FROM {STORED_SCORES} ANTI JOIN {DECODED_ALERTS} USING (event_id) WHERE is_fraud_pred = 1
"""

ALERT_DASHBOARD_ROLLUP = f"""
SELECT ['hour_type', 'hour', 'type', 'total'][grouping(hour_start, type) + 1] AS grain, hour_start, type,
    count(*) AS txn_count, count(*) FILTER (is_fraud_pred = 1) AS alert_count,
    count(DISTINCT nameorig) FILTER (is_fraud_pred = 1) AS alerted_senders,
    coalesce(sum({FINITE_AMOUNT}), 0) AS total_amount,
    coalesce(sum({FINITE_AMOUNT}) FILTER (is_fraud_pred = 1), 0) AS flagged_amount, avg(fraud_score) AS mean_score
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM {STORED_SCORES})
GROUP BY CUBE (hour_start, type) HAVING txn_count > 0
"""

TOP_FLAGGED_SENDERS = f"""
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY alert_count DESC, max_score DESC, nameorig))::INT AS place,
    nameorig, alert_count, max_score, flagged_amount
FROM (SELECT date_trunc('hour', event_time) AS hour_start, nameorig, count(*) AS alert_count,
        max(fraud_score) AS max_score, coalesce(sum({FINITE_AMOUNT}), 0) AS flagged_amount
    FROM {STORED_SCORES} WHERE is_fraud_pred = 1 AND nameorig IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2)
QUALIFY place <= 10
"""

_TRANSFER_EDGES = f"(SELECT * FROM {STORED_SCORES} WHERE nameorig <> namedest)"

SUSPECT_RECEIVERS = f"""
WITH transfers AS MATERIALIZED (SELECT * FROM {_TRANSFER_EDGES} WHERE event_time IS NOT NULL)
SELECT account, flagged_senders, flagged_count,
    (SELECT count(*) FROM transfers WHERE namedest = account) AS received_count, flagged_amount, first_flagged_at,
    (SELECT coalesce(sum({FINITE_AMOUNT}), 0) FROM transfers
        WHERE nameorig = account AND type IN ('TRANSFER', 'CASH_OUT') AND event_time >= first_flagged_at
    ) AS sent_on_amount
FROM (SELECT namedest AS account, count(DISTINCT nameorig) AS flagged_senders, count(*) AS flagged_count,
        coalesce(sum({FINITE_AMOUNT}), 0) AS flagged_amount, min(event_time) AS first_flagged_at
    FROM transfers WHERE is_fraud_pred = 1 GROUP BY 1)
WHERE flagged_senders >= 2
"""

FRAUD_RINGS = f"""
WITH RECURSIVE ends AS MATERIALIZED (
    SELECT unnest([nameorig, namedest]) AS account, unnest([namedest, nameorig]) AS neighbour
    FROM {_TRANSFER_EDGES} WHERE is_fraud_pred = 1),
reach AS (
    SELECT account, account AS ring_id FROM ends
    UNION
    SELECT neighbour, ring_id FROM reach JOIN ends USING (account) WHERE ring_id < neighbour)
SELECT DISTINCT account, ring_id, count(DISTINCT account) OVER (PARTITION BY ring_id) AS ring_accounts,
    count(*) OVER (PARTITION BY ring_id) // 2 AS ring_alerts
FROM (SELECT account, min(ring_id) AS ring_id FROM reach GROUP BY account) JOIN ends USING (account)
"""

TRACE_FLAGGED_FUNDS = f"""
WITH RECURSIVE transfers AS MATERIALIZED (SELECT * FROM {_TRANSFER_EDGES} WHERE type = 'TRANSFER' AND event_time IS NOT NULL),
chains AS (
    SELECT namedest AS account, event_time AS arrival, 1 AS hops FROM transfers WHERE is_fraud_pred = 1
    UNION
    SELECT namedest, event_time, hops + 1 FROM chains JOIN transfers ON nameorig = account AND event_time > arrival)
SELECT account, min(arrival) AS reached_at, min(hops) AS min_hops FROM chains GROUP BY account
"""

ACCOUNT_RISK_RANK = f"""
WITH RECURSIVE edges AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY nameorig) AS out_edges FROM {_TRANSFER_EDGES}),
accounts AS MATERIALIZED (
    SELECT account, bool_or(suspected) AS is_suspect,
        if(is_suspect, 1 / sum(is_suspect::INT) OVER (), 0)::DOUBLE AS restart_share
    FROM (SELECT unnest([nameorig, namedest]) AS account, unnest([false, is_fraud_pred = 1]) AS suspected FROM edges)
    GROUP BY account),
spread AS (
    SELECT 0 AS step_no, account, restart_share AS risk FROM accounts
    UNION ALL
    SELECT step_no + 1, account, passed + (1 - sum(passed) OVER ()) * restart_share
    FROM (SELECT step_no, account, restart_share, coalesce(inflow, 0) AS passed
        FROM spread JOIN accounts USING (account)
        LEFT JOIN (SELECT namedest AS account, sum(0.85 * risk / out_edges) AS inflow
            FROM spread JOIN edges ON nameorig = spread.account GROUP BY namedest) USING (account)
        WHERE step_no < 20))
SELECT account, is_suspect, risk FROM spread JOIN accounts USING (account) WHERE step_no = 20
"""
