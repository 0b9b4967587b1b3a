"""DuckDB reference queries for the jobs in `accounts`."""

from txnrisk.plans.common_sql import FINITE_AMOUNT, STORED_SCORES, UNIQUE_EVENTS
from txnrisk.plans.windows_sql import sliding, tumbling

_TIMED_SENDER_EVENTS = f"(SELECT * FROM {UNIQUE_EVENTS} WHERE nameorig IS NOT NULL AND timestamp_ms IS NOT NULL)"

MERGE_ACCOUNT_TOTALS = f"""
SELECT account, count(*) FILTER (sends) AS sent_count, coalesce(sum({FINITE_AMOUNT}) FILTER (sends), 0) AS sent_amount,
    count(*) FILTER (NOT sends) AS received_count,
    coalesce(sum({FINITE_AMOUNT}) FILTER (NOT sends), 0) AS received_amount,
    epoch_ms(min(timestamp_ms)) AS first_seen, epoch_ms(max(timestamp_ms)) AS last_seen
FROM (SELECT *, unnest([nameorig, namedest]) AS account, unnest([true, false]) AS sends FROM {UNIQUE_EVENTS})
WHERE account IS NOT NULL GROUP BY account
"""

ACCOUNT_SESSIONS_STREAM = f"""
SELECT nameorig, epoch_ms(min(timestamp_ms)) AS session_start, epoch_ms(max(timestamp_ms)) AS session_end,
    count(*) AS txn_count, coalesce(sum({FINITE_AMOUNT}), 0) AS total_amount,
    count(*) FILTER (newbalanceorig = 0) AS emptied_count
FROM (SELECT *, count(*) FILTER (gap_ms > 60000) OVER (PARTITION BY nameorig ORDER BY timestamp_ms) AS session_no
    FROM (SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY nameorig ORDER BY timestamp_ms) AS gap_ms
        FROM txn_events WHERE nameorig IS NOT NULL AND timestamp_ms IS NOT NULL))
GROUP BY nameorig, session_no
"""

AMOUNT_SPIKE_STREAM = """
SELECT msg_offset, event_id, nameorig, amount, count(*) OVER earlier AS earlier_count,
    max(amount) OVER earlier AS earlier_max, avg(amount) OVER earlier AS earlier_mean
FROM txn_events WHERE nameorig IS NOT NULL AND isfinite(amount) AND amount > 0
WINDOW earlier AS (PARTITION BY nameorig ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY earlier_count >= 3 AND amount > 2 * earlier_max
"""

TRANSFER_THEN_CASH_OUT_STREAM = f"""
SELECT c.event_id AS cash_out_id, t.event_id AS transfer_id, c.nameorig AS account,
    c.timestamp_ms - t.timestamp_ms AS gap_ms, t.amount AS transfer_amount, c.amount AS cash_out_amount
FROM {UNIQUE_EVENTS} c JOIN {UNIQUE_EVENTS} t ON c.nameorig = t.namedest
WHERE c.type = 'CASH_OUT' AND t.type = 'TRANSFER' AND gap_ms BETWEEN 0 AND 600000
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY gap_ms, t.msg_offset) = 1
"""

VELOCITY_BURSTS = f"""
WITH busy AS (
    SELECT nameorig, start_ms, end_ms, count(*) AS velocity,
        start_ms > lag(end_ms) OVER (PARTITION BY nameorig ORDER BY start_ms) AS is_apart
    FROM {sliding(_TIMED_SENDER_EVENTS)} GROUP BY nameorig, start_ms, end_ms HAVING velocity >= 5),
bursts AS (
    SELECT nameorig, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS busy_windows,
        max(velocity) AS peak_velocity
    FROM (SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY nameorig ORDER BY start_ms) AS burst_no FROM busy)
    GROUP BY nameorig, burst_no)
SELECT nameorig, epoch_ms(start_ms) AS burst_start, epoch_ms(end_ms) AS burst_end, busy_windows, peak_velocity,
    count(*) AS txn_count
FROM bursts JOIN {_TIMED_SENDER_EVENTS} USING (nameorig) WHERE timestamp_ms >= start_ms AND timestamp_ms < end_ms GROUP BY ALL
"""

TRAILING_VELOCITY_FEATURES = f"""
SELECT event_id, nameorig, count(*) OVER last_30s AS count_30s, count(*) OVER last_60s AS count_60s,
    sum({FINITE_AMOUNT}) OVER last_60s AS amount_60s, max({FINITE_AMOUNT}) OVER last_60s AS max_amount_60s,
    timestamp_ms - max(timestamp_ms) OVER earlier AS since_previous_ms
FROM {_TIMED_SENDER_EVENTS}
WINDOW last_30s AS (PARTITION BY nameorig ORDER BY timestamp_ms RANGE BETWEEN 30000 PRECEDING AND 1 PRECEDING),
    last_60s AS (PARTITION BY nameorig ORDER BY timestamp_ms RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING),
    earlier AS (PARTITION BY nameorig ORDER BY timestamp_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_ALERT_WINDOW_JOIN_CONDITION = "w.nameorig = a.nameorig AND w.start_ms <= epoch_ms(a.event_time) AND epoch_ms(a.event_time) < w.end_ms"

ALERT_WINDOW_CONTEXT = f"""
WITH minutes AS (
    SELECT nameorig, start_ms, end_ms, count(*) AS n, sum({FINITE_AMOUNT}) AS total
    FROM {tumbling("txn_events")} GROUP BY ALL),
velocities AS (SELECT nameorig, start_ms, end_ms, count(*) AS n FROM {sliding("txn_events")} GROUP BY ALL),
alerts AS (
    SELECT *, if(nameorig IS NULL OR event_time IS NULL, NULL, 0) AS nothing
    FROM {STORED_SCORES} WHERE is_fraud_pred = 1)
SELECT event_id, nameorig, fraud_score,
    coalesce((SELECT n FROM minutes w WHERE {_ALERT_WINDOW_JOIN_CONDITION}), nothing) AS txn_count_60s,
    coalesce((SELECT total FROM minutes w WHERE {_ALERT_WINDOW_JOIN_CONDITION}), nothing) AS total_amount_60s,
    coalesce((SELECT max(n) FROM velocities w WHERE {_ALERT_WINDOW_JOIN_CONDITION}), nothing) AS peak_velocity
FROM alerts a
"""

BALANCE_CONTINUITY_BREAKS = f"""
SELECT event_id, side, account, lag(event_id) OVER ledger AS previous_event_id,
    lag(closing) OVER ledger AS previous_closing, opening
FROM (SELECT *, unnest(['sender', 'receiver']) AS side, unnest([nameorig, namedest]) AS account,
        unnest([oldbalanceorg, oldbalancedest]) AS opening, unnest([newbalanceorig, newbalancedest]) AS closing
    FROM {UNIQUE_EVENTS})
WHERE timestamp_ms IS NOT NULL AND account IS NOT NULL AND isfinite(opening) AND isfinite(closing)
    AND NOT (side = 'receiver' AND opening = 0 AND closing = 0)
WINDOW ledger AS (PARTITION BY account ORDER BY timestamp_ms, msg_offset, side DESC)
QUALIFY abs(opening - previous_closing) > 0.015
"""
