"""DuckDB SQL equivalents of the `latency` plans."""

from txnrisk.plans.common_sql import DECODED_ALERTS, FINITE_AMOUNT, UNIQUE_EVENTS

ALERT_LATENCY = """
SELECT event_id, run_id, rate, min(received_ms - sent_ms) AS latency_ms, count(*) AS receipts
FROM probe_sends JOIN probe_receipts USING (event_id) GROUP BY ALL
"""

SORTED_LATENCIES = f"""
SELECT rate, count(*) AS n, list(latency_ms ORDER BY latency_ms) AS sorted_values FROM ({ALERT_LATENCY}) GROUP BY rate
"""

LATENCY_REPORT = f"""
SELECT rate, n, printf('%.1f', (sorted_values[(n + 1) // 2] + sorted_values[n // 2 + 1]) / 2)::DOUBLE AS p50_ms,
    printf('%.1f', sorted_values[n * 95 // 100 + 1])::DOUBLE AS p95_ms,
    printf('%.1f', sorted_values[n * 99 // 100 + 1])::DOUBLE AS p99_ms,
    printf('%.1f', sorted_values[n])::DOUBLE AS max_ms
FROM ({SORTED_LATENCIES}) ORDER BY rate
"""

LOAD_LEVEL_ATTAINMENT = f"""
SELECT run_id, rate, count(*) AS sent, count(*) - count(latency_ms) AS unanswered,
    count(*) FILTER (latency_ms < 1000) AS under_1s, count(*) FILTER (latency_ms > 5000) AS over_5s,
    under_1s / sent AS under_1s_share, 1000 * (sent - 1) / nullif(max(sent_ms) - min(sent_ms), 0) AS achieved_rate
FROM probe_sends LEFT JOIN ({ALERT_LATENCY}) USING (event_id, run_id, rate) GROUP BY run_id, rate
"""

PROBE_DEADLINE_STREAM = """
SELECT s.event_id, run_id, rate, count(received_ms) > 0 AS answered, min(received_ms - sent_ms) AS latency_ms
FROM probe_sends s LEFT JOIN probe_receipts r ON r.event_id = s.event_id AND received_ms - sent_ms BETWEEN 0 AND 5000
GROUP BY 1, 2, 3
"""

HOURLY_ALERT_LATENCY = f"""
SELECT hour_start, n, printf('%.1f', list_median(samples))::DOUBLE AS p50_ms,
    printf('%.1f', samples[n * 95 // 100 + 1])::DOUBLE AS p95_ms,
    printf('%.1f', samples[n * 99 // 100 + 1])::DOUBLE AS p99_ms, printf('%.1f', samples[n])::DOUBLE AS max_ms
FROM (SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n,
        list_sort(list((epoch_us(arrived_at) - epoch_us(event_time)) / 1000)) AS samples
    FROM (SELECT * FROM {DECODED_ALERTS} WHERE event_id <> ''
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) = 1)
    WHERE event_time IS NOT NULL GROUP BY 1)
"""

TOPIC_LATENCY_REPORT = f"""
WITH sends AS (
    SELECT event_id, timestamp_ms,
        (2 ** floor(log2(count(*) OVER (PARTITION BY timestamp_ms // 1000))))::BIGINT AS load_level
    FROM {UNIQUE_EVENTS} WHERE timestamp_ms IS NOT NULL),
receipts AS (SELECT event_id, epoch_us(min(arrived_at)) AS received_us FROM {DECODED_ALERTS} GROUP BY 1)
SELECT load_level, sent, n, printf('%.1f', (samples[(n + 1) // 2] + samples[n // 2 + 1]) / 2)::DOUBLE AS p50_ms,
    printf('%.1f', samples[n * 95 // 100 + 1])::DOUBLE AS p95_ms,
    printf('%.1f', samples[n * 99 // 100 + 1])::DOUBLE AS p99_ms, printf('%.1f', samples[n])::DOUBLE AS max_ms
FROM (SELECT load_level, count(*) AS sent, count(received_us) AS n,
        list_sort(list((received_us - 1000 * timestamp_ms) / 1000) FILTER (received_us IS NOT NULL)) AS samples
    FROM sends LEFT JOIN receipts USING (event_id) GROUP BY 1)
WHERE n > 0
"""

ALERT_RESPONSE_BACKTEST = f"""
WITH delays AS (SELECT unnest([0, 1, 10, 60, 600, 3600]) AS delay_s),
alerted AS (
    SELECT account AS nameorig, min(arrived_at) AS alerted_at
    FROM (SELECT unnest([nameorig, namedest]) AS account, arrived_at FROM {DECODED_ALERTS}) GROUP BY 1),
judged AS (
    SELECT *, coalesce(epoch_ms(timestamp_ms) > alerted_at + to_seconds(delay_s), false) AS stopped
    FROM {UNIQUE_EVENTS} LEFT JOIN alerted USING (nameorig), delays WHERE timestamp_ms IS NOT NULL)
SELECT delay_s, count(*) FILTER (stopped AND isfraud = 1) AS stopped_frauds,
    count(*) FILTER (stopped AND isfraud = 0) AS stopped_legit,
    coalesce(sum({FINITE_AMOUNT}) FILTER (stopped AND isfraud = 1), 0) AS fraud_amount,
    coalesce(sum({FINITE_AMOUNT}) FILTER (stopped AND isfraud = 0), 0) AS legit_amount,
    count(DISTINCT nameorig) FILTER (stopped AND isfraud = 0) AS legit_senders,
    count(*) FILTER (NOT stopped AND isfraud = 1) AS missed_frauds
FROM delays LEFT JOIN judged USING (delay_s) GROUP BY 1
"""
