"""DuckDB SQL equivalents of the `scoring` plans."""

from txnrisk.plans.common_sql import (
    FINITE_AMOUNT,
    INPUT_NAMES,
    LABELLED_HISTORY,
    SCORED_MESSAGES,
    TYPE_CODE,
    UNIQUE_EVENTS,
    filled_inputs,
    scored_transfers_sql,
    tree_paths_sql,
    vector_scores_sql,
)

SELECT_ALERTS = f"""
SELECT event_id, nameorig, namedest, type, amount, fraud_score, epoch_ms(timestamp_ms) AS event_time
FROM {SCORED_MESSAGES} WHERE is_fraud_pred = 1
"""

SCORE_HISTORY = f"SELECT row_id, amount, isfraud, fraud_score, is_fraud_pred FROM {scored_transfers_sql('txn_history', 'row_id')}"

SCORE_WITH_EXTERNAL_MODEL = f"""
SELECT msg_offset, event_id, amount,
    (2 * (x[1] IN (1, 2))::INT + 2 * (x[4] <= 0.01)::INT + 2 * (x[9] > 0.99 AND x[9] <= 1)::INT
        + (x[2] > 100)::INT) / 8 AS fraud_score,
    (fraud_score > 0.5)::INT AS is_fraud_pred
FROM (SELECT *, {filled_inputs()} AS x FROM txn_events)
"""

COMPARE_MODELS = f"""
SELECT isfraud, live.is_fraud_pred AS live_pred, challenger.is_fraud_pred AS challenger_pred, count(*) AS txn_count,
    coalesce(sum({FINITE_AMOUNT}), 0) AS total_amount, avg(live.fraud_score) AS mean_live_score,
    avg(challenger.fraud_score) AS mean_challenger_score
FROM {scored_transfers_sql(UNIQUE_EVENTS, "msg_offset")} live
JOIN (SELECT event_id, fraud_score, is_fraud_pred FROM {scored_transfers_sql(UNIQUE_EVENTS, "msg_offset", "challenger")}) challenger
    USING (event_id)
GROUP BY 1, 2, 3
"""

_ALPHABETICAL_CODE = (
    "(list_position(['CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'], type) - 1)"
)

TYPE_CODE_SKEW_AUDIT = f"""
SELECT type, count(*) AS txn_count, count(*) FILTER (proper.is_fraud_pred = 1) AS proper_alerts,
    count(*) FILTER (skewed.is_fraud_pred = 1) AS skewed_alerts,
    count(*) FILTER (proper.is_fraud_pred > skewed.is_fraud_pred) AS lost_alerts,
    count(*) FILTER (proper.is_fraud_pred > skewed.is_fraud_pred AND proper.isfraud = 1) AS lost_frauds,
    count(*) FILTER (proper.is_fraud_pred < skewed.is_fraud_pred) AS added_alerts,
    avg(abs(proper.fraud_score - skewed.fraud_score)) AS mean_abs_change
FROM {scored_transfers_sql("txn_events", "msg_offset")} proper
JOIN {scored_transfers_sql("txn_events", "msg_offset", type_code=_ALPHABETICAL_CODE)} skewed USING (msg_offset, type)
WHERE {TYPE_CODE} IS NOT NULL GROUP BY type
"""

EXPLAIN_ALERTS = f"""
WITH alerts AS MATERIALIZED (SELECT * FROM {scored_transfers_sql(UNIQUE_EVENTS, "msg_offset")} WHERE is_fraud_pred = 1),
steps AS (
    SELECT *, unnest(range(9)) AS credited
    FROM {tree_paths_sql(f"(SELECT msg_offset AS id, {filled_inputs()} AS x FROM alerts)", "live")})
SELECT event_id, {INPUT_NAMES}[credited + 1] AS input_name,
    sum(if(parent_input = credited, share - parent_share, 0)) / count(*) FILTER (parent_input < 0) AS contribution,
    avg(share) FILTER (parent_input < 0) AS base_score, fraud_score
FROM steps JOIN alerts ON id = msg_offset GROUP BY event_id, credited, fraud_score
"""

_PERMUTED_VECTORS = """(
    SELECT 10 * position + swapped AS id, [if(i = swapped, lent[i], own[i]) FOR i IN range(1, 10)] AS x
    FROM (SELECT a.position, a.x AS own, b.x AS lent, unnest(range(10)) AS swapped
        FROM numbered a JOIN numbered b ON b.position = (a.position + a.n // 2) % a.n))"""

PERMUTATION_IMPORTANCE = f"""
WITH numbered AS MATERIALIZED (
    SELECT isfraud, {filled_inputs()} AS x, row_number() OVER (ORDER BY row_id) - 1 AS position, count(*) OVER () AS n
    FROM {LABELLED_HISTORY}),
scores AS MATERIALIZED (
    SELECT id // 10 AS position, id % 10 AS swapped, fraud_score FROM {vector_scores_sql(_PERMUTED_VECTORS)})
SELECT input_no::INT AS input_no, {INPUT_NAMES}[input_no + 1] AS input_name,
    avg((base.fraud_score - isfraud) ** 2) AS base_error, avg((permuted.fraud_score - isfraud) ** 2) AS permuted_error,
    count(*) FILTER ((base.fraud_score > 0.5) <> (permuted.fraud_score > 0.5)) AS changed_decisions
FROM numbered JOIN scores base USING (position) JOIN scores permuted USING (position)
RIGHT JOIN range(9) i(input_no) ON base.swapped = 0 AND permuted.swapped = input_no + 1 GROUP BY i.input_no
"""
