"""DuckDB SQL equivalents of the `quality` plans."""

from txnrisk.plans.common_sql import FINITE_AMOUNT, STORED_SCORES, UNIQUE_EVENTS

LABELLED_SCORES = f"""
SELECT stored.*, isfraud FROM {STORED_SCORES} stored JOIN {UNIQUE_EVENTS} USING (event_id) WHERE isfraud IN (0, 1)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT class, count(*) FILTER (isfraud = class) AS support,
        count(*) FILTER (isfraud = class AND predicted = class) AS correct,
        coalesce(correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM range(2) c(class)
    LEFT JOIN (SELECT isfraud, (fraud_score > 0.5)::INT AS predicted FROM ({LABELLED_SCORES})) ON true
    GROUP BY class)
SELECT class::VARCHAR AS report_row, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(sum(correct) / nullif(sum(support), 0), 0), sum(support)::BIGINT
    FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(support)::BIGINT
    FROM (SELECT *, coalesce(support / nullif(sum(support) OVER (), 0), 0) AS share FROM classes)
"""


def _with_mid_rank(relation: str, partition_by: str) -> str:
    return f"""(SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY fraud_score)
        + (count(*) OVER (PARTITION BY {partition_by}, fraud_score) - 1) / 2 AS mid_rank FROM {relation})"""


_CLASS_COUNTS = "count(*) FILTER (isfraud = 1) AS positives, count(*) FILTER (isfraud = 0) AS negatives"
_RANK_SUM_AUC = """(sum(mid_rank * isfraud) - sum(isfraud) * (sum(isfraud) + 1) / 2)
    / nullif(sum(isfraud) * sum(1 - isfraud), 0)"""
_BY_HOUR = f"(SELECT *, date_trunc('hour', event_time) AS hour_start FROM ({LABELLED_SCORES}) WHERE event_time NOTNULL)"

ROC_AUC = f"SELECT {_CLASS_COUNTS}, {_RANK_SUM_AUC} AS auc FROM {_with_mid_rank(f'({LABELLED_SCORES})', 'true')}"

HOURLY_MODEL_QUALITY = f"""
SELECT hour_start, type, count(*) FILTER (is_fraud_pred = 1 AND isfraud = 1) AS true_pos,
    count(*) FILTER (is_fraud_pred = 1 AND isfraud = 0) AS false_pos,
    count(*) FILTER (is_fraud_pred = 0 AND isfraud = 1) AS false_neg,
    count(*) FILTER (is_fraud_pred = 0 AND isfraud = 0) AS true_neg, {_RANK_SUM_AUC} AS auc
FROM {_with_mid_rank(_BY_HOUR, "hour_start, type")} GROUP BY hour_start, type
"""

_CUMULATIVE_SCORES_BY_HOUR = f"""(SELECT hours.hour_start, isfraud, fraud_score
    FROM (SELECT DISTINCT hour_start FROM {_BY_HOUR}) hours JOIN {_BY_HOUR} p ON p.hour_start <= hours.hour_start)"""

EXACT_CUMULATIVE_AUC = f"""
SELECT hour_start, {_CLASS_COUNTS}, {_RANK_SUM_AUC} AS auc FROM {_with_mid_rank(_CUMULATIVE_SCORES_BY_HOUR, "hour_start")} GROUP BY 1
"""

PRECISION_RECALL_CURVE = f"""
WITH points AS (
    SELECT DISTINCT fraud_score, count(*) FILTER (isfraud = 1) OVER (ORDER BY fraud_score DESC) AS true_pos,
        count(*) FILTER (isfraud = 0) OVER (ORDER BY fraud_score DESC) AS false_pos,
        true_pos / (true_pos + false_pos) AS "precision",
        coalesce(true_pos / nullif(sum(isfraud) OVER (), 0), 0) AS recall,
        coalesce(false_pos / nullif(sum(1 - isfraud) OVER (), 0), 0) AS false_pos_rate
    FROM ({LABELLED_SCORES}))
SELECT * EXCLUDE (gain), sum("precision" * gain) OVER (ORDER BY fraud_score DESC) AS average_precision
FROM (SELECT *, recall - lag(recall, 1, 0) OVER (ORDER BY fraud_score DESC) AS gain FROM points)
"""

THRESHOLD_SWEEP = f"""
SELECT threshold_pct, count(*) FILTER (flagged AND isfraud = 1) AS true_pos,
    count(*) FILTER (flagged AND isfraud = 0) AS false_pos, count(*) FILTER (NOT flagged AND isfraud = 1) AS false_neg,
    count(*) FILTER (NOT flagged AND isfraud = 0) AS true_neg,
    coalesce(sum({FINITE_AMOUNT}) FILTER (flagged AND isfraud = 1), 0) AS caught_amount,
    coalesce(sum({FINITE_AMOUNT}) FILTER (NOT flagged AND isfraud = 1), 0) AS missed_amount
FROM (SELECT *, fraud_score > threshold_pct / 100 AS flagged
    FROM (SELECT unnest(range(101))::INT AS threshold_pct) LEFT JOIN ({LABELLED_SCORES}) ON true)
GROUP BY threshold_pct
"""

THRESHOLD_FOR_FALSE_ALARM_BUDGET = f"""
WITH thresholds AS (
    SELECT type, list(fraud_score ORDER BY fraud_score DESC)[count(*) // 100 + 1] AS threshold
    FROM ({LABELLED_SCORES}) WHERE isfraud = 0 GROUP BY type)
SELECT t.type, count(*) FILTER (isfraud = 0) AS legit_count, count(*) FILTER (isfraud = 1) AS fraud_count, threshold,
    count(*) FILTER (isfraud = 0 AND fraud_score > threshold) AS false_alarms,
    count(*) FILTER (isfraud = 1 AND fraud_score > threshold) AS caught, caught / nullif(fraud_count, 0) AS recall
FROM thresholds t JOIN ({LABELLED_SCORES}) p ON p.type IS NOT DISTINCT FROM t.type GROUP BY t.type, threshold
"""

SCORE_CALIBRATION = f"""
SELECT band::INT AS band, count(isfraud) AS txn_count, count(*) FILTER (isfraud = 1) AS fraud_count,
    avg(fraud_score) AS mean_score, avg(isfraud) AS fraud_rate, avg((fraud_score - isfraud) ** 2) AS brier
FROM range(10) bands(band) LEFT JOIN ({LABELLED_SCORES}) ON band = least(floor(10 * fraud_score), 9) GROUP BY 1
"""
