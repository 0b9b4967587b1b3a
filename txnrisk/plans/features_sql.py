"""DuckDB reference queries for the jobs in `features`."""

from txnrisk.plans.common_sql import (
    INPUT_NAMES,
    LABELLED_HISTORY,
    TYPE_CODE,
    UNIQUE_EVENTS,
    filled_inputs,
    raw_inputs_sql,
)

_ZERO_FLAGS = "(newbalanceorig = 0)::INT AS orig_balance_zero, (newbalancedest = 0)::INT AS dest_balance_zero"

TRANSACTION_FEATURES = f"""
SELECT msg_offset, event_id, amount, {TYPE_CODE} AS type_enc, oldbalanceorg - newbalanceorig AS balance_diff_orig,
    newbalancedest - oldbalancedest AS balance_diff_dest, amount / nullif(oldbalanceorg + 1e-6, 0) AS amount_ratio,
    {_ZERO_FLAGS}
FROM txn_events
"""

MODEL_INPUT_TABLE = f"""
SELECT event_id, isfraud, x[1] AS type_enc, x[2] AS amount, x[3] AS oldbalanceorg, x[4] AS newbalanceorig,
    x[5] AS oldbalancedest, x[6] AS newbalancedest, x[7] AS balance_diff_orig, x[8] AS balance_diff_dest,
    x[9] AS amount_ratio, len([v FOR v IN {raw_inputs_sql()} IF v IS NULL OR isnan(v)])::INT AS filled_inputs
FROM (SELECT *, {filled_inputs()} AS x FROM {UNIQUE_EVENTS}) WHERE isfraud IN (0, 1)
"""

LEARN_TYPE_CODES = """
SELECT row_id, type, if(type IS NULL, NULL, dense_rank() OVER (ORDER BY type NULLS LAST) - 1)::INT AS type_code
FROM txn_history
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT row_id, isfraud, count(*) OVER (PARTITION BY isfraud) AS class_rows,
    count(*) OVER () / (count(DISTINCT isfraud) OVER () * class_rows) AS weight
FROM {LABELLED_HISTORY}
"""

AMOUNT_RANK_PERCENTILES = """
SELECT type, pct, n, amounts[n * pct // 100 + 1] AS amount
FROM (SELECT type, count(*) AS n, list(amount ORDER BY amount) AS amounts, unnest([25, 50, 75, 95, 99]) AS pct
    FROM txn_history WHERE isfinite(amount) GROUP BY type)
"""

FEATURE_STATISTICS_BY_LABEL = f"""
SELECT input_name, isfraud, count(v) AS finite_count, count(*) - count(v) AS missing_count,
    count(*) FILTER (v = 0) AS zero_count, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
    median(v) AS median_value, stddev_samp(v) AS stddev_value
FROM (SELECT isfraud, unnest({INPUT_NAMES}) AS input_name,
        unnest([if(isfinite(x), x, NULL) FOR x IN {raw_inputs_sql()}]) AS v
    FROM {LABELLED_HISTORY})
GROUP BY input_name, isfraud
"""

SORTED_INPUT_VALUES = f"""
SELECT input_name, list(v ORDER BY v) AS sorted_values
FROM (SELECT unnest({INPUT_NAMES}) AS input_name, unnest({filled_inputs()}) AS v FROM txn_history) GROUP BY input_name
"""


def _bin_shares_sql(table: str) -> str:
    return f"""(
    SELECT input_name, bin, (count(v) + 1) / sum(count(v) + 1) OVER (PARTITION BY input_name) AS share
    FROM (SELECT input_name, unnest(range(len(cuts) + 1)) AS bin FROM deciles)
    LEFT JOIN (SELECT input_name, v, len([c FOR c IN cuts IF c < v]) AS bin
        FROM (SELECT unnest({INPUT_NAMES}) AS input_name, unnest({filled_inputs()}) AS v FROM {table})
        JOIN deciles USING (input_name)) USING (input_name, bin)
    GROUP BY input_name, bin)"""


FEATURE_DRIFT = f"""
WITH deciles AS MATERIALIZED (
    SELECT input_name, list_distinct([sorted_values[k * len(sorted_values) // 10 + 1] FOR k IN range(1, 10)]) AS cuts
    FROM (SELECT unnest({INPUT_NAMES}) AS input_name) LEFT JOIN ({SORTED_INPUT_VALUES}) USING (input_name))
SELECT list_position({INPUT_NAMES}, input_name) - 1 AS input_no, input_name, count(*)::INT AS bins,
    sum((live.share - history.share) * ln(live.share / history.share)) AS psi
FROM {_bin_shares_sql("txn_history")} history JOIN {_bin_shares_sql("txn_events")} live USING (input_name, bin)
GROUP BY input_name
"""

ZERO_BALANCE_FRAUD_RATES = f"""
SELECT type, {_ZERO_FLAGS}, count(*) AS txn_count, count(*) FILTER (isfraud = 1) AS fraud_count,
    avg(isfraud) AS fraud_rate, avg(isfraud) / (SELECT nullif(avg(isfraud), 0) FROM {LABELLED_HISTORY}) AS lift
FROM {LABELLED_HISTORY} GROUP BY 1, 2, 3
"""
