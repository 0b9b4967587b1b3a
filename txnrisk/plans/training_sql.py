"""DuckDB SQL equivalents of the `training` outputs that do not depend on a random forest."""

from txnrisk.plans.common_sql import LABELLED_HISTORY, UNIQUE_EVENTS

COUNTS_ON_ARRIVAL = f"""
SELECT e.event_id, e.isfraud, count(*) FILTER (e.timestamp_ms - seen.timestamp_ms BETWEEN 0 AND 30000) AS count_30s,
    count(*) FILTER (e.timestamp_ms - seen.timestamp_ms BETWEEN 0 AND 60000) AS count_60s
FROM {UNIQUE_EVENTS} e LEFT JOIN {UNIQUE_EVENTS} seen ON seen.nameorig = e.nameorig AND seen.msg_offset < e.msg_offset
WHERE e.batch_no > 4 GROUP BY e.event_id, e.isfraud
"""

BACKTEST_PERIODS = f"""
SELECT row_id, isfraud, period_no, rank() OVER (ORDER BY period_no) - 1 AS train_rows
FROM (SELECT *, ceil(4 * step::BIGINT / max(step) OVER ())::INT AS period_no FROM {LABELLED_HISTORY} WHERE step >= 1)
QUALIFY period_no > 1
"""
