"""DuckDB fragments that many statements share. They restate the definitions plainly and import none of them."""

INPUT_NAMES = """['type_enc', 'amount', 'oldbalanceorg', 'newbalanceorig', 'oldbalancedest', 'newbalancedest',
    'balance_diff_orig', 'balance_diff_dest', 'amount_ratio']"""

TYPE_CODE = (
    "(list_position(['PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'], type) - 1)"
)

FINITE_AMOUNT = "CASE WHEN isfinite(amount) THEN amount END"

UNIQUE_EVENTS = """(SELECT * FROM txn_events WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) = 1)"""

STORED_SCORES = """(SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
        count(*) OVER (PARTITION BY event_id) AS copies
    FROM fraud_events WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY store_id DESC) = 1)"""

LABELLED_HISTORY = "(SELECT * FROM txn_history WHERE isfraud IN (0, 1))"


def raw_inputs_sql(type_code: str = TYPE_CODE) -> str:
    """The nine model inputs as a list, gaps included."""
    return f"""[{type_code}::DOUBLE, amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest,
        oldbalanceorg - newbalanceorig, newbalancedest - oldbalancedest, amount / nullif(oldbalanceorg + 1e-6, 0)]"""


def filled_inputs(type_code: str = TYPE_CODE) -> str:
    """The nine model inputs as a list, with 0 for null and NaN."""
    return f"[if(v IS NULL OR isnan(v), 0, v) FOR v IN {raw_inputs_sql(type_code)}]"


def tree_paths_sql(vectors: str, model: str) -> str:
    """Every node that each row (`id`, inputs `x`) passes in a forest, with the input and share of its parent."""
    return f"""(
    WITH RECURSIVE
    nodes AS MATERIALIZED (
        SELECT *, fraud_weight / (legit_weight + fraud_weight) AS share FROM forest_nodes WHERE model_name = '{model}'),
    vectors AS MATERIALIZED {vectors},
    walk AS (
        SELECT id, tree_no, input_no, threshold, left_no, right_no, share, -1 AS parent_input, 0::DOUBLE AS parent_share
        FROM vectors JOIN nodes ON node_no = 0
        UNION ALL
        SELECT id, n.tree_no, n.input_no, n.threshold, n.left_no, n.right_no, n.share, w.input_no, w.share
        FROM (SELECT id, tree_no, input_no, share, if(x[input_no + 1] <= threshold, left_no, right_no) AS next_no
              FROM walk JOIN vectors USING (id) WHERE input_no >= 0) w
        JOIN nodes n ON n.tree_no = w.tree_no AND n.node_no = w.next_no)
    SELECT * FROM walk)"""


def vector_scores_sql(vectors: str, model: str = "live") -> str:
    """The `fraud_score` of each row (`id`, inputs `x`)."""
    return f"(SELECT id, avg(share) AS fraud_score FROM {tree_paths_sql(vectors, model)} WHERE input_no < 0 GROUP BY id)"


def scored_transfers_sql(
    rows: str, id_column: str, model: str = "live", type_code: str = TYPE_CODE
) -> str:
    """Transfers with their `fraud_score` and `is_fraud_pred`."""
    scores = vector_scores_sql(
        f"(SELECT {id_column} AS id, {filled_inputs(type_code)} AS x FROM transfers)",
        model,
    )
    return f"""(WITH transfers AS MATERIALIZED (SELECT * FROM {rows})
    SELECT transfers.*, fraud_score, (fraud_score > 0.5)::INT AS is_fraud_pred
    FROM transfers JOIN {scores} ON id = {id_column})"""


def _decoded_messages_sql(
    log: str, text: list[str], doubles: list[str], others: str
) -> str:
    fields = [f"doc ->> '{key}' AS {key.lower()}" for key in text] + [
        f"""CASE WHEN json_type(doc, '{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (doc ->> '{key}') IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(doc ->> '{key}' AS DOUBLE) END AS {key.lower()}"""
        for key in doubles
    ]
    return f"""(SELECT msg_offset, batch_no, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        doc IS NULL AS is_malformed, {", ".join(fields)}, {others}
    FROM (SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS doc FROM {log}))"""


def _integer_field_sql(key: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '{key}' AS {sql_type}) END AS {key}"""


DECODED_MESSAGES = _decoded_messages_sql(
    "txn_messages",
    ["event_id", "type", "nameOrig", "nameDest"],
    ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"],
    f"{_integer_field_sql('step', 'INT')}, {_integer_field_sql('timestamp_ms', 'BIGINT')}",
)

DECODED_ALERTS = _decoded_messages_sql(
    "alert_messages",
    ["event_id", "type", "nameOrig", "nameDest"],
    ["amount", "fraud_score"],
    """CASE WHEN regexp_matches(doc ->> 'event_time', 'T.*(Z|[+-][0-9:]+)$')
        THEN make_timestamp(epoch_us(try_cast(doc ->> 'event_time' AS TIMESTAMPTZ))) END AS event_time""",
)

SCORED_MESSAGES = scored_transfers_sql(
    f"""(SELECT * FROM {DECODED_MESSAGES} WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) = 1)""",
    "msg_offset",
)

LOG_LINE = """CASE WHEN isfinite(amount) AND isfinite(fraud_score)
    THEN printf('[FRAUD ALERT] %s → %s | amount=%.2f | score=%.3f', nameorig, namedest, amount, fraud_score) END"""
