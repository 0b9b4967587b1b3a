"""DuckDB SQL equivalents of the `history` plans."""

_CELL_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_NUMBER_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"

_LINES = f"""(SELECT *, CASE WHEN regexp_full_match(line_text, '{_CELL_PATTERN}(,{_CELL_PATTERN})*')
    THEN [if(c[1] = '"', replace(c[2:-2], '""', '"'), c) FOR c IN regexp_extract_all(line_text || ',', '{_CELL_PATTERN},', 1)]
    END AS cells FROM history_lines)"""

_RECORDS = f"""(SELECT line.*, header.cells AS names, coalesce(len(line.cells) = len(header.cells), false) AS complete
    FROM {_LINES} line JOIN {_LINES} header ON line.file_name = header.file_name AND header.line_no = 1
    WHERE line.line_text NOT IN ('', header.line_text))"""

_FIELD_TYPES = {
    "step": "INT",
    "type": "VARCHAR",
    "amount": "DOUBLE",
    "nameOrig": "VARCHAR",
    "oldbalanceOrg": "DOUBLE",
    "newbalanceOrig": "DOUBLE",
    "nameDest": "VARCHAR",
    "oldbalanceDest": "DOUBLE",
    "newbalanceDest": "DOUBLE",
    "isFraud": "INT",
}
_NAMED_CELLS = ", ".join(
    f"nullif(cells[list_position(names, '{name}')], '') AS {name}"
    for name in _FIELD_TYPES
)
_TYPED_CELLS = ", ".join(
    f"if(status = 'ok', try_cast({name} AS {sql_type}), NULL) AS {name.lower()}"
    for name, sql_type in _FIELD_TYPES.items()
)

LOAD_HISTORY_CSV = f"""
SELECT line_id, status, {_TYPED_CELLS}
FROM (SELECT *, CASE
        WHEN NOT complete THEN 'cell_count'
        WHEN try_cast(step AS INT) IS NULL OR NOT regexp_full_match(step, {_INTEGER_PATTERN}) THEN 'bad_step'
        WHEN isfraud IS NULL OR isfraud NOT IN ('0', '1') THEN 'bad_label'
        WHEN list_bool_or([NOT regexp_full_match(c, {_NUMBER_PATTERN})
            FOR c IN [amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest]]) THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM (SELECT line_id, complete, {_NAMED_CELLS} FROM {_RECORDS}))
"""

PROFILE_HISTORY = f"""
SELECT file_name, (place - 1)::INT AS column_no, column_name, count(cell) AS row_count,
    count(nullif(cell, '')) AS non_null,
    CASE WHEN bool_and(regexp_full_match(cell, {_INTEGER_PATTERN})) THEN 'integer'
        WHEN bool_and(cell = '' OR regexp_full_match(cell, {_NUMBER_PATTERN})) THEN 'double' ELSE 'string' END AS data_type
FROM (SELECT file_name, generate_subscripts(cells, 1) AS place, unnest(cells) AS column_name
    FROM {_LINES} WHERE line_no = 1)
LEFT JOIN (SELECT file_name, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM {_RECORDS} WHERE complete) USING (file_name, place)
GROUP BY file_name, place, column_name
"""

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INT": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
}

PROFILE_TABLE = " UNION ALL ".join(
    f"""SELECT {column_no} AS column_no, '{name.lower()}' AS column_name, '{_SPARK_TYPES[sql_type]}' AS data_type,
    count(*) AS row_count, count({name}) FILTER ({f"NOT isnan({name})" if sql_type == "DOUBLE" else "true"}) AS non_null
    FROM txn_history"""
    for column_no, (name, sql_type) in enumerate(
        {"row_id": "BIGINT", **_FIELD_TYPES}.items()
    )
)

REPLAY_HISTORY_BOUNDED = """
SELECT row_id, 'H' || row_id AS event_id, 1735689600000 + 2 * (row_number() OVER (ORDER BY row_id) - 1) AS timestamp_ms,
    type, amount, nameorig, namedest, isfraud
FROM txn_history
"""
