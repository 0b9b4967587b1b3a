"""Schemas for stored tables and JSON messages.

Column names are lowercase throughout the library. CSV headers, JSON keys and database columns use the
mixed-case names in `WIRE_NAMES`.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()

# Field names used by external systems. Note the inconsistent suffixes: `oldbalanceOrg` vs. `newbalanceOrig`.
WIRE_NAMES = {
    "nameorig": "nameOrig",
    "oldbalanceorg": "oldbalanceOrg",
    "newbalanceorig": "newbalanceOrig",
    "namedest": "nameDest",
    "oldbalancedest": "oldbalanceDest",
    "newbalancedest": "newbalanceDest",
    "isfraud": "isFraud",
}


def wire_name(column: str) -> str:
    """Return the column name used in CSV headers, JSON messages and the database."""
    return WIRE_NAMES.get(column, column)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TRANSFER_FIELD_TYPES = {
    "step": _INT,
    "type": _TEXT,
    "amount": _DOUBLE,
    "nameorig": _TEXT,
    "oldbalanceorg": _DOUBLE,
    "newbalanceorig": _DOUBLE,
    "namedest": _TEXT,
    "oldbalancedest": _DOUBLE,
    "newbalancedest": _DOUBLE,
}
_SCORE_FIELD_TYPES = {
    "event_id": _TEXT,
    "nameorig": _TEXT,
    "namedest": _TEXT,
    "type": _TEXT,
    "amount": _DOUBLE,
    "fraud_score": _DOUBLE,
}
_LOG_POSITION_FIELD_TYPES = {"msg_offset": _LONG, "batch_no": _INT, "arrived_at": _TIME}

MONEY_COLUMNS = (
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)
# Source fields for model features. `SCORING_FIELDS` adds the other fields required for a scored record.
MODEL_FIELDS = ("type", *MONEY_COLUMNS)
SCORING_FIELDS = ("nameorig", "namedest", *MODEL_FIELDS, "timestamp_ms")
# Fields required for per-sender window aggregations.
TRAFFIC_FIELDS = ("nameorig", "amount", "timestamp_ms")

LABELLED_TRANSFER = _schema(**_TRANSFER_FIELD_TYPES, isfraud=_INT)
PUBLISHED_TRANSACTION = _schema(
    event_id=_TEXT, **_TRANSFER_FIELD_TYPES, isfraud=_INT, timestamp_ms=_LONG
)
# Message schema for scoring jobs. Excludes the label to prevent target leakage.
TRANSACTION = _schema(event_id=_TEXT, **_TRANSFER_FIELD_TYPES, timestamp_ms=_LONG)
ALERT = _schema(**_SCORE_FIELD_TYPES, event_time=_TIME)
SCORED_RECORD = _schema(**_SCORE_FIELD_TYPES, is_fraud_pred=_INT, event_time=_TIME)

FOREST_NODE = _schema(
    tree_no=_INT,
    node_no=_INT,
    input_no=_INT,
    threshold=_DOUBLE,
    left_no=_INT,
    right_no=_INT,
    legit_weight=_DOUBLE,
    fraud_weight=_DOUBLE,
)

TABLES = {
    "txn_history": _schema(row_id=_LONG, **_TRANSFER_FIELD_TYPES, isfraud=_INT),
    "history_lines": _schema(
        line_id=_LONG, file_name=_TEXT, line_no=_LONG, line_text=_TEXT
    ),
    "txn_messages": _schema(**_LOG_POSITION_FIELD_TYPES, payload=_TEXT),
    "txn_events": _schema(
        **_LOG_POSITION_FIELD_TYPES,
        event_id=_TEXT,
        **_TRANSFER_FIELD_TYPES,
        isfraud=_INT,
        timestamp_ms=_LONG
    ),
    "fraud_events": _schema(
        store_id=_LONG, **_SCORE_FIELD_TYPES, is_fraud_pred=_INT, event_time=_TIME
    ),
    "alert_messages": _schema(
        **_LOG_POSITION_FIELD_TYPES, msg_key=_TEXT, payload=_TEXT
    ),
    "probe_sends": _schema(event_id=_TEXT, run_id=_LONG, rate=_INT, sent_ms=_DOUBLE),
    "probe_receipts": _schema(event_id=_TEXT, received_ms=_DOUBLE),
    "forest_nodes": StructType(
        [*_schema(node_id=_LONG, model_name=_TEXT), *FOREST_NODE]
    ),
}
