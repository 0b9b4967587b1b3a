"""Parse and serialize JSON messages in batch and streaming DataFrames."""

import math
import secrets
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from txnrisk.functions.features import encode_type
from txnrisk.functions.numbers import is_finite
from txnrisk.operators.events import is_non_empty, with_event_time
from txnrisk.schemas import (
    ALERT,
    MONEY_COLUMNS,
    PUBLISHED_TRANSACTION,
    TRANSACTION,
    wire_name,
)

_STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flawed"}
# Randomize the envelope keys so that a payload cannot spoof them.
_ITEMS = f"items_{secrets.token_hex(6)}"
_END_MARK = f"end_{secrets.token_hex(6)}"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_QUOTED_PREFIX = "q"
# Spark also parses these tokens as infinity, whether or not they are quoted.
_NONSTANDARD_INFINITIES = ("INF", "+Infinity")
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_ALERT_JSON = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def _parse_in_envelope(payload: Column, schema: StructType) -> Column:
    """Parse a payload as the first element of a JSON array, followed by a sentinel.

    On its own, `from_json` ignores trailing content and reports type mismatches the same way as syntax
    errors. The sentinel is the second and last element only if the payload is exactly one JSON value.
    Timestamps are kept as strings because Spark would also accept numbers and values without a time zone.
    """
    item_schema = StructType()
    for field in schema:
        is_timestamp = isinstance(field.dataType, TimestampType)
        item_schema.add(
            wire_name(field.name), StringType() if is_timestamp else field.dataType
        )
    envelope_schema = (
        StructType()
        .add(_ITEMS, ArrayType(item_schema.add(_END_MARK, "boolean")))
        .add("flawed", "string")
    )
    wrapped = concat(
        lit(f'{{"{_ITEMS}":['), payload, lit(f',{{"{_END_MARK}":true}}]}}')
    )
    return from_json(wrapped, envelope_schema, _STRICT_JSON)


def _has_nonstandard_infinity(text: Column) -> Column:
    return reduce(or_, map(text.contains, _NONSTANDARD_INFINITIES))


def _extract_raw_values(payload: Column, schema: StructType) -> Column:
    """Extract the last value of each key as a string.

    Keys and quoted values, except NaN and Infinity, are prefixed with `_QUOTED_PREFIX`.
    """
    raw_schema = StructType(
        [
            StructField(_QUOTED_PREFIX + wire_name(name), StringType())
            for name in schema.names
        ]
    )
    prefixed = regexp_replace(payload, _JSON_STRING_PATTERN, f'"{_QUOTED_PREFIX}$1"')
    return from_json(
        regexp_replace(prefixed, f'"{_QUOTED_PREFIX}(NaN|-?Infinity)"', '"$1"'),
        raw_schema,
    )


def _field_value(field: StructField, parsed: Column, raw_values: Column) -> Column:
    key = wire_name(field.name)
    if isinstance(field.dataType, TimestampType):
        return when(
            parsed[key].rlike(_ISO_TIMESTAMP_PATTERN), parsed[key].try_cast("timestamp")
        )
    if isinstance(field.dataType, NumericType):
        # A duplicate key should resolve to its last value, but Spark keeps an earlier one on a type mismatch.
        last_value = btrim(raw_values[_QUOTED_PREFIX + key], lit('"')).try_cast(
            field.dataType
        )
        return when(raw_values.isNull() | (last_value == parsed[key]), parsed[key])
    return parsed[key]


def decode_payloads(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode the `payload` column into the fields of `schema` and add `is_malformed`. No rows are dropped.

    A payload that is not exactly one complete JSON object is malformed, and all its fields are null. Otherwise,
    a missing key or type mismatch nulls only the affected field. Unknown keys are ignored.
    """
    payload = col("payload")
    items = col("_envelope")[_ITEMS]
    has_invalid_token = _has_nonstandard_infinity(payload) & _has_nonstandard_infinity(
        regexp_replace(payload, _JSON_STRING_PATTERN, "")
    )
    is_well_formed = (size(items) == 2) & get(items, 1)[_END_MARK] & ~has_invalid_token
    doubles = (
        get(items, 0)[wire_name(field.name)]
        for field in schema
        if isinstance(field.dataType, DoubleType)
    )
    # Reparse only the rare payloads with parse errors or infinite values.
    needs_reparse = reduce(
        or_,
        (F.abs(value) == math.inf for value in doubles),
        col("_envelope.flawed").isNotNull(),
    )
    has_numeric_fields = any(
        isinstance(field.dataType, NumericType) for field in schema
    )
    parsed = when(is_well_formed, get(items, 0))
    raw_values = when(needs_reparse, _extract_raw_values(payload, schema))
    return (
        # Use explode so that Spark evaluates these once instead of inlining them into every later field and filter.
        messages.withColumn(
            "_envelope", explode(array(_parse_in_envelope(payload, schema)))
        )
        .withColumn("_parsed", explode(array(parsed)))
        .withColumn(
            "_spelled", explode(array(raw_values)) if has_numeric_fields else lit(None)
        )
        .select(
            *messages.columns,
            col("_parsed").isNull().alias("is_malformed"),
            *(
                _field_value(field, col("_parsed"), col("_spelled")).alias(field.name)
                for field in schema
            ),
        )
    )


def parse_transactions(
    messages: DataFrame, fields: Sequence[str] = TRANSACTION.names
) -> DataFrame:
    """Decode the given `fields` of transaction messages, adding `event_time` if `timestamp_ms` is included."""
    events = decode_payloads(
        messages, StructType([TRANSACTION[name] for name in fields])
    )
    return with_event_time(events) if "timestamp_ms" in fields else events


def parse_alerts(messages: DataFrame, fields: Sequence[str] = ALERT.names) -> DataFrame:
    """Decode the given `fields` of alert messages."""
    return decode_payloads(messages, StructType([ALERT[name] for name in fields]))


def _as_json(schema: StructType, options: dict[str, str]) -> Column:
    return to_json(
        struct(*(col(name).alias(wire_name(name)) for name in schema.names)), options
    )


def encode_transactions(events: DataFrame) -> DataFrame:
    """Serialize events as messages with a null `key` and a JSON `value` that always has all twelve fields."""
    value = _as_json(PUBLISHED_TRANSACTION, {"ignoreNullFields": "false"})
    return events.select(lit(None).cast("string").alias("key"), value.alias("value"))


def alert_message_columns() -> list[Column]:
    """Return an alert's `key` (event ID) and JSON `value` columns.

    Null fields are omitted, and timestamps are formatted in UTC with millisecond precision.
    """
    return [col("event_id").alias("key"), _as_json(ALERT, _ALERT_JSON).alias("value")]


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Serialize alerts as messages using `alert_message_columns`."""
    return alerts.select(alert_message_columns())


def message_validation_status() -> Column:
    """Return the first validation failure that would cause a transaction to be scored on imputed values, or 'ok'."""
    return (
        when(col("is_malformed"), "malformed")
        .when(~is_non_empty("event_id"), "no_id")
        .when(col("timestamp_ms").isNull(), "no_time")
        .when(~(is_non_empty("nameorig") & is_non_empty("namedest")), "no_account")
        .when(encode_type().isNull(), "unknown_type")
        .when(~reduce(and_, map(is_finite, MONEY_COLUMNS)), "bad_number")
        .otherwise("ok")
    )
