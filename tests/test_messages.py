"""Tests for message decoding, encoding and formatting. The malformed payloads are synthetic."""

import json
import uuid
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import (
    INF,
    NAN,
    T0,
    assert_rows_equal,
    assert_tables_equal,
    frame,
    utc_from_millis,
    get_physical_plan,
    records,
)
from txnrisk.functions.alert_text import (
    alert_chat_text,
    alert_log_line,
    alert_webhook_payload,
)
from txnrisk.functions.numbers import format_fixed_point, round_exact
from txnrisk.operators.events import is_non_empty, to_events
from txnrisk.operators.messages import (
    decode_payloads,
    encode_alerts,
    encode_transactions,
    parse_alerts,
    parse_transactions,
)
from txnrisk.schemas import ALERT, PUBLISHED_TRANSACTION, TRANSACTION
from txnrisk.sources.tables import read_table

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"step": 1}]',
    '{"step": 1',
    '{"step": 1,}',
    '{"step": 1} trailing',
    '{"step": 1}{"step": 2}',
    '{"step": 1},{"step": 2}',
    '{"step": "bad", "amount": ',
    "{'step': 1}",
    "{step: 1}",
    '{"step": 01}',
    '{"type": "raw\nline feed"}',
    '{"step": 1}]}',
    '{"step": 1},{"end_of_payload":true}]}',
    '{}],"items":[{"event_id":"x","amount":5}',
    '{"amount":+INF}',
    '{"amount":-INF}',
    '{"other":[+Infinity],"type":"\\""}',
]

# Each case is (payload, field, expected decoded value).
FIELD_CASES = [
    ("{}", "step", None),
    (' {\n"step" :\t3 }\n', "step", 3),
    ('{"Step": 3}', "step", None),
    ('{"inner": {"step": 3}}', "step", None),
    ('{"step": 1.5}', "step", None),
    ('{"step": 1.0}', "step", None),
    ('{"step": "3"}', "step", None),
    ('{"step": 2147483648}', "step", None),
    ('{"step": 1, "step": 2}', "step", 2),
    ('{"step": "x", "step": 2}', "step", 2),
    ('{"step": 1, "step": "x"}', "step", None),
    ('{"step": 1, "step": null}', "step", None),
    ('{"amount": [1, {"step": 9}], "step": 4}', "step", 4),
    ('{"amount": {"step": 9}, "step": 4}', "step", 4),
    ('{"amount": {"step": 9}}', "step", None),
    ('{"amount": "", "step": 4}', "step", 4),
    ('{"amount": 3}', "amount", 3.0),
    ('{"amount": 1.25E7}', "amount", 1.25e7),
    ('{"amount": "2.5"}', "amount", None),
    ('{"amount":2.5,"amount":"2.5"}', "amount", None),
    ('{"step":3,"step":"3"}', "step", None),
    ('{"amount":"+INF"}', "amount", None),
    ('{"amount":"-INF"}', "amount", None),
    ('{"amount":"Infinity"}', "amount", INF),
    ('{"amount":Infinity,"type":"a \\" -INF \\\\"}', "amount", INF),
    ('{"amount":1e999}', "amount", INF),
    ('{"step":"x","type":"' + '\\n\\"' * 50_000 + '","amount":2}', "amount", 2.0),
    ('{"amount": true}', "amount", None),
    ('{"amount": NaN}', "amount", NAN),
    ('{"amount": "NaN", "step": "x"}', "amount", NAN),
    ('{"amount": -Infinity, "step": "x"}', "amount", -INF),
    ('{"amount": 0.1234567890123456789, "step": "x"}', "amount", 0.1234567890123456789),
    ('{"nameOrig": 42}', "nameorig", "42"),
    ('{"nameOrig": 1.50}', "nameorig", "1.5"),
    ('{"nameOrig": true}', "nameorig", "true"),
    ('{"nameOrig": ["é",1]}', "nameorig", '["é",1]'),
    ('{"nameOrig": " a\\u00e9\\n\\ud83d\\udcb0 "}', "nameorig", " aé\n\U0001f4b0 "),
    ('{"nameOrig": "' + "x" * 100_000 + '"}', "nameorig", "x" * 100_000),
    ('{"timestamp_ms": 1096239022001}', "event_time", utc_from_millis(1096239022001)),
]


def make_payloads(spark, payloads):
    return frame(spark, "no int, payload string", enumerate(payloads))


def test_malformed_payloads_are_flagged_with_all_fields_null(spark):
    decoded_df = parse_transactions(make_payloads(spark, MALFORMED_PAYLOADS)).select(
        "payload", "is_malformed", *TRANSACTION.names
    )
    assert_rows_equal(
        decoded_df,
        [(payload, True, *[None] * len(TRANSACTION)) for payload in MALFORMED_PAYLOADS],
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    decoded_rows = records(
        parse_transactions(
            make_payloads(spark, [payload for payload, _, _ in FIELD_CASES])
        ).orderBy("no")
    )
    actual = [
        (payload, row["is_malformed"], str(row[field]))
        for row, (payload, field, _) in zip(decoded_rows, FIELD_CASES)
    ]
    assert actual == [(payload, False, str(value)) for payload, _, value in FIELD_CASES]


def test_alert_event_time_requires_timezone(spark):
    timestamp_cases = {
        "2025-01-01T00:00:00.060Z": utc_from_millis(T0 + 60),
        "2025-01-01T05:30:00+05:30": utc_from_millis(T0),
        "2025-01-01T00:00:00": None,
        "2025-02-30T00:00:00Z": None,
        T0: None,
    }
    decoded_df = parse_alerts(
        make_payloads(
            spark,
            [json.dumps({"event_time": timestamp}) for timestamp in timestamp_cases],
        )
    )
    assert_rows_equal(
        decoded_df.select("no", "event_time"), enumerate(timestamp_cases.values())
    )


def test_filters_do_not_reparse_payload(spark, odd_data_dir):
    events_df = parse_transactions(
        read_table(spark, odd_data_dir, "txn_messages"), ["event_id", "nameorig"]
    )
    assert (
        get_physical_plan(
            events_df.filter(is_non_empty("event_id") & is_non_empty("nameorig"))
        ).count("from_json")
        == 1
    )


def test_transaction_encode_decode_round_trip(spark, odd_data_dir):
    events_df = read_table(spark, odd_data_dir, "txn_events").select(
        *PUBLISHED_TRANSACTION.names
    )
    messages_df = encode_transactions(events_df).select(col("value").alias("payload"))
    assert_tables_equal(
        decode_payloads(messages_df, PUBLISHED_TRANSACTION).select(*events_df.columns),
        events_df,
    )


def test_encoded_event_has_unique_id_and_all_twelve_keys(spark):
    messages = records(
        encode_transactions(to_events(frame(spark, "txn_history", [{}, {}])))
    )
    payloads = [json.loads(message["value"]) for message in messages]
    assert len({uuid.UUID(payload["event_id"]) for payload in payloads}) == 2
    assert messages[0]["key"] is None and payloads[0]["timestamp_ms"] > T0
    assert " ".join(payloads[0]) == (
        "event_id step type amount nameOrig oldbalanceOrg newbalanceOrig nameDest oldbalanceDest newbalanceDest"
        " isFraud timestamp_ms"
    )


def test_encoded_alert_is_keyed_omits_nulls_and_uses_utc_milliseconds(spark):
    alerts_df = frame(
        spark,
        ALERT,
        [
            {
                "event_id": "e",
                "fraud_score": 0.75,
                "event_time": utc_from_millis(T0 + 60.9),
            }
        ],
    )
    expected_value = (
        '{"event_id":"e","fraud_score":0.75,"event_time":"2025-01-01T00:00:00.060Z"}'
    )
    assert_rows_equal(encode_alerts(alerts_df), [("e", expected_value)])


def test_formats_alert_log_line_and_webhook_payload(spark):
    alerts_df = frame(
        spark,
        ALERT,
        [
            {
                "nameorig": "A%s",
                "namedest": "B",
                "amount": -9999.995,
                "fraud_score": 0.8755,
            }
        ],
    )
    log_line, webhook_body = alerts_df.select(
        alert_log_line(), alert_webhook_payload(alert_chat_text())
    ).first()
    assert log_line == "[FRAUD ALERT] A%s → B | amount=-10000.00 | score=0.875"
    assert json.loads(webhook_body) == {
        "text": ":rotating_light: *FRAUD DETECTED*\nAccount `A%s` → `B`\nAmount: *$-10,000.00*  |  Score: *0.875*"
    }


@pytest.mark.parametrize("places", [1, 2, 3])
def test_rounding_uses_exact_binary_value(spark, places):
    rng = Random(places)
    values = [
        0.125,
        0.375,
        1.005,
        2.675,
        0.05,
        0.005,
        0.0005,
        -0.0004,
        -0.0,
        123456789012345.67,
        2.0**70,
        1e300,
    ]
    values += [
        rng.randint(-(10**digits), 10**digits) / 2000
        for digits in range(1, 22)
        for _ in range(500)
    ]
    actual_df = frame(spark, "x double", zip(values)).select(
        format_fixed_point("x", places),
        format_fixed_point("x", places, grouped=True),
        round_exact("x", places),
    )
    expected = (
        (f"{x:.{places}f}", f"{x:,.{places}f}", round(x, places)) for x in values
    )
    assert [
        (x, row)
        for x, row, expected_row in zip(
            values, map(tuple, actual_df.collect()), expected
        )
        if row != expected_row
    ] == []
