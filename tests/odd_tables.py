"""Generate small edge-case test tables. All accounts, messages and corrupt lines are synthetic.

The data is skewed, with one sender on a third of the rows. Timestamps tie and fall on window boundaries, IDs repeat
across batches with different payloads, and any value may be null, empty, NaN or infinite.
"""

import csv
import io
import json
from random import Random
from typing import Any

from tests.support import INF, NAN, T0, utc_from_millis
from txnrisk.schemas import (
    ALERT,
    LABELLED_TRANSFER,
    MONEY_COLUMNS,
    PUBLISHED_TRANSACTION,
    wire_name,
)

Row = dict[str, Any]

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_NAMES = [
    None,
    "",
    " C1",
    "c1",
    'say "hi", ok',
    "é",
    "é",
    "x" * 400,
    "Ａ",
    "\U0001f4b0",
]
_TYPES = ["PAYMENT", "DEBIT", "CASH_IN", *["TRANSFER", "CASH_OUT"] * 3]
_EDGE_CASE_TYPES = [None, "", "transfer", " DEBIT", "Ａ", "\U0001f4b0"]
_AMOUNTS = [0.0, 0.0, 0.125, 2.675, 50.0, 100.0, 250.5, 1000.0, 1234567.891]
_EDGE_CASE_AMOUNTS = [None, NAN, INF, -INF, -0.0, -1e-6, -0.004, -1234.5, 3e15]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "7",
    '{"event_id": "cut',
    '{"event_id": "a"} x',
    "{'event_id': 'a'}",
]
_BATCH_IDS = (0, 2, 3, 7)


def _sample_value(rng: Random, typical_values: list, edge_cases: list) -> Any:
    return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)


def _random_account(rng: Random) -> str | None:
    return (
        "HOT"
        if rng.random() < 1 / 3
        else _sample_value(rng, [f"C{i}" for i in range(40)], _EDGE_CASE_NAMES)
    )


def transfer(rng: Random) -> Row:
    """Generate a random transfer record with all ten fields."""
    return {
        name: _sample_value(
            rng, [*_AMOUNTS, round(rng.lognormvariate(5, 3), 2)], _EDGE_CASE_AMOUNTS
        )
        for name in MONEY_COLUMNS
    } | {
        "step": _sample_value(rng, list(range(1, 30)), [None, 0, -3]),
        "type": _sample_value(rng, _TYPES, _EDGE_CASE_TYPES),
        "nameorig": _random_account(rng),
        "namedest": _random_account(rng),
        "isfraud": _sample_value(rng, [0, 0, 0, 1], [None, 2, -1]),
    }


def _to_event_log(rng: Random, rows: list[Row]) -> list[Row]:
    log, offset, arrived_ms = [], -20, T0
    for i, row in enumerate(rows):
        offset = offset + rng.randint(1, 5)
        arrived_ms = arrived_ms + rng.choice([0, 0, 10_000, 20_000])
        batch_no = _BATCH_IDS[i * len(_BATCH_IDS) // len(rows)]
        log.append(
            row
            | {
                "msg_offset": offset,
                "batch_no": batch_no,
                "arrived_at": utc_from_millis(arrived_ms),
            }
        )
    return log


def _events(rng: Random, count: int) -> list[Row]:
    """Generate ten minutes of events spanning midnight."""
    events = []
    for i in range(count):
        time_ms = T0 + (i * 120 // count - 60) * 5000 + rng.choice([0, 0, 0, 1, -1])
        late_times_ms = [
            None,
            time_ms - 5000,
            time_ms - 60_000,
            time_ms - 125_000,
            time_ms - 600_000,
            4000,
        ]
        event_id = _sample_value(
            rng,
            [f"e{i}"],
            [None, "", "E1", "again", "again", f"e{rng.randrange(count)}"],
        )
        events.append(
            transfer(rng)
            | {
                "event_id": event_id,
                "timestamp_ms": _sample_value(rng, [time_ms], late_times_ms),
            }
        )
    return events


def _make_payload(rng: Random, row: Row, fields: list[str]) -> str | None:
    document = {wire_name(name): row[name] for name in fields}
    if rng.random() < 0.2:
        document[wire_name(rng.choice(fields))] = rng.choice(
            ["2.5", 1.5, True, 7, None]
        )
    payload = json.dumps(
        document,
        ensure_ascii=rng.random() < 0.5,
        default=lambda timestamp: timestamp.isoformat(),
    )
    return _sample_value(rng, [payload], _MALFORMED_PAYLOADS)


def _make_scored_event(rng: Random, event: Row) -> Row:
    score = rng.choice([0.0, 0.07, 0.1, 0.3, 0.5, 0.57, 0.9, 1.0, rng.random()])
    event_time = (
        None
        if event["timestamp_ms"] is None
        else utc_from_millis(event["timestamp_ms"] + rng.choice([0, 0, 0.25]))
    )
    return event | {
        "fraud_score": score,
        "is_fraud_pred": int(score > 0.5),
        "event_time": event_time,
    }


def _make_csv_lines(rng: Random, n_records: int) -> list[str]:
    columns = [*LABELLED_TRANSFER.names, "memo, free"]
    rng.shuffle(columns)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(map(wire_name, columns))
    writer.writerows(map(transfer(rng).get, columns) for _ in range(n_records))
    header, *lines = buffer.getvalue().splitlines()
    return [
        header,
        *(
            _sample_value(rng, [line], ["", header, f"{line},", f'"{line}', line[1:]])
            for line in lines
        ),
    ]


def generate_forest_nodes(rng: Random, n_trees: int, max_depth: int) -> list[Row]:
    """Generate nodes for unbalanced decision trees whose split thresholds are values that occur in the inputs."""
    nodes = []
    for tree_no in range(n_trees):
        depths = [0]
        for node_no, node_depth in enumerate(depths):
            split = {"input_no": -1, "threshold": 0.0, "left_no": -1, "right_no": -1}
            if node_depth < max_depth and rng.random() < 0.9:
                split = {
                    "input_no": rng.randrange(9),
                    "threshold": rng.choice([*_AMOUNTS, 1.0, 2.0, -50.0]),
                }
                split |= {"left_no": len(depths), "right_no": len(depths) + 1}
                depths += [node_depth + 1] * 2
            weights = {"legit_weight": rng.random(), "fraud_weight": rng.random()}
            nodes.append({"tree_no": 2 * tree_no, "node_no": node_no} | split | weights)
    return nodes


def _assign_ids(id_column: str, rows: list[Row]) -> list[Row]:
    return [row | {id_column: 3 * i - 7} for i, row in enumerate(rows)]


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[Row]]:
    """Return all tables keyed by name, each with roughly `size` rows in random order."""
    rng = Random(seed)
    events = _events(rng, size)
    scored_events = [
        _make_scored_event(rng, event)
        for event in rng.choices(events, k=size) + _events(rng, 20)
    ]
    files = {
        "a.csv": _make_csv_lines(rng, size // 2),
        "b.csv": _make_csv_lines(rng, size // 4),
        "bare.csv": _make_csv_lines(rng, 0),
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    sends = [
        {
            "event_id": f"p{i}",
            "run_id": i % 3,
            "rate": rng.choice([100, 500]),
            "sent_ms": T0 + i // 2 * 1250.25,
        }
        for i in range(size // 4)
    ]
    receipts = [
        {
            "event_id": _sample_value(rng, [probe["event_id"]], [None, "", "P1"]),
            "received_ms": probe["sent_ms"] + delay_ms,
        }
        for probe in sends
        for delay_ms in rng.choices(
            [-0.25, 0, 0.25, 310.75, 999.75, 1000, 5000, 5000.25], k=rng.randrange(3)
        )
    ]
    forests = {
        "live": generate_forest_nodes(rng, 7, 5),
        "challenger": generate_forest_nodes(rng, 3, 3),
    }
    tables = {
        "txn_history": _assign_ids("row_id", [transfer(rng) for _ in range(size)]),
        "history_lines": _assign_ids("line_id", lines),
        "txn_messages": _to_event_log(
            rng,
            [
                {"payload": _make_payload(rng, row, PUBLISHED_TRANSACTION.names)}
                for row in events
            ],
        ),
        "txn_events": _to_event_log(rng, events),
        "fraud_events": _assign_ids("store_id", scored_events),
        "alert_messages": _to_event_log(
            rng,
            [
                {"payload": _make_payload(rng, row, ALERT.names)}
                for row in scored_events[::2]
            ],
        ),
        "probe_sends": [
            *sends,
            {"event_id": "alone", "run_id": 9, "rate": 50_000, "sent_ms": float(T0)},
        ],
        "probe_receipts": receipts,
        "forest_nodes": _assign_ids(
            "node_id",
            [node | {"model_name": name} for name in forests for node in forests[name]],
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
