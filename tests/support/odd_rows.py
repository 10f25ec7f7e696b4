"""Edge-case rows for each table. All malformed values are synthetic test data."""

import json
from datetime import UTC, datetime

import pyarrow as pa

from tests.support.tables import (
    START,
    make_arrow_table,
    at,
    message_bytes,
    to_parquet_bytes,
    prediction,
    record_line,
)
from wirewatch.schemas import NUMERIC_FEATURES

INT_MAX = 2**31 - 1

_FIRST_ID = 10**9

EDGE_CASE_LINES = (
    "",
    " \t\r",
    "," * 41,
    "," * 42,
    record_line().rpartition(",")[0],
    record_line().rsplit(",", 2)[0],
    record_line() + ",",
    record_line() + record_line(),
    f"\t {record_line()} \r",
    record_line().rpartition(",")[0] + " \r",
    record_line(duration="+7", src_bytes="-1", dst_bytes="007"),
    record_line(duration="#1", src_bytes=" 5 ", dst_bytes="\t5"),
    record_line(src_bytes=" 5 ", hot=" 1", serror_rate="0.5 "),
    record_line(duration="1.5", src_bytes="1e3", dst_bytes=".5", serror_rate="1e-2"),
    record_line(src_bytes=INT_MAX, dst_bytes=-INT_MAX - 1),
    record_line(src_bytes=INT_MAX + 1, hot=INT_MAX + 1),
    record_line(duration=2**40, dst_bytes=2**63, urgent=2**63),
    record_line(src_bytes="NaN", rerror_rate="NaN", same_srv_rate="Infinity"),
    record_line(dst_bytes="1e999", diff_srv_rate="1e999", srv_rerror_rate="1.5d"),
    record_line(src_bytes="١٢", land="0x1", count="?"),
    record_line(duration="", protocol_type="", label_name=""),
    record_line(service='say "hi" \\ to 100%0A\rof ünïcode ✓', flag=" SF "),
    record_line(service='"opened', label_name="normal."),
    record_line(service="x" * 70_000, label_name="Normal"),
)

EDGE_CASE_MESSAGES = (
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b"{}",
    b"not json",
    b"\xff\xfe",
    b'{"status": "init"}',
    b'{"status": "init", "other": null}',
    b'{"status": "done"}',
    message_bytes()[:-1],
    message_bytes() + b"x",
    message_bytes() + message_bytes(),
    message_bytes() + b"," + message_bytes(),
    message_bytes() + b"]",
    b"[" + message_bytes() + b"]",
    b" \n" + message_bytes(src_bytes=5) + b"\r\n",
    message_bytes().replace(b"http", b"ht\xc3p"),
    message_bytes().replace(b'"', b"'"),
    message_bytes().replace(b'"duration": 0', b'"duration": 01'),
    message_bytes().replace(b'"duration"', b'"Duration"'),
    message_bytes(src_bytes=7, label=1).replace(b" ", b""),
    message_bytes(src_bytes=INT_MAX, dst_bytes=-INT_MAX - 1, label=-1),
    message_bytes(src_bytes=INT_MAX + 1),
    message_bytes(duration=-(2**63), dst_bytes=2**63 - 1),
    message_bytes(src_bytes=2**63),
    message_bytes(src_bytes=2**40, dst_bytes="7"),
    message_bytes(src_bytes="200"),
    message_bytes(duration=1.0),
    message_bytes(duration=None, src_bytes=1.5),
    message_bytes(dst_bytes=True),
    message_bytes(dst_bytes=[1]),
    message_bytes(label=None, protocol_type=None),
    message_bytes(label="1", protocol_type=6),
    message_bytes(label=1.0, protocol_type=True),
    message_bytes(label=2**31, protocol_type=""),
    message_bytes(protocol_type=' TCP "é" \\', service="a,b:c}", extra={"duration": 9}),
    message_bytes(
        hot=3, land="+1", urgent=" 1", count="1.0", srv_count=str(2**31), logged_in=""
    ),
    message_bytes(
        serror_rate=0.25, rerror_rate="NaN", same_srv_rate="1e-1", diff_srv_rate="."
    ),
    message_bytes(
        serror_rate="9" * 400, rerror_rate="1.2.3", hot="1.", diff_srv_rate="1."
    ),
    b'{"label": 1, "dst_bytes": 0, "src_bytes": 0, "duration": 0}',
    b'{"inner": {"duration": 0, "src_bytes": 0, "dst_bytes": 0}}',
)


def _make_lines() -> list[dict]:
    return [
        {"line_id": _FIRST_ID + index, "sensor_id": index % 3 or None, "line": line}
        for index, line in enumerate(EDGE_CASE_LINES * 2)
    ]


def _make_messages() -> list[dict]:
    """Build duplicated (retried) messages with late events and offset gaps around a multiple of 2**14."""
    midnight_offset = datetime(2026, 3, 23, tzinfo=UTC) - START
    rows = []
    for index, value in enumerate(EDGE_CASE_MESSAGES * 2):
        case_index = index % len(EDGE_CASE_MESSAGES)
        sent_at = (
            at(hours=6 * (case_index % 7 - 3), microseconds=case_index % 3 - 1)
            + midnight_offset
        )
        rows.append(
            {
                "message_id": _FIRST_ID + index,
                "sensor_id": [None, 901, 902][case_index % 3],
            }
            | {
                "topic_partition": 90 + index % 2,
                "topic_offset": 2**14 - 9 + index**3 // 5 + index,
            }
            | {"sent_at": sent_at, "value": value}
        )
    return rows


def _make_records() -> list[dict]:
    zeros = dict.fromkeys(NUMERIC_FEATURES, 0)
    cases = [
        {},
        zeros,
        zeros
        | {"label_name": "normal", "serror_rate": float("nan"), "protocol_type": "TCP"},
        zeros
        | {"label_name": "normal ", "src_bytes": INT_MAX, "dst_bytes": -INT_MAX - 1},
        zeros | {"label_name": "", "src_bytes": -1, "service": "", "flag": "é"},
        zeros | {"label_name": "normal", "duration": None},
    ]
    rows = [
        case | {"dataset": dataset}
        for case in cases * 2
        for dataset in ("train", "test")
    ]
    rows.append(
        zeros | {"dataset": "test", "label_name": "unheard_of", "service": "unseen"}
    )
    return [row | {"record_id": _FIRST_ID + index} for index, row in enumerate(rows)]


def _make_blocked_predictions() -> list[dict]:
    """Build a multi-sensor flood of identical traffic, plus rows around the five-minute boundary."""
    flood_rows = [
        prediction(
            sensor_id=sensor, protocol_type=None, timestamp=at(hours=hour, seconds=-1)
        )
        for sensor in (901, 902, 903, None)
        for hour in (0, 1, 2, 4)
    ]
    time_offsets = [(0, 0), (5, -1), (5, 0), (10, 0), (15, 1)]
    boundary_rows = [
        prediction(
            1.0, sensor_id=904, timestamp=at(minutes=minutes, microseconds=micros)
        )
        for minutes, micros in time_offsets
    ]
    extreme_rows = [
        prediction(src_bytes=INT_MAX, dst_bytes=INT_MAX, label=None),
        prediction(src_bytes=-1, label=-1, protocol_type="é"),
        prediction(src_bytes=-1, label=0, protocol_type="e\u0301"),
        prediction(protocol_type=""),
    ]
    return flood_rows * 6 + boundary_rows + extreme_rows * 2


def _make_predictions() -> list[dict]:
    allowed = [
        prediction(
            score,
            sensor_id=904,
            label=label,
            timestamp=at(minutes=-1, microseconds=micros),
        )
        for score, label, micros in [
            (0.5, 0, 0),
            (0.0, 0, -1),
            (0.3, 1, 1500),
            (0.1, None, 0),
        ]
    ]
    misclassified = [
        prediction(0.2, src_bytes=77),
        prediction(0.8, src_bytes=78, label=0),
    ]
    replayed = [row | {"timestamp": at(days=9)} for row in misclassified]
    return _make_blocked_predictions() + allowed * 2 + replayed * 4


def _make_objects() -> list[dict]:
    sparse_vector = {"type": 0, "size": 3, "indices": [2], "values": [20.0]}
    rows = [
        prediction(timestamp=at(days=30), src_bytes=0, features=sparse_vector),
        prediction(timestamp=at(days=30), src_bytes=0, protocol_type=None),
        prediction(0.1, timestamp=at(days=30), sensor_id=None),
    ]
    table = make_arrow_table("stored_predictions", rows)
    ports = pa.array([80, 65535], "uint16")
    wrong_schema_table = pa.table({"Label": ["a", "b"], "day": [1, 1], "port": ports})
    valid_parquet = to_parquet_bytes(table)
    files = {
        "predictions/0 first.parquet": valid_parquet,
        "predictions/.hidden.parquet": valid_parquet,
        "predictions/_temporary/0/deep.parquet": valid_parquet,
        "predictions/day=1/[odd] é%20.parquet": to_parquet_bytes(
            table.select(range(10, -1, -1))
        ),
        "predictions/bare.parquet": to_parquet_bytes(table.select(["sensor_id"])),
        "predictions/foreign.parquet": to_parquet_bytes(wrong_schema_table),
        "predictions/timeless.parquet": to_parquet_bytes(
            table.drop_columns("timestamp")
        ),
        "predictions/no-rows.parquet": to_parquet_bytes(table.slice(0, 0)),
        "predictions/empty.parquet": b"",
        "predictions/cut.parquet": valid_parquet[:-20],
        "predictions/junk.parquet": b"PAR1 junk PAR1",
        "predictions/upper.PARQUET": valid_parquet,
        "predictions_old/other.parquet": valid_parquet,
    }
    sizes = {
        name: len(content) for name, content in files.items() if "hidden" not in name
    }
    sizes |= {
        "predictions/cut.parquet": len(valid_parquet),
        "predictions/gone.parquet": 5,
    }
    entries = [
        {"path": f"s3a://old/{name}", "size": size, "action": "add"}
        for name, size in sizes.items()
    ]
    entries.append(
        {"path": "s3a://old/predictions/bare.parquet", "size": 1, "action": "add"}
    )
    entries.append(
        {"path": "s3a://old/predictions/.hidden.parquet", "action": "delete"}
    )
    metadata_log = "\n".join(
        ["v1", *map(json.dumps, entries), '{"path": "s3a://old/predictions/ha']
    )
    files["predictions/_spark_metadata/99999"] = metadata_log.encode()
    files["predictions/"] = b""
    return [
        {"object_name": name, "modified_at": START, "content": content}
        for name, content in files.items()
    ]


def get_edge_case_rows(table_name: str) -> list[dict]:
    """Return the edge-case rows for the given table."""
    factories = {
        "training_lines": _make_lines,
        "capture_lines": _make_lines,
        "connection_records": _make_records,
        "traffic_messages": _make_messages,
        "stored_predictions": _make_predictions,
        "quarantine_log": lambda: _make_blocked_predictions()[30:]
        + [prediction(sensor_id=905)],
        "store_objects": _make_objects,
    }
    return factories.get(table_name, list)()
