"""Pure Python reference implementations of the row-level rules, used to verify Spark results."""

import json
import math
import re
from collections.abc import Iterable, Sequence

from wirewatch.schemas import (
    MESSAGE_KEYS,
    MODEL_FEATURES,
    RECORD_COLUMNS,
    TRAFFIC_TYPES,
)


def _int_or_none(value: object, bits: int) -> int | None:
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def decode(value: bytes | None) -> dict:
    """Parse the five fields used by the detector from a JSON message."""
    try:
        payload = json.loads(
            (value or b"").decode(), parse_constant=_reject_json_constant
        )
    except ValueError:
        payload = None
    payload = payload if isinstance(payload, dict) else {}
    fields = {name: _int_or_none(payload.get(name), 32) for name in TRAFFIC_TYPES}
    protocol = payload.get("protocol_type")
    if protocol is not None and not isinstance(protocol, str):
        protocol = json.dumps(protocol, separators=(",", ":"))
    return fields | {"protocol_type": protocol}


def scorable(messages: Iterable[dict]) -> list[dict]:
    """Add decoded fields to each message and return those with no null model features."""
    decoded = (row | decode(row["value"]) for row in messages)
    return [row for row in decoded if None not in features_of(row)]


def expected_message(line: str) -> dict | None:
    """Return the non-null message fields for a captured line, or None if the line is dropped."""
    fields = line.strip().split(",")
    if len(fields) < len(MESSAGE_KEYS):
        return None
    payload = dict(zip(MESSAGE_KEYS, fields))
    payload["label"] = int(payload["label"] != "normal")
    for name in MODEL_FEATURES:
        is_integer = re.fullmatch(" *[+-]?[0-9]+ *", payload[name])
        payload[name] = _int_or_none(int(payload[name]), 64) if is_integer else None
    return {name: value for name, value in payload.items() if value is not None}


def parse_training_example(line: str) -> dict | None:
    """Return the features and label of a training line, or None if it is invalid."""
    fields = line.split(",")
    if len(fields) != len(RECORD_COLUMNS):
        return None
    record = dict(zip(RECORD_COLUMNS, fields))
    if not all(re.fullmatch("[-+.0-9eE]+", text) for text in features_of(record)):
        return None
    example = {name: float(record[name]) for name in MODEL_FEATURES} | {
        "label": get_label(record)
    }
    return example if all(map(math.isfinite, example.values())) else None


def get_label(record: dict) -> int:
    """Return 0 if the record's ``label_name`` is "normal", otherwise 1."""
    return int(record["label_name"] != "normal")


def features_of(row: dict) -> tuple:
    """Return the row's three model feature values."""
    return tuple(row[name] for name in MODEL_FEATURES)


def filter_complete_records(records: Iterable[dict], dataset: str) -> list[dict]:
    """Return a dataset's records with no null model features, adding the binary label."""
    dataset_rows = (row for row in records if row["dataset"] == dataset)
    return [
        row | {"label": get_label(row)}
        for row in dataset_rows
        if None not in features_of(row)
    ]


def accuracy(rows: Sequence[dict], prediction_col: str = "prediction") -> float:
    """Return the fraction of rows whose label equals the prediction."""
    return sum(row["label"] == row[prediction_col] for row in rows) / len(rows)
