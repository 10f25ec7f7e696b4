"""Helpers to build test rows for the detector's tables and write them without Spark."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wirewatch.schemas import (
    FEATURES,
    MODEL_FEATURES,
    RECORD_COLUMNS,
    TRAFFIC_TYPES,
    column_type,
)
from wirewatch.sources.tables import table_path

START = datetime(2026, 3, 10, tzinfo=UTC)

_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIMESTAMP = pa.timestamp("us", "UTC")
_PRIMITIVE_TYPES = {"int": _INT, "double": _DOUBLE, "string": _TEXT}
_VECTOR = pa.struct(
    {
        "type": pa.int8(),
        "size": _INT,
        "indices": pa.list_(_INT),
        "values": pa.list_(_DOUBLE),
    }
)
_NODE = pa.struct(
    {"tree": _INT, "node": _INT, "feature": _INT, "threshold": _DOUBLE}
    | {
        "left_child": _INT,
        "right_child": _INT,
        "normal_weight": _DOUBLE,
        "attack_weight": _DOUBLE,
    }
)
_PREDICTION_COLUMNS = (
    {"sensor_id": _LONG}
    | {name: _PRIMITIVE_TYPES[dtype] for name, dtype in TRAFFIC_TYPES.items()}
    | {
        "timestamp": _TIMESTAMP,
        "features": _VECTOR,
        "raw_prediction": _VECTOR,
        "probability": _VECTOR,
    }
    | {"prediction": _DOUBLE}
)
_TABLE_SCHEMAS = {
    "training_lines": {"line_id": _LONG, "line": _TEXT},
    "capture_lines": {"line_id": _LONG, "sensor_id": _LONG, "line": _TEXT},
    "connection_records": {"record_id": _LONG, "dataset": _TEXT}
    | {
        name: _PRIMITIVE_TYPES[TRAFFIC_TYPES.get(name, column_type(name))]
        for name in RECORD_COLUMNS
    },
    "traffic_messages": {
        "message_id": _LONG,
        "sensor_id": _LONG,
        "topic_partition": _LONG,
    }
    | {"topic_offset": _LONG, "sent_at": _TIMESTAMP, "value": pa.binary()},
    "saved_forests": {
        "model_name": _TEXT,
        "saved_at": _TIMESTAMP,
        "nodes": pa.list_(_NODE),
    },
    "stored_predictions": _PREDICTION_COLUMNS,
    "quarantine_log": _PREDICTION_COLUMNS,
    "store_objects": {
        "object_name": _TEXT,
        "modified_at": _TIMESTAMP,
        "content": pa.binary(),
    },
}


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``START``, such as ``at(minutes=5)``."""
    return START + timedelta(**offset)


def _default_fields() -> dict[str, str]:
    zeros = {name: "0.00" if name.endswith("_rate") else "0" for name in FEATURES}
    return zeros | {"protocol_type": "tcp", "service": "http", "flag": "SF"}


def record_line(**overrides: object) -> str:
    """Build a 43-field CSV line from normal-traffic defaults and the given overrides."""
    defaults = _default_fields() | {"label_name": "normal", "difficulty": "20"}
    return ",".join(map(str, (defaults | overrides).values()))


def message_bytes(**overrides: object) -> bytes:
    """Serialize a message in the publisher's JSON format, applying the given field overrides."""
    defaults = _default_fields() | dict.fromkeys((*MODEL_FEATURES, "label"), 0)
    return json.dumps(defaults | overrides).encode()


def make_dense_vector(*values: float) -> dict:
    """Return a dense vector in its stored struct representation."""
    return {
        "type": 1,
        "size": None,
        "indices": None,
        "values": [float(v) for v in values],
    }


def prediction(score: float = 0.9, **overrides: object) -> dict:
    """Build a stored prediction row with vectors and predicted class consistent with ``score``."""
    row = {
        "sensor_id": 1,
        "duration": 0,
        "protocol_type": "tcp",
        "src_bytes": 10,
        "dst_bytes": 20,
    }
    row |= {
        "label": 1,
        "timestamp": START,
        "prediction": float(score > 0.5),
    } | overrides
    vectors = {
        "features": make_dense_vector(*(row[name] for name in MODEL_FEATURES)),
        "raw_prediction": make_dense_vector(10 - 10 * score, 10 * score),
        "probability": make_dense_vector(1 - score, score),
    }
    return vectors | row


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), pa.schema(_TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the given table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize an Arrow table to Parquet bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    return sink.getvalue().to_pybytes()


def write_table(data_dir: str | Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table in ``data_dir`` as a single Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / temp_path.name.lstrip("."))


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read all rows from a table in ``data_dir``."""
    return pq.read_table(table_path(str(data_dir), table_name)).to_pylist()
