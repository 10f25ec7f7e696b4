"""The layout of a connection record and the schemas of the tables built around it."""

from collections.abc import Mapping

# The 41 features of a connection record, in the order of the NSL-KDD data set.
FEATURES = tuple("""
    duration protocol_type service flag src_bytes dst_bytes
    land wrong_fragment urgent hot num_failed_logins logged_in num_compromised root_shell
    su_attempted num_root num_file_creations num_shells num_access_files num_outbound_cmds
    is_host_login is_guest_login
    count srv_count serror_rate srv_serror_rate rerror_rate srv_rerror_rate same_srv_rate
    diff_srv_rate srv_diff_host_rate
    dst_host_count dst_host_srv_count dst_host_same_srv_rate dst_host_diff_srv_rate
    dst_host_same_src_port_rate dst_host_srv_diff_host_rate dst_host_serror_rate
    dst_host_srv_serror_rate dst_host_rerror_rate dst_host_srv_rerror_rate
    """.split())
TEXT_FEATURES = ("protocol_type", "service", "flag")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)

# What the live detector looks at, in the order of its feature vector.
MODEL_FEATURES = ("duration", "src_bytes", "dst_bytes")

# The fields of a training line, and the keys of a message on the topic.
RECORD_COLUMNS = (*FEATURES, "label_name", "difficulty")
MESSAGE_KEYS = (*FEATURES, "label")

# Connections have no identity. Reports tell them apart by this shape.
SIGNATURE_COLUMNS = ("protocol_type", *MODEL_FEATURES)

# The five fields that the detector takes from a message.
TRAFFIC_TYPES = {
    "duration": "int",
    "protocol_type": "string",
    "src_bytes": "int",
    "dst_bytes": "int",
    "label": "int",
}


def column_type(name: str) -> str:
    """Return the declared type of a record field. Byte counts take 64 bits."""
    if name in TEXT_FEATURES or name == "label_name":
        return "string"
    if name.endswith("_rate"):
        return "double"
    return "bigint" if name.endswith("_bytes") else "int"


def to_ddl(types: Mapping[str, str]) -> str:
    """Spell a mapping from column name to type as a schema string."""
    return ", ".join(f"{name} {kind}" for name, kind in types.items())


# How MLlib lays a vector out in Parquet.
VECTOR_TYPE = (
    "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
)

PREDICTION_TYPES = {
    "sensor_id": "bigint",
    **TRAFFIC_TYPES,
    "timestamp": "timestamp",
    "features": VECTOR_TYPE,
    "raw_prediction": VECTOR_TYPE,
    "probability": VECTOR_TYPE,
    "prediction": "double",
}
PREDICTION_SCHEMA = to_ddl(PREDICTION_TYPES)

TOPIC_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, sent_at timestamp, value binary"
)

FOREST_NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left_child int, right_child int, "
    "normal_weight double, attack_weight double"
)

_LOADED_RECORD_SCHEMA = to_ddl(
    {name: TRAFFIC_TYPES.get(name, column_type(name)) for name in RECORD_COLUMNS}
)

TABLE_SCHEMAS = {
    "training_lines": "line_id bigint, line string",
    "capture_lines": "line_id bigint, sensor_id bigint, line string",
    "connection_records": f"record_id bigint, dataset string, {_LOADED_RECORD_SCHEMA}",
    "traffic_messages": f"message_id bigint, sensor_id bigint, {TOPIC_SCHEMA}",
    "saved_forests": f"model_name string, saved_at timestamp, nodes array<struct<{FOREST_NODE_SCHEMA}>>",
    "stored_predictions": PREDICTION_SCHEMA,
    "quarantine_log": PREDICTION_SCHEMA,
    "store_objects": "object_name string, modified_at timestamp, content binary",
}
