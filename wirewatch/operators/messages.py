"""Encode and decode JSON messages. These operators never fail on a malformed message.

Decoding is the main cost of every job that reads the topic. Nearly all messages match the
publisher's exact layout, and a fast path matches and splits those in about half the time of a
strict JSON parse. The rest fall back to the parser; both paths produce the same values.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    current_timestamp,
    from_json,
    isnull,
    json_object_keys,
    length,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from wirewatch.functions import json_values, numbers
from wirewatch.operators.frames import evaluate_once
from wirewatch.schemas import (
    FEATURES,
    MESSAGE_KEYS,
    MODEL_FEATURES,
    TEXT_FEATURES,
    TRAFFIC_TYPES,
    column_type,
    to_ddl,
)

# The detector's field types, with model features widened to bigint for transfers over 2 GiB.
WIDE_TRAFFIC_TYPES = TRAFFIC_TYPES | dict.fromkeys(MODEL_FEATURES, "bigint")

# The keys that are sent as JSON integers. All others are sent as strings.
INTEGER_KEYS = (*MODEL_FEATURES, "label")

_EXPECTED_JSON_LAYOUT = (
    dict.fromkeys(MESSAGE_KEYS, json_values.QUOTED_NUMBER)
    | dict.fromkeys(TEXT_FEATURES, json_values.QUOTED_WORD)
    | dict.fromkeys(INTEGER_KEYS, json_values.BARE_INTEGER)
)


def encode_messages(
    records: DataFrame, keys: Sequence[str] = MESSAGE_KEYS
) -> DataFrame:
    """Replace the ``keys`` columns with a UTF-8 JSON object in ``value``, omitting null fields."""
    return records.withColumn("value", to_json(struct(*keys)).cast("binary")).drop(
        *keys
    )


def message_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``value``, used to compare messages."""
    return unhex(sha2("value", 256))


def _with_parsed_json(
    messages: DataFrame, json_col: str, keys: Iterable[str]
) -> DataFrame:
    """Parse a binary column once into the struct ``_object``, or null if not a single JSON object.

    Integer keys are parsed as variants, so a type mismatch does not affect other fields and a
    duplicate key resolves to its last value regardless of type.
    """
    field_types = {
        name: "variant" if name in INTEGER_KEYS else "string" for name in keys
    }
    parsed = evaluate_once(
        messages, _object=json_values.parse_with_sentinel(col(json_col), field_types)
    )
    return parsed.withColumn(
        "_object", json_values.extract_single_object(col("_object"))
    )


def _json_field(name: str) -> Column:
    return col(f"_object.{name}")


def decode_messages(
    messages: DataFrame, field_types: Mapping[str, str] = TRAFFIC_TYPES
) -> DataFrame:
    """Decode each message key in ``field_types`` into a column of the given type.

    Integer keys accept only in-range JSON integers. Other keys are cast from the text of their JSON
    value. All decoded columns are null unless ``value`` is one complete UTF-8 JSON object.
    """
    text = col("value").cast("string")
    num_leading = 1 + max(
        (FEATURES.index(name) for name in field_types if name != "label"), default=0
    )
    fast_path_keys = (*FEATURES[:num_leading], "label")
    members = json_values.extract_leading_and_last_members(text, num_leading)
    has_expected_layout = json_values.matches_layout(text, _EXPECTED_JSON_LAYOUT)
    with_fast_path = evaluate_once(messages, _usual=when(has_expected_layout, members))
    with_fallback = with_fast_path.withColumn(
        "_odd", when(isnull("_usual"), col("value"))
    )

    def decode_field(name: str, data_type: str) -> Column:
        is_text = name not in INTEGER_KEYS
        fast_path_sql = json_values.member_value_sql(
            f"_usual[{fast_path_keys.index(name)}]", quoted=is_text
        )
        if is_text:
            fallback_value = numbers.parse_as(f"_object.{name}", data_type)
        else:
            fallback_value = json_values.json_integer(_json_field(name), data_type)
        return coalesce(
            numbers.cast_validated(fast_path_sql, data_type), fallback_value
        )

    fields = {
        name: decode_field(name, data_type) for name, data_type in field_types.items()
    }
    decoded = evaluate_once(
        _with_parsed_json(with_fallback, "_odd", field_types), **fields
    )
    return decoded.drop("_usual", "_odd", "_object")


def is_scorable() -> Column:
    """Return whether all model features of a decoded message are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in MODEL_FEATURES))


def decode_scorable_traffic(
    messages: DataFrame, field_types: Mapping[str, str] = TRAFFIC_TYPES
) -> DataFrame:
    """Decode the messages that the detector can score, and drop the raw ``value`` column."""
    return decode_messages(messages, field_types).where(is_scorable()).drop("value")


def decode_oversized_traffic(messages: DataFrame) -> DataFrame:
    """Decode the messages that are rejected only because a feature overflows a 32-bit integer."""
    has_overflow = reduce(
        or_, (col(name).try_cast("int").isNull() for name in MODEL_FEATURES)
    )
    return decode_scorable_traffic(messages, WIDE_TRAFFIC_TYPES).where(has_overflow)


def with_ingest_timestamp(
    traffic: DataFrame, ingest_time: Column | None = None
) -> DataFrame:
    """Add the processing time as ``timestamp``. All rows in a micro-batch share the same value."""
    return traffic.withColumn(
        "timestamp", current_timestamp() if ingest_time is None else ingest_time
    )


def decode_full_records(messages: DataFrame) -> DataFrame:
    """Decode all 42 fields into typed columns, dropping messages where every field is null."""
    records = decode_messages(
        messages, {name: column_type(name) for name in MESSAGE_KEYS}
    )
    return records.drop("value").dropna(how="all", subset=MESSAGE_KEYS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that the detector cannot score, each with a rejection ``reason``."""
    feature_types = {name: TRAFFIC_TYPES[name] for name in MODEL_FEATURES}
    rejected = (
        decode_messages(messages, feature_types)
        .where(~is_scorable())
        .drop(*feature_types)
    )

    # Reparse only the few rejected messages, to get their keys and the raw text of oversized numbers.
    text = col("value").cast("string")
    has_one_key = size(array_distinct(json_object_keys(text))) == 1
    raw_values = from_json(text, to_ddl(dict.fromkeys(feature_types, "string")))
    missing_checks = (
        json_values.is_missing_or_null(_json_field(name)) for name in feature_types
    )
    non_integer_checks = (
        json_values.is_json_string(_json_field(name))
        | ~raw_values[name].rlike(numbers.INTEGER_PATTERN)
        for name in feature_types
    )
    reason = (
        when(zeroifnull(length("value")) == 0, "empty")
        .when(col("_object").isNull(), "malformed")
        .when((_json_field("status") == "init") & has_one_key, "control")
        .when(reduce(or_, missing_checks), "missing_feature")
        .when(reduce(or_, non_integer_checks), "wrong_type")
        .otherwise("oversized")
    )
    parsed = _with_parsed_json(rejected, "value", [*feature_types, "status"])
    return parsed.withColumn("reason", reason).drop("_object")
