"""Strict parsing of JSON from untrusted producers."""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    split,
    substring_index,
    try_validate_utf8,
    when,
)

from wirewatch.schemas import to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated so that a producer cannot forge the end-of-message sentinel.
_END_SENTINEL = secrets.token_hex(8)

# Regex patterns for JSON values that contain no commas, colons, braces or escapes.
BARE_INTEGER = r"-?(?:0|[1-9]\d*)"
QUOTED_NUMBER = r'"[\d.]*"'
QUOTED_WORD = r'"\w*"'


def matches_layout(text: Column, layout: Mapping[str, str]) -> Column:
    """Check that text is a JSON object with exactly the given keys and value patterns, in order.

    Accepts either one space after every comma and colon (Python's JSON format) or no spaces
    (Spark's).
    """
    patterns = (
        f",{space}".join(f'"{key}":{space}{value}' for key, value in layout.items())
        for space in (" ", "")
    )
    return text.rlike(rf"\A\{{(?:{'|'.join(patterns)})\}}\z")


def extract_leading_and_last_members(text: Column, num_leading: int) -> Column:
    """Return the first ``num_leading`` and the last member of a fixed-layout object, as text."""
    head = substring_index(text, ",", num_leading)
    tail = substring_index(text, ",", -1)
    return split(concat_ws(",", head, tail), ",")


def member_value_sql(member_sql: str, quoted: bool) -> str:
    """Build a SQL expression that extracts the value text from a ``"key": value`` member."""
    if quoted:
        return f"""substring_index(substring_index({member_sql}, '"', -2), '"', 1)"""
    return f"substring_index(substring_index({member_sql}, ':', -1), '}}', 1)"


def parse_with_sentinel(value: Column, field_types: Mapping[str, str]) -> Column:
    """Parse the top-level keys in ``field_types`` from bytes, for :func:`extract_single_object`.

    ``from_json`` stops after the first JSON value and ignores trailing content. To detect that,
    the payload is wrapped in an array that ends with a sentinel. The sentinel is the second
    element only if the payload contains exactly one value.
    """
    text = try_validate_utf8(value.cast("string"))
    array = concat(lit("["), text, lit(f',{{"_end":"{_END_SENTINEL}"}}]'))
    return from_json(
        array,
        f"array<struct<{to_ddl(field_types)}, _end string>>",
        _STRICT_JSON_OPTIONS,
    )


def extract_single_object(parsed: Column) -> Column:
    """Return the parsed object, or null if the payload was not exactly one UTF-8 JSON object."""
    return when(get(parsed, 1)["_end"] == _END_SENTINEL, get(parsed, 0))


def json_integer(value: Column, data_type: str) -> Column:
    """Cast a JSON integer variant to ``data_type``; overflow, ``"7"`` and ``7.0`` return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def is_missing_or_null(value: Column) -> Column:
    """Check whether a variant represents a missing key or JSON ``null``."""
    return value.isNull() | is_variant_null(value)


def is_json_string(value: Column) -> Column:
    """Check whether a variant contains a JSON string."""
    return schema_of_variant(value) == "STRING"
