"""Strict number parsing and safe arithmetic.

Spark's casts accept padding, ``1.5d`` and ``Infinity``, so text is validated with a regex before
casting. The parsers take SQL expressions, such as column names: a record has 39 numeric fields, and
building that many expressions with the Column API takes longer than running them on a small batch.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    greatest,
    lit,
    log1p,
    nanvl,
    pmod,
    try_divide,
)

INTEGER_PATTERN = r"\A[+-]?\d+\z"
PADDED_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_integer(
    expr: str, data_type: str = "int", pattern: str = INTEGER_PATTERN
) -> Column:
    """Parse an optionally signed integer as ``data_type``; return null if invalid or too large."""
    return F.expr(
        f"CASE WHEN {expr} RLIKE r'{pattern}' THEN try_cast({expr} AS {data_type}) END"
    )


def parse_finite(expr: str) -> Column:
    """Parse a decimal number as a finite double; anything else, including ``NaN``, returns null."""
    number = f"try_cast({expr} AS double)"
    is_finite = f"{expr} RLIKE r'{DECIMAL_PATTERN}' AND abs({number}) < double('inf')"
    return F.expr(f"CASE WHEN {is_finite} THEN {number} END")


def parse_as(expr: str, data_type: str) -> Column:
    """Parse text as ``string``, ``double`` or an integer type; invalid input returns null."""
    if data_type == "string":
        return F.expr(expr)
    return (
        parse_finite(expr) if data_type == "double" else parse_integer(expr, data_type)
    )


def cast_validated(expr: str, data_type: str) -> Column:
    """Cast text whose format is already validated. A faster alternative to :func:`parse_as`."""
    value = f"try_cast({expr} AS {data_type})"
    return F.expr(f"nullif({value}, double('inf'))" if data_type == "double" else value)


def nan_to_null(number: Column) -> Column:
    """Cast a number to double, replacing NaN with null."""
    return nanvl(number.cast("double"), lit(None).cast("double"))


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null where the denominator is 0."""
    return try_divide(numerator, denominator)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns from left to right, so that the floating-point result is deterministic."""
    return reduce(operator.add, columns)


def log_scale(value: Column) -> Column:
    """Return ``ln(1 + max(value, 0))`` to compress byte counts spanning 9 orders of magnitude."""
    return log1p(greatest(value.cast("double"), lit(0.0)))
