"""Parse raw text lines into typed, labelled connection records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    exists,
    format_string,
    get,
    lit,
    octet_length,
    posexplode,
    raise_error,
    replace,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from wirewatch.functions import numbers
from wirewatch.functions.verdicts import binary_label
from wirewatch.operators.frames import evaluate_once
from wirewatch.schemas import MESSAGE_KEYS, MODEL_FEATURES, RECORD_COLUMNS, column_type

_WHITESPACE = " \t\n\v\f\r"

# Ordered from narrowest to widest.
_CANDIDATE_TYPES = ("int", "bigint", "double", "string")


def with_label(records: DataFrame, source_col: str = "label_name") -> DataFrame:
    """Set ``label`` to 0 for normal records and to 1 for all others."""
    return records.withColumn("label", binary_label(col(source_col)))


def drop_incomplete(
    records: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Drop rows where any feature is null or NaN. Other columns may be null."""
    dtypes = dict(records.dtypes)
    # Unlike dropna, IS NOT NULL predicates are pushed down to Parquet.
    not_null = [f"{name} IS NOT NULL" for name in features]
    not_nan = [
        f"NOT isnan({name})" for name in features if dtypes[name] in ("float", "double")
    ]
    return records.where(" AND ".join(not_null + not_nan))


def split_lines(lines: DataFrame) -> DataFrame:
    """Replace each captured ``line`` with a ``fields`` array.

    Lines are trimmed and split on every comma. Quoting is not supported and empty fields are kept.
    """
    fields = split(btrim("line", lit(_WHITESPACE)), ",", -1)
    return evaluate_once(lines, fields=fields).drop("line")


def drop_short_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with fewer ``fields`` than the message schema requires."""
    return lines.where(size("fields") >= len(MESSAGE_KEYS))


def extract_message_fields(lines: DataFrame) -> DataFrame:
    """Expand ``fields`` into string columns for the 41 features and ``label``, dropping any extras."""
    field_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(MESSAGE_KEYS)
    )
    return lines.selectExpr("*", *field_exprs).drop("fields")


def cast_model_features(records: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the three model features from string to bigint, allowing padding.

    Invalid values become null so that one bad line does not stop the feed. With ``strict``, they
    raise an error instead.
    """

    def parse_feature(name: str) -> Column:
        value = numbers.parse_integer(name, "bigint", numbers.PADDED_INTEGER_PATTERN)
        if strict:
            error_message = format_string(f"{name} is not an integer: '%s'", name)
            return coalesce(value, raise_error(error_message))
        return value

    return records.withColumns({name: parse_feature(name) for name in MODEL_FEATURES})


def parse_captured_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse captured lines into labelled records for publishing."""
    records = extract_message_fields(drop_short_lines(split_lines(lines)))
    return with_label(cast_model_features(records, strict), "label")


def count_capture_outcomes(lines: DataFrame) -> DataFrame:
    """Count captured lines by sensor and ingestion outcome."""
    raw_values = array(
        *(get("fields", MESSAGE_KEYS.index(name)) for name in MODEL_FEATURES)
    )
    outcome = (
        when(col("fields") == array(lit("")), "blank")
        .when(size("fields") < len(MESSAGE_KEYS), "short")
        .when(
            exists(raw_values, lambda x: ~x.rlike(numbers.PADDED_INTEGER_PATTERN)),
            "bad_number",
        )
        .when(exists(raw_values, lambda x: x.try_cast("int").isNull()), "oversized")
        .otherwise("accepted")
    )
    sensor_total = F.sum("line_count").over(Window.partitionBy("sensor_id"))
    return (
        split_lines(lines)
        .groupBy("sensor_id", outcome.alias("outcome"))
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
        .withColumn("share", col("line_count") / sensor_total)
    )


def cast_record_columns(
    raw_df: DataFrame, dtypes: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast the training CSV's string columns to ``dtypes``, defaulting to their declared types.

    A value that fails to parse becomes null without affecting the rest of its row.
    """
    dtypes = dtypes or {name: column_type(name) for name in RECORD_COLUMNS}
    return raw_df.withColumns(
        {name: numbers.parse_as(name, dtype) for name, dtype in dtypes.items()}
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return training lines with the wrong number of fields, along with their ``field_count``."""
    comma_count = octet_length("line") - octet_length(replace("line", lit(",")))
    counted_df = lines.withColumn("field_count", comma_count + 1)
    return counted_df.where(col("field_count") != len(RECORD_COLUMNS))


def training_examples(raw_df: DataFrame) -> DataFrame:
    """Return the model features, as doubles, and the label for every valid training row."""
    metadata_cols = [name for name in raw_df.columns if name not in RECORD_COLUMNS]
    features = struct(
        *(numbers.parse_finite(name).alias(name) for name in MODEL_FEATURES)
    )
    parsed_df = evaluate_once(with_label(raw_df), _features=features)
    return drop_incomplete(parsed_df.select(*metadata_cols, "_features.*", "label"))


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of the training CSV.

    Values are highly repetitive, so they are grouped first and each distinct value is checked once.
    """
    text = col("text")
    is_integer = text.rlike(numbers.INTEGER_PATTERN)
    type_index = (
        when(text.isNull(), None)
        .when(
            is_integer & text.try_cast("int").isNotNull(), _CANDIDATE_TYPES.index("int")
        )
        .when(
            is_integer & text.try_cast("bigint").isNotNull(),
            _CANDIDATE_TYPES.index("bigint"),
        )
        .when(
            text.rlike(numbers.DECIMAL_PATTERN) | (text == "NaN"),
            _CANDIDATE_TYPES.index("double"),
        )
        .otherwise(_CANDIDATE_TYPES.index("string"))
    )
    column_stats = (
        raw_df.select(posexplode(array(*RECORD_COLUMNS)).alias("position", "text"))
        .groupBy("position", "text")
        .agg(count_if(text.isNull()).alias("null_count"))
        .groupBy("position")
        .agg(F.sum("null_count").alias("null_count"), F.max(type_index).alias("width"))
    )
    column_positions = raw_df.sparkSession.tvf.posexplode(lit(list(RECORD_COLUMNS)))
    inferred_type = coalesce(get(lit(list(_CANDIDATE_TYPES)), "width"), lit("string"))
    return (
        column_positions.toDF("position", "column_name")
        .join(column_stats, "position", "left")
        .select(
            "position",
            "column_name",
            zeroifnull("null_count").alias("null_count"),
            inferred_type.alias("inferred_type"),
        )
    )


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast the training CSV to its inferred schema, at the cost of an extra pass over the data."""
    inferred_types = infer_column_types(raw_df).select("column_name", "inferred_type")
    return cast_record_columns(raw_df, dict(inferred_types.collect()))
