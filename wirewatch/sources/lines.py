"""Connection records in text files: one record per line, with no header or quoting.

Records have no key, so each line may be prefixed with integer *tags*, such as a line number and
a sensor ID. Readers return the tags as columns alongside the record.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    replace,
    size,
    split,
    url_decode,
    when,
)

from wirewatch.operators.frames import evaluate_once
from wirewatch.schemas import RECORD_COLUMNS

# Percent-encode line breaks, plus the two characters that URL decoding treats specially.
_ESCAPES = {"%": "%25", "+": "%2B", "\n": "%0A", "\r": "%0D"}


def _escape_line_breaks(text: Column) -> Column:
    """Percent-encode line breaks, ``%`` and ``+``. Few lines need it, so a cheap check runs first."""
    escaped = text
    for character, escape_sequence in _ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape_sequence))
    return when(reduce(or_, map(text.contains, _ESCAPES)), escaped).otherwise(text)


@dataclass(frozen=True)
class LineFiles:
    """The text files at ``path``, whose lines start with the given tags."""

    path: str
    tags: Sequence[str] = ()
    is_escaped: bool = False

    @classmethod
    def export(cls, lines_df: DataFrame, path: str) -> "LineFiles":
        """Write the ``line`` column as text files, escaping line breaks. Other columns become tags."""
        tags = tuple(name for name in lines_df.columns if name != "line")
        tag_cols = [coalesce(col(tag).cast("string"), lit("")) for tag in tags]
        lines_df.select(
            concat_ws(",", *tag_cols, _escape_line_breaks(col("line")))
        ).write.text(path)
        return cls(path, tags, is_escaped=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each line into its tag columns and a ``line`` column with the remaining text."""
        return self._untag(spark.read.text(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Like :meth:`read`, but return a streaming DataFrame that picks up new files."""
        return self._untag(spark.readStream.text(self.path))

    def read_csv(self, spark: SparkSession) -> DataFrame:
        """Read the files as headerless CSV, and name the 43 columns by position.

        Lines with the wrong field count are dropped. Fields are untrimmed strings, or null if empty.
        No field is quoted, so every comma is a delimiter. Spark's CSV parser is not used, as it fails
        on lines with too many fields and always treats some character as a quote.
        """
        num_fields = len(RECORD_COLUMNS)
        split_df = evaluate_once(
            self.read(spark), fields=split("line", ",", num_fields + 1)
        )
        field_exprs = (
            f"nullif(fields[{i}], '') AS {name}"
            for i, name in enumerate(RECORD_COLUMNS)
        )
        return split_df.where(size("fields") == num_fields).selectExpr(
            *self.tags, *field_exprs
        )

    def read_checked_csv(self, spark: SparkSession) -> DataFrame:
        """Like :meth:`read_csv`, but raise ``ValueError`` if non-empty input yields no records."""
        records_df = self.read_csv(spark)
        if records_df.isEmpty() and not self.read(spark).isEmpty():
            raise ValueError(f"no line in {self.path} has {len(RECORD_COLUMNS)} fields")
        return records_df

    def _untag(self, raw_df: DataFrame) -> DataFrame:
        split_df = raw_df.select(split("value", ",", len(self.tags) + 1).alias("parts"))
        tag_cols = [
            get("parts", i).try_cast("bigint").alias(tag)
            for i, tag in enumerate(self.tags)
        ]
        line = coalesce(get("parts", len(self.tags)), lit(""))
        if self.is_escaped:
            line = when(line.contains("%"), url_decode(line)).otherwise(line)
        return split_df.select(*tag_cols, line.alias("line"))
