"""Tests for reading and writing records in text files. All malformed lines are synthetic."""

import pytest

from tests.support import odd_rows
from tests.support.compare import assert_same_rows, to_dicts, to_sorted_tuples
from tests.support.tables import make_df, read_rows, record_line, write_table
from wirewatch.models.training import train_from_csv
from wirewatch.plans.ingest.jobs import load_training_csv
from wirewatch.plans.steps.jobs import name_columns, scan_training_csv
from wirewatch.sources.lines import LineFiles
from wirewatch.sources.versions import OverwriteTable


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    lines = [*odd_rows.EDGE_CASE_LINES, "two\nlines", "%25%0A% +é", "\r\n"]
    rows = [
        {"line_id": index, "sensor_id": index % 2 or None, "line": line}
        for index, line in enumerate(lines)
    ]
    files = LineFiles.export(make_df(spark, "capture_lines", rows), f"{tmp_path}/lines")
    assert_same_rows(files.read(spark), rows)


def test_plain_csv_files_are_read_verbatim(spark, tmp_path):
    lines = [
        record_line(service="100%25"),
        "",
        "short,line",
        record_line(flag='"S', difficulty=3),
    ]
    (tmp_path / "train.txt").write_bytes("\r\n".join(lines).encode())
    csv_df = LineFiles(str(tmp_path)).read_csv(spark)
    expected = [("100%25", "SF", "20"), ("http", '"S', "3")]
    assert to_sorted_tuples(csv_df, "service", "flag", "difficulty") == expected
    assert csv_df.count() == 2


def test_each_line_is_either_loaded_or_rejected(spark, odd_dir, tmp_path):
    loaded_df = load_training_csv(spark, odd_dir, str(tmp_path)).select("line_id")
    rejected_df = (
        OverwriteTable(spark, f"{tmp_path}/rejected_lines").read().select("line_id")
    )
    lines = read_rows(odd_dir, "training_lines")
    assert to_sorted_tuples(loaded_df.union(rejected_df)) == to_sorted_tuples(
        lines, "line_id"
    )


def test_load_rejects_oversized_line_and_preserves_special_characters(spark, tmp_path):
    lines = ["0," * 30_000, record_line(service="\0a\0", flag="\\")]
    write_table(
        tmp_path, "training_lines", [{"line_id": 1, "line": line} for line in lines]
    )
    loaded_df = load_training_csv(spark, str(tmp_path), f"{tmp_path}/out")
    assert to_sorted_tuples(loaded_df, "service", "flag") == [("\0a\0", "\\")]
    rejected_df = OverwriteTable(spark, f"{tmp_path}/out/rejected_lines").read()
    assert to_sorted_tuples(rejected_df, "field_count") == [(30_001,)]


def test_name_columns_raises_on_wrong_field_count(spark, tmp_path):
    write_table(
        tmp_path, "training_lines", [{"line_id": 1, "line": "0," * 41 + "normal"}]
    )
    with pytest.raises(ValueError, match="43 fields"):
        name_columns(spark, str(tmp_path))


def test_single_mismatched_value_widens_inferred_type(spark, tmp_path):
    lines = [
        record_line(),
        record_line(src_bytes=2**31, hot="0.5", land="?", urgent=""),
    ]
    rows = [{"line_id": index, "line": line} for index, line in enumerate(lines)]
    write_table(tmp_path, "training_lines", rows)
    columns = ("duration", "src_bytes", "hot", "land", "urgent")
    typed_df = (
        scan_training_csv(spark, str(tmp_path)).orderBy("line_id").select(*columns)
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "int",
    ]
    assert list(to_dicts(typed_df)[1].values()) == [0, 2**31, 0.5, "?", None]


@pytest.mark.parametrize(
    "line, complaint",
    [("a,b,c", "has 43 fields"), (record_line(duration="?"), "no usable")],
)
def test_training_without_valid_rows_raises_descriptive_error(
    spark, tmp_path, line, complaint
):
    (tmp_path / "train.txt").write_text(line)
    with pytest.raises(ValueError, match=complaint):
        train_from_csv(spark, LineFiles(f"{tmp_path}/train.txt"), f"{tmp_path}/model")
