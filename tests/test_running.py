"""Tests for running aggregates and time series reports against a sequential reference."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_distinct, shiftright, spark_partition_id

from tests.support.compare import to_dicts, to_sorted_tuples
from tests.support.tables import at, prediction, write_table
from wirewatch.operators.frames import repeat_rows
from wirewatch.operators.running import exact_percentile, with_running_aggregates
from wirewatch.session import default_settings


def test_running_sums_carry_across_buckets_and_include_ties(spark):
    rng = random.Random(2)
    rows = [
        {
            "key": rng.choice([None, 1, 1, 2]),
            "place": rng.randrange(-50, 50),
            "n": n % 7 - 2,
        }
        for n in range(300)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    bucket = shiftright("place", 3)
    actual = to_dicts(
        with_running_aggregates(df, ["n"], keys=["key"], order=["place"], span=bucket)
    )
    assert len(actual) == len(rows)
    for row in actual:
        group_rows = [r for r in rows if r["key"] == row["key"]]
        assert row["n_overall"] == sum(r["n"] for r in group_rows)
        assert row["n_so_far"] == sum(
            r["n"] for r in group_rows if r["place"] <= row["place"]
        )


def test_running_sum_distributes_skewed_key_across_tasks(spark):
    df = spark.range(100_000).selectExpr("'hot' AS key", "id", "1 AS n")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sums_df = with_running_aggregates(
            df, ["n"], keys=["key"], order=["id"], span=shiftright("id", 10)
        )
        correct_counts_df = (
            sums_df.where("n_so_far = id + 1").groupBy(spark_partition_id()).count()
        )
        rows_per_task = [row["count"] for row in correct_counts_df.collect()]
    assert sum(rows_per_task) == 100_000 and max(rows_per_task) < 25_000


@pytest.mark.parametrize("percent, expected", [(50, 0.0), (95, 35.0), (100, 40.0)])
def test_percentile_is_exact_for_skewed_values(spark, percent, expected):
    df = spark.createDataFrame(
        pa.table({"value": [0.0] * 60 + [*map(float, range(1, 41))]})
    )
    assert exact_percentile(df, "value", percent) == expected


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    counts_df = spark.createDataFrame(
        pa.table({"kind": [1, 2, 3, 4], "n": [250_001, 1, 0, -5]})
    )
    repeated_df = repeat_rows(counts_df, "n").withColumn("task", spark_partition_id())
    per_kind_df = repeated_df.groupBy("kind").agg(
        count("*"), count_distinct("task") > 1
    )
    assert to_sorted_tuples(per_kind_df) == [(1, 250_001, True), (2, 1, False)]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write two days of data skewed to one sensor and one signature, with many tied timestamps."""
    rng = random.Random(3)
    rows = [
        prediction(
            rng.choice([0.0, 0.2, 0.5, 0.9, rng.random()]),
            sensor_id=rng.choice([1, 1, 1, 2, 3, 4, None]),
            src_bytes=rng.choice([0, 0, 0, 5]),
            label=rng.choice([0, 1, None]),
            timestamp=at(seconds=30 * rng.randrange(5760)),
        )
        for _ in range(3000)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    write_table(data_dir, "stored_predictions", rows)
    write_table(
        data_dir, "quarantine_log", [row for row in rows[:1500] if row["prediction"]]
    )
    return str(data_dir)
