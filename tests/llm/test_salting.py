"""Test that salted joins match unsalted joins and spread hot keys across tasks."""

import pytest

from tests.support.compare import assert_same_rows, to_sorted_tuples
from wirewatch.llm.salting import add_salt, find_hot_keys, join_salted
from wirewatch.session import get_parallelism
from wirewatch.sources.tables import create_local_dataframe

NUM_ROWS = 9000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(NUM_ROWS).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    values = [
        (0, "hot"),
        (0, "hot again"),
        (4, "plain"),
        (5, "unused"),
        (None, "no key"),
    ]
    return create_local_dataframe(spark, values, "key long, value string")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_unsalted_join(spark, rows, table, how):
    inaccurate_counts = create_local_dataframe(
        spark, [(4, 100), (5, 100)], "key long, n long"
    )
    for key_counts in (None, inaccurate_counts):
        assert_same_rows(
            join_salted(rows, table, "key", how, key_counts),
            rows.join(table, "key", how),
        )


def test_salt_bucket_sizes_are_bounded(spark, rows):
    hot_keys = find_hot_keys(rows.groupBy("key").count())
    assert to_sorted_tuples(hot_keys, "key") == [(None,), (0,)]
    bucket_sizes = add_salt(rows, hot_keys, "key").groupBy("key", "_lane").count()
    assert max(
        size for (size,) in to_sorted_tuples(bucket_sizes, "count")
    ) < 1.5 * NUM_ROWS / get_parallelism(spark)


def test_empty_input(rows, table):
    assert join_salted(rows.where("id < 0"), table, "key").collect() == []
