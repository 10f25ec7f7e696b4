"""Fixtures for the corpus operators."""

import re

import pytest

from wirewatch.llm import frames
from wirewatch.session import default_settings


@pytest.fixture
def plans(monkeypatch, capsys):
    """Return a function that collects the physical plans of a result and its materialized steps."""
    materialize = frames.materialize

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    def collect_plans(result_df) -> str:
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(frames, "materialize", explain_and_materialize)
    return collect_plans


@pytest.fixture
def shuffles(spark, monkeypatch, capsys):
    """Record the input columns of each shuffle in materialized steps, with auto-broadcast off."""
    materialize = frames.materialize
    shuffle_columns = []

    def record_and_materialize(df):
        df.explain("formatted")
        exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", exchange)) for exchange in exchanges
        )
        return materialize(df)

    monkeypatch.setattr(frames, "materialize", record_and_materialize)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_columns
