"""Tests that sketch estimates stay within their stated error bounds of the exact counts."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support.compare import to_dicts, to_sorted_tuples
from tests.support.tables import at, prediction, write_table
from wirewatch.plans.threats import jobs
from wirewatch.schemas import SIGNATURE_COLUMNS


def signature(row: dict) -> tuple:
    return tuple(row[name] for name in SIGNATURE_COLUMNS)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Return predictions with a skewed signature distribution.

    Includes one dominant signature, signatures above and below the reporting threshold, and a
    long tail that exceeds the sketch capacity.
    """
    rng = random.Random(4)
    signatures = [{"src_bytes": rng.randrange(-5, 10**6)} for _ in range(26_000)]
    signatures += [{"src_bytes": 0}] * 13_721
    signatures += [{"protocol_type": protocol} for protocol in (None, "", "null")] * 80
    signatures += [{"protocol_type": "rare"}] * 39
    days = [0, 1, 2, 6, 7, 20]
    return [
        prediction(
            rng.random(), timestamp=at(days=rng.choice(days), hours=23), **fields
        )
        for fields in signatures
    ]


def test_quantiles_are_within_rank_error_bound(spark, rows, tmp_path):
    write_table(tmp_path, "stored_predictions", rows)
    groups = defaultdict(list)
    for row in rows:
        groups[row["timestamp"].date(), row["prediction"] == 1].append(row)

    estimates = to_dicts(jobs.approx_traffic_quantiles(spark, str(tmp_path)))
    assert len(estimates) == 9 * len(groups)
    for row in estimates:
        values = [
            record[row["feature"]] for record in groups[row["day"], row["blocked"]]
        ]
        quantile, size, estimate = row["percentile"] / 100, len(values), row["estimate"]
        assert row["connections"] == size and estimate in values
        assert (
            sum(value < estimate for value in values) <= (quantile + 0.002) * size + 1
        )
        assert (
            sum(value <= estimate for value in values) >= (quantile - 0.002) * size - 1
        )


def test_daily_and_weekly_distinct_counts_are_within_tolerance(spark, rows, tmp_path):
    write_table(tmp_path, "quarantine_log", rows)
    by_day = defaultdict(list)
    for row in rows:
        by_day[row["timestamp"].date()].append(signature(row))

    estimates = to_sorted_tuples(jobs.approx_distinct_signatures(spark, str(tmp_path)))
    assert [row[:2] for row in estimates] == sorted(
        (d, len(sigs)) for d, sigs in by_day.items()
    )
    for day, _, daily_estimate, weekly_estimate in estimates:
        weekly_signatures = {
            sig for d in by_day if 0 <= (day - d).days < 7 for sig in by_day[d]
        }
        assert daily_estimate == pytest.approx(len(set(by_day[day])), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_signatures), rel=0.05)


def test_heavy_hitters_are_detected_across_restarts(spark, rows, tmp_path):
    # Write the frequent signatures first, so they must survive eviction as the long tail arrives.
    for batch in (rows[26_000:], rows[:13_000], rows[13_000:26_000]):
        write_table(tmp_path, "stored_predictions", batch)
        reported = to_dicts(
            jobs.approx_heavy_signatures(spark, str(tmp_path), f"{tmp_path}/out")
        )

    counts = Counter(map(signature, rows))
    heavy_hitters = {sig for sig, count in counts.items() if count >= 0.002 * len(rows)}
    assert len(heavy_hitters) == 4 and set(map(signature, reported)) == heavy_hitters
    for row in reported:
        assert row["total_rows"] == len(rows)
        assert abs(row["estimate"] - counts[signature(row)]) <= 0.001 * len(rows)


@pytest.mark.parametrize(
    "job",
    [
        jobs.approx_traffic_quantiles,
        jobs.approx_distinct_signatures,
        jobs.approx_heavy_signatures,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
