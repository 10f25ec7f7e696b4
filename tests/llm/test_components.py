"""Test connected components against a pure-Python reference implementation."""

import random
from itertools import pairwise

from tests.llm.corpus import reference_components
from tests.support.compare import to_sorted_tuples
from wirewatch.llm.components import connected_components
from wirewatch.sources.tables import create_local_dataframe


def test_matches_reference_on_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(100)), *pairwise(rng.sample(range(100, 200), 100))]
    edges += [(399, leaf) for leaf in range(200, 400)] * 2
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)]
    components_df = connected_components(
        create_local_dataframe(spark, [*edges, (None, 5)], "x long, y long")
    )
    expected = reference_components(range(700), edges)
    assert to_sorted_tuples(components_df) == [
        (node, min_id) for node, min_id in expected.items() if node != min_id
    ]


def test_handles_empty_input(spark):
    assert connected_components(
        create_local_dataframe(spark, [], "x string, y string")
    ).isEmpty()
