"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from wirewatch.llm.frames import settle
from wirewatch.llm.salting import join_salted
from wirewatch.sources.scratch import RollingCheckpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``input_edges`` has two columns of the same orderable type. Each component's smallest node has
    no output row. Self-loops, duplicate edges and edges with a null endpoint are ignored.

    Neighbours are only aggregated to their minimum, and salting spreads a high-degree node's edges
    across tasks. The number of iterations is logarithmic in the length of a chain, and each
    iteration's checkpoints are deleted once the next is written.
    """
    valid_edges = input_edges.toDF("a", "b").where(col("a") != col("b"))
    directed_edges = valid_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    checkpoint = RollingCheckpoint(settle)
    edges = checkpoint.advance(directed_edges.distinct)
    while not _is_star_forest(edges):
        edges = checkpoint.advance(_contract_edges, edges)
    return edges.withColumnRenamed("parent", "component")


def _contract_edges(edges: DataFrame) -> DataFrame:
    return _small_star(settle(_large_star(edges)))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    new_parent = coalesce("lowest", "parent").alias("parent")
    return join_salted(edges, grandparents, "parent", "left").select("node", new_parent)


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    new_edges = join_salted(edges, _min_parents(edges), "node").select(child, "lowest")
    return new_edges.toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    has_extra_edges = bool_or("has_parent") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
