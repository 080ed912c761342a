"""Connected components via alternating large-star/small-star (Kiveris et al., *Connected Components in MapReduce*)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from deedworth.llm.tables import materialise
from deedworth.operators.lookup import Lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge table. The root is the component's minimum.

    The number of iterations is logarithmic in the longest path length. Adjacency lists are never collected: each step
    aggregates a minimum and joins it back, salting the join key for high-degree nodes.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    edges = materialise(
        edges.select(*endpoints).where("node != root").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialise(
            _apply_small_star(materialise(_apply_large_star(edges), "edges")), "edges"
        )
    return edges


def _find_min_neighbours(edges: DataFrame, join_key: str) -> Lookup:
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min(edges.root).alias("lowest")
    )
    return Lookup.measure(materialise(min_neighbours, "neighbours"), join_key)


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _find_min_neighbours(edges, "root").attach(edges, spread_by="node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _find_min_neighbours(edges, "node").attach(edges, spread_by="root")
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(points) AND count(*) > 1").alias("inner"))
        .where("inner")
        .count()
        == 0
    )
