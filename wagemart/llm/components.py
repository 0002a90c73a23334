"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014).

Each round halves long paths without increasing the edge count, and a node's neighbours are never
collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.llm.skew import SaltedGroups
from wagemart.llm.staging import stage_table


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Assign a `component_id` to each `node` in a two-column edge list.

    The `component_id` is the smallest node ID in the component. That node is not in the result.
    """
    edges = stage_table(_orient_edges(id_pairs.toDF("node", "other")), "edges")
    while not _is_star_forest(edges):
        edges = stage_table(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("other", "component_id")


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return oriented.where("node != other").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    neighbours = SaltedGroups(edges, ["node"], spread_by="other")
    return neighbours.join_back(neighbours.summarise(lowest=F.min("other")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least(node, lowest) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node_expr = "if(other = lowest, node, other) AS node"
    return _orient_edges(
        _with_min_neighbour(edges).selectExpr(node_expr, "lowest AS other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    is_unconverged = F.expr("min(other) < node AND count(*) > 1 AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged)
        .where("unsettled")
        .isEmpty()
    )
