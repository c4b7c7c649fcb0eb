"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spanlab.execution import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the nodes of the two-column edge list ``pairs``.

    ``component_id`` is the smallest id in the component; that node has no row of its own. The
    number of iterations grows with the logarithm of the component size. Each iteration is
    materialized, so losing an executor costs only one iteration.
    """
    edges = materialize(_orient_edges(pairs.toDF("one", "other")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_apply_small_star(_apply_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    return pairs.filter("one != other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each ``high`` node.

    Partial aggregation runs before the shuffle, so a node may have any degree. The key is returned
    as a new column so that adaptive query execution can split skewed join partitions.
    """
    minima = edges.groupBy("high").agg(
        F.min("high").alias("node"), F.min("low").alias("smallest")
    )
    return minima.drop("high")


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges), expr("low = node"), "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges), expr("high = node"))
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(hangs) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0
