"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size. Each step only computes minima, which Spark aggregates
map-side, and joins them back with skewed keys salted, so no task has to hold all of a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, least, posexplode

from tillroll.llm.rows import checkpoint_iteration
from tillroll.operators.skew import join_dimension


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node in a two-column edge list.

    Each component has one root, chosen arbitrarily from its nodes.
    """
    edges = checkpoint_iteration(
        input_edges.toDF("node", "root").filter("node != root").distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_iteration(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return node_stats.filter("side = 0 AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.toDF("centre", "node").union(edges.select("root", "node"))
    min_neighbours = checkpoint_iteration(
        symmetric_edges.groupBy("centre").agg(
            least("centre", F.min("node")).alias("root")
        )
    )
    return join_dimension(
        symmetric_edges.filter("node > centre"), min_neighbours, "centre"
    ).select("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = checkpoint_iteration(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    neighbour_edges = (
        join_dimension(edges, min_neighbours, "node")
        .filter("root != smallest")
        .select("root", "smallest")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "root").distinct()
