"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with the
logarithm of a component's size rather than with its diameter, and the number of edges never grows. The edges of
a high-degree node are never all shuffled to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.execution import RollingMaterializer
from tickloom.operators.frames import join_skewed_groups


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column undirected edge list to ``root``, its component's smallest node."""
    endpoint_columns = edges.columns
    materializer = RollingMaterializer(keep=2)
    directed_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    directed_edges = materializer(
        directed_edges.where(F.col("node") != F.col("root")).distinct()
    )
    while True:
        node_stats = materializer(_summarize_neighbourhoods(directed_edges))
        # Converged once the graph is a star forest: a node that points to a root has no other neighbour.
        if node_stats.where(
            F.col("least").isNotNull() & (F.col("degree") > 1)
        ).isEmpty():
            return directed_edges
        directed_edges = materializer(
            _small_star(materializer(_large_star(directed_edges, node_stats)))
        )


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and ``least``, the minimum of its smaller neighbours (null if it has none)."""
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("end"), "root")
    min_neighbour = F.min(F.when(F.col("root") != F.col("end"), F.col("root")))
    return endpoints.groupBy(F.col("end").alias("node")).agg(
        min_neighbour.alias("least"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    reversed_edges = edges.select(
        F.col("root").alias("node"), F.col("node").alias("greater")
    )
    return join_skewed_groups(reversed_edges, node_stats, ["node"], "degree").select(
        F.col("greater").alias("node"), F.coalesce("least", "node").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_stats = edges.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("degree")
    )
    return (
        join_skewed_groups(edges, node_stats, ["node"], "degree")
        .select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("least").alias("root"),
        )
        .where(F.col("node") != F.col("root"))
        .distinct()
    )
