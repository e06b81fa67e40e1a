"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.sources.scratch import materialize


def _lowest_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the ``lowest`` neighbour and ``degree`` of each node that has a smaller neighbour.

    The result is materialized so that joins against it start from a shuffle, where Spark can split
    partitions skewed by high-degree nodes.
    """
    adjacency_df = edges_df.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    node_stats_df = adjacency_df.groupBy("node").agg(
        F.min("other").alias("lowest"), F.count("*").alias("degree")
    )
    return materialize(node_stats_df.filter("lowest < node"), "neighbours")


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs_df`` is an edge list with columns ``a`` and ``b``. A component of n nodes converges in
    O(log^2 n) iterations, and no process ever holds a whole component in memory.
    """
    edges_df = pairs_df.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    is_large_star = True
    while True:
        edges_df = materialize(edges_df.filter("high != low").distinct(), "edges")
        min_neighbours_df = _lowest_neighbours(edges_df)
        if min_neighbours_df.filter("degree > 1").isEmpty():
            return edges_df.selectExpr("high AS node", "low AS root")
        if is_large_star:
            joined_df = edges_df.join(
                min_neighbours_df.selectExpr("node AS low", "lowest"), "low", "left"
            )
            edges_df = joined_df.selectExpr("high", "coalesce(lowest, low) AS low")
        else:
            parents_df = min_neighbours_df.selectExpr("node AS high", "lowest")
            reparented_df = edges_df.join(parents_df, "high").selectExpr(
                "low AS high", "lowest"
            )
            edges_df = parents_df.union(reparented_df).withColumnRenamed(
                "lowest", "low"
            )
        is_large_star = not is_large_star


def with_more_links(components_df: DataFrame, new_edges_df: DataFrame) -> DataFrame:
    """Incrementally update a ``connected_components`` result with new edges.

    Each existing component is contracted to its root, so the iterations shuffle only the new
    edges, regardless of how many nodes are already connected.
    """
    for endpoint in ("a", "b"):
        joined_df = new_edges_df.join(
            components_df.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        new_edges_df = joined_df.withColumn(
            endpoint, F.coalesce("root", endpoint)
        ).drop("root")
    merged_df = connected_components(new_edges_df)
    remapped_df = components_df.join(
        merged_df.selectExpr("node AS root", "root AS new_root"), "root", "left"
    )
    return remapped_df.selectExpr("node", "coalesce(new_root, root) AS root").union(
        merged_df
    )
