"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.operators.joins import look_up
from raceform.sources.scratch import materialize, succession


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list; a root is its component's minimum node.

    Roots have no row of their own. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which roughly halve path lengths
    each iteration and never add edges. No step collects a node's neighbours, so high-degree nodes
    are safe.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    with succession(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.filter(F.col("node") != F.col("root")).distinct())
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        return materialize(edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = look_up(edges, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = look_up(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either only a root or a leaf with a single edge to a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper_end", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_upper_end").alias("below"), F.count("*").alias("n")
    )
    return node_stats.filter((F.col("below") == 1) & (F.col("n") > 1)).isEmpty()
