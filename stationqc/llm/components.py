"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a join. No adjacency lists are collected, so nodes can have any
degree. The edge count never grows, and even a long chain converges in roughly O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.llm.batches import stored, aggregate_for_skew_join
from stationqc.sources.scratch import release_materialized


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest id in its component.

    The roots themselves get no row.
    """
    src, dst = (edge_list[name] for name in edge_list.columns)
    oriented_edges = edge_list.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = stored(oriented_edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = stored(_small_star(_large_star(edges)))
        release_materialized(previous_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = aggregate_for_skew_join(edges, "node", F.min("root")).toDF(
        "root", "lowest"
    )
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate_for_skew_join(
        edges, "node", F.min("root").alias("lowest")
    )
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(new_node, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents or is both a child and a parent."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.count_if(F.col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).count() == 0
