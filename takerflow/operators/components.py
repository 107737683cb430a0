"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.operators.joins import lookup_join
from takerflow.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each linked ``node`` with the smallest node ID in its ``component``.

    ``edge_list`` has two columns of node IDs. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component
    is a star. Paths shrink geometrically, and no node's adjacency list is collected in one place.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = edges.filter(F.col("high") > F.col("low"))
    while True:
        edges = materialize(edges.distinct())
        nodes = materialize(
            edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("component"), F.count("*").alias("degree"))
        )
        if nodes.filter("component < node AND degree > 1").isEmpty():
            return nodes.select("node", "component")
        edges = _small_star(_large_star(edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that endpoint and its neighbors."""
    joined = lookup_join(edges, nodes.withColumnRenamed("node", "low"), ["low"])
    return joined.select("high", F.col("component").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    stars = lookup_join(edges, min_neighbors, ["high"])
    return stars.select(new_high.alias("high"), F.col("least").alias("low"))
