"""Compute the connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from barloom.llm.tasks import materialize_compacted, aggregate_for_skew_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node in a ``(node, root)`` edge list to the smallest node in its component.

    The smallest node has no row of its own. Edges are undirected and may contain duplicates.
    Large-star and small-star steps (Kiveris et al., 2014) flatten a chain in a logarithmic number
    of iterations. Each step is a partial aggregation and a join, so no task has to collect a
    node's adjacency list.
    """
    oriented_df = edges_df.filter("node != root").select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges_df = materialize_compacted(oriented_df.distinct())
    while not _has_converged(edges_df):
        edges_df = materialize_compacted(_small_star(_large_star(edges_df)).distinct())
    return edges_df


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges_df, ["node"], lowest=F.min("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots_df = _min_root_per_node(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(min_roots_df, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges_df.join(_min_root_per_node(edges_df), "node").select(
        source_node.alias("node"), col("lowest").alias("root")
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees_df.filter("points = 1 AND links > 1").count() == 0
