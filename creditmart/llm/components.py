"""Distributed connected components using DataFrames.

Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until every component
is a star centred on its smallest node. Even long chains converge in a few iterations, the edge
count never grows, and high-degree nodes only pass through aggregations and skew-aware joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.operators.joins import skew_join
from creditmart.scratch import checkpoint


def connected_components(pairs_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its smallest reachable node as ``component``, omitting those roots."""
    oriented_df = pairs_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges_df = checkpoint(oriented_df.filter("high > low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
    return edges_df.toDF("node", "component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = skew_join(edges_df, min_neighbours_df, ["low"], "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_join(edges_df, _min_neighbours(edges_df), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees_df.filter("is_high = 1 AND n > 1").count() == 0
