"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_dir


def _shape(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of an edge table."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for each node of ``edges``; a component is its least node.

    Each round first links the larger neighbours of every node to its least
    neighbour, then does the same with the smaller ones, which shortens chains
    geometrically; it goes on until a round changes nothing.  Rounds are cut
    by checkpoints in the shared checkpoint folder.  Loops, repeated edges and
    edges with a null end are allowed and have no effect.
    """
    work_dir(edges.sparkSession)
    current = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
               .where(F.col(left).isNotNull() & F.col(right).isNotNull())
               .where("u > v").distinct().checkpoint())
    shape = _shape(current)
    while shape[0]:
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        to_least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(to_least, "u").where("v > m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        after = (small.unionAll(to_least.select("u", F.col("m").alias("v")))
                 .distinct().checkpoint())
        new = _shape(after)
        current = after
        if new == shape:
            break
        shape = new
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
