"""Exact global ranking without funnelling all rows into one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` (``ntile`` or
``dense_rank`` over every customer) runs in a single task.  Here the rows are
range-partitioned and sorted once and written to the checkpoint folder; a
row's position is its place in its partition plus the number of rows in the
partitions before, a table of one row per partition.

The order must be total: end it with a unique key.  NULLs sort as Spark sorts
them, first when ascending and last when descending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

Order = list[tuple[str, bool]]  # (column, ascending)


def global_position(df: DataFrame, order: Order, *,
                    partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``_pos``, the 0-based position of each row in ``order``.

    Returns the DataFrame and the row count.  ``partitions`` defaults to the
    session's shuffle partitions, coalesced by size at run time.
    """
    work_dir(df.sparkSession)
    keys = [F.col(c).asc() if up else F.col(c).desc() for c, up in order]
    ranged = (df.repartitionByRange(partitions, *keys) if partitions
              else df.repartitionByRange(*keys))
    # The id holds the partition number above 33 bits and the row's place below.
    numbered = (ranged.sortWithinPartitions(*keys).checkpoint()
                .withColumn("_id", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_id", 33)))
    counts = numbered.groupBy("_part").agg(F.count("*").alias("_rows")).checkpoint()
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    # One row per partition: a bounded broadcast.
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn("_pos", F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_id", "_before")), total


def ntile_of_position(pos: str | Column, total: int, tiles: int) -> Column:
    """Tile number (1..tiles) of a 0-based position, as SQL ``NTILE`` assigns it.

    The first ``total mod tiles`` tiles hold one row more than the rest.
    """
    p = F.col(pos) if isinstance(pos, str) else pos
    q, r = divmod(total, tiles)
    big = r * (q + 1)
    if q == 0:
        return (p + 1).cast("int")
    return (F.when(p < big, F.floor(p / (q + 1)) + 1)
            .otherwise(F.floor((p - big) / q) + r + 1)).cast("int")


def ntile(df: DataFrame, order: Order, tiles: int, name: str, **kw) -> DataFrame:
    """Add column ``name``: SQL ``NTILE(tiles) OVER (ORDER BY order)``."""
    ranked, n = global_position(df, order, **kw)
    return ranked.withColumn(name, ntile_of_position("_pos", n, tiles)).drop("_pos")


def dense_rank_within(df: DataFrame, group: str, value: str, name: str,
                      ascending: bool = False, **kw) -> DataFrame:
    """Add ``name``: ``DENSE_RANK() OVER (PARTITION BY group ORDER BY value)``.

    Works when one group holds most rows: the distinct (group, value) pairs
    are positioned globally and each group's first position is subtracted.
    NULL values rank after all others in their group.  ``group`` must not be
    NULL.
    """
    pairs = df.select(group, value).filter(F.col(value).isNotNull()).distinct()
    positioned, _ = global_position(pairs, [(group, True), (value, ascending)], **kw)
    firsts = positioned.groupBy(group).agg(F.min("_pos").alias("_first"),
                                           F.count(F.lit(1)).alias("_distinct"))
    ranks = (positioned.join(firsts, group)
             .select(group, value, (F.col("_pos") - F.col("_first") + 1).cast("int").alias(name)))
    null_rank = firsts.select(group, (F.col("_distinct") + 1).cast("int").alias("_null_rank"))
    joined = df.join(ranks, [group, value], "left").join(null_rank, group, "left")
    return joined.withColumn(
        name, F.coalesce(F.col(name), F.col("_null_rank"), F.lit(1).cast("int"))).drop("_null_rank")
