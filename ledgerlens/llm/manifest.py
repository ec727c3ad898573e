"""Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows are the leaves of one tree per group; the groups' roots are the leaves of
a last tree.  A node is the SHA-256 of up to eight consecutive children.

The leaves of a tree are dealt to aligned partitions of 512, each of which
hashes its own subtree.  Then partitions exchange roots like a butterfly: in
every round, the eight partitions that hold the same place in neighbouring
subtrees swap their roots, and each of them hashes the common parent for
itself.  After as many rounds as the tree has upper levels, every partition
knows all siblings on its way to the top, so no pass leads down again.  A
round moves one small row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_position
from ledgerlens.session import work_dir

FANOUT = 8
#: Levels that a partition hashes alone.
OWN_LEVELS = 3
#: Leaves of a partition.
OWN_LEAVES = FANOUT ** OWN_LEVELS

STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row's fields: each is ``-`` if null, else its byte count, ``:`` and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
        for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _siblings(level: Column, at: Column) -> Column:
    """The digests before and after place ``at`` in its run of eight."""
    turn = at % FANOUT
    return F.struct(_joined(F.slice(level, at - turn + 1, turn)).alias("before"),
                    _joined(F.slice(level, at + 2, FANOUT - 1 - turn)).alias("after"))


def _parents(level: str) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(_joined(F.slice(level, i * FANOUT + 1, FANOUT)), 256))


def _exchanged(partitions: DataFrame, span: int) -> DataFrame:
    """One round: partitions ``span`` apart swap their nodes and hash the parent.

    The last subtree of a tree may have fewer than ``span`` partitions; those
    also serve the places that have no partner there.
    """
    subtree = F.floor(F.col("part") / span)
    last = F.floor((F.col("parts") - 1) / span)
    place = F.col("part") % span
    serves = F.when((subtree == last) & (subtree % FANOUT > 0),
                    F.sequence(place, F.lit(span - 1).cast("long"), F.col("parts") - last * span)
                    ).otherwise(F.array(place))
    sent = partitions.select(
        "tree", "parts", F.floor(subtree / FANOUT).alias("parent"),
        F.struct((subtree % FANOUT).cast("int").alias("turn"), "part", "node", "above").alias("sender"),
        F.explode(serves).alias("place"))
    met = (sent.groupBy("tree", "parts", "parent", "place")
           .agg(F.sort_array(F.collect_list("sender")).alias("senders"))  # at most eight
           .withColumn("nodes", F.col("senders.node")))
    whole = F.col("parts") <= span  # the tree's root was reached before
    own = F.col("own.part") % span == F.col("place")
    return (met.select("tree", "parts", "place", "nodes", F.explode("senders").alias("own")).where(own)
            .select("tree", "parts", "own.part",
                    F.when(whole, F.col("own.node")).otherwise(F.sha2(_joined(F.col("nodes")), 256)).alias("node"),
                    F.when(whole, F.col("own.above")).otherwise(F.concat(
                        "own.above", F.array(_siblings(F.col("nodes"), F.col("own.turn"))))).alias("above")))


def _hashed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The partitions of leaves ``tree, key, digest, row``, and what lies above each partition."""
    placed, _ = global_position(leaves, [("tree", True), ("key", True), ("digest", True)])
    sizes = (placed.groupBy("tree").agg(F.min("_pos").alias("first"), F.count("*").alias("leaves"))
             .withColumnRenamed("tree", "of").checkpoint())
    place = F.col("_pos") - F.col("first")
    subtrees = (placed.join(sizes, F.col("tree").eqNullSafe(F.col("of")))
                .groupBy("tree", "leaves", F.floor(place / OWN_LEAVES).alias("part"))
                .agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), "digest", "row"))).alias("members"))
                .withColumn("level0", F.col("members.digest"))
                .withColumn("level1", _parents("level0")).withColumn("level2", _parents("level1"))
                .withColumn("parts", F.ceil(F.col("leaves") / OWN_LEAVES)))
    # A tree of one partition ends where one node is left.
    height = F.when(F.col("parts") > 1, OWN_LEVELS).otherwise(sum(
        (F.size(f"level{i}") > 1).cast("int") for i in range(OWN_LEVELS)))
    subtrees = (subtrees.withColumn("height", height)
                .withColumn("node", F.when(F.col("height") == OWN_LEVELS, F.sha2(_joined(F.col("level2")), 256))
                            .when(F.col("height") == 2, F.get("level2", F.lit(0)))
                            .when(F.col("height") == 1, F.get("level1", F.lit(0)))
                            .otherwise(F.get("level0", F.lit(0))))
                .checkpoint())

    most = sizes.agg(F.max("leaves")).first()[0] or 0
    upper, span = subtrees.select("tree", "parts", "part", "node", F.array().cast(STEPS).alias("above")), 1
    while span * OWN_LEAVES < most:
        upper, span = _exchanged(upper, span), span * FANOUT
    upper = upper.select(F.col("tree").alias("of"), F.col("part").alias("number"), "above",
                         F.col("node").alias("top")).checkpoint()
    return subtrees, upper


def _proved(subtrees: DataFrame, upper: DataFrame) -> DataFrame:
    """``tree, row, node, steps`` of each leaf: its tree's root and the way to it."""
    at = (F.col("member.place") % OWN_LEAVES).cast("int")
    own = F.array(*[_siblings(F.col(f"level{i}"), F.floor(at / FANOUT ** i).cast("int"))
                    for i in range(OWN_LEVELS)])
    return (subtrees.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("number")))
            .select("tree", "top", "above", "height", "level0", "level1", "level2",
                    F.explode("members").alias("member"))
            .select("tree", "member.row", F.col("top").alias("node"),
                    F.concat(F.slice(own, F.lit(1), F.col("height")), "above").alias("steps")))


def prove_rows(rows: DataFrame, tree: str, key: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``steps``, the way from the row's ``digest`` to the root.

    Rows with equal ``tree`` form one tree, in order of ``key``; nulls come
    first and are equal to each other, and rows with equal keys follow by
    digest.  The trees' roots are the leaves of the last tree, in order of
    ``tree``.  A step holds the joined digests of the siblings before and after
    the node; a node without siblings is still hashed.  A tree of one leaf has
    that leaf as its root.  Columns of ``rows`` named like the new ones are
    replaced; an empty table gives an empty result.
    """
    work_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "steps")]
    leaves = rows.select(F.col(tree).alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                         F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")).checkpoint()
    subtrees, above = _hashed(leaves)
    subroots = above.where("number = 0").select(
        F.lit(0).alias("tree"), F.col("of").alias("key"), F.col("top").alias("digest"),
        F.struct(F.col("of").alias("tree")).alias("row"))
    last = _proved(*_hashed(subroots)).select(
        F.col("row.tree").alias("of"), F.col("node").alias("root"), F.col("steps").alias("last_steps"))
    return (_proved(subtrees, above).join(last, F.col("tree").eqNullSafe(F.col("of")))
            .select("row.*", F.col("node").alias("subroot"), "root",
                    F.concat("steps", "last_steps").alias("steps")))


def folded(digest: Column, steps: Column) -> Column:
    """The root that a leaf digest leads to with the siblings in ``steps``."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level to the root's."""
    return F.sha2(_joined(F.transform(steps, lambda s: F.concat(s["before"], s["after"]))), 256)
