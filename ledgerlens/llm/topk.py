"""Exact top-k search by inner product, term at a time.

Vectors are sparse rows of integer weights.  Candidates and queries are dealt
into blocks of a bounded size, and every block of queries meets every block of
candidates once.  There each term's postings are scattered, weighted by the
queries that have the term, into dense score arrays; the best k of each array
are selected by partition, and the blocks' winners are merged.

A candidate is copied once for each block of queries, and a query once for
each block of candidates.  A task scores few queries at a time, so blocks can
be large, and copies few, without large score arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block at most.
CANDIDATE_ROWS = 32_768
QUERY_ROWS = 32_768
#: Candidates that are worth a task of their own where cores are free.
TASK_ROWS = 1024
#: Scores that a task holds at once.
SCORES = 1 << 22
RESULT = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def is_finite(vector: Column) -> Column:
    """Whether a vector is present and all of its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def _dense(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and weights, missing terms as 0, in ascending order of ids."""
    table = table.sort_by("vec_id").combine_chunks()
    lists = table["weights"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    weights = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    weights[np.arange(weights.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return table["vec_id"].to_numpy(), weights


def _search(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        ids, rows = _dense(candidates)
        step = max(1, SCORES // max(1, len(ids)))
        parts = [best(ids, rows, queries.slice(at, step)) for at in range(0, len(queries) or 1, step)]
        return pa.concat_tables(parts)

    def best(ids: np.ndarray, rows: np.ndarray, queries: pa.Table) -> pa.Table:
        query_ids, asked = _dense(queries)
        scores = np.zeros((len(query_ids), len(ids)), np.int64)
        for term in range(min(rows.shape[1], asked.shape[1])):
            having, posted = np.flatnonzero(asked[:, term]), np.flatnonzero(rows[:, term])
            products = np.outer(asked[having, term], rows[posted, term])
            if len(having) == len(query_ids) and len(posted) == len(ids):
                scores += products
            else:
                scores[np.ix_(having, posted)] += products
        found: list[tuple] = []
        for query, row in zip(query_ids.tolist(), scores, strict=True):
            others = np.flatnonzero(ids != query)
            own = row[others]
            if len(own) > k:
                least = np.partition(own, len(own) - k)[len(own) - k]
                above, ties = np.flatnonzero(own > least), np.flatnonzero(own == least)
                chosen = np.concatenate([above, ties[:k - len(above)]])  # ties: smallest ids
                others, own = others[chosen], own[chosen]
            found += zip([query] * len(own), ids[others].tolist(), own.tolist(), strict=True)
        columns = zip(*found, strict=True) if found else [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns],
                        names=["query_id", "vec_id", "score"])
    return search


def _blocks(rows: DataFrame, blocks: int, name: str, others: int, other: str) -> DataFrame:
    """Deal rows into blocks, each once for every block of the other side.

    Both block numbers have one type, since equal numbers of different types
    go to different partitions.
    """
    return rows.select(F.pmod(F.xxhash64("vec_id", "weights"), F.lit(blocks)).cast("int").alias(name),
                       F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
                       "vec_id", "weights")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best rows of ``vectors`` for each query.

    Both inputs have ``vec_id`` and ``weights`` (an array of longs; a missing
    term weighs 0).  Scores are 64-bit integers; ties go to the smaller id.
    A query skips rows with its own id.  Repeated rows count once, rows with a
    null id or null weights take no part, and with fewer than k candidates all
    are returned.
    """
    clean = [x.select("vec_id", "weights").dropna().distinct() for x in (vectors, queries)]
    sizes = [x.count() for x in clean]
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    many = max(1, -(-sizes[0] // CANDIDATE_ROWS), min(cores, sizes[0] // TASK_ROWS))
    few = max(1, -(-sizes[1] // QUERY_ROWS))
    left = _blocks(clean[0], many, "c", few, "q")
    right = _blocks(clean[1], few, "q", many, "c")
    found = (left.groupBy("c", "q").cogroup(right.groupBy("c", "q"))
             .applyInArrow(_search(k), RESULT))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
