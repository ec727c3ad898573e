"""Removal of passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

Every document is parsed greedily, from left to right, into factors relative
to one index of all reference text.  So that copies are parsed alike wherever
they stand, a factor is cut by content: each window of consecutive words
belongs to its smallest *seed* (a run of a few words, by hash), and a factor
spans all windows in a row with the same seed.

* A factor that is found whole at an earlier place is a duplicate as a whole.
* Where factors share a seed but differ, as at the ends of a copied passage,
  their windows are looked up one by one.

The index is shared by all reference blocks and distributed by seed, so the
work grows with the corpus and not with documents times blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from ledgerlens.llm.batches import send_texts_in_small_batches
from ledgerlens.session import work_dir

#: Words of a seed.
SEED_WORDS = 8
#: Bits of the filter that marks seeds of differing factors; bounds what is broadcast.
FILTER_BITS = 26
#: Rows that a task gathers before it drops repeated ones.
GATHERED = 400_000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PLACE = "key bigint, part bigint, doc_id bigint, place bigint"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Factors:
    """Content-defined factors of a word sequence, for windows of ``window`` words."""

    def __init__(self, words: list[bytes], window: int):
        starts = len(words) - window + 1
        hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes * _powers(BASE, len(words)), out=sums[1:])
        self.sums, self.shifts, self.window = sums, _powers(INVERSE, len(words)), window
        seeds = _mixed(self.of(np.arange(len(words) - SEED_WORDS + 1), SEED_WORDS))
        spread = window - SEED_WORDS + 1
        least = seeds[:starts].copy()
        for i in range(1, spread):
            np.minimum(least, seeds[i:i + starts], out=least)
        owner = np.zeros(starts, np.int64)
        for i in range(spread - 1, -1, -1):  # the leftmost of equal seeds owns a window
            owner[seeds[i:i + starts] == least] = i
        owner += np.arange(starts)
        self.first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        self.count = np.diff(np.r_[self.first, starts])
        self.seed_at = owner[self.first]
        self.seed = seeds[self.seed_at]

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of the words in each range."""
        return (self.sums[start + length] - self.sums[start]) * self.shifts[start]

    def content(self) -> np.ndarray:
        """Hash of each factor's words and of its seed's place in it."""
        inside = (self.count << 6 | self.seed_at - self.first).astype(np.uint64)
        return _mixed(self.of(self.first, self.count + self.window - 1) + _mixed(inside))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Seed, hash and start of each window of the chosen factors."""
        count = self.count[chosen]
        before = np.repeat(np.cumsum(count) - count, count)
        start = np.repeat(self.first[chosen], count) + np.arange(count.sum()) - before
        inside = (np.repeat(self.seed_at[chosen], count) - start).astype(np.uint64)
        return (np.repeat(self.seed[chosen], count),
                _mixed(self.of(start, self.window) + _mixed(inside)), start)


def _marked(seeds: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the filter marks each seed."""
    bit = seeds & np.uint64((1 << FILTER_BITS) - 1)
    return (marks[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)
            ).astype(bool)


def _earliest(columns: list[np.ndarray], null: np.ndarray) -> pa.RecordBatch:
    """For each (key, part), the row that comes first by document and place."""
    key, part, doc, place = columns
    order = np.lexsort((place, doc, ~null, part, key))
    new = np.r_[True, (np.diff(key[order]) != 0) | (np.diff(part[order]) != 0)]
    kept = order[new[:len(order)]]
    return pa.RecordBatch.from_arrays(
        [pa.array(key[kept].view(np.int64)), pa.array(part[kept].view(np.int64)),
         pa.array(doc[kept], mask=null[kept]), pa.array(place[kept])],
        names=["key", "part", "doc_id", "place"])


def _places(window: int, parts: Callable[[Factors], tuple]):
    """Task that gives ``parts`` (key, part, start) of each document with their places."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for doc, tag, text in zip(batch["doc_id"].to_pylist(), batch["tag"].to_pylist(),
                                      batch["text"], strict=True):
                words = (text.as_py() or b"").split()
                if len(words) < window:
                    continue
                key, part, start = parts(Factors(words, window))
                held.append((key, part, np.full(len(key), doc or 0), start | tag << 32,
                             np.full(len(key), doc is None)))
                size += len(key)
                if size > GATHERED:
                    *columns, null = map(np.concatenate, zip(*held, strict=True))
                    yield _earliest(columns, null)
                    held, size = [], 0
        if held:
            *columns, null = map(np.concatenate, zip(*held, strict=True))
            yield _earliest(columns, null)
    return places


def _first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first place of each factor, with its seed if factors with that seed differ.

    Rows come by seed, factor, document and place.  A factor at an end of the
    partition may go on beyond it and counts as differing, so that its windows
    are looked up one by one.
    """
    names = ["key", "part", "doc_id", "place"]
    held, follows = None, True  # the factor that isn't over, and whether it has the seed of the one before

    def told(rows: pa.Table, differing: np.ndarray) -> Iterator[pa.RecordBatch]:
        seed = pa.array(rows["key"].to_numpy(), mask=~differing)
        return iter(pa.table([seed, rows["doc_id"], rows["place"]], names=["seed", *names[2:]]).to_batches())

    for batch in batches:
        rows = pa.Table.from_batches([batch]).select(names)
        if held is not None:
            rows = pa.concat_tables([held, rows])
        key, part = rows["key"].to_numpy(), rows["part"].to_numpy()
        first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (part[1:] != part[:-1])])
        same = np.diff(key[first]) == 0
        yield from told(rows.take(first[:-1]), np.r_[follows, same[:-1]][:len(same)] | same)
        held, follows = rows.slice(first[-1], 1), bool(same[-1]) if len(same) else follows
    if held is not None:
        yield from told(held, np.ones(1, bool))


def _starts(places: DataFrame, name: str) -> DataFrame:
    """Starts by document; a document is told by the hash of its id and tag."""
    return places.select(F.xxhash64("doc_id", F.shiftright("place", 32)).alias("_doc"),
                         F.col("place").bitwiseAND((1 << 32) - 1).cast("int").alias("start"),
                         F.lit(name).alias("kind"))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with ``kept``, ``n_words`` and ``n_removed`` for its column ``text``.

    A word goes if it lies in ``window`` consecutive words of its document that
    also start earlier: in a document with a smaller ``doc_id``, or further
    left in the same one.  All windows are judged on the input.  ``kept`` holds
    the other words, joined by single spaces.  Words are separated by ASCII
    white space.  Null texts have no words.  A null id comes before all
    others; of rows with equal ids and different texts, an arbitrary but fixed
    one comes first, and fully equal rows are judged alike.
    """
    spark = docs.sparkSession
    send_texts_in_small_batches(spark)
    folder = f"{work_dir(spark)}/factors-{uuid4().hex}"
    tag = (F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
           .bitwiseAND(0x7FFFFFFF))
    texts = docs.select("doc_id", tag.alias("tag"), F.col("text").cast("binary").alias("text"))

    whole = _places(window, lambda f: (f.seed, f.content(), f.first))
    order, schema = ("key", "part", "doc_id", "place"), "seed bigint, doc_id bigint, place bigint"
    # The order goes on within a factor, so a common one is dealt to many tasks.
    (texts.mapInArrow(whole, PLACE).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_first_places, schema).write.parquet(folder))
    found = spark.read.schema(schema).parquet(folder)

    # At most 2 ** (FILTER_BITS - 6) rows of one long each.
    bit = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = (found.where("seed is not null")
            .groupBy(F.shiftright(bit, 6).cast("int").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits")).toArrow())
    marks = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast(marks)

    def single(factors: Factors) -> tuple:
        return factors.windows(np.flatnonzero(_marked(factors.seed, shared.value)))

    windows = (texts.mapInArrow(_places(window, single), PLACE).groupBy("key", "part")
               .agg(F.min(F.struct("doc_id", "place")).alias("first")).select("first.*"))
    lists = (_starts(found.where("seed is null"), "factor").unionAll(_starts(windows, "window"))
             .groupBy("_doc").agg(
                 F.collect_list(F.when(F.col("kind") == "factor", F.col("start"))).alias("_factors"),
                 F.collect_list(F.when(F.col("kind") == "window", F.col("start"))).alias("_windows")))

    @arrow_udf("struct<kept:string,n_words:bigint,n_removed:bigint>")
    def cut(texts: pa.Array, new_factors: pa.Array, new_windows: pa.Array) -> pa.Array:
        out = []
        for text, whole_new, single_new in zip(texts, new_factors, new_windows, strict=True):
            words = (text.as_py() or b"").split()
            removed = np.zeros(len(words), bool)
            if len(words) >= window:
                f = Factors(words, window)
                marked = _marked(f.seed, shared.value)
                new = np.zeros(len(words) - window + 1, bool)
                new[np.array(single_new.as_py() or [], np.int64)] = True
                first = np.isin(f.first, np.array(whole_new.as_py() or [], np.int64)) & ~marked
                new |= np.repeat(first, f.count)
                old = np.flatnonzero(~new)
                covered = np.zeros(len(words) + 1, np.int64)
                covered[old] += 1
                covered[old + window] -= 1
                removed = np.cumsum(covered)[:-1] > 0
            kept = words if not removed.any() else [words[i] for i in np.flatnonzero(~removed)]
            out.append({"kept": b" ".join(kept).decode(), "n_words": len(words),
                        "n_removed": int(removed.sum())})
        return pa.array(out, pa.struct([("kept", pa.string()), ("n_words", pa.int64()),
                                        ("n_removed", pa.int64())]))

    joined = (docs.drop("kept", "n_words", "n_removed")
              .withColumn("_doc", F.xxhash64("doc_id", tag)).join(lists, "_doc", "left"))
    return (joined.withColumn("_cut", cut(F.col("text").cast("binary"), "_factors", "_windows"))
            .select(*[f"`{c}`" for c in docs.columns if c not in ("kept", "n_words", "n_removed")],
                    "_cut.*"))


def drop_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` set anew.

    Texts without a repeated passage stay as they are, and rows whose words
    all go are dropped.  Columns named like those that :func:`remove_repeats`
    adds take its values.
    """
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    cut = (remove_repeats(docs, window)
           .where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
           .withColumn("text", text))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*[f"`{c}`" for c in docs.columns])
