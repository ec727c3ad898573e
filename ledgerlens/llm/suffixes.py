"""Removal of every byte string of a fixed length that starts twice, by sorting sampled suffixes.

Like a difference-cover suffix array, this names a sample of all suffixes
first and lets the names order the others:

1. Suffixes are sampled where equal strings are sampled alike: a string of
   ``length`` bytes is ruled by the place of its least phrase hash.  A sample
   is named by the bytes that follow it, and again, with a longer name, by all
   strings that it rules.
2. The samples are sorted by their names and compared with their neighbours.
   One with a name of its own rules no repeated string, and one that shares
   its longer name rules repeated ones only.
3. Where longer names differ, as at the ends of a copied passage, the
   remaining suffixes are merged in one by one, and equal strings are counted.

What comes out are the strings that start once; all others are repeated.  The
order of names ends with the document, so samples of a common passage are
dealt to many tasks, and strings are counted before they are shuffled.  Names
are hashes: 128 bits for samples, 64 for the strings of the last step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.batches import send_texts_in_small_batches

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CUT = "struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>"
ADDED = ("kept", "n_bytes", "n_removed", "n_spans")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


BYTES = _mixed(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of an odd number modulo 2^64, as many as were asked for."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def first(self, count: int) -> np.ndarray:
        while len(self.known) < count:
            self.known = np.r_[self.known, self.known * (self.known[-1] * self.base)]
        return self.known[:count]


FORWARD, BACK = Powers(BASE), Powers(INVERSE)


class Suffixes:
    """Hashes of the substrings of a text, and its strings of ``length`` bytes by their samples."""

    def __init__(self, text: bytes, length: int):
        values = BYTES[np.frombuffer(text, np.uint8)]
        self.length, self.size = length, len(text)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * FORWARD.first(self.size), out=self.sums[1:])

    def of(self, start: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        """Hash of ``count`` bytes from each start."""
        return _mixed((self.sums[start + count] - self.sums[start]) * BACK.first(self.size)[start])

    def samples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Name of each sample, longer name, first string that it rules and their number."""
        spread = 1 << (self.length * 2 // 3).bit_length() - 1
        phrase = min(16, self.length - spread + 1)
        count = self.size - phrase + 1
        low = np.uint64((1 << self.size.bit_length()) - 1)
        least = (_mixed((self.sums[phrase:] - self.sums[:-phrase]) * BACK.first(count)) & ~low
                 | np.arange(count, dtype=np.uint64))
        span = 1
        while span < spread:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        ruler = (least[:self.size - self.length + 1] & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, ruler[1:] != ruler[:-1]])
        number = np.diff(np.r_[first, len(ruler)])
        at = ruler[first]
        inside = (number << 32 | at - first).astype(np.uint64)
        longer = _mixed(self.of(first, number + self.length - 1) + _mixed(inside))
        return self.of(at, self.length - spread + 1), longer, first, number


def _in_task(rows: Callable[..., list[np.ndarray]], names: list[str], least: int):
    """Task that gives ``rows`` of each text of at least ``least`` bytes, with the text's key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            more = [batch[c] for c in ("asked",) if c in batch.schema.names]
            for key, text, *more in zip(batch["row"], batch["text"].cast(pa.binary()), *more, strict=True):
                content = text.as_py() or b""
                if len(content) >= least:
                    columns = rows(content, *more)
                    parts.append([*columns, np.full(len(columns[0]), key.as_py())])
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).view(np.int64)) for c in zip(*parts, strict=True)],
                    names=[*names, "row"])
    return run


def _packed(first: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """A stretch of string starts as one number."""
    return first << 16 | number


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each sample with those next to it in the order of names.

    Gives samples with a name of their own, with ``n`` 0, and one or two of
    each longer name among several, with ``n`` 1 or, if it repeats, 2.  Samples
    at the ends of a partition, which lack a neighbour, count as the latter.
    """
    def told(rows: np.ndarray, before: int, after: int) -> pa.RecordBatch:
        """The rows between; at an end of the partition, 0 stands for a missing neighbour."""
        name, longer, stretch, row = rows
        known = name[1:] == name[:-1]
        equal = known & (longer[1:] == longer[:-1])
        edge = np.zeros(len(name), bool)
        edge[0] |= not before
        edge[-1] |= not after
        alone = ~(np.r_[False, known] | np.r_[known, False] | edge)
        differ = np.r_[False, known & ~equal] | np.r_[known & ~equal, False] | edge
        n = np.where(alone, 0, 1 + (np.r_[False, equal] | np.r_[equal, False]))
        out = (alone | differ)[before:len(name) - after]
        return pa.RecordBatch.from_arrays(
            [pa.array(c[before:len(name) - after][out]) for c in (row, stretch, n)], names=["row", "stretch", "n"])

    held, before = np.zeros((4, 0), np.int64), 0
    for batch in batches:
        held = np.c_[held, np.stack([c.to_numpy() for c in batch.columns])]
        if held.shape[1] > 2:
            yield told(held, before, 1)
            held, before = held[:, -2:], 1
    if held.shape[1]:
        yield told(held, before, 0)


def single_strings(texts: DataFrame, length: int) -> DataFrame:
    """``row, stretch``: where the strings of ``length`` bytes start that start nowhere else.

    ``texts`` has ``row``, a key of 64 bits, and ``text``; other columns are ignored.
    """
    def sampled(text: bytes) -> list[np.ndarray]:
        name, longer, first, number = Suffixes(text, length).samples()
        return [name, longer, _packed(first, number)]

    order = ("name", "longer", "row")
    compared = (texts.select("row", F.col("text").cast("binary"))
                .mapInArrow(_in_task(sampled, ["name", "longer", "stretch"], length),
                            "name bigint, longer bigint, stretch bigint, row bigint")
                .repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(_compared, "row bigint, stretch bigint, n bigint"))
    asked = (compared.where("n > 0").groupBy("row")
             .agg(F.collect_list(F.struct("stretch", "n")).alias("asked")))

    def merged(text: bytes, asked: pa.Scalar) -> list[np.ndarray]:
        stretch, n = (asked.values.field(i).to_numpy() for i in range(2))
        first, number = stretch >> 16, stretch & 0xFFFF
        start = np.repeat(first - np.cumsum(number) + number, number) + np.arange(number.sum())
        return [Suffixes(text, length).of(start, length), np.repeat(n, number), _packed(start, 1)]

    # All columns of the texts go along, so that one shuffle serves this join and the caller's.
    others = (texts.join(asked, "row")
              .mapInArrow(_in_task(merged, ["string", "n", "stretch"], length),
                          "string bigint, n bigint, stretch bigint, row bigint")
              .select("string", "n", *[F.when(F.col("n") == 1, F.col(c)).alias(c) for c in ("row", "stretch")])
              .groupBy("string")
              .agg(F.sum("n").alias("n"), F.min("row").alias("row"), F.min("stretch").alias("stretch"))
              .where("n = 1").select("row", "stretch"))  # of one start, if n is 1
    return compared.where("n = 0").select("row", "stretch").unionAll(others)


def _cut(text: bytes, single: np.ndarray, length: int) -> dict:
    """What is left of a text without the strings that aren't ``single``."""
    size = len(text)
    covered = np.zeros(size + 1, np.int32)
    if size >= length:
        first, number = single >> 16, single & 0xFFFF
        change = np.zeros(size - length + 2, np.int32)
        np.add.at(change, first, 1)
        np.add.at(change, first + number, -1)
        repeated = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        covered[repeated] += 1
        covered[repeated + length] -= 1
    gone = np.cumsum(covered)[:-1] > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
    return {"kept": kept, "n_bytes": size, "n_removed": size - len(kept), "n_spans": spans}


def cut_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` for its column ``text``.

    A byte of the text in UTF-8 goes if it lies in ``length`` bytes that also
    start elsewhere: in another row, equal rows included, or at another place
    of the same text, overlapping or not.  All strings are judged on the
    input.  ``kept`` has the other bytes as binary, since a cut can split a
    character; ``n_spans`` counts the stretches removed.  Null texts have no
    bytes, and texts shorter than ``length`` stay whole.  Other columns are
    kept, but for those named like the new ones.
    """
    if not 4 <= length < 1 << 16:
        raise ValueError("length must lie between 4 and 65535")
    send_texts_in_small_batches(docs.sparkSession)
    kept = [f"`{c}`" for c in docs.columns if c not in ADDED]
    rest = [F.col(c) for c in kept if c != "`text`"]
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", F.struct(*rest).alias("rest"))
    single = (single_strings(keyed, length)
              .groupBy("row").agg(F.collect_list("stretch").alias("single")))

    @arrow_udf(CUT)
    def cut(texts: pa.Array, singles: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int64)
        rows = [_cut(t.as_py() or b"", s.values.to_numpy() if s.is_valid else none, length)
                for t, s in zip(texts, singles, strict=True)]
        return pa.array(rows, pa.struct([("kept", pa.binary()), *((c, pa.int64()) for c in ADDED[1:])]))

    return (keyed.join(single, "row", "left")
            .withColumn("cut", cut(F.col("text").cast("binary"), "single"))
            .select("text", "rest.*", "cut.*").select(*kept, *ADDED))
