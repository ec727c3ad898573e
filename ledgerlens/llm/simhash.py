"""SimHash near-duplicates found by fuzzy hashing with the binary Golay code.

The Golay code is perfect: every 23-bit word lies within three bits of exactly
one of 4096 codewords.  A word's *near codewords* are those of the word itself
and of its 23 neighbours, one or six in all; if two words differ in at most
one bit, the codeword of either is among the near codewords of the other.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits.  When two
fingerprints differ in at most three bits, either every segment differs in at
most one, or one segment is equal and another differs in at most one.  Keys
are made for both cases: the codewords of all three segments, and one segment
as it stands with the codeword of another.  They have 30 to 36 bits, so that
few fingerprints meet by chance even among billions.  Pairs that meet are
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from ledgerlens.functions.components import connected_components
from ledgerlens.llm.batches import send_texts_in_small_batches
from ledgerlens.session import work_dir

#: Largest number of differing bits that the segment keys are complete for.
MAX_BITS = 3
#: Generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Offset and width of the fingerprint's segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
SEED = 42


@lru_cache(maxsize=1)
def golay_errors() -> np.ndarray:
    """Error pattern of at most three bits for each of the 2048 syndromes."""
    table = np.zeros(2048, np.int32)
    bits = [1 << i for i in range(23)]
    words = np.array([a | b | c for a in [0, *bits] for b in [0, *bits] for c in [0, *bits]])
    table[syndrome(words)] = words
    return table


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial."""
    rest = words.astype(np.int64)
    for i in range(22, 10, -1):
        rest = np.where(rest >> i & 1, rest ^ (GENERATOR << (i - 11)), rest)
    return rest


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (the upper 12 bits) of the codeword nearest to each word."""
    return (words ^ golay_errors()[syndrome(words)]) >> 11


def near_codewords(words: np.ndarray, width: int = 23) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codeword indices of each word and its neighbours in the lower ``width`` bits.

    Returns the words' places and the indices, in order of places.
    """
    flips = np.array([0, *(1 << i for i in range(width))])
    near = np.sort(codeword_index(words[:, None] ^ flips), axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    return np.nonzero(new)[0], near[new]


def fingerprint_of(text: bytes, shingle: int) -> int:
    """Majority of the shingles' hash bits; ties give 0, and no words give 0."""
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    size = min(shingle, len(words))
    above, count = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, count, 50_000):
        part = words[at:min(at + 50_000, count) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for i in range(0, len(bits), 255):  # column sums of 255 rows fit a byte
            above += np.add.reduce(bits[i:i + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(above * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text column, as a signed long.

    Words are separated by ASCII white space and lower-cased in A-Z; shingles
    count as often as they occur.  Null and blank texts give zero.
    """
    @arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or b"", shingle) for t in texts], pa.int64())
    return hashed(text.cast("binary"))


def _keys(fps: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Side of the join, places of fingerprints and their keys, for each kind of key."""
    parts = [(fps.view(np.uint64) >> np.uint64(o)).astype(np.int64) & ((1 << w) - 1)
             for o, w in SEGMENTS]
    own = [codeword_index(p) for p in parts]
    near = [near_codewords(p, w) for p, (_, w) in zip(parts, SEGMENTS, strict=True)]
    everyone = np.arange(len(fps))

    # One segment equal, another within one bit.
    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        at, code = near[j]
        yield 0, at, kind << 36 | parts[i][at] << 12 | code
        yield 1, everyone, kind << 36 | parts[i] << 12 | own[j]

    # All three within one bit: one side varies the first two segments, the other the third.
    (at, first), (others, second) = near[:2]
    counts = np.bincount(others, minlength=len(fps))
    times = counts[at]
    rows = np.repeat(at, times)
    turn = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
    second = second[(np.cumsum(counts) - counts)[rows] + turn]
    yield 0, rows, 6 << 36 | np.repeat(first, times) << 24 | second << 12 | own[2][rows]
    at, third = near[2]
    yield 1, at, 6 << 36 | own[0][at] << 24 | own[1][at] << 12 | third


def _segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``fp, key, side`` for each distinct fingerprint."""
    for batch in batches:
        for start in range(0, len(batch), 4096):
            fps = batch["fp"][start:start + 4096].to_numpy()
            for side, at, key in _keys(fps):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fps[at]), pa.array(key), pa.array(np.full(len(key), side, np.int8))],
                    names=["fp", "key", "side"])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: every pair of different fingerprints within ``max_bits`` bits (at most 3).

    ``fingerprints`` has a distinct, non-null column ``fp``.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    keys = fingerprints.select("fp").mapInArrow(_segment_keys, "fp bigint, key bigint, side tinyint")
    left = keys.where("side = 0").select("key", F.col("fp").alias("a"))
    right = keys.where("side = 1").select("key", F.col("fp").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return left.join(right, (left["key"] == right["key"]) & close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, row_key, component, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints within ``max_bits`` bits are linked, and ``component_id`` is
    the smallest id that links lead to, the document's own included.  Equal
    fingerprints count as one from the start, so copies cost nothing.  Null
    ids get a component too, and never name one unless all its ids are null.
    Components can share such a name, as well as a repeated id; ``component``,
    their least fingerprint, is unique.  ``row_key`` is a hash of id and text.
    """
    work_dir(docs.sparkSession)
    send_texts_in_small_batches(docs.sparkSession)
    hashed = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp"),
                         F.xxhash64("doc_id", "text").alias("row_key")).checkpoint()
    classes = hashed.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    linked = connected_components(fingerprint_links(classes, max_bits), "a", "b")
    joined = (classes.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("component", F.coalesce("component", "fp")))
    names = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    return hashed.join(joined.join(names, "component").select("fp", "component", "component_id"), "fp")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near-duplicates: of each component, the row with the smallest id.

    Where several rows of a component share that id, or all its ids are null,
    one of them stays.  Texts that aren't near-duplicates all stay, whatever
    their ids.  All columns are kept.
    """
    found = near_duplicates(docs, shingle, max_bits)
    kept = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("component").agg(F.min("row_key").alias("_row_key")).select("_row_key"))
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return (keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"])
            .drop("_row_key"))
