"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run is a stretch of consecutive words with smallest period ``q``, at least
``2 * q`` words long, that no neighbouring word extends.  Short periods are
found by comparing the words with themselves at each lag.  Longer ones are
found scale by scale, a scale standing for the periods from ``scale + 1`` to
``2 * scale``: the smallest phrase hash of every window is marked, and inside
a run the marks repeat at period distance.  Equal marks at such a distance
seed an extension to both sides, word by word, so the result is exact.

The documents of a batch are searched together, parted by words that occur
once only.  Documents too short for a scale are left out of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.batches import send_texts_in_small_batches

#: Periods up to this many words are found by direct comparison.
SHORT_PERIODS = 8
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

FOUND = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _seeds(words: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of equal marks ``scale + 1`` to ``2 * scale`` words apart.

    Every run with such a period gets a seed.  In a passage with a short period
    of its own, marks follow each other at one distance; two marks that both
    have a predecessor at that distance tell no more than their predecessors
    do, so only pairs with another mark among them are made.
    """
    phrase = (scale + 1) // 2
    count = len(words) - phrase + 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(_mixed(words.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(words)), out=sums[1:])
    hashes = _mixed((sums[phrase:] - sums[:-phrase]) * _powers(INVERSE, count))
    bits = np.uint64((len(words) + 2 * scale).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    minima = _window_minima(hashes & ~low | np.arange(count, dtype=np.uint64), scale + 2 - phrase)
    marks = np.sort(minima[np.r_[True, minima[1:] != minima[:-1]]])

    # Marks without an equal one in reach can't seed anything.
    apart = np.diff(marks)  # far beyond reach where the hashes differ
    near = apart <= np.uint64(2 * scale)
    marks = marks[np.r_[near, False] | np.r_[False, near]]
    if not len(marks):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.r_[True, (marks[1:] ^ marks[:-1]) > low]
    gap = np.r_[low, np.diff(marks)]
    gap[new] = low
    usual = np.minimum.reduceat(gap, np.flatnonzero(new))[np.cumsum(new) - 1]
    alone = marks[(gap != usual) | (usual > np.uint64(phrase))]

    places, lags = [], []
    at, own = alone & low, alone & ~low
    after = own | at + np.uint64(scale + 1), own | at + np.uint64(2 * scale)
    before = (own | at - np.minimum(at, np.uint64(2 * scale)),
              own | at - np.minimum(at, np.uint64(scale + 1)))
    for first, last in (after, before):
        lo, hi = np.searchsorted(marks, first), np.searchsorted(marks, last, "right")
        n = np.maximum(hi - lo, 0)
        turn = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        other = (marks[np.repeat(lo, n) + turn] & low).astype(np.int64)
        mine = np.repeat(at, n).astype(np.int64)
        places.append(np.minimum(mine, other))
        lags.append(np.abs(mine - other))
    place, lag = np.concatenate(places), np.concatenate(lags)
    wanted = lag > scale  # marks at the very start reach themselves
    return place[wanted], lag[wanted]


def _equal_length(left: np.ndarray, right: np.ndarray) -> int:
    """Number of leading values that two arrays share."""
    done, step, most = 0, 32, min(len(left), len(right))
    while done < most:
        end = min(done + step, most)
        differ = left[done:end] != right[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, step * 2
    return most


def _extended(words: np.ndarray, places: np.ndarray, lags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, length and lag of the stretch around each seed; seeds inside one found before are skipped."""
    order = np.lexsort((places, lags))
    lag_now, end = 0, -1
    for place, lag in zip(places[order].tolist(), lags[order].tolist(), strict=True):
        if lag == lag_now and place < end:
            continue
        right = place + _equal_length(words[place:], words[place + lag:])
        left = place - _equal_length(words[:place][::-1], words[:place + lag][::-1])
        lag_now, end = lag, right
        yield left, right - left + lag, lag


def _stretches(words: np.ndarray, lag: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and lag of every stretch that equals itself ``lag`` words on."""
    equal = np.flatnonzero(words[lag:] == words[:-lag])
    if len(equal):
        ends = np.flatnonzero(np.diff(equal) > 1)
        first, last = equal[np.r_[0, ends + 1]], equal[np.r_[ends, len(equal) - 1]]
        long = last - first + 1 >= lag
        for start, end in zip(first[long].tolist(), last[long].tolist(), strict=True):
            yield start, end - start + 1 + lag, lag


def _has_smaller_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether the first ``period`` words are a repetition themselves."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            while rest % factor == 0:
                rest //= factor
            part = period // factor
            if np.array_equal(words[start:start + period - part], words[start + part:start + period]):
                return True
        factor += 1
    return False


def runs_of(words: np.ndarray, lengths: np.ndarray, shortest: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of at least ``shortest`` words, in order.

    ``words`` holds the word numbers of documents with the given ``lengths``,
    each followed by a number that occurs nowhere else.
    """
    found = []
    for lag in range(1, min(SHORT_PERIODS, len(words) - 1) + 1):
        found += _stretches(words, lag)
    scale, place = SHORT_PERIODS, np.arange(len(words))
    sizes = lengths + 1
    part = words
    while True:
        long = sizes > 2 * (scale + 1)
        if not long.any():
            break
        if not long.all():
            inside = np.repeat(long, sizes)
            part, place, sizes = part[inside], place[inside], sizes[long]
        found += [(int(place[start]), length, lag)
                  for start, length, lag in _extended(part, *_seeds(part, scale))]
        scale *= 2
    runs = {(start, lag, length) for start, length, lag in found
            if length >= max(shortest, 2 * lag) and not _has_smaller_period(words, start, lag)}
    return np.array([(s, n, q) for s, q, n in sorted(runs)], np.int64).reshape(-1, 3)


def _search(texts: pa.Array, shortest: int) -> pa.Array:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    flat = flat.filter(pa.array(real))
    before = np.r_[0, np.cumsum(real)][offsets]  # words before each document, and the end
    lengths = np.diff(before)

    numbers = np.full(len(flat) + len(lengths), -1, np.int64)
    own = np.arange(len(flat)) + np.repeat(np.arange(len(lengths)), lengths)
    numbers[own] = flat.dictionary_encode().indices.to_numpy()
    parting = before[1:] + np.arange(len(lengths))
    numbers[parting] = len(flat) + np.arange(len(lengths))
    runs = runs_of(numbers, lengths, shortest)

    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1][own] == 0
    collapsed = pc.binary_join(pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(kept)][before], pa.int32()), flat.filter(pa.array(kept))), " ")

    doc = np.searchsorted(parting, runs[:, 0])
    starts = runs[:, 0] - np.r_[0, parting + 1][doc]
    rows = pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"])
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(doc, np.arange(len(lengths) + 1)), pa.int32()), rows)
    return pa.StructArray.from_arrays([pa.array(lengths), lists, collapsed],
                                      names=["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: Column, shortest: int = 12) -> Column:
    """``n_words``, ``runs`` and ``collapsed`` of a text column of ``docs``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of
    every run of at least ``shortest`` words, by start and period.  In
    ``collapsed`` each run is cut down to its first period; the words left
    are joined by single spaces.  Words are separated by ASCII white space and
    compared exactly.  A null or blank text has no words and no runs, and
    equal texts have equal results.
    """
    send_texts_in_small_batches(docs.sparkSession)

    @arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return _search(texts, shortest)
    return found(text)
