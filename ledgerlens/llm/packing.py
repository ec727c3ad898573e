"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence, and the pieces are
packed by swap-based local search: after a best-fit start, pieces move between
underfull sequences, or change places one for one and two for one, whenever
that raises the sum of squared fills, until sequences run empty.

The search works on groups of pieces of a bounded size, in parallel; the
emptiest sequences of all groups are then packed again together, until one
group is left.  Only lengths and ids move between tasks, never texts.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.batches import send_texts_in_small_batches
from ledgerlens.llm.tokenizers import byte_ids, tokenizer_json
from ledgerlens.session import work_dir

PIECE_TYPE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
#: Pieces that one search handles at once; bounds a task's memory.
GROUP_PIECES = 20_000
#: Emptiest sequences that exchanges may start from.
SOURCES = 24


def cut_documents(docs: DataFrame, capacity: int = 2048, text: str = "text",
                  end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of each document: the other columns plus ``piece``,
    ``start``, ``length`` and ``ids_crc32``.

    A document is its text's token ids and then ``end_id``; a null text is
    empty.  Longer ones than ``capacity`` are cut into full pieces, after a
    first piece that takes the remainder.  Columns of ``docs`` with the names
    of the new ones are replaced.
    """
    send_texts_in_small_batches(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(
        tokenizer or tokenizer_json("byte_bpe_50k.json"))

    @arrow_udf(PIECE_TYPE)
    def pieces(texts: pa.Array) -> pa.Array:
        ends, rows = [0], []
        for value in texts:
            ids = np.append(byte_ids(content.value, value.as_py() or ""), end_id).astype("<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            rows += [(i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            ends.append(len(rows))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        fields = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                  "ids_crc32": pa.int64()}
        values = pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)],
            names=list(fields))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    new = ("piece", "start", "length", "ids_crc32")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in new]
    return docs.select(*kept, F.inline(pieces(F.col(f"`{text}`"))))


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as sorted lists of piece lengths, longest pieces placed first."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has room r
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = capacity, len(bins)
            bins.append([])
        insort(bins[b], length)
        by_room[room - length].append(b)
        rooms |= 1 << (room - length)
    return bins


def _transfer(source: list[int], target: list[int], room: int) -> bool:
    """Move the most tokens that fit from ``source`` to a fuller ``target``.

    Tries to move a piece, to exchange one for one, and two for one either way.
    """
    best, change = 0, None
    pairs = [(x + y, [x, y]) for i, x in enumerate(source) for y in source[i + 1:]]
    for size, given in [(x, [x]) for x in source] + pairs:
        if best < size <= room:
            best, change = size, (given, [])
        # the smallest piece that makes the given ones fit leaves the most tokens
        at = bisect_right(target, size - room - 1)
        if at < len(target) and best < size - target[at] <= room:
            best, change = size - target[at], (given, [target[at]])
    for i, x in enumerate(target):
        for y in target[i + 1:]:
            at = bisect_right(source, x + y + room) - 1
            if at >= 0 and source[at] - x - y > best:
                best, change = source[at] - x - y, ([source[at]], [x, y])
    if change is None:
        return False
    for length in change[0]:
        source.remove(length)
        insort(target, length)
    for length in change[1]:
        target.remove(length)
        insort(source, length)
    return True


def _spread(source: list[int], others: list[list[int]], capacity: int) -> bool:
    """Pass what can be passed from ``source`` on to fuller sequences."""
    fill, passed = sum(source), False
    for target in others:
        held = sum(target)
        while source and held < capacity and held >= fill and _transfer(source, target, capacity - held):
            held, fill, passed = sum(target), sum(source), True
        if not source:
            break
    return passed


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack lengths into as few sequences as the local search finds.

    Exchanges start from the emptiest sequence; when it is stuck, the next
    ones are tried, up to :data:`SOURCES`.  Every exchange raises the sum of
    squared fills, so the search ends.
    """
    bins = _best_fit(lengths, capacity)
    least = -(-sum(lengths) // capacity)
    improved = True
    while improved and len(bins) > least:
        bins.sort(key=sum)
        improved = any(_spread(source, bins[i + 1:], capacity) for i, source in enumerate(bins[:SOURCES]))
        bins = [b for b in bins if b]
    return bins


def _pack_partition(capacity: int, round_no: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = (round_no << 56) | (TaskContext.get().partitionId() << 32)
        held: list[pa.RecordBatch] = []
        count = made = 0

        def flush() -> pa.RecordBatch:
            nonlocal made
            table = pa.Table.from_batches(held).sort_by(
                [("length", "ascending"), ("doc_id", "ascending"), ("start", "ascending"),
                 ("ids_crc32", "ascending")]).combine_chunks()
            lengths = table["length"].to_numpy()
            waiting: dict[int, int] = {}  # the next piece of each length
            sequence, offset, fill = (np.zeros(len(lengths), np.int64) for _ in range(3))
            for members in pack_lengths(lengths.tolist(), capacity):
                at = 0
                for length in members:
                    row = waiting.get(length)
                    if row is None:
                        row = int(np.searchsorted(lengths, length))
                    waiting[length] = row + 1
                    sequence[row], offset[row], fill[row] = base + made, at, sum(members)
                    at += length
                made += 1
            for name, values in (("sequence_id", sequence), ("offset", offset), ("fill", fill)):
                table = table.append_column(name, pa.array(values))
            return table.to_batches()[0]

        for batch in batches:
            for part in (batch.slice(i, GROUP_PIECES) for i in range(0, len(batch), GROUP_PIECES)):
                if count + len(part) > GROUP_PIECES:
                    yield flush()
                    held, count = [], 0
                if len(part):
                    held.append(part)
                    count += len(part)
        if held:
            yield flush()
    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``pieces`` has the first five columns.  Null and repeated ids are allowed:
    every row is placed once.  Sequence ids are unique, not consecutive;
    offsets of a sequence follow each other without gaps.  An empty input
    gives an empty result.
    """
    work_dir(pieces.sparkSession)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
              "sequence_id bigint, offset bigint, fill bigint")
    open_pieces = pieces.select(*columns).checkpoint()
    count, before, closed = open_pieces.count(), None, []
    while True:
        groups = -(-count // GROUP_PIECES) or 1
        placed = (open_pieces.repartition(groups, F.xxhash64(*columns))
                  .mapInArrow(_pack_partition(capacity, len(closed)), schema).checkpoint())
        loose = F.col("fill") < capacity * 3 // 4
        count, used, left = placed.agg(
            F.count_if(loose), F.count_distinct("sequence_id"),
            F.count_distinct(F.when(loose, F.col("sequence_id")))).first()
        if groups == 1 or before is not None and used >= before:
            break  # packing the loose pieces again saved no sequence
        before = left
        closed.append(placed.where(~loose))
        open_pieces = placed.where(loose).select(*columns)
    return reduce(DataFrame.unionAll, [*closed, placed]).drop("fill")


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Cut and pack ``docs`` (``doc_id``, ``text``); see :func:`pack_pieces`."""
    return pack_pieces(cut_documents(docs.select("doc_id", "text"), capacity), capacity)
