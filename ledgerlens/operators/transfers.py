"""Transfers within the bank: a debit on one account and the credit it became on another.

Pairs are made from the closest in time on.  Of all transfers in a stretch of
time, those inside are always closer to each other than to any outside, so a
task can pair what it holds of an amount without knowing the rest.  Only
transfers near the end of such a stretch may still find a partner beyond it;
they are gathered again, in fewer and longer stretches, until none is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rollups import CREDIT, DEBIT, transactions_where
from ..session import work_dir

TRANSFER = "Transfer"
#: Transfers that a task pairs at once in the first round.
STRETCH_ROWS = 1_000_000
DAY = 86_400_000_000  # microseconds
COLUMNS = ["transaction_id", "account_id", "is_credit", "amount", "transaction_date"]


def pair_up(ids: list, owners: list, credit: list, at: list, reach: int) -> dict[int, int]:
    """Place of the credit that each paired debit gets; rows are of one amount, by time and id."""
    credits = [i for i, c in enumerate(credit) if c]
    free = list(range(len(credits) + 1))  # leads to the next credit that isn't taken

    def next_free(k: int) -> int:
        while free[k] != k:
            free[k] = free[free[k]]
            k = free[k]
        return k

    def offer(debit: int, k: int) -> None:
        k = next_free(k)
        while k < len(credits) and owners[credits[k]] == owners[debit]:
            k = next_free(k + 1)
        if k < len(credits) and at[credits[k]] - at[debit] <= reach:
            heapq.heappush(offers, (at[credits[k]] - at[debit], ids[debit], ids[credits[k]], debit, k))

    offers: list[tuple] = []
    passed = 0
    for i in range(len(at)):  # the first credit at the debit's time or later
        while passed < len(credits) and at[credits[passed]] < at[i]:
            passed += 1
        if not credit[i]:
            offer(i, passed)
    pairs = {}
    while offers:
        *_, debit, k = heapq.heappop(offers)
        if free[k] == k:
            pairs[debit], free[k] = credits[k], k + 1
        else:
            offer(debit, k)
    return pairs


def _pair_partition(reach: int, complete: bool):
    """Pair the transfers of a partition, which come by amount, time and id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        ids, owners, credit = (rows[c].to_numpy() for c in COLUMNS[:3])
        at = rows["transaction_date"].cast(pa.int64()).to_numpy()
        amount = rows["amount"].combine_chunks().dictionary_encode().indices.to_numpy()
        partner = np.full(len(rows), -1)
        starts = np.r_[0, np.flatnonzero(np.diff(amount)) + 1, len(rows)]
        both = np.add.reduceat(credit.astype(np.int64), starts[:-1])
        for i in np.flatnonzero((both > 0) & (both < np.diff(starts))):
            a, b = starts[i], starts[i + 1]
            pairs = pair_up(*(c[a:b].tolist() for c in (ids, owners, credit, at)), reach)
            for debit, found in pairs.items():
                partner[a + debit], partner[a + found] = a + found, a + debit
        # The first and the last amount may go on in other partitions.
        place = np.arange(len(rows))
        onward = (place >= starts[-2]) & ~credit & (at + reach > at[-1])
        back = (place < starts[1]) & credit & (at - reach < at[0])
        found = partner >= 0
        table = rows
        for name, values in (("matched_transaction_id", ids), ("matched_account_id", owners)):
            table = table.append_column(name, pa.array(values[partner], mask=~found))
        yield from table.append_column(
            "open", pa.array(~found & (onward | back) & (not complete))).to_batches()
    return run


def matched_transfers(t: DataFrame, days: int = 3, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Each transfer out of an account, with the transfer into another that it became, if any.

    The two have equal amounts, and the credit comes at most ``days`` days
    after the debit.  All possible pairs are taken by the time between them,
    then by the ids of debit and credit; each transfer is in one pair only.
    """
    work_dir(t.sparkSession)
    is_transfer = (F.col("transaction_category") == TRANSFER) & F.col("transaction_type").isin(CREDIT, DEBIT)
    rows = (transactions_where(t, is_transfer, ["account_id", "transaction_type", "amount", "transaction_date"])
            .withColumn("is_credit", F.col("transaction_type") == CREDIT).select(*COLUMNS).checkpoint())
    schema = rows.selectExpr("*", "transaction_id as matched_transaction_id", "account_id as matched_account_id",
                             "is_credit as open").schema
    settled, parts = [], max(1, -(-rows.count() // stretch_rows))
    while True:
        # Equal amounts and times stay together, so a stretch ends between two moments.
        paired = (rows.repartitionByRange(parts, "amount", "transaction_date")
                  .sortWithinPartitions("amount", "transaction_date", "transaction_id")
                  .mapInArrow(_pair_partition(days * DAY, parts == 1), schema).checkpoint())
        settled.append(paired.where("NOT open AND NOT is_credit"))
        rows = paired.where("open").select(*COLUMNS)
        left = rows.count() if parts > 1 else 0
        if not left:
            break
        parts = max(1, min(parts // 2, -(-left // stretch_rows)))
    return reduce(DataFrame.unionAll, settled).select(
        "transaction_id", "account_id", "amount", "transaction_date", "matched_transaction_id", "matched_account_id")
