"""Account reviews, statements and transfer pairs against plain versions.

Small partitions cut the busiest accounts and amounts into several parts.
"""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from ledgerlens.operators import transfers
from ledgerlens.plans import jobs, runs
from ledgerlens.plans.store import TableStore
from ledgerlens.sources.tables import load_bank, read_table
from .conftest import scale_dir
from .fixtures import bank, ts


def _transfers(spark, rng, n):
    """Made-up transfers of a few amounts, crowded enough to compete for partners."""
    rows = [(i, rng.randint(1, 4), rng.choice(["Credit", "Debit"]), rng.choice(["Transfer"] * 9 + ["POS"]),
             rng.choice([5, 5, 5, 7.5, 100]), str(ts("2026-03-01 00:00:00") + timedelta(hours=rng.randint(0, 400))))
            for i in range(n)]
    return bank(spark, transactions=rows + rows[:9])[2]


def _greedy_pairs(t, days):
    rows = {r["transaction_id"]: r for r in t.collect() if r["transaction_category"] == "Transfer"}
    groups = defaultdict(lambda: ([], []))
    for r in rows.values():
        groups[r["amount"]][r["transaction_type"] == "Credit"].append(r)
    possible = sorted((c["transaction_date"] - d["transaction_date"], d["transaction_id"], c["transaction_id"])
                      for debits, credits in groups.values() for d in debits for c in credits
                      if d["account_id"] != c["account_id"]
                      and timedelta(0) <= c["transaction_date"] - d["transaction_date"] <= timedelta(days=days))
    pairs, taken = {}, set()
    for _, d, c in possible:
        if d not in pairs and c not in taken:
            pairs[d] = c
            taken.add(c)
    return {r["transaction_id"]: pairs.get(r["transaction_id"]) for r in rows.values()
            if r["transaction_type"] == "Debit"}


@pytest.mark.parametrize("stretch_rows", [7, 40, 10_000])
def test_transfers_pair_from_the_closest_on(spark, stretch_rows):
    t = _transfers(spark, random.Random(stretch_rows), 400)
    for days in (1, 3):
        got = transfers.matched_transfers(t, days, stretch_rows).collect()
        assert {r["transaction_id"]: r["matched_transaction_id"] for r in got} == _greedy_pairs(t, days)
        owner = {r["transaction_id"]: r["account_id"] for r in t.collect()}
        assert len(got) == len({r["transaction_id"] for r in got})
        assert all(r["matched_account_id"] == owner.get(r["matched_transaction_id"]) for r in got)


def test_stored_transfers(spark):
    t = load_bank(spark, scale_dir("odd")).transactions
    got = {r["transaction_id"]: r["matched_transaction_id"] for r in transfers.matched_transfers(t).collect()}
    assert got == _greedy_pairs(t, 3) and any(got.values())


def test_monthly_balances_follow_each_other(spark, scratch):
    b = load_bank(spark, scale_dir("odd"))
    runs.issue_statements(spark, b.accounts, b.transactions, scratch)
    months = defaultdict(list)
    for r in TableStore(spark, scratch, "statements").read("monthly_balances").collect():
        months[r["account_id"]].append(r)
    stored = {r["account_id"]: r["balance"] for r in b.accounts.collect()}
    for account, rows in months.items():
        rows.sort(key=lambda r: r["statement_month"])
        assert rows[-1]["closing_balance"] == stored[account]
        assert [r["closing_balance"] for r in rows[:-1]] == [r["opening_balance"] for r in rows[1:]]


def test_review_rerun_overwrites(spark, scratch):
    b, updates = load_bank(spark, scale_dir("odd")), read_table(spark, scale_dir("odd"), "account_updates")
    first = runs.account_review_run(spark, b.accounts, b.transactions, updates, scratch).collect()
    again = runs.account_review_run(spark, b.accounts, b.transactions, updates, scratch)
    assert sorted(map(str, first)) == sorted(map(str, again.collect()))


def test_cube_subtotals_add_up(spark):
    rows = jobs.deposit_cube(spark, scale_dir("odd")).collect()
    total = next(r for r in rows if r["grouped_by"] == "")
    sums = defaultdict(lambda: [0, 0])
    for r in rows:
        sums[r["grouped_by"]][0] += r["total_accounts"]
        sums[r["grouped_by"]][1] += r["total_balance"]
    assert len(sums) == 16
    assert all(s == [total["total_accounts"], total["total_balance"]] for s in sums.values())
