"""Lifecycle, deposit and loading jobs on small hand-computed cases."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import lifecycle
from ledgerlens.plans import store
from ledgerlens.sources import tables

from .fixtures import bank, money, ts

CHANGE = ("change_id long, account_id long, op string, customer_id long, account_type string, "
          "account_status string, balance decimal(15,2), changed_at timestamp_ntz")


def change(i, account, op, when, status=None, balance=None, customer=None, kind=None):
    return (i, account, op, customer, kind, status, money(balance), ts(when))


def test_salary_runs_cross_the_year_end(spark):
    days = ["2025-11-25", "2025-12-25", "2026-01-25", "2026-03-25", "2026-03-26"]
    _, a, t = bank(spark, accounts=[(1, 7, "Savings", "Closed", 0), (2, 7, "Savings", None, 0)],
                   transactions=[(i, 1 + i % 2, "Credit", "Salary", 10, f"{d} 09:00:00")
                                 for i, d in enumerate(days)]
                   + [(9, 1, "Credit", "Salary", 10, "2027-01-01 00:00:00"),
                      (10, 1, "Credit", "salary", 10, "2026-06-01 00:00:00")])
    assert [tuple(r) for r in lifecycle.payroll_continuity(a, t).collect()] == [
        (7, 4, 3, 1, "2026-03", 10)]


def test_cohorts_show_months_without_activity(spark):
    c, a, t = bank(spark, customers=[(1, "A", "B", "X", "N"), (2, "C", "D", "X", "N")],
                   accounts=[(1, 1, "Savings", "Active", 0)],
                   transactions=[(1, 1, "Debit", "POS", 1, "2023-12-31 00:00:00"),
                                 (2, 1, "Debit", "POS", 1, "2024-01-31 00:00:00"),
                                 (3, 99, "Debit", "POS", 1, "2024-03-01 00:00:00")])
    got = lifecycle.signup_cohort_retention(c, a, t).orderBy("activity_month").collect()
    assert [tuple(r) for r in got] == [
        ("2024-01", "2024-01", 0, 2, 1, Decimal("50.00")),
        ("2024-01", "2024-02", 1, 2, 0, Decimal("0.00")),
        ("2024-01", "2024-03", 2, 2, 0, Decimal("0.00"))]


def test_equal_dates_move_nobody(spark):
    c, a, t = bank(spark, customers=[(i, "A", "B", "X", "N") for i in range(12)],
                   accounts=[(i, i, "Savings", "Active", 0) for i in range(12)],
                   transactions=[(i, i, "Debit", "POS", i, "2025-05-05 00:00:00") for i in range(8)])
    got = lifecycle.rfm_segment_migration(c, a, t, "2026-01-01", "2026-01-01").collect()
    assert all(r.from_segment == r.to_segment and r.pct_of_from_segment == 100 for r in got)
    assert sum(r.customers for r in got) == 12


def test_refused_parents_take_their_children_along(spark, scratch):
    c, a, t = bank(spark, customers=[(1, "A", "B", None, "N"), (2, "C", "D", "X", "N")],
                   accounts=[(1, 1, "Savings", "Active", 0), (2, 2, "Savings", "Active", 0)],
                   transactions=[(1, 1, "Debit", "POS", 1, "2025-05-05 00:00:00"),
                                 (2, 2, "Debit", "POS", 1, "2025-05-05 00:00:00"),
                                 (3, 3, "Debit", None, 1, "2025-05-05 00:00:00")])
    for _ in range(2):  # a rerun gives the same tables
        got = store.constrained_bank_load(spark, c, a, t.union(t), scratch)
        assert sorted(map(tuple, got.collect())) == [
            ("accounts", 1, "foreign_key"), ("customers", 1, "not_null"),
            ("transactions", 1, "foreign_key"), ("transactions", 3, "not_null")]
        kept = store.TableStore(spark, scratch, "checked")
        assert [r[0] for r in kept.read("transactions").collect()] == [2]
        assert [r[0] for r in kept.read("customers").collect()] == [2]


def test_the_load_follows_the_stored_breach_list(spark, scratch):
    c, a, t = bank(spark, customers=[(1, "A", "B", None, "N"), (2, "C", "D", "X", "N")],
                   accounts=[(1, 1, "Savings", "Active", 0), (2, 2, "Savings", "Active", 0)],
                   transactions=[(i, i, "Debit", "POS", 1, "2025-05-05 00:00:00") for i in (1, 2, 3)])
    store.constrained_bank_load(spark, c, a, t, scratch)
    listed = store.TableStore(spark, scratch, "quarantine").read("breaches")
    assert ("customers", 1, "not_null", "city") in set(map(tuple, listed.collect()))
    changed = listed.where("row_key <> 3 AND table_name <> 'customers'").union(
        spark.createDataFrame([("accounts", 2, "enum", "account_type")], listed.schema))
    got = store.constrained_bank_load(spark, c, a, t, scratch, breaches=changed.checkpoint())
    assert sorted(map(tuple, got.collect())) == [("accounts", 2, "enum"), ("transactions", 2, "foreign_key")]


def test_merged_customers_keep_all_accounts(spark, scratch):
    c, a, _ = bank(spark, customers=[(1, "A", "B", "X", "N"), (2, "a", "b ", "X", "N"),
                                     (3, "E", "F", "X", "N")],
                   accounts=[(1, 2, "Savings", "Active", 10), (2, 1, "Savings", "Closed", 20),
                             (3, 9, "Savings", "Active", 30), (4, None, "Savings", "Active", 40)])
    got = store.merge_duplicate_customers(spark, c, a.union(a), scratch).orderBy("customer_id")
    assert [tuple(r) for r in got.collect()] == [
        (1, 2, 2, 1, Decimal("10.00")), (3, 1, 0, 0, Decimal("0.00"))]
    kept = store.TableStore(spark, scratch, "merged")
    assert {r.account_id: r.customer_id for r in kept.read("accounts").collect()} == {
        1: 1, 2: 1, 3: 9, 4: None}
    assert [tuple(r) for r in kept.read("customer_map").collect()] == [(2, 1)]
    assert kept.read("accounts").schema.names == tables.ACCOUNTS.names
