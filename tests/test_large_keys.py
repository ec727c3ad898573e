"""Steps that must not grow with the busiest account or exchange the ledger more than needed."""

import datetime as dt

import pytest

from ledgerlens.functions import rollups
from ledgerlens.plans import runs, store

from . import fixtures

BUSY = [(i, 1 if i % 4 else i, "Debit", "Shopping", i % 9, f"2026-01-{i % 28 + 1:02d} 00:00:00")
        for i in range(1, 200)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df):
    return plan_of(df).count("Exchange hashpartitioning")


def test_reports_of_a_run_find_equal_ids_together(spark, scratch):
    c, a, t = fixtures.bank(spark, [(1, "A", "B", "Pune", "West")], [(8, 1, "Savings", "Active", 1)], BUSY * 2)
    _, _, staged = runs.stage_inputs(spark, c, a, t, scratch)
    distinct = rollups.transactions_where(staged, staged["transaction_type"] == "Debit", ["amount"])
    assert exchanges(distinct) == 0 and distinct.count() == len(BUSY)


def test_cleaned_tables_by_account_are_not_made_distinct_again(spark, scratch):
    _, a, t = fixtures.bank(spark, accounts=[(8, 1, "Savings", "Active", 1)], transactions=BUSY * 2)
    by_month = store.write_clean_tables(spark, a, t, scratch, "by_month").read("transactions")
    by_account = store.write_clean_tables(spark, a, t, scratch, "by_account", by_account=True).read("transactions")
    assert sorted(by_account.collect()) == sorted(by_month.collect())
    known = rollups.known_unique(by_account, "transaction_id")
    assert exchanges(rollups.transactions_where(known, None, ["amount"])) == 0
    assert exchanges(rollups.account_activity(known)) == 1
    assert rollups.account_activity(known).exceptAll(rollups.account_activity(t)).isEmpty()
    twice = rollups.unique_by(known, "transaction_id", ["amount"]).crossJoin(spark.range(2).select())
    assert rollups.unique_by(twice, "transaction_id").count() == by_month.count()  # the note is used once
