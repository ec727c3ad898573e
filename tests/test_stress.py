"""Simulated outflows against the exact distribution of a small bank."""

from itertools import product

import pytest

from ledgerlens.operators.stress import liquidity_stress_test

from .fixtures import bank


@pytest.mark.parametrize("rate", [0.05, 0.4])
def test_levels_hold_for_the_exact_distribution(spark, rate):
    balances = [900, 10, 10, 20, 30.5, 40, 5, 7, 300, 1.25]
    _, a, _ = bank(spark, accounts=[(i, i // 2 * 2, "Savings", "Active", b) for i, b in enumerate(balances)]
                   + [(90, 1, "Savings", "Closed", 10_000), (91, 3, "Savings", "Active", None)])
    deposits = [sum(balances[i:i + 2]) for i in range(0, len(balances), 2)]
    chances = [(sum(d for d, w in zip(deposits, out, strict=True) if w),
                rate ** sum(out) * (1 - rate) ** (len(out) - sum(out)))
               for out in product([0, 1], repeat=len(deposits))]
    got = liquidity_stress_test(a.union(a), rate).collect()
    assert [r["level"] for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        error, outflow = 0.003 if r["level"] == 0.99 else 0.01, float(r["outflow"])
        assert sum(p for x, p in chances if x <= outflow + 1e-6) >= r["level"] - error
        assert sum(p for x, p in chances if x < outflow - 1e-6) <= r["level"] + error
        assert float(r["pct_of_deposits"]) == pytest.approx(100 * outflow / sum(deposits), abs=0.006)
    assert liquidity_stress_test(a.repartition(7), rate).collect() == got


def test_a_bank_without_deposits(spark):
    _, a, _ = bank(spark, accounts=[(1, 1, "Savings", "Closed", 5)])
    assert [(float(r["outflow"]), r["pct_of_deposits"]) for r in liquidity_stress_test(a).collect()] == [(0, None)] * 3
