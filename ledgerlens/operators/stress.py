"""Liquidity stress: how much of the deposits leaves when customers withdraw at random."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import pct, zero_if_null
from ..functions.rollups import active_accounts

#: Scenarios that put the share of outflows below a reported one within 0.01 of
#: its level (0.003 at 0.99) by five standard deviations.
SCENARIOS = 1 << 16
LEVELS = (0.5, 0.9, 0.99)


def withdrawals(customer_id: int, seed: int, rate: float, scenarios: int) -> np.ndarray:
    """Scenarios in which a customer withdraws, the same in whatever task they are drawn."""
    if not 0 < rate < 1:
        return np.arange(scenarios if rate >= 1 else 0)
    draws = np.random.default_rng((seed, customer_id % (1 << 64)))
    size, drawn = int(scenarios * rate * 1.1) + 50, [np.array([-1])]
    while drawn[-1][-1] < scenarios:
        drawn.append(drawn[-1][-1] + np.cumsum(draws.geometric(rate, size)))
    places = np.concatenate(drawn[1:])
    return places[places < scenarios]


def _simulated(seed: int, rate: float, scenarios: int):
    """Sum of what a partition's customers withdraw, for each scenario."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outflow = np.zeros(scenarios, np.int64)
        for batch in batches:
            for customer, cents in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                outflow[withdrawals(customer, seed, rate, scenarios)] += cents
        used = np.flatnonzero(outflow)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(outflow[used])], names=["scenario", "cents"])
    return run


def liquidity_stress_test(a: DataFrame, withdrawal_rate: float = 0.05, seed: int = 42,
                          scenarios: int = SCENARIOS) -> DataFrame:
    """The outflow not exceeded with a probability of 0.5, 0.9 and 0.99.

    Each customer withdraws all Active deposits with probability
    ``withdrawal_rate``, independently of the others, or nothing.  Every
    customer is simulated in every scenario, so one with a large share of all
    deposits counts as such.  A task sums its customers first and passes on
    one number per scenario.
    """
    deposits = (active_accounts(a, ["customer_id", "balance"]).groupBy("customer_id")
                .agg(zero_if_null(F.sum("balance")).alias("deposits")))
    total = deposits.agg(zero_if_null(F.sum("deposits")).alias("total"))  # one row
    sums = (deposits.select("customer_id", (F.col("deposits") * 100).cast("bigint").alias("cents"))
            .where("cents <> 0 AND customer_id IS NOT NULL")
            .mapInArrow(_simulated(seed, withdrawal_rate, scenarios), "scenario bigint, cents bigint")
            .groupBy("scenario").agg(F.sum(F.col("cents").cast("decimal(36,0)")).alias("cents")))
    outflows = (a.sparkSession.range(scenarios).withColumnRenamed("id", "scenario").join(sums, "scenario", "left")
                .select((F.coalesce("cents", F.lit(0)) * F.lit("0.01").cast("decimal(3,2)"))
                        .cast("decimal(35,2)").alias("outflow")))
    # A fixed number of rows, whatever the size of the bank.
    placed = outflows.withColumn("place", F.row_number().over(Window.orderBy("outflow")))
    wanted = F.explode(F.array(*[F.struct(F.lit(x).alias("level"), F.lit(int(-(-x * scenarios // 1))).alias("at"))
                                 for x in LEVELS])).alias("wanted")
    return (placed.select("outflow", "place", wanted).where("place = wanted.at").crossJoin(F.broadcast(total))
            .select("wanted.level", "outflow", pct("outflow", "total").alias("pct_of_deposits")).orderBy("level"))
