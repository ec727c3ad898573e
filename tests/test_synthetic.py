"""Synthetic tables: repeatable by seed on any layout, valid, and distributed as specified."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import synthetic
from ledgerlens.plans.store import TableStore, generate_bank_dataset
from ledgerlens.sources.tables import read_table

from .conftest import scale_dir


@pytest.fixture(scope="module")
def pool(spark):
    return read_table(spark, scale_dir("sf0.001"), "city_pool")


def _generate(spark, pool, seed, n=400, cap=600, m=3000):
    c = synthetic.generate_customers(spark, pool, n, "2027-01-01 00:00:00", seed)
    a = synthetic.generate_accounts(c, seed, cap)
    t = synthetic.generate_transactions(spark, a, m, "2027-01-01 00:00:00", seed)
    return c, a, t


def test_same_seed_same_rows_on_any_layout(spark, pool):
    first = [sorted(df.collect()) for df in _generate(spark, pool, 3)]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = [sorted(df.repartition(5).collect()) for df in _generate(spark, pool.repartition(4), 3)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    other = sorted(_generate(spark, pool, 4)[0].collect())
    assert other != first[0]


def test_draw_frequencies(spark, pool):
    c, a, t = _generate(spark, pool, 6, n=4000, cap=10**9, m=20000)
    second = a.count() / c.count() - 1
    assert 0.70 < second < 0.80
    dormant = a.filter(F.col("account_status") == "Dormant").count() / a.count()
    assert 0.12 < dormant < 0.18
    credit = t.filter(F.col("transaction_type") == "Credit").count() / t.count()
    assert 0.48 < credit < 0.52
    stats = t.agg(F.min("amount"), F.max("amount")).first()
    assert stats[0] >= 500 and stats[1] <= 250000
    days = t.select(F.datediff(F.lit("2027-01-01").cast("date"), F.to_date("transaction_date"))
                    .alias("d")).agg(F.min("d"), F.max("d")).first()
    assert days[0] >= 0 and days[1] <= 729
    assert t.select("account_id").distinct().count() > 0.9 * a.count()


def test_only_the_tables_asked_for_are_made(spark, pool, scratch):
    made = generate_bank_dataset(spark, pool, scratch, 20, 30, 40, last="accounts")
    assert set(made) == {"customers", "accounts"} and made["accounts"].count() <= 30
    assert not TableStore(spark, scratch, "synthetic").exists("transactions")
