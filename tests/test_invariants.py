"""Figures that several reports share agree, and results do not depend on partitioning."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import kpis, reports, segmentation
from ledgerlens.sources.tables import load_bank

from .compare import key
from .conftest import scale_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def bank(spark, request):
    return load_bank(spark, scale_dir(request.param))


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or Decimal("0")


def test_debit_totals_agree(spark, bank):
    c, a, t = bank
    overall = kpis.bank_summary(c, a, t).first()["total_debit_volume"]
    assert total(segmentation.mom_debit_growth(t), "current_month_volume") == overall
    assert total(kpis.monthly_run_rate(a, t), "total_monthly_amount") == overall
    assert total(reports.monthly_breakdown(t), "volume_of_debit_transactions") == overall
    owned = total(reports.customer_spend(c, a, t), "total_spend")
    assert total(segmentation.rfm_metrics(c, a, t), "total_amount_spent") == owned
    assert owned <= overall or overall < 0


def test_deposits_agree(spark, bank):
    c, a, t = bank
    by_type = total(kpis.product_concentration(a), "total_portfolio_balance")
    assert kpis.bank_summary(c, a, t).first()["total_bank_deposits"] == by_type
    by_city = total(kpis.city_deposit_share(c, a), "total_regional_deposits")
    hn = kpis.hnwi_concentration(c, a).first()["total_bank_deposits"] or Decimal("0")
    assert by_city == hn


def test_quintile_sizes_differ_by_at_most_one(spark, bank):
    seg = segmentation.rfm_segments(*bank).collect()
    for score in ("r_score", "f_score", "m_score"):
        sizes = Counter(r[score] for r in seg).values()
        assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("report", ["customer_spend", "city_performance", "rfm_segments",
                                    "churn_risk", "top_spender_by_city", "monthly_run_rate"])
def test_results_do_not_depend_on_partitioning(spark, report):
    c, a, t = load_bank(spark, scale_dir("odd"))
    fn = {"customer_spend": lambda c, a, t: reports.customer_spend(c, a, t),
          "city_performance": lambda c, a, t: reports.city_performance(c, a, t),
          "rfm_segments": lambda c, a, t: segmentation.rfm_segments(c, a, t),
          "churn_risk": lambda c, a, t: segmentation.churn_risk(a, t),
          "top_spender_by_city": lambda c, a, t: reports.top_spender_by_city(c, a, t),
          "monthly_run_rate": lambda c, a, t: kpis.monthly_run_rate(a, t)}[report]
    first = fn(c, a, t).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = fn(c.repartition(5), a.repartition(2), t.repartition(11)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(first, key=key) == sorted(second, key=key)
