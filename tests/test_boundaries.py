"""Thresholds, ties, NULLs, gaps and empty inputs on small hand-built tables.

All names, cities and amounts here are made up for the tests.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.expressions import pct, ratio
from ledgerlens.operators import kpis, reports, segmentation

from .fixtures import bank

AS_OF = "2026-04-01"


def sample_bank(spark):
    customers = [(1, "Ana", "Ruiz", "Delhi", "North"), (2, "Bo", "Lind", "Bareilly", "North"),
                 (3, "Cy", "Okoro", "Mumbai", "West"), (4, "Di", "Sato", "Bengaluru", "South"),
                 (5, "Ed", "Moss", "Delhi", "North")]
    accounts = [(101, 1, "Savings", "Active", 15000.50), (102, 1, "Checking", "Active", 5200.00),
                (103, 2, "Savings", "Active", 105400.00), (104, 3, "Investment", "Active", 250000.00),
                (105, 4, "Savings", "Inactive", 1200.75), (106, 5, "Checking", "Active", 45000.00)]
    transactions = [(1, 101, "Credit", "Salary Deposit", 5000.00, "2026-03-01 10:00:00"),
                    (2, 101, "Debit", "POS", 1250.00, "2026-03-05 10:00:00"),
                    (3, 102, "Debit", "Utility", 3400.00, "2026-03-10 10:00:00"),
                    (4, 103, "Credit", "Transfer", 25000.00, "2026-03-12 10:00:00"),
                    (5, 103, "Debit", "POS", 4500.50, "2026-03-18 10:00:00"),
                    (6, 106, "Debit", "ATM Withdrawal", 800.00, "2026-03-25 10:00:00"),
                    (6, 106, "Debit", "ATM Withdrawal", 800.00, "2026-03-25 10:00:00")]  # replay
    return bank(spark, customers, accounts, transactions)


def test_sample_reports(spark):
    c, a, t = sample_bank(spark)
    spend = {r["customer_id"]: r["total_spend"] for r in reports.customer_spend(c, a, t).collect()}
    assert spend == {1: Decimal("4650.00"), 2: Decimal("4500.50"), 5: Decimal("800.00")}
    assert reports.salary_trend(t).count() == 0
    month = reports.monthly_breakdown(t).collect()
    assert len(month) == 1 and month[0]["total_transactions_count"] == 6
    assert month[0]["total_volume"] == Decimal("39950.50")
    top = reports.top_credit_customers(c, a, t).collect()
    assert [(r["customer_id"], r["rnk"]) for r in top] == [(2, 1), (1, 2)]
    dormant = reports.dormant_accounts(c, a, t, AS_OF).collect()
    assert sorted(r["account_id"] for r in dormant) == [104, 105]
    assert all(r["days_inactive"] is None for r in dormant)
    single = reports.single_product_customers(c, a).collect()
    assert sorted(r["customer_id"] for r in single) == [2, 3, 4, 5]


def test_sample_segments_and_kpis(spark):
    c, a, t = sample_bank(spark)
    rec = {r["customer_id"]: r["recency_days"]
           for r in segmentation.rfm_metrics(c, a, t, AS_OF).collect()}
    assert rec == {1: 22, 2: 14, 3: None, 4: None, 5: 7}
    seg = {r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"], r["segmentation_status"])
           for r in segmentation.rfm_segments(c, a, t, AS_OF).collect()}
    assert seg[1][:3] == (3, 5, 5) and seg[2][:3] == (4, 3, 4) and seg[5][:3] == (5, 4, 3)
    assert seg[3][3] == seg[4][3] == "Hibernating/Dormant"
    churn = {r["account_id"]: (r["risk_tier"], r["risk_rank"], r["days_inactive"])
             for r in segmentation.churn_risk(a, t, AS_OF).collect()}
    assert churn[104] == ("High Risk", 1, 99999)
    low = sorted((v[1], k) for k, v in churn.items() if v[0] == "Low Risk")
    assert [k for _, k in low] == [103, 106, 101, 102]
    summary = kpis.bank_summary(c, a, t).collect()[0]
    assert tuple(summary) == (5, 5, Decimal("420600.50"), 4, Decimal("9950.50"))
    hn = kpis.hnwi_concentration(c, a).collect()[0]
    assert tuple(hn) == (2, Decimal("355400.00"), Decimal("420600.50"), Decimal("84.50"))
    shares = {r["city"]: r["pct_of_total_bank_deposits"]
              for r in kpis.city_deposit_share(c, a).collect()}
    assert shares == {"Mumbai": Decimal("59.44"), "Bareilly": Decimal("25.06"),
                      "Delhi": Decimal("15.50"), "Bengaluru": Decimal("0.00")}
    run = kpis.monthly_run_rate(a, t).collect()[0]
    assert run["active_transacting_customers"] == 3 and run["avg_txn_size"] == Decimal("2487.63")


def test_idle_thresholds_and_tiers(spark):
    c, a, t = bank(
        spark, [(1, "A", "B", "X", "North")],
        [(1, 1, "Savings", "Active", 50000.01), (2, 1, "Savings", "Active", 50000.01),
         (3, 1, "Savings", "Active", 10), (4, 1, "Savings", "Active", 10),
         (5, 1, "Savings", "Active", 50000.01), (6, 1, "Savings", "Active", 50000.00),
         (7, 1, "Savings", "Active", None)],
        [(1, 1, "Debit", "POS", 1, "2026-01-01 12:00:00"),   # 90 days before as_of
         (2, 2, "Debit", "POS", 1, "2025-12-31 12:00:00"),   # 91
         (3, 3, "Debit", "POS", 1, "2025-10-03 12:00:00"),   # 180
         (4, 4, "Debit", "POS", 1, "2025-10-02 12:00:00"),   # 181
         (5, 5, "Debit", "POS", 1, "2025-10-02 12:00:00"),   # 181, above balance
         (6, 6, "Debit", "POS", 1, "2025-10-02 12:00:00"),
         (7, 7, "Debit", "POS", 1, "2025-10-02 12:00:00")])
    tiers = {r["account_id"]: (r["days_inactive"], r["risk_tier"])
             for r in segmentation.churn_risk(a, t, "2026-04-01").collect()}
    assert tiers == {1: (90, "Low Risk"), 2: (91, "Medium Risk"), 3: (180, "Medium Risk"),
                     4: (181, "Low Risk"), 5: (181, "High Risk"), 6: (181, "Low Risk"),
                     7: (181, "Low Risk")}
    d = reports.dormant_accounts(c, a, t, "2026-10-03", days=365).collect()  # 366 vs 365 days
    assert sorted(r["account_id"] for r in d) == [4, 5, 6, 7]


def test_equal_balances_share_a_rank_and_nulls_rank_last(spark):
    c, a, t = bank(spark, [(1, "A", "B", "X", "N")],
                   [(1, 1, "Savings", "Active", 5), (2, 1, "Savings", "Active", 5),
                    (3, 1, "Savings", "Active", 3), (4, 1, "Savings", "Active", None)], [])
    ranks = {r["account_id"]: r["risk_rank"] for r in segmentation.churn_risk(a, t).collect()}
    assert ranks == {1: 1, 2: 1, 3: 2, 4: 3}


def test_wealth_threshold_is_strict(spark):
    c, a, _ = bank(spark, [(1, "A", "B", "X", "N"), (2, "C", "D", "Y", "N")],
                   [(1, 1, "Savings", "Active", 60000), (2, 1, "Savings", "Active", 40000),
                    (3, 2, "Savings", "Active", 60000), (4, 2, "Savings", "Active", 40000.01)])
    row = kpis.hnwi_concentration(c, a).collect()[0]
    assert row["hnwi_customer_count"] == 1 and row["hnwi_total_deposits"] == Decimal("100000.01")


def test_ties_and_gaps(spark):
    c, a, t = bank(
        spark, [(1, "A", "B", "X", "N"), (2, "C", "D", "X", "N"), (3, "E", "F", "Y", "N")],
        [(1, 1, "Savings", "Active", 1), (2, 2, "Savings", "Active", 1), (3, 3, "Savings", "Closed", 1)],
        [(1, 1, "Debit", "POS", 100, "2026-01-10 00:00:00"),
         (2, 2, "Debit", "POS", 100, "2026-03-10 00:00:00"),
         (3, 3, "Debit", "POS", 0, "2026-03-11 00:00:00")])
    top = reports.top_spender_by_city(c, a, t).collect()
    assert sorted((r["city"], r["customer_name"]) for r in top) == [("X", "A B"), ("X", "C D"),
                                                                    ("Y", "E F")]
    growth = segmentation.mom_debit_growth(t).collect()
    assert [r["txn_month"] for r in growth] == ["2026-01", "2026-03"]
    assert growth[1]["previous_month_volume"] == Decimal("100.00")
    assert growth[1]["mom_growth_percentage"] == Decimal("0.00")


def test_previous_zero_gives_null_growth(spark):
    _, _, t = bank(spark, [], [], [(1, 1, "Debit", "POS", 0, "2026-01-10 00:00:00"),
                                   (2, 1, "Debit", "POS", 5, "2026-02-10 00:00:00")])
    rows = segmentation.mom_debit_growth(t).collect()
    assert rows[1]["mom_growth_percentage"] is None


def test_dormancy_rate_is_exact(spark):
    accounts = [(i, 1, "Savings", "Dormant" if i <= 23 else "Active", 1) for i in range(1, 161)]
    c, a, _ = bank(spark, [(1, "A", "B", "X", "N")], accounts)
    row = reports.region_engagement(c, a).collect()[0]
    assert row["dormancy_rate_percentage"] == Decimal("14.38")


def test_null_balance_counts_in_the_divisor(spark):
    _, a, _ = bank(spark, [], [(1, 1, "Savings", "Active", 100), (2, 1, "Savings", "Active", None)])
    assert kpis.product_concentration(a).collect()[0]["avg_account_balance"] == Decimal("50.00")


def test_empty_tables(spark):
    c, a, t = bank(spark)
    assert tuple(kpis.bank_summary(c, a, t).collect()[0]) == (0, 0, Decimal("0.00"), 0, Decimal("0.00"))
    assert tuple(kpis.hnwi_concentration(c, a).collect()[0]) == (0, Decimal("0.00"), None, None)


def test_twenty_first_equal_customer_is_cut(spark):
    customers = [(i, "N", str(i), "X", "N") for i in range(1, 22)]
    accounts = [(i, i, "Savings", "Active", 1) for i in range(1, 22)]
    txns = [(i, i, "Credit", "Salary", 10, "2026-01-01 00:00:00") for i in range(1, 22)]
    c, a, t = bank(spark, customers, accounts, txns)
    top = reports.top_credit_customers(c, a, t).collect()
    assert [r["customer_id"] for r in top] == list(range(1, 21)) and {r["rnk"] for r in top} == {1}


def test_shares_are_rounded_once(spark):
    row = spark.sql("select cast(123449996 as decimal(25,2)) n, cast(1000000000 as decimal(25,2)) d")
    assert row.select(pct("n", "d")).first()[0] == Decimal("12.34")
    odd = spark.sql("select cast(-5 as decimal(25,2)) n, cast(1000 as decimal(25,2)) d, "
                    "cast(0 as decimal(25,2)) z")
    assert odd.select(ratio("n", "d"), ratio("n", "z")).first()[:] == (Decimal("-0.01"), None)
