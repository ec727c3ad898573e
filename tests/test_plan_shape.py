"""Plans stay in the JVM, push filters into the scans and read only needed columns."""

import pytest

from ledgerlens.plans import jobs

from .conftest import scale_dir

REPORTS = ["customer_spend", "salary_trend", "top_accounts_by_count", "top_accounts_by_volume",
           "monthly_breakdown", "yoy_growth", "top_credit_customers", "dormant_accounts",
           "single_product_customers", "category_usage", "city_performance", "region_engagement",
           "top_spender_by_city", "rfm_metrics", "mom_debit_growth", "churn_risk", "bank_summary",
           "city_deposit_share", "product_concentration", "hnwi_concentration", "monthly_run_rate",
           "quarterly_run_rate", "customer_monthly_spend", "region_monthly_run_rate",
           "duplicate_transactions", "validate_constraints", "orphan_records",
           "balance_reconciliation", "spending_velocity", "inactive_accounts"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_the_plan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", ["customer_spend", "salary_trend", "mom_debit_growth",
                                  "monthly_run_rate", "bank_summary", "spending_velocity"])
def test_type_filter_reaches_the_scan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    assert "EqualTo(transaction_type," in plan


def test_scan_reads_only_used_columns(spark):
    plan = plan_of(jobs.salary_trend(spark, scale_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "bank_transactions" in line][0]
    assert "transaction_category" in scan and "account_id" not in scan


def test_date_window_reaches_the_scan(spark):
    plan = plan_of(jobs.spending_velocity(spark, scale_dir("sf0.001")))
    assert "IsNotNull(transaction_date)" in plan and "transaction_date#" in plan


def test_churn_ranking_reads_the_ledger_once(spark):
    assert "bank_transactions" not in plan_of(jobs.churn_risk(spark, scale_dir("sf0.001")))


def test_forecast_history_is_cut_in_the_scan(spark):
    plan = plan_of(jobs.monthly_debit_forecast(spark, scale_dir("sf0.001")))
    assert "LessThan(transaction_date," in plan
