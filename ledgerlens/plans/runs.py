"""Report runs and the nightly batch.

A report run computes a family of reports and stores each as a table named
after it (overwritten on rerun).  The nightly refresh chains the whole batch:
ingest exports, apply account changes, apply closures, clean, then the three
report runs on the cleaned tables.  Every stage writes its tables before it
is logged as finished, and a restart resumes at the first unfinished stage,
reading what earlier stages stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.rollups import known_unique
from ..operators import ingest, kpis, quality, reports, reviews, segmentation, upkeep
from ..sources import tables
from .store import TableStore, run_stages, write_clean_tables, write_reports


def core_reports(c: DataFrame, a: DataFrame, t: DataFrame, as_of=reports.DEFAULT_AS_OF):
    return {
        "customer_spend": reports.customer_spend(c, a, t),
        "salary_trend": reports.salary_trend(t),
        "top_accounts_by_count": reports.top_accounts_by_count(c, a, t),
        "top_accounts_by_volume": reports.top_accounts_by_volume(c, a, t),
        "monthly_breakdown": reports.monthly_breakdown(t),
        "yoy_growth": reports.yoy_growth(t),
        "top_credit_customers": reports.top_credit_customers(c, a, t),
        "dormant_accounts": reports.dormant_accounts(c, a, t, as_of),
        "single_product_customers": reports.single_product_customers(c, a),
        "category_usage": reports.category_usage(t),
        "city_performance": reports.city_performance(c, a, t),
        "region_engagement": reports.region_engagement(c, a),
        "top_spender_by_city": reports.top_spender_by_city(c, a, t),
    }


def segmentation_reports(c: DataFrame, a: DataFrame, t: DataFrame, as_of=reports.DEFAULT_AS_OF):
    return {
        "rfm_metrics": segmentation.rfm_metrics(c, a, t, as_of),
        "rfm_segments": segmentation.rfm_segments(c, a, t, as_of),
        "mom_debit_growth": segmentation.mom_debit_growth(t),
        "churn_risk": segmentation.churn_risk(a, t, as_of),
    }


def executive_reports(c: DataFrame, a: DataFrame, t: DataFrame):
    return {
        "bank_summary": kpis.bank_summary(c, a, t),
        "city_deposit_share": kpis.city_deposit_share(c, a),
        "product_concentration": kpis.product_concentration(a),
        "hnwi_concentration": kpis.hnwi_concentration(c, a),
        "monthly_run_rate": kpis.monthly_run_rate(a, t),
    }


def stage_inputs(spark: SparkSession, c: DataFrame, a: DataFrame, t: DataFrame, root: str):
    """Write one deduplicated copy of the inputs and read it back.

    Every report of a run counts a stored copy once and deduplicates on the
    key; these tables hold each key's row in a bucket of its own key, so a
    run shuffles the ledger once here instead of once per report.
    """
    store = TableStore(spark, root, "run_inputs")
    store.write("customers", tables.conform(c, tables.CUSTOMERS))
    return (tables.conform(store.read("customers"), tables.CUSTOMERS),
            store.write_by_key("accounts", tables.conform(a, tables.ACCOUNTS), "account_id"),
            store.write_by_key("transactions", tables.conform(t, tables.TRANSACTIONS), "transaction_id"))


def core_analysis_run(spark, c, a, t, root, as_of=reports.DEFAULT_AS_OF,
                      staged: bool = False) -> DataFrame:
    """Store the thirteen core reports; one row per report with rows written.

    ``staged`` says the inputs are already deduplicated tables.
    """
    if not staged:
        c, a, t = stage_inputs(spark, c, a, t, root)
    return write_reports(spark, core_reports(c, a, t, as_of), root)


def segmentation_run(spark, c, a, t, root, as_of=reports.DEFAULT_AS_OF,
                     staged: bool = False) -> DataFrame:
    """Store the four customer-intelligence reports."""
    if not staged:
        c, a, t = stage_inputs(spark, c, a, t, root)
    return write_reports(spark, segmentation_reports(c, a, t, as_of), root)


def executive_kpi_run(spark, c, a, t, root, staged: bool = False) -> DataFrame:
    """Store the five executive KPI reports."""
    if not staged:
        c, a, t = stage_inputs(spark, c, a, t, root)
    return write_reports(spark, executive_reports(c, a, t), root)


def nightly_bank_refresh(spark: SparkSession, inputs: dict[str, DataFrame], root: str,
                         as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Run the whole batch in order, resuming after a stop.

    ``inputs`` holds the stored tables: customers, accounts, transactions,
    export_lines, account_updates, closure_requests and city_pool.  Returns
    one row per stage with the row count of its result.
    """
    bank = TableStore(spark, root, "nightly")

    def ingest_stage():
        result = ingest.ingest_exports(inputs["export_lines"], inputs["city_pool"],
                                       inputs["customers"], inputs["accounts"],
                                       inputs["transactions"])
        outcomes = result.outcomes.checkpoint(eager=True)
        bank.write("export_outcomes", outcomes)
        bank.write("customers", tables.conform(inputs["customers"], tables.CUSTOMERS)
                   .unionByName(result.customers))
        bank.write("accounts_ingested", tables.conform(inputs["accounts"], tables.ACCOUNTS)
                   .unionByName(result.accounts))
        bank.write("transactions_ingested",
                   tables.conform(inputs["transactions"], tables.TRANSACTIONS)
                   .unionByName(result.transactions))
        return bank.read("export_outcomes")

    def upsert_stage():
        snapshot = upkeep.upsert_account_snapshot(bank.read("accounts_ingested"),
                                                  inputs["account_updates"])
        bank.write("accounts_upserted", snapshot)
        return bank.read("accounts_upserted")

    def closure_stage():
        c, a, t = (bank.read("customers"), bank.read("accounts_upserted"),
                   bank.read("transactions_ingested"))
        counts = upkeep.cascade_delete_counts(inputs["closure_requests"], c, a, t) \
            .checkpoint(eager=True)
        kept_c, kept_a, kept_t = upkeep.cascade_delete(inputs["closure_requests"], c, a, t)
        bank.write("customers_open", kept_c)
        bank.write("accounts_open", kept_a)
        bank.write("transactions_open", kept_t)
        return counts

    def quality_stage():
        c, a, t = (bank.read("customers_open"), bank.read("accounts_open"),
                   bank.read("transactions_open"))
        checks = quality.data_quality_checks(c, a, t).checkpoint(eager=True)
        write_clean_tables(spark, a, t, root, namespace="nightly_clean", by_account=True)
        return checks

    def cleaned():
        clean = TableStore(spark, root, "nightly_clean")
        return (bank.read("customers_open"), known_unique(clean.read("accounts"), "account_id"),
                known_unique(clean.read("transactions"), "transaction_id"))

    def core_stage():
        return core_analysis_run(spark, *cleaned(), root, as_of, staged=True)

    def segmentation_stage():
        return segmentation_run(spark, *cleaned(), root, as_of, staged=True)

    def kpi_stage():
        return executive_kpi_run(spark, *cleaned(), root, staged=True)

    stages = [("ingest_csv_exports", ingest_stage), ("upsert_account_snapshot", upsert_stage),
              ("cascade_delete_closures", closure_stage), ("data_quality_run", quality_stage),
              ("core_analysis_run", core_stage), ("segmentation_run", segmentation_stage),
              ("executive_kpi_run", kpi_stage)]
    return run_stages(spark, root, stages)


def account_review_run(spark: SparkSession, a: DataFrame, t: DataFrame, updates: DataFrame, root: str,
                       namespace: str = "reviews") -> DataFrame:
    """Write the three account reviews and the worklist of accounts that they name.

    The worklist is counted from the stored reviews.  A rerun overwrites all
    four tables.
    """
    store = TableStore(spark, root, namespace)
    store.write("unusual_transactions", reviews.unusual_transactions(t))
    store.write("activity_bursts", reviews.activity_bursts(t))
    store.write("transactions_by_account_state", reviews.transactions_by_account_state(a, t, updates))
    store.write("worklist", reviews.review_worklist(
        a, store.read("unusual_transactions"), store.read("activity_bursts"),
        store.read("transactions_by_account_state")))
    return store.read("worklist")


def issue_statements(spark: SparkSession, a: DataFrame, t: DataFrame, root: str,
                     namespace: str = "statements") -> DataFrame:
    """Write the statement lines, and from them each month's opening and closing balance."""
    store = TableStore(spark, root, namespace)
    store.write("lines", reviews.account_statements(a, t))
    lines = store.read("lines")
    store.write("monthly_balances", reviews.monthly_balances(lines))
    return lines
