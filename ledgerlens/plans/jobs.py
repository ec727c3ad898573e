"""Report jobs over a folder of stored bank tables.

Each job takes a session and the folder holding the Parquet tables
(``bank_customers``, ``bank_accounts``, ``bank_transactions`` and the feed
tables) and returns the report as a lazy DataFrame with default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (estimates, identity, ingest, kpis, lifecycle, models, quality, reports,
                         reviews, segmentation, stress, transfers, upkeep)
from ..sources import exports
from ..sources.tables import load_bank, read_table
from . import runs, store


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_spend(*load_bank(spark, root))


def salary_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.salary_trend(load_bank(spark, root).transactions)


def top_accounts_by_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_accounts_by_count(*load_bank(spark, root))


def top_accounts_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_accounts_by_volume(*load_bank(spark, root))


def monthly_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_breakdown(load_bank(spark, root).transactions)


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.yoy_growth(load_bank(spark, root).transactions)


def top_credit_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_credit_customers(*load_bank(spark, root))


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    return reports.dormant_accounts(*load_bank(spark, root))


def single_product_customers(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return reports.single_product_customers(bank.customers, bank.accounts)


def category_usage(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_usage(load_bank(spark, root).transactions)


def city_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_performance(*load_bank(spark, root))


def region_engagement(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return reports.region_engagement(bank.customers, bank.accounts)


def top_spender_by_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_spender_by_city(*load_bank(spark, root))


def city_region_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_region_counts(load_bank(spark, root).customers)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_row_counts(*load_bank(spark, root))


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.rfm_metrics(*load_bank(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.rfm_segments(*load_bank(spark, root))


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.rfm_segment_summary(*load_bank(spark, root))


def mom_debit_growth(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.mom_debit_growth(load_bank(spark, root).transactions)


def churn_risk(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return segmentation.churn_risk(bank.accounts, bank.transactions)


def inactive_accounts(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return segmentation.inactive_accounts(bank.accounts, bank.transactions)


def product_engagement(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.product_engagement(*load_bank(spark, root))


def spending_velocity(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.spending_velocity(*load_bank(spark, root))


def hnwi_churn_exposure(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.hnwi_churn_exposure(*load_bank(spark, root))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.customer_360(*load_bank(spark, root))


def bank_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.bank_summary(*load_bank(spark, root))


def city_deposit_share(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return kpis.city_deposit_share(bank.customers, bank.accounts)


def product_concentration(spark: SparkSession, root: str) -> DataFrame:
    return kpis.product_concentration(load_bank(spark, root).accounts)


def hnwi_concentration(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return kpis.hnwi_concentration(bank.customers, bank.accounts)


def monthly_run_rate(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return kpis.monthly_run_rate(bank.accounts, bank.transactions)


def quarterly_run_rate(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return kpis.quarterly_run_rate(bank.accounts, bank.transactions)


def region_monthly_run_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.region_monthly_run_rate(*load_bank(spark, root))


def customer_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return kpis.customer_monthly_spend(bank.accounts, bank.transactions)


def monthly_category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return kpis.monthly_category_breakdown(load_bank(spark, root).transactions)


# --- quality, ingest and upkeep ------------------------------------------------

def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def validate_constraints(spark: SparkSession, root: str) -> DataFrame:
    return store.quarantine_breaches(spark, *load_bank(spark, root),
                                     store.fresh_root(spark, "validate_constraints"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return quality.null_profile({"customers": bank.customers, "accounts": bank.accounts,
                                 "transactions": bank.transactions})


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_records(*load_bank(spark, root))


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_transactions(load_bank(spark, root).transactions)


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return quality.balance_reconciliation(bank.accounts, bank.transactions)


def clean_tables(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return store.clean_tables(spark, bank.accounts, bank.transactions,
                              store.fresh_root(spark, "clean_tables"))


def data_quality_run(spark: SparkSession, root: str) -> DataFrame:
    return store.data_quality_run(spark, *load_bank(spark, root),
                                  store.fresh_root(spark, "data_quality_run"))


def read_csv_export(spark: SparkSession, root: str) -> DataFrame:
    return exports.read_csv_export(_table(spark, root, "export_lines"))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    return exports.apply_defaults(_table(spark, root, "export_lines"))


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    return ingest.assign_keys(_table(spark, root, "export_lines"),
                              load_bank(spark, root).customers)


def type_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest.type_audit(_table(spark, root, "export_lines"))


def ingest_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    c, a, t = load_bank(spark, root)
    return store.ingest_exports(spark, _table(spark, root, "export_lines"),
                                _table(spark, root, "city_pool"), c, a,
                                store.fresh_root(spark, "ingest_csv_exports"), transactions=t)


def upsert_account_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return store.upsert_accounts(spark, load_bank(spark, root).accounts,
                                 _table(spark, root, "account_updates"),
                                 store.fresh_root(spark, "upsert_account_snapshot"))


def account_state_history(spark: SparkSession, root: str) -> DataFrame:
    return store.write_account_history(spark, load_bank(spark, root).accounts,
                                       _table(spark, root, "account_updates"),
                                       store.fresh_root(spark, "account_state_history"))


def cascade_delete_closures(spark: SparkSession, root: str) -> DataFrame:
    return store.cascade_delete_closures(spark, _table(spark, root, "closure_requests"),
                                         *load_bank(spark, root),
                                         store.fresh_root(spark, "cascade_delete_closures"))


def store_bank_tables(spark: SparkSession, root: str) -> DataFrame:
    return store.store_bank_tables(spark, *load_bank(spark, root),
                                   store.fresh_root(spark, "store_bank_tables"))


def incremental_transaction_load(spark: SparkSession, root: str) -> DataFrame:
    return store.incremental_transaction_load(spark, load_bank(spark, root).transactions,
                                              store.fresh_root(spark, "incremental_load"))


# --- synthetic tables ------------------------------------------------------------

def _synthetic(spark: SparkSession, root: str, label: str, last: str = "transactions") -> dict:
    """A synthetic twin of the stored bank up to its table ``last``, with as many
    customers, accounts (the cap) and transactions as the stored tables hold."""
    bank = load_bank(spark, root)
    return store.generate_bank_dataset(
        spark, _table(spark, root, "city_pool"), store.fresh_root(spark, label),
        n_customers=bank.customers.count(), cap=bank.accounts.count(),
        n_transactions=bank.transactions.count(), last=last)


def generate_customers(spark: SparkSession, root: str) -> DataFrame:
    return _synthetic(spark, root, "generate_customers", "customers")["customers"]


def generate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _synthetic(spark, root, "generate_accounts", "accounts")["accounts"]


def generate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _synthetic(spark, root, "generate_transactions")["transactions"]


def generate_bank_dataset(spark: SparkSession, root: str) -> DataFrame:
    return _synthetic(spark, root, "generate_bank_dataset")["table_row_counts"]


# --- streams over the stored feeds ------------------------------------------------

def _feed(root: str, name: str) -> str:
    """The stored feed's files as a stream source pattern."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def stream_monthly_debit_totals(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming import jobs as streams
    return streams.monthly_debit_totals(spark, _feed(root, "bank_transactions"),
                                        store.fresh_root(spark, "stream_monthly_debit_totals"))


def stream_account_last_activity(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming import jobs as streams
    return streams.account_last_activity(spark, _feed(root, "bank_transactions"),
                                         store.fresh_root(spark, "stream_account_last_activity"))


def stream_transaction_dedup(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming import jobs as streams
    return streams.transaction_dedup(spark, _feed(root, "bank_transactions"),
                                     store.fresh_root(spark, "stream_transaction_dedup"))


def stream_validate_quarantine(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming import jobs as streams
    return streams.validate_quarantine(spark, _feed(root, "bank_transactions"),
                                       load_bank(spark, root).accounts,
                                       store.fresh_root(spark, "stream_validate_quarantine"))


def stream_account_upserts(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming import jobs as streams
    return streams.account_upserts(spark, load_bank(spark, root).accounts,
                                   _feed(root, "account_updates"),
                                   store.fresh_root(spark, "stream_account_upserts"))


def stream_dormancy_alerts(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming import jobs as streams
    return streams.dormancy_alerts(spark, _feed(root, "bank_transactions"),
                                   store.fresh_root(spark, "stream_dormancy_alerts"))


def stream_closed_account_activity(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming import jobs as streams
    return streams.closed_account_activity(spark, _feed(root, "bank_transactions"), _feed(root, "closure_requests"),
                                           load_bank(spark, root).accounts,
                                           store.fresh_root(spark, "stream_closed_account_activity"))


# --- estimates, samples, models and identity ------------------------------------------

def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return estimates.approx_monthly_active_customers(bank.accounts, bank.transactions)


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    sketches = store.refresh_activity_sketches(spark, bank.accounts, bank.transactions,
                                               store.fresh_root(spark, "rolling_active_customers"))
    return estimates.rolling_active_customers(sketches)


def approx_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_balance_quantiles(load_bank(spark, root).accounts)


def approx_heavy_accounts(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_heavy_accounts(load_bank(spark, root).transactions)


def approx_spend_quintile_cuts(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_spend_quintile_cuts(segmentation.rfm_metrics(*load_bank(spark, root)))


def stratified_sample_by_month(spark: SparkSession, root: str) -> DataFrame:
    return estimates.stratified_sample_by_month(load_bank(spark, root).transactions)


def rfm_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.rfm_kmeans_segments(*load_bank(spark, root))


def churn_propensity_scores(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return store.churn_propensity_job(spark, bank.accounts, bank.transactions,
                                      store.fresh_root(spark, "churn_propensity_scores"))


def monthly_debit_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.monthly_debit_forecast(load_bank(spark, root).transactions)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity.customer_identity_clusters(load_bank(spark, root).customers)


# --- report runs and the nightly batch ---------------------------------------------------

def core_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.core_analysis_run(spark, *load_bank(spark, root),
                                  store.fresh_root(spark, "core_analysis_run"))


def segmentation_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.segmentation_run(spark, *load_bank(spark, root),
                                 store.fresh_root(spark, "segmentation_run"))


def executive_kpi_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.executive_kpi_run(spark, *load_bank(spark, root),
                                  store.fresh_root(spark, "executive_kpi_run"))


def nightly_bank_refresh(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    inputs = {"customers": bank.customers, "accounts": bank.accounts,
              "transactions": bank.transactions}
    for name in ("export_lines", "account_updates", "closure_requests", "city_pool"):
        inputs[name] = _table(spark, root, name)
    return runs.nightly_bank_refresh(spark, inputs, store.fresh_root(spark, "nightly_bank_refresh"))


def category_share_trend(spark: SparkSession, root: str) -> DataFrame:
    return kpis.category_share_trend(load_bank(spark, root).transactions)


def customer_monthly_flow(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return kpis.customer_monthly_flow(bank.accounts, bank.transactions)


def accounts_as_of(spark: SparkSession, root: str) -> DataFrame:
    history = upkeep.account_state_history(load_bank(spark, root).accounts,
                                           _table(spark, root, "account_updates"))
    return upkeep.accounts_as_of(history, "2026-07-01 00:00:00")


def dormancy_reactivations(spark: SparkSession, root: str) -> DataFrame:
    history = upkeep.account_state_history(load_bank(spark, root).accounts,
                                           _table(spark, root, "account_updates"))
    return upkeep.dormancy_reactivations(history)


def month_end_deposits(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.month_end_deposits(load_bank(spark, root).accounts,
                                     _table(spark, root, "account_updates"))


def dormant_balance_at_risk(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return upkeep.dormant_balance_at_risk(bank.customers, bank.accounts,
                                          _table(spark, root, "account_updates"))


def constrained_bank_load(spark: SparkSession, root: str) -> DataFrame:
    return store.constrained_bank_load(spark, *load_bank(spark, root),
                                       store.fresh_root(spark, "constrained_bank_load"))


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return store.merge_duplicate_customers(spark, bank.customers, bank.accounts,
                                           store.fresh_root(spark, "merge_duplicate_customers"))


# --- customer lifecycles -------------------------------------------------------------------

def payroll_continuity(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return lifecycle.payroll_continuity(bank.accounts, bank.transactions)


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.signup_cohort_retention(*load_bank(spark, root))


def rfm_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.rfm_segment_migration(*load_bank(spark, root))


# --- account reviews and statements -----------------------------------------------------------

def matched_transfers(spark: SparkSession, root: str) -> DataFrame:
    return transfers.matched_transfers(load_bank(spark, root).transactions)


def activity_bursts(spark: SparkSession, root: str) -> DataFrame:
    return reviews.activity_bursts(load_bank(spark, root).transactions)


def unusual_transactions(spark: SparkSession, root: str) -> DataFrame:
    return reviews.unusual_transactions(load_bank(spark, root).transactions)


def transactions_by_account_state(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return reviews.transactions_by_account_state(bank.accounts, bank.transactions,
                                                 _table(spark, root, "account_updates"))


def account_review_run(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return runs.account_review_run(spark, bank.accounts, bank.transactions,
                                   _table(spark, root, "account_updates"),
                                   store.fresh_root(spark, "account_review_run"))


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return runs.issue_statements(spark, bank.accounts, bank.transactions,
                                 store.fresh_root(spark, "account_statements"))


def deposit_cube(spark: SparkSession, root: str) -> DataFrame:
    bank = load_bank(spark, root)
    return kpis.deposit_cube(bank.customers, bank.accounts)


def liquidity_stress_test(spark: SparkSession, root: str) -> DataFrame:
    return stress.liquidity_stress_test(load_bank(spark, root).accounts)
