"""Executive KPIs: summary, deposits by city and product, wealth share, run-rates.

"Deposits" are balances of Active accounts.  Run-rate reports pre-aggregate
debits per (account, period) before attaching the owning customer, so a hot
account contributes one row per period to the join, not one per transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (SUM, as_decimal, money_sum, month_of, pct, quarter_of,
                                     ratio, zero_if_null)
from ..functions.rollups import accounts, active_accounts, debits, transactions_where


def bank_summary(c: DataFrame, a: DataFrame, t: DataFrame) -> DataFrame:
    """One row: customers, Active accounts, deposits, Debit count and volume."""
    customers = c.agg(F.count_distinct("customer_id").alias("total_customers"))
    deposits = active_accounts(a, ["balance"]).agg(
        F.count(F.lit(1)).alias("total_active_accounts"),
        zero_if_null(F.sum("balance")).alias("total_bank_deposits"))
    spend = debits(t, ["amount"]).agg(
        F.count(F.lit(1)).alias("total_debit_transactions"),
        zero_if_null(F.sum("amount")).alias("total_debit_volume"))
    # Three one-row aggregates: the cross join multiplies 1 x 1 x 1 rows.
    return customers.crossJoin(deposits).crossJoin(spend).select(
        "total_customers", "total_active_accounts", "total_bank_deposits",
        "total_debit_transactions", "total_debit_volume")


def _active_by_customer(a: DataFrame) -> DataFrame:
    return (active_accounts(a, ["customer_id", "balance"]).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("_active"), F.sum("balance").alias("_deposits")))


def city_deposit_share(c: DataFrame, a: DataFrame) -> DataFrame:
    """Per stored city: customers, Active accounts, deposits and their shares."""
    per_city = (c.select("customer_id", "city")
                .join(_active_by_customer(a), "customer_id", "left")
                .groupBy("city")
                .agg(F.count(F.lit(1)).alias("total_customers"),
                     F.coalesce(F.sum("_active"), F.lit(0)).cast("bigint")
                     .alias("total_active_accounts"),
                     zero_if_null(F.sum("_deposits")).alias("total_regional_deposits")))
    everything = F.sum("total_regional_deposits").over(Window.partitionBy())  # one row per city
    return (per_city.select(
        "city", "total_customers", "total_active_accounts", "total_regional_deposits",
        ratio("total_regional_deposits", as_decimal("total_customers"))
        .alias("avg_deposit_per_customer"),
        pct("total_regional_deposits", everything).alias("pct_of_total_bank_deposits"))
        .orderBy(F.desc("total_regional_deposits"), "city"))


def product_concentration(a: DataFrame) -> DataFrame:
    """Per Active account type: count, balance, balance per account, share."""
    per_type = (active_accounts(a, ["account_type", "balance"]).groupBy("account_type")
                .agg(F.count(F.lit(1)).alias("total_active_accounts"),
                     money_sum("balance").alias("total_portfolio_balance")))
    everything = F.sum("total_portfolio_balance").over(Window.partitionBy())  # a few types
    return (per_type.select(
        "account_type", "total_active_accounts", "total_portfolio_balance",
        ratio("total_portfolio_balance", as_decimal("total_active_accounts"))
        .alias("avg_account_balance"),
        pct("total_portfolio_balance", everything).alias("pct_of_total_liquidity"))
        .orderBy(F.desc_nulls_last("total_portfolio_balance"), "account_type"))


def hnwi_concentration(c: DataFrame, a: DataFrame, threshold=100000) -> DataFrame:
    """Count and deposit share of customers whose Active balance exceeds ``threshold``."""
    per_customer = (active_accounts(a, ["customer_id", "balance"])
                    .join(c.select("customer_id"), "customer_id", "left_semi")
                    .groupBy("customer_id").agg(F.sum("balance").alias("_sum")))
    rich = F.col("_sum") > F.lit(threshold)
    totals = per_customer.agg(
        F.count_if(rich).alias("hnwi_customer_count"),
        F.coalesce(F.sum(F.when(rich, F.col("_sum"))), F.lit(0).cast("decimal(35,2)"))
        .cast("decimal(35,2)").alias("hnwi_total_deposits"),
        F.sum("_sum").cast("decimal(35,2)").alias("total_bank_deposits"))
    return totals.withColumn("hnwi_deposit_share_pct",
                             pct("hnwi_total_deposits", "total_bank_deposits"))


def _debits_by_account_period(t: DataFrame, period: Column) -> DataFrame:
    return (debits(t, ["account_id", "amount", "transaction_date"])
            .groupBy("account_id", period.alias("period"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")))


def _run_rate(a: DataFrame, t: DataFrame, period: Column) -> DataFrame:
    owners = accounts(a, ["customer_id"])
    per_period = (_debits_by_account_period(t, period)
                  .join(owners, "account_id", "left")
                  .groupBy("period")
                  .agg(F.count_distinct("customer_id").alias("customers"),
                       F.sum("_n").alias("count"),
                       F.sum("_amount").cast(SUM).alias("amount")))
    prev = F.lag("amount").over(Window.orderBy("period"))  # one row per period
    return (per_period.withColumn("previous", prev)
            .withColumn("avg", ratio("amount", as_decimal("count")))
            .withColumn("growth", pct(F.col("amount") - F.col("previous"), "previous")))


def monthly_run_rate(a: DataFrame, t: DataFrame) -> DataFrame:
    """Monthly Debit run-rate: customers, count, spend, mean ticket, growth."""
    return _run_rate(a, t, month_of("transaction_date")).select(
        F.col("period").alias("transaction_month"),
        F.col("customers").alias("active_transacting_customers"),
        F.col("count").alias("total_debit_transactions"),
        F.col("amount").alias("total_monthly_amount"),
        F.col("avg").alias("avg_txn_size"),
        F.col("previous").alias("previous_month_spend"),
        F.col("growth").alias("mom_spend_growth_pct")).orderBy("transaction_month")


def quarterly_run_rate(a: DataFrame, t: DataFrame) -> DataFrame:
    """The run-rate by calendar quarter, customers recounted per quarter."""
    return _run_rate(a, t, quarter_of("transaction_date")).select(
        F.col("period").alias("transaction_quarter"),
        F.col("customers").alias("active_transacting_customers"),
        F.col("count").alias("total_debit_transactions"),
        F.col("amount").alias("total_quarter_amount"),
        F.col("avg").alias("avg_txn_size"),
        F.col("previous").alias("previous_quarter_spend"),
        F.col("growth").alias("qoq_spend_growth_pct")).orderBy("transaction_quarter")


def region_monthly_run_rate(c: DataFrame, a: DataFrame, t: DataFrame) -> DataFrame:
    """Monthly Debit spend and transacting customers per owner region."""
    owners = accounts(a, ["customer_id"]).join(c.select("customer_id", "region"), "customer_id")
    per = (_debits_by_account_period(t, month_of("transaction_date"))
           .join(owners, "account_id")
           .groupBy("region", F.col("period").alias("month"))
           .agg(F.count_distinct("customer_id").alias("transacting_customers"),
                F.sum("_n").alias("debit_count"),
                F.sum("_amount").cast(SUM).alias("debit_amount")))
    month_total = F.sum("debit_amount").over(Window.partitionBy("month"))
    return (per.withColumn("region_share_pct", pct("debit_amount", month_total))
            .orderBy("month", "region"))


def customer_monthly_spend(a: DataFrame, t: DataFrame) -> DataFrame:
    """Debit count and amount per (owning customer, month) on existing accounts."""
    owners = accounts(a, ["customer_id"])
    return (_debits_by_account_period(t, month_of("transaction_date"))
            .join(owners, "account_id")
            .groupBy("customer_id", F.col("period").alias("month"))
            .agg(F.sum("_n").alias("debit_count"),
                 F.sum("_amount").cast(SUM).alias("debit_amount")))


def monthly_category_breakdown(t: DataFrame) -> DataFrame:
    """Monthly count and volume per (category, type)."""
    rows = transactions_where(
        t, None, ["transaction_category", "transaction_type", "amount", "transaction_date"])
    return (rows.groupBy(month_of("transaction_date").alias("month"), "transaction_category",
                         "transaction_type")
            .agg(F.count(F.lit(1)).alias("cnt"), money_sum("amount").alias("total_volume"))
            .orderBy("month", "transaction_category", "transaction_type"))


def category_share_trend(t: DataFrame) -> DataFrame:
    """Each Debit category's share of monthly Debit spend and its change since the
    category's previous month with debits (percentage points)."""
    per = (debits(t, ["transaction_category", "amount", "transaction_date"])
           .groupBy(month_of("transaction_date").alias("month"), "transaction_category")
           .agg(F.sum("amount").cast(SUM).alias("debit_amount")))
    month_total = F.sum("debit_amount").over(Window.partitionBy("month"))
    shares = per.withColumn("share_pct", pct("debit_amount", month_total))
    # One row per (category, month): each category partition holds its months only.
    prev = F.lag("share_pct").over(Window.partitionBy("transaction_category").orderBy("month"))
    return (shares.withColumn("previous_share_pct", prev)
            .withColumn("share_change_pts",
                        (F.col("share_pct") - F.col("previous_share_pct")).cast("decimal(38,2)"))
            .orderBy("month", "transaction_category"))


def customer_monthly_flow(a: DataFrame, t: DataFrame) -> DataFrame:
    """Per owning customer and month: credits, debits, net flow and the running net
    flow since the customer's first active month (a drill-down for relationship managers).

    Flows are pre-aggregated per (account, month) before the owner is attached;
    the running total is a window per customer over at most one row per month.
    """
    is_credit = F.col("transaction_type") == "Credit"
    is_debit = F.col("transaction_type") == "Debit"
    per_account = (transactions_where(t, None, ["account_id", "transaction_type", "amount",
                                                "transaction_date"])
                   .groupBy("account_id", month_of("transaction_date").alias("month"))
                   .agg(F.count_if(is_credit).alias("_cn"),
                        F.sum(F.when(is_credit, F.col("amount"))).alias("_ca"),
                        F.count_if(is_debit).alias("_dn"),
                        F.sum(F.when(is_debit, F.col("amount"))).alias("_da")))
    per_customer = (per_account.join(accounts(a, ["customer_id"]), "account_id")
                    .groupBy("customer_id", "month")
                    .agg(F.sum("_cn").alias("credit_count"),
                         zero_if_null(F.sum("_ca")).alias("credit_amount"),
                         F.sum("_dn").alias("debit_count"),
                         zero_if_null(F.sum("_da")).alias("debit_amount")))
    net = (F.col("credit_amount") - F.col("debit_amount")).cast("decimal(26,2)")
    running = Window.partitionBy("customer_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (per_customer.withColumn("net_flow", net)
            .withColumn("cumulative_net_flow", F.sum("net_flow").over(running))
            .orderBy("customer_id", "month"))


CUBE = ["region", "city", "account_type", "account_status"]


def deposit_cube(c: DataFrame, a: DataFrame) -> DataFrame:
    """Accounts and balances for every subset of region, city, account type and status.

    ``grouped_by`` names the subset, so that a stored NULL and a column that
    isn't grouped by differ.  Rows are summed over all four columns first; the
    sixteen groupings start from those few sums.
    """
    owners = c.select("customer_id", "region", "city")
    finest = (accounts(a, ["customer_id", "account_type", "account_status", "balance"])
              .join(owners, "customer_id", "left").groupBy(*CUBE)
              .agg(F.count("*").alias("n"), F.sum("balance").alias("amount")))
    names = F.concat_ws(",", *[F.when(F.grouping(x) == 0, x) for x in CUBE])
    return (finest.cube(*CUBE)
            .agg(names.alias("grouped_by"), F.sum("n").alias("total_accounts"),
                 zero_if_null(F.sum("amount")).alias("total_balance"))
            .select("grouped_by", *CUBE, "total_accounts", "total_balance"))
