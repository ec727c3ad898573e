"""Core reports: spend, salary, account activity, trends, dormancy, geography.

Every report takes the customer (``c``), account (``a``) and transaction
(``t``) DataFrames in their canonical schemas and returns a lazy DataFrame.
Values compare exactly (case and spaces matter), exact copies of an account
or transaction count once, and money sums stay exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (SUM, days_since, full_name, money_sum, month_of, pct,
                                     ratio, as_decimal, zero_if_null)
from ..functions.rollups import (CREDIT, DEBIT, ACTIVE, DORMANT, account_activity, accounts,
                                 credits, debits, roll_up_to_customers, spend_by_account,
                                 transactions_where)

DEFAULT_AS_OF = "2027-01-01"


def _customer_totals(a: DataFrame, rows: DataFrame) -> DataFrame:
    """customer_id, n, amount, last over distinct transaction ``rows``."""
    return roll_up_to_customers(spend_by_account(rows), a)


def _people(c: DataFrame, name: str = "customer_name") -> DataFrame:
    return c.select("customer_id", full_name().alias(name), "city")


def customer_spend_totals(c: DataFrame, a: DataFrame, t: DataFrame) -> DataFrame:
    """Unordered debit total per existing customer with debits."""
    spend = _customer_totals(a, debits(t, ["account_id", "amount", "transaction_date"]))
    return (spend.join(_people(c), "customer_id")
            .select("customer_id", "customer_name", "city",
                    F.col("amount").cast(SUM).alias("total_spend")))


def customer_spend(c: DataFrame, a: DataFrame, t: DataFrame) -> DataFrame:
    """Total Debit amount per customer over all their accounts, largest first."""
    return customer_spend_totals(c, a, t).orderBy(F.desc("total_spend"), "customer_id")


def salary_trend(t: DataFrame, category: str = "Salary") -> DataFrame:
    """Monthly count, total and mean of Credit rows of one category, newest first."""
    rows = transactions_where(
        t, (F.col("transaction_type") == CREDIT) & (F.col("transaction_category") == category),
        ["amount", "transaction_date"])
    return (rows.groupBy(month_of("transaction_date").alias("salary_month"))
            .agg(F.count(F.lit(1)).alias("salary_transactions_count"),
                 money_sum("amount").alias("total_salary_credited"))
            .withColumn("avg_salary_amount",
                        ratio("total_salary_credited", "salary_transactions_count"))
            .orderBy(F.desc("salary_month")))


def _account_holders(c: DataFrame, a: DataFrame) -> DataFrame:
    """Deduplicated accounts of existing customers with the holder's name."""
    return (accounts(a, ["customer_id", "account_type"])
            .join(c.select("customer_id", full_name().alias("account_holder")), "customer_id"))


def top_accounts_by_count(c: DataFrame, a: DataFrame, t: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most distinct transactions (ties by account_id)."""
    per_account = (transactions_where(t, None, ["account_id"])
                   .groupBy("account_id").agg(F.count(F.lit(1)).alias("transaction_count")))
    return (per_account.join(_account_holders(c, a), "account_id")
            .select("account_id", "account_holder", "account_type", "transaction_count")
            .orderBy(F.desc("transaction_count"), "account_id")
            .limit(n))


def top_accounts_by_volume(c: DataFrame, a: DataFrame, t: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the largest gross volume, with credit/debit split."""
    activity = account_activity(t)
    return (activity.join(_account_holders(c, a), "account_id")
            .select("account_id", "account_holder", "account_type",
                    F.col("txn_count").alias("transactions_count"),
                    F.col("txn_volume").alias("gross_transaction_volume"),
                    ratio("txn_volume", "txn_count").alias("avg_transaction_volume"),
                    "credit_count", "debit_count",
                    F.col("credit_volume").alias("total_credit_volume"),
                    F.col("debit_volume").alias("total_debit_volume"))
            .orderBy(F.desc("gross_transaction_volume"), "account_id")
            .limit(n))


def monthly_breakdown(t: DataFrame) -> DataFrame:
    """Monthly count and volume by direction, with running totals since the start."""
    is_credit = F.col("transaction_type") == CREDIT
    is_debit = F.col("transaction_type") == DEBIT
    rows = transactions_where(t, None, ["transaction_type", "amount", "transaction_date"])
    monthly = (rows.groupBy(month_of("transaction_date").alias("trans_month"))
               .agg(F.count(F.lit(1)).alias("total_transactions_count"),
                    money_sum("amount").alias("total_volume"),
                    zero_if_null(money_sum("amount", is_credit)).alias("volume_of_credit_transactions"),
                    zero_if_null(money_sum("amount", is_debit)).alias("volume_of_debit_transactions"),
                    F.count_if(is_credit).alias("_credits"),
                    F.count_if(is_debit).alias("_debits")))
    # One row per month: a single-partition window over a few dozen rows.
    running = Window.orderBy("trans_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.select(
        "trans_month", "total_transactions_count", "total_volume",
        "volume_of_credit_transactions", "volume_of_debit_transactions",
        F.sum("total_transactions_count").over(running).alias("running_count_of_transaction"),
        F.sum("total_volume").over(running).alias("running_sum_of_total_volume"),
        F.sum("_credits").over(running).alias("running_count_of_credit_transaction"),
        F.sum("volume_of_credit_transactions").over(running).alias("running_sum_of_credit_transaction"),
        F.sum("_debits").over(running).alias("running_count_of_debit_transaction"),
        F.sum("volume_of_debit_transactions").over(running).alias("running_sum_of_debit_transaction"))
        .orderBy("trans_month"))


def yoy_growth(t: DataFrame) -> DataFrame:
    """Yearly count and gross amount, with growth or decline on the previous year present."""
    rows = transactions_where(t, None, ["amount", "transaction_date"])
    yearly = (rows.groupBy(F.year("transaction_date").alias("transaction_year"))
              .agg(F.count(F.lit(1)).alias("total_transactions"),
                   money_sum("amount").alias("total_transaction_amount")))
    prev = F.lag("total_transaction_amount").over(Window.orderBy("transaction_year"))
    delta = F.col("total_transaction_amount") - F.col("prev_yr_transaction_amount")
    return (yearly.withColumn("prev_yr_transaction_amount", prev)
            .select("transaction_year", "total_transactions", "total_transaction_amount",
                    "prev_yr_transaction_amount",
                    F.when(delta > 0, delta).alias("growth_amount"),
                    F.when(delta < 0, -delta).alias("decline_amount"),
                    pct(delta, "prev_yr_transaction_amount").alias("yoy_growth_pct"))
            .orderBy("transaction_year"))


def top_credit_customers(c: DataFrame, a: DataFrame, t: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` customers by Credit inflow, with their global dense rank.

    The limit runs first (a top-k per task, then a merge of ``n`` rows per
    task); the rank of a prefix of the order equals its global rank, so the
    dense rank window only ever sees ``n`` rows.
    """
    inflow = _customer_totals(a, credits(t, ["account_id", "amount", "transaction_date"]))
    top = (inflow.join(_people(c), "customer_id")
           .select("customer_id", "customer_name", "city",
                   F.col("amount").cast(SUM).alias("total_transaction_amount"))
           .orderBy(F.desc("total_transaction_amount"), "customer_id")
           .limit(n))
    rank = F.dense_rank().over(Window.orderBy(F.desc("total_transaction_amount")))
    return (top.withColumn("rnk", rank.cast("int"))
            .orderBy(F.desc("total_transaction_amount"), "customer_id"))


def dormant_accounts(c: DataFrame, a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF,
                     days: int = 365) -> DataFrame:
    """Accounts never used, or idle for strictly more than ``days`` days."""
    last = (t.select("account_id", "transaction_date").groupBy("account_id")
            .agg(F.max("transaction_date").alias("last_transaction_date")))
    base = (accounts(a, ["customer_id", "account_type", "balance"])
            .join(c.select("customer_id", full_name().alias("customer_name")), "customer_id")
            .join(last, "account_id", "left")
            .withColumn("days_inactive", days_since("last_transaction_date", as_of)))
    return (base.filter(F.col("last_transaction_date").isNull() | (F.col("days_inactive") > days))
            .select("account_id", "customer_name", "account_type", "balance",
                    "last_transaction_date", "days_inactive")
            .orderBy(F.desc_nulls_last("days_inactive"), "account_id"))


def single_product_customers(c: DataFrame, a: DataFrame) -> DataFrame:
    """Customers owning exactly one distinct account, of any status or type."""
    owned = (accounts(a, ["customer_id", "account_type"])
             .groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("total_account"),
                  F.min("account_type").alias("current_account_type"))
             .filter(F.col("total_account") == 1))
    return (owned.join(_people(c), "customer_id")
            .select("customer_id", "customer_name", "city", "total_account",
                    "current_account_type"))


def category_usage(t: DataFrame) -> DataFrame:
    """Count, volume and mean per (category, type) pair, most used first."""
    rows = transactions_where(t, None, ["transaction_category", "transaction_type", "amount"])
    return (rows.groupBy("transaction_category", "transaction_type")
            .agg(F.count(F.lit(1)).alias("cnt"), money_sum("amount").alias("total_volume"))
            .withColumn("avg_transaction_size", ratio("total_volume", "cnt"))
            .orderBy(F.desc("cnt"), "transaction_category", "transaction_type"))


def city_performance(c: DataFrame, a: DataFrame, t: DataFrame) -> DataFrame:
    """Per stored (city, region): customers, transactions and gross volume."""
    per_customer = _customer_totals(
        a, transactions_where(t, None, ["account_id", "amount", "transaction_date"]))
    return (c.select("customer_id", "city", "region")
            .join(per_customer, "customer_id", "left")
            .groupBy("city", "region")
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_transactions"),
                 zero_if_null(F.sum("amount")).alias("total_transaction_volume"))
            .orderBy(F.desc("total_transaction_volume"), "city", "region"))


def region_engagement(c: DataFrame, a: DataFrame) -> DataFrame:
    """Per owner region: all, Active and Dormant accounts and the dormancy rate."""
    status = F.col("account_status")
    return (accounts(a, ["customer_id", "account_status"])
            .join(c.select("customer_id", "region"), "customer_id", "left")
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("total_accounts"),
                 F.count_if(status == ACTIVE).alias("active_accounts"),
                 F.count_if(status == DORMANT).alias("dormant_account"))
            .withColumn("dormancy_rate_percentage",
                        F.coalesce(pct(as_decimal("dormant_account"), as_decimal("total_accounts")),
                                   F.lit(0).cast("decimal(38,2)")))
            .orderBy(F.desc("total_accounts"), "region"))


def top_spender_by_city(c: DataFrame, a: DataFrame, t: DataFrame) -> DataFrame:
    """Every customer whose Debit total equals the largest in their city.

    A per-city maximum (a partial aggregate, so a city holding a third of all
    customers costs no single task more than its share) is joined back on
    (city, spend) instead of ranking each city in one window partition.
    """
    spend = customer_spend_totals(c, a, t)
    best = spend.groupBy(F.col("city").alias("_city")).agg(F.max("total_spend").alias("_best"))
    return (spend.join(best, F.col("city").eqNullSafe(F.col("_city"))
                       & (F.col("total_spend") == F.col("_best")))
            .select("city", "customer_name",
                    F.col("total_spend").alias("total_spend_amount"))
            .orderBy(F.desc("total_spend_amount"), "city", "customer_name"))


def city_region_counts(c: DataFrame) -> DataFrame:
    """Customers per stored (city, region) pair, by region then city."""
    return (c.groupBy("city", "region").agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy("region", "city"))


def table_row_counts(c: DataFrame, a: DataFrame, t: DataFrame) -> DataFrame:
    """Stored row count of each bank table, exact repeats included."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(1).alias("_")).agg(F.count(F.lit(1)).alias("total_rows")) \
            .select(F.lit(name).alias("table_name"), "total_rows")
    return count(c, "customers").unionByName(count(a, "accounts")).unionByName(
        count(t, "transactions"))
