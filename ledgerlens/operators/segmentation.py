"""Customer intelligence: RFM metrics and segments, debit growth, churn risk.

Quintile scores and in-tier balance ranks are global orderings over every
customer or account; they use :mod:`ledgerlens.functions.ranking` so the work
spreads over range buckets instead of one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (days_since, full_name, money_sum, month_of, pct, ratio,
                                     as_decimal, zero_if_null)
from ..functions.ranking import dense_rank_within, ntile
from ..functions.rollups import (ACTIVE, DEBIT, account_activity, accounts,
                                 active_accounts, debits, roll_up_to_customers,
                                 spend_by_account, transactions_where)
from ..session import work_dir
from .reports import DEFAULT_AS_OF

HIGH, MEDIUM, LOW = "High Risk", "Medium Risk", "Low Risk"
NO_DEBIT_RECENCY = 9999
NO_ACTIVITY_DAYS = 99999

# Segment labels, checked in this order (first match wins).
CHAMPIONS = "Champions"
AT_RISK = "At Risk Customers"
HIBERNATING = "Hibernating/Dormant"
REGULAR = "Regular"


def rfm_metrics(c: DataFrame, a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF,
                activity: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and monetary value of Debit activity for every customer.

    ``activity`` may carry a precomputed :func:`account_activity` of ``t``, so
    callers building several reports read and deduplicate the ledger once.
    """
    if activity is None:
        per_account = spend_by_account(debits(t, ["account_id", "amount", "transaction_date"]))
    else:
        per_account = activity.filter(F.col("debit_count") > 0).select(
            "account_id", F.col("debit_count").alias("n"), F.col("debit_volume").alias("amount"),
            F.col("last_debit").alias("last"))
    per_customer = roll_up_to_customers(per_account, a)
    return (c.select("customer_id", full_name().alias("customer_name"), "city")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "customer_name", "city",
                    days_since("last", as_of).alias("recency_days"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("frequency"),
                    zero_if_null("amount").alias("total_amount_spent")))


def _label(r, f, m):
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), CHAMPIONS)
            .when((r <= 2) & ((f >= 3) | (m >= 3)), AT_RISK)
            .when((r <= 2) & (f <= 2), HIBERNATING)
            .otherwise(REGULAR))


def rfm_scored(c: DataFrame, a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF,
               activity: DataFrame | None = None, **ranking) -> DataFrame:
    """:func:`rfm_metrics` with quintile scores and the segment label, unordered.

    The metrics are checkpointed to the shared folder once, since the three
    score orderings each read them several times.
    """
    work_dir(c.sparkSession)
    metrics = (rfm_metrics(c, a, t, as_of, activity)
               .withColumn("recency_days",
                           F.coalesce("recency_days", F.lit(NO_DEBIT_RECENCY)).cast("int"))
               .checkpoint(eager=True))
    scored = ntile(metrics, [("recency_days", False), ("frequency", True), ("customer_id", True)],
                   5, "r_score", **ranking)
    scored = ntile(scored, [("frequency", True), ("customer_id", True)], 5, "f_score", **ranking)
    scored = ntile(scored, [("total_amount_spent", True), ("customer_id", True)], 5, "m_score",
                   **ranking)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select("customer_id", "customer_name", "city", "recency_days", "frequency",
                         "total_amount_spent", "r_score", "f_score", "m_score",
                         _label(r, f, m).alias("segmentation_status"))


def rfm_segments(c: DataFrame, a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF,
                 **ranking) -> DataFrame:
    """Score every customer 1-5 on recency, frequency and monetary quintiles."""
    return rfm_scored(c, a, t, as_of, **ranking).orderBy(
        F.desc("r_score"), F.desc("m_score"), "customer_id")


def rfm_segment_summary(c: DataFrame, a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF,
                        **ranking) -> DataFrame:
    """Size, spend and mean scores of each RFM segment."""
    seg = rfm_scored(c, a, t, as_of, **ranking)
    per = seg.groupBy("segmentation_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_amount_spent").alias("total_spent"),
        F.sum("r_score").alias("_r"), F.sum("f_score").alias("_f"), F.sum("m_score").alias("_m"))
    everyone = F.sum("customers").over(Window.partitionBy())  # four rows at most
    return per.select(
        "segmentation_status", "customers", "total_spent",
        pct(as_decimal("customers"), as_decimal(everyone)).alias("share_of_customers_pct"),
        ratio(as_decimal("_r"), as_decimal("customers")).alias("avg_r"),
        ratio(as_decimal("_f"), as_decimal("customers")).alias("avg_f"),
        ratio(as_decimal("_m"), as_decimal("customers")).alias("avg_m"))


def mom_debit_growth(t: DataFrame) -> DataFrame:
    """Monthly Debit volume with the previous month present and the growth percentage."""
    monthly = (debits(t, ["amount", "transaction_date"])
               .groupBy(month_of("transaction_date").alias("txn_month"))
               .agg(money_sum("amount").alias("current_month_volume")))
    prev = F.lag("current_month_volume").over(Window.orderBy("txn_month"))
    return (monthly.withColumn("previous_month_volume", prev)
            .withColumn("mom_growth_percentage",
                        pct(F.col("current_month_volume") - F.col("previous_month_volume"),
                            "previous_month_volume"))
            .orderBy("txn_month"))


def churn_tiers(a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF, high_days: int = 180,
                medium_days: int = 90, min_balance=50000,
                activity: DataFrame | None = None) -> DataFrame:
    """Active accounts with days since last activity and their churn tier."""
    if activity is None:
        last = (t.select("account_id", "transaction_date").groupBy("account_id")
                .agg(F.max("transaction_date").alias("_last")))
    else:
        last = activity.select("account_id", F.col("last_txn").alias("_last"))
    days = F.coalesce(days_since("_last", as_of), F.lit(NO_ACTIVITY_DAYS)).cast("int")
    base = (active_accounts(a, ["customer_id", "balance"])
            .join(last, "account_id", "left")
            .withColumn("days_inactive", days))
    d, bal = F.col("days_inactive"), F.col("balance")
    tier = (F.when((d > high_days) & (bal > F.lit(min_balance)), HIGH)
            .when((d > medium_days) & (d <= high_days), MEDIUM)
            .otherwise(LOW))
    return base.select("account_id", "customer_id", "balance", "days_inactive",
                       tier.alias("risk_tier"))


def churn_risk(a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF, high_days: int = 180,
               medium_days: int = 90, min_balance=50000, **ranking) -> DataFrame:
    """Active accounts by churn tier, ranked by balance (dense, descending) per tier.

    The tiers are checkpointed, since both the ranking and the result read
    them; the ledger is read once.
    """
    work_dir(a.sparkSession)
    tiers = churn_tiers(a, t, as_of, high_days, medium_days, min_balance).checkpoint()
    ranked = dense_rank_within(tiers, "risk_tier", "balance", "risk_rank", ascending=False,
                               **ranking)
    return (ranked.select("account_id", "customer_id", F.col("balance").alias("total_balance"),
                          "days_inactive", "risk_tier", "risk_rank")
            .orderBy("risk_tier", "risk_rank", "account_id"))


def inactive_accounts(a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Active accounts never used or idle for more than ``days`` days."""
    last = (t.select("account_id", "transaction_date").groupBy("account_id")
            .agg(F.max("transaction_date").alias("last_transaction_date")))
    return (active_accounts(a, ["customer_id", "balance"])
            .join(last, "account_id", "left")
            .withColumn("days_inactive", days_since("last_transaction_date", as_of))
            .filter(F.col("last_transaction_date").isNull() | (F.col("days_inactive") > days))
            .select("account_id", "customer_id", "balance", "last_transaction_date",
                    "days_inactive"))


def product_engagement(c: DataFrame, a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF,
                       days: int = 90) -> DataFrame:
    """Customers with one versus several Active account types: activity and idle share."""
    activity = (transactions_where(t, None, ["account_id", "transaction_date"])
                .groupBy("account_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.max("transaction_date").alias("_last")))
    acc = (active_accounts(a, ["customer_id", "account_type"])
           .join(c.select("customer_id"), "customer_id", "left_semi")
           .join(activity, "account_id", "left")
           .withColumn("_idle", F.col("_last").isNull() | (days_since("_last", as_of) > days)))
    per_customer = acc.groupBy("customer_id").agg(
        F.count_distinct("account_type").alias("_types"),
        F.count(F.lit(1)).alias("_accounts"),
        F.count_if("_idle").alias("_idle_accounts"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_txns"))
    group = F.when(F.col("_types") == 1, "single").otherwise("multi")
    return (per_customer.groupBy(group.alias("product_group"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("_txns").alias("_txns"),
                 F.sum("_accounts").alias("_accounts"),
                 F.sum("_idle_accounts").alias("_idle"))
            .select("product_group", "customers",
                    ratio(as_decimal("_txns"), as_decimal("customers"))
                    .alias("avg_transactions_per_customer"),
                    pct(as_decimal("_idle"), as_decimal("_accounts")).alias("idle_account_pct")))


def spending_velocity(c: DataFrame, a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF,
                      days: int = 90) -> DataFrame:
    """Per customer: Debit count and amount over the ``days`` days ending on ``as_of``."""
    end = F.date_add(F.lit(str(as_of)).cast("date"), 1)
    start = F.date_sub(F.lit(str(as_of)).cast("date"), days - 1)
    in_window = ((F.col("transaction_type") == DEBIT)
                 & (F.col("transaction_date") >= start.cast("timestamp_ntz"))
                 & (F.col("transaction_date") < end.cast("timestamp_ntz")))
    rows = transactions_where(t, in_window, ["account_id", "amount", "transaction_date"])
    per_customer = (roll_up_to_customers(spend_by_account(rows), a)
                    .join(c.select("customer_id"), "customer_id", "left_semi"))
    d = F.lit(days).cast("decimal(20,0)")
    return per_customer.select(
        "customer_id", F.col("n").cast("bigint").alias("debit_count"),
        F.col("amount").alias("debit_amount"),
        ratio(as_decimal("n"), d).alias("debits_per_day"),
        ratio("amount", d).alias("amount_per_day"))


def hnwi_customers(c: DataFrame, a: DataFrame, threshold=100000) -> DataFrame:
    """Existing customers whose summed Active balance is above ``threshold``."""
    sums = (active_accounts(a, ["customer_id", "balance"])
            .join(c.select("customer_id"), "customer_id", "left_semi")
            .groupBy("customer_id").agg(F.sum("balance").alias("active_balance")))
    return sums.filter(F.col("active_balance") > F.lit(threshold))


def hnwi_churn_exposure(c: DataFrame, a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF,
                        threshold=100000) -> DataFrame:
    """Active balance per churn tier held by high-net-worth customers."""
    rich = hnwi_customers(c, a, threshold).select("customer_id")
    tiers = churn_tiers(a, t, as_of).join(rich, "customer_id", "left_semi")
    return (tiers.groupBy("risk_tier")
            .agg(F.count_distinct("customer_id").alias("hnwi_customers"),
                 F.count(F.lit(1)).alias("accounts"),
                 money_sum("balance").alias("tier_balance"))
            .orderBy("risk_tier"))


def customer_360(c: DataFrame, a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF,
                 **ranking) -> DataFrame:
    """One wide row per customer: holdings, deposits, spend, inflow, segment, worst tier."""
    work_dir(c.sparkSession)
    # One deduplicated pass over the ledger feeds flows, tiers and RFM scores.
    activity = account_activity(t).checkpoint(eager=True)
    acc = accounts(a, ["customer_id", "account_status", "balance"])
    is_active = F.col("account_status") == ACTIVE
    holdings = acc.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_if(is_active).alias("active_accounts"),
        money_sum("balance", is_active).alias("active_balance"))
    flows = (activity.select("account_id", "credit_volume", "debit_volume")
             .join(acc.select("account_id", "customer_id"), "account_id")
             .groupBy("customer_id")
             .agg(F.sum("debit_volume").alias("total_spend"),
                  F.sum("credit_volume").alias("total_inflow")))
    severity = (F.when(F.col("risk_tier") == HIGH, 3)
                .when(F.col("risk_tier") == MEDIUM, 2).otherwise(1))
    worst = (churn_tiers(a, t, as_of, activity=activity).groupBy("customer_id")
             .agg(F.max(severity).alias("_sev")))
    worst_name = (F.when(F.col("_sev") == 3, HIGH).when(F.col("_sev") == 2, MEDIUM)
                  .when(F.col("_sev") == 1, LOW))
    segments = rfm_scored(c, a, t, as_of, activity, **ranking).select(
        "customer_id", "segmentation_status")
    active_balance = zero_if_null("active_balance")
    return (c.select("customer_id")
            .join(holdings, "customer_id", "left")
            .join(flows, "customer_id", "left")
            .join(worst, "customer_id", "left")
            .join(segments, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("total_accounts", F.lit(0)).cast("bigint").alias("total_accounts"),
                    F.coalesce("active_accounts", F.lit(0)).cast("bigint").alias("active_accounts"),
                    active_balance.alias("active_balance"),
                    zero_if_null("total_spend").alias("total_spend"),
                    zero_if_null("total_inflow").alias("total_inflow"),
                    "segmentation_status",
                    worst_name.alias("worst_risk_tier"),
                    (active_balance > F.lit(100000)).alias("is_hnwi")))
