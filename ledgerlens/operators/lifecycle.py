"""Customer lifecycles: payroll regularity, sign-up cohorts, moves between RFM segments.

Ledger rows collapse to one row per account and month before any join, so a
busy account weighs no more than a quiet one; windows then run over at most
one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import as_date, as_decimal, month_of, pct
from ..functions.rollups import CREDIT, accounts
from .reports import DEFAULT_AS_OF
from .segmentation import rfm_scored

SALARY = "Salary"


def month_number(day: str | Column) -> Column:
    """Months since year 0, so that successive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def payroll_continuity(a: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How regularly each customer's salary arrives, and how long ago it last did.

    A salary month has a salary credit before ``as_of`` on any account of the
    customer.  A run is a number of salary months in succession.
    """
    salaries = ((F.col("transaction_type") == CREDIT) & (F.col("transaction_category") == SALARY)
                & (F.col("transaction_date") < as_date(as_of)))
    months = (t.filter(salaries)
              .select("account_id", month_number("transaction_date").alias("_month")).distinct()
              .join(accounts(a, ["customer_id"]), "account_id")
              .select("customer_id", "_month").distinct())
    # Within a run, the month number and the row number rise together.
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("_month"))
    runs = (months.withColumn("_run", F.col("_month") - place).groupBy("customer_id", "_run")
            .agg(F.count("*").alias("_length"), F.max("_month").alias("_last")))
    last = F.col("_last")
    return (runs.groupBy("customer_id")
            .agg(F.sum("_length").alias("salary_months"), F.max("_length").alias("longest_run"),
                 F.max_by("_length", "_last").alias("last_run"), F.max("_last").alias("_last"))
            .select("customer_id", "salary_months", "longest_run", "last_run",
                    month_of(F.make_date(F.floor(last / 12).cast("int"), last % 12 + 1, F.lit(1)))
                    .alias("last_salary_month"),
                    (month_number(as_date(as_of)) - last).cast("int").alias("months_since_salary")))


def signup_cohort_retention(c: DataFrame, a: DataFrame, t: DataFrame) -> DataFrame:
    """Share of each month's new customers who transact in every month from then on.

    Months run from the first to the last in the ledger and appear for each
    cohort even when none of its customers is active.
    """
    joined = (c.filter(F.col("created_at").isNotNull())
              .select("customer_id", F.trunc("created_at", "month").alias("cohort")).distinct())
    month = F.trunc("transaction_date", "month").alias("month")
    active = (t.select("account_id", month).distinct()
              .join(accounts(a, ["customer_id"]), "account_id")
              .select("customer_id", "month").distinct()
              .join(joined, "customer_id")
              .groupBy("cohort", "month").agg(F.count("*").alias("_active")))
    ledger = t.agg(F.trunc(F.min("transaction_date"), "month").alias("_first"),
                   F.trunc(F.max("transaction_date"), "month").alias("_last"))  # one row
    start = F.greatest("cohort", "_first")
    months = F.when(start <= F.col("_last"),
                    F.sequence(start, F.col("_last"), F.expr("interval 1 month")))
    grid = (joined.groupBy("cohort").agg(F.count("*").alias("cohort_customers"))
            .crossJoin(F.broadcast(ledger))
            .select("cohort", "cohort_customers", F.explode(months).alias("month")))
    count = F.coalesce("_active", F.lit(0)).cast("bigint")
    return (grid.join(active, ["cohort", "month"], "left")
            .select(month_of("cohort").alias("cohort_month"), month_of("month").alias("activity_month"),
                    (month_number("month") - month_number("cohort")).cast("int")
                    .alias("months_since_signup"),
                    "cohort_customers", count.alias("active_customers"),
                    pct(as_decimal(count), as_decimal("cohort_customers")).alias("retention_pct")))


def rfm_segment_migration(c: DataFrame, a: DataFrame, t: DataFrame, from_date="2026-01-01",
                          to_date=DEFAULT_AS_OF, **ranking) -> DataFrame:
    """Customers who moved from each RFM segment to each other between two dates.

    A date's segments rest on the transactions before it; customers and
    accounts are those stored now.
    """
    def segments(day, name: str) -> DataFrame:
        before = t.filter(F.col("transaction_date") < as_date(day))
        return rfm_scored(c, a, before, day, **ranking).select(
            "customer_id", F.col("segmentation_status").alias(name))

    moves = (segments(from_date, "from_segment").join(segments(to_date, "to_segment"), "customer_id")
             .groupBy("from_segment", "to_segment").agg(F.count("*").alias("customers")))
    origin = F.sum("customers").over(Window.partitionBy("from_segment"))  # a row per segment
    return moves.withColumn("pct_of_from_segment", pct(as_decimal("customers"), as_decimal(origin)))
