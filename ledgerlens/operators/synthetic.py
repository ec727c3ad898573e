"""Synthetic bank tables of any size, repeatable by seed on any cluster layout.

Every random draw is a keyed hash: ``u = first 8 hex digits of
md5('<seed>:<field>:<row key>') / 2**32``, uniform in [0, 1).  A draw depends
only on the seed, the field and the row, never on partitioning or task
order, and every (row, field) draws independently.  Rows come from
``spark.range`` and ids are assigned by distributed positions, so the jobs
scale with the requested size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import global_position
from ..sources import tables

# Name pools for generated customers (any two pools of twenty will do).
FIRST_NAMES = ["Aarav", "Bela", "Chandra", "Dario", "Esha", "Farid", "Gita", "Hamid", "Ila",
               "Jonas", "Kavya", "Lior", "Mira", "Nikhil", "Odile", "Pranav", "Rhea", "Soren",
               "Tara", "Uma"]
LAST_NAMES = ["Anand", "Bhatt", "Castell", "Desai", "Everly", "Fonseca", "Gill", "Hale", "Iyer",
              "Joshi", "Kapoor", "Lindqvist", "Mehta", "Nair", "Okafor", "Patel", "Quint", "Rao",
              "Sethi", "Varma"]

ACCOUNT_TYPES = ["Savings", "Checking", "Fixed Deposit"]
CREDIT_CATEGORIES = ["Salary", "Deposit", "Business Inflow", "Refund", "Transfer"]
DEBIT_CATEGORIES = ["POS", "Utility", "Airtime", "Transfer", "ATM Withdrawal"]

DEFAULT_NOW = "2027-01-01 00:00:00"


def uniform(seed: int, field: str, key: Column) -> Column:
    """A uniform draw in [0, 1) for one (seed, field, row key)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2 ** 32)


def pick(values: list[str], u: Column) -> Column:
    """One of ``values`` chosen uniformly by the draw ``u``."""
    idx = F.floor(u * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _days(n: Column) -> Column:
    return F.make_dt_interval(days=n.cast("int"))


def generate_customers(spark: SparkSession, city_pool: DataFrame, n: int = 200,
                       now=DEFAULT_NOW, seed: int = 42) -> DataFrame:
    """``n`` customers with pooled names, emails, pooled cities and sign-up times."""
    pool = city_pool.select("city", "region").dropDuplicates(["city"])
    k = pool.count()  # the city lookup is a fixed, small table
    numbered, _ = global_position(pool, [("city", True)])
    key = F.col("id")
    first = pick(FIRST_NAMES, uniform(seed, "first_name", key))
    last = pick(LAST_NAMES, uniform(seed, "last_name", key))
    people = spark.range(1, n + 1).select(
        key.alias("customer_id"), first.alias("first_name"), last.alias("last_name"),
        F.floor(uniform(seed, "city", key) * k).cast("bigint").alias("_pos"),
        (F.lit(str(now)).cast("timestamp_ntz")
         - _days(F.floor(uniform(seed, "signup", key) * 1095))).alias("created_at"))
    email = F.lower(F.concat(F.col("first_name"), F.lit("."), F.col("last_name"),
                             F.col("customer_id").cast("string"), F.lit("@example.com")))
    # The city lookup has a fixed size, so broadcasting it is bounded.
    return tables.conform(people.join(F.broadcast(numbered), "_pos")
                          .withColumn("email", email), tables.CUSTOMERS)


def generate_accounts(customers: DataFrame, seed: int = 42, cap: int = 300) -> DataFrame:
    """One account per customer and a second with probability 0.75, capped in total."""
    key = F.col("customer_id")
    slots = customers.select(
        "customer_id", "created_at",
        F.explode(F.sequence(F.lit(1), F.when(uniform(seed, "second_account", key) < 0.75, 2)
                             .otherwise(1))).alias("slot"))
    numbered, _ = global_position(slots, [("customer_id", True), ("slot", True)])
    acc_key = F.col("account_id")
    return tables.conform(
        numbered.withColumn("account_id", F.col("_pos") + 1)
        .filter(F.col("account_id") <= cap)
        .select("account_id", "customer_id",
                pick(ACCOUNT_TYPES, uniform(seed, "account_type", acc_key)).alias("account_type"),
                F.when(uniform(seed, "dormant", acc_key) < 0.15, "Dormant").otherwise("Active")
                .alias("account_status"),
                F.round(F.lit(1000) + F.lit(499000) * uniform(seed, "balance", acc_key), 2)
                .alias("balance"),
                (F.col("created_at") + _days(F.floor(uniform(seed, "opened", acc_key) * 30)))
                .alias("created_at")),
        tables.ACCOUNTS)


def generate_transactions(spark: SparkSession, accounts: DataFrame, n: int = 1000,
                          now=DEFAULT_NOW, seed: int = 42) -> DataFrame:
    """``n`` transactions, each on a uniformly drawn account."""
    numbered, m = global_position(accounts.select("account_id"), [("account_id", True)])
    key = F.col("id")
    is_credit = uniform(seed, "credit", key) < 0.5
    category = F.when(is_credit, pick(CREDIT_CATEGORIES, uniform(seed, "category", key))) \
        .otherwise(pick(DEBIT_CATEGORIES, uniform(seed, "category", key)))
    rows = spark.range(1, n + 1).select(
        key.alias("transaction_id"),
        F.floor(uniform(seed, "account", key) * m).cast("bigint").alias("_pos"),
        F.when(is_credit, "Credit").otherwise("Debit").alias("transaction_type"),
        category.alias("transaction_category"),
        F.round(F.lit(500) + F.lit(249500) * uniform(seed, "amount", key), 2).alias("amount"),
        (F.lit(str(now)).cast("timestamp_ntz")
         - _days(F.floor(uniform(seed, "date", key) * 730))).alias("transaction_date"))
    return tables.conform(rows.join(numbered, "_pos"), tables.TRANSACTIONS)
