"""Canonical bank schemas and table loading.

Three tables make up the bank: a customer master, an account snapshot and a
transaction ledger.  Ids are 64-bit, money is DECIMAL(15,2) and times are
timestamps without time zone.  Loading always selects and casts to these
schemas, so a report never depends on what a writer inferred, and only the
columns a report uses reach the Parquet reader.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("account_status", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("created_at", T.TimestampNTZType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_category", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_date", T.TimestampNTZType()),
])

ACCOUNT_UPDATES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("account_status", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("changed_at", T.TimestampNTZType()),
])

CLOSURE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CITY_POOL = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
])

#: Short table names used in reports, with their stored file names and schemas.
TABLES = {
    "customers": ("bank_customers", CUSTOMERS),
    "accounts": ("bank_accounts", ACCOUNTS),
    "transactions": ("bank_transactions", TRANSACTIONS),
    "account_updates": ("account_updates", ACCOUNT_UPDATES),
    "closure_requests": ("closure_requests", CLOSURE_REQUESTS),
    "export_lines": ("export_lines", EXPORT_LINES),
    "city_pool": ("city_pool", CITY_POOL),
}


class Bank(NamedTuple):
    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    stored, _ = TABLES[name]
    return f"{root.rstrip('/')}/{stored}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from ``root`` in its canonical schema."""
    _, schema = TABLES[name]
    return conform(spark.read.parquet(table_path(root, name)), schema)


def load_bank(spark: SparkSession, root: str) -> Bank:
    """The customer, account and transaction tables stored under ``root``."""
    return Bank(read_table(spark, root, "customers"),
                read_table(spark, root, "accounts"),
                read_table(spark, root, "transactions"))
