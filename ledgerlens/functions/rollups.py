"""Deduplication and pre-aggregation shared by the reports.

The stored tables may hold exact copies of a row (an account or transaction
loaded twice).  Copies agree on every column, so keeping one row per key is
enough.  Deduplication shuffles on the key itself: transaction ids are
uniform, so a hot account (one account can carry a tenth of the ledger) never
lands in one task.

Reports then aggregate per account *before* joining the account or customer
tables.  The partial (map-side) aggregate collapses a hot account to one row
per task, so the join and the customer-level aggregate see one row per
account instead of one per transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .expressions import SUM, money_sum

CREDIT = "Credit"
DEBIT = "Debit"
#: Keys that every task can hold.
FEW_KEYS = 1_000_000
#: Parts into which the rows of one key are split where there are more keys.
KEY_SPLITS = 16
#: Rows that one task groups by a key which hardly repeats.
TASK_ROWS = 500_000

#: Column metadata: no two rows share the column's value.
UNIQUE = "unique"

ACTIVE = "Active"
DORMANT = "Dormant"


def unique_by(df: DataFrame, key: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` out of exact copies, keeping ``columns`` only.

    Copies agree in every column, so distinct rows are distinct keys; unlike
    ``dropDuplicates`` on the key, that needs no sort for text columns.
    Rows from :func:`known_unique` are taken as they are.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        df = df.select(*dict.fromkeys(keys + list(columns)))
    for k in keys:
        if df.schema[k].metadata.get(UNIQUE):
            return df.withMetadata(k, {})  # a later join may repeat rows
    return df.distinct()


def known_unique(df: DataFrame, key: str) -> DataFrame:
    """``df``, noting that it has one row per ``key``, so that no report makes it distinct again."""
    return df.withMetadata(key, {UNIQUE: True})


def gathered(df: DataFrame, key: str) -> DataFrame:
    """``df`` with equal values of ``key`` together, in parts that don't grow with the table.

    Grouping by a nearly unique key shrinks nothing before the exchange, so a
    task would hold all keys of its file split, and then those of a part that is
    sized by its compressed bytes.  A small table is left as it is.
    """
    parts = -(-df.count() // TASK_ROWS)
    if parts <= 1:
        return df
    return df.repartition(max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key)


def _meet(rows: DataFrame, keys: DataFrame, key: str, by: str, how: str) -> DataFrame:
    """Join ``rows`` with the distinct ``keys``, also where one key has most rows.

    Few keys are sent to all tasks, and the rows stay where they are.  Against
    many keys, the rows of each are split by the values of column ``by``.  Rows
    without a key match none, so they are split further.
    """
    work_dir(rows.sparkSession)
    keys = keys.checkpoint()
    if keys.count() <= FEW_KEYS:
        return rows.join(F.broadcast(keys), key, how)
    parts = keys.withColumn("_split", F.explode(F.sequence(F.lit(0), F.lit(KEY_SPLITS - 1))).cast("bigint"))
    split = F.when(F.col(key).isNull(), F.xxhash64(by)).otherwise(F.pmod(F.xxhash64(by), F.lit(KEY_SPLITS)))
    return rows.withColumn("_split", split).join(parts, [key, "_split"], how).drop("_split")


def rows_of(rows: DataFrame, keys: DataFrame, key: str, by: str) -> DataFrame:
    """The ``rows`` whose ``key`` is among ``keys``; column ``by`` tells rows of one key apart."""
    return _meet(rows, keys.select(key).distinct(), key, by, "left_semi").select(*rows.columns)


def with_values_of(rows: DataFrame, keys: DataFrame, key: str, by: str) -> DataFrame:
    """All ``rows`` with the other columns of ``keys``, which has one row per ``key``.

    They are NULL where ``keys`` lacks the key.  Column ``by`` tells rows of one key apart.
    """
    return _meet(rows, keys, key, by, "left")


def transactions_where(t: DataFrame, condition: Column | None, columns: list[str]) -> DataFrame:
    """Distinct transactions matching ``condition``, pruned to ``columns``.

    The filter sits below the deduplication, so it reaches the Parquet scan.
    """
    if condition is not None:
        t = t.filter(condition)
    return unique_by(t, "transaction_id", columns)


def debits(t: DataFrame, columns: list[str]) -> DataFrame:
    return transactions_where(t, F.col("transaction_type") == DEBIT, columns)


def credits(t: DataFrame, columns: list[str]) -> DataFrame:
    return transactions_where(t, F.col("transaction_type") == CREDIT, columns)


def accounts(a: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per account_id."""
    return unique_by(a, "account_id", columns)


def active_accounts(a: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return accounts(a.filter(F.col("account_status") == ACTIVE), columns)


def account_activity(t: DataFrame) -> DataFrame:
    """Per account over distinct transactions of any type.

    Columns: ``account_id, txn_count, txn_volume, last_txn, credit_count,
    debit_count, credit_volume, debit_volume, last_debit`` (missing sides are
    0, ``last_debit`` NULL).
    """
    is_credit = F.col("transaction_type") == CREDIT
    is_debit = F.col("transaction_type") == DEBIT
    rows = transactions_where(
        t, None, ["account_id", "transaction_type", "amount", "transaction_date"])
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        money_sum("amount").alias("txn_volume"),
        F.max("transaction_date").alias("last_txn"),
        F.count_if(is_credit).alias("credit_count"),
        F.count_if(is_debit).alias("debit_count"),
        F.coalesce(money_sum("amount", is_credit), F.lit(0).cast(SUM)).alias("credit_volume"),
        F.coalesce(money_sum("amount", is_debit), F.lit(0).cast(SUM)).alias("debit_volume"),
        F.max(F.when(is_debit, F.col("transaction_date"))).alias("last_debit"),
    )


def spend_by_account(rows: DataFrame) -> DataFrame:
    """Per account: ``n`` rows, ``amount`` exact sum, ``last`` latest date."""
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        money_sum("amount").alias("amount"),
        F.max("transaction_date").alias("last"),
    )


def roll_up_to_customers(per_account: DataFrame, a: DataFrame) -> DataFrame:
    """Re-aggregate a :func:`spend_by_account` result per owning customer.

    Accounts are deduplicated; accounts that do not exist drop out.
    """
    owners = accounts(a, ["customer_id"])
    return (per_account.join(owners, "account_id")
            .groupBy("customer_id")
            .agg(F.sum("n").alias("n"),
                 F.sum("amount").cast(SUM).alias("amount"),
                 F.max("last").alias("last")))
