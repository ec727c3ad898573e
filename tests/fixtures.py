"""Small hand-built bank tables in the canonical schemas."""

import datetime as dt
from decimal import Decimal

from ledgerlens.sources import tables


def ts(s):
    return dt.datetime.fromisoformat(s)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def bank(spark, customers=(), accounts=(), transactions=()):
    """customers: (id, first, last, city, region); accounts: (id, customer, type, status,
    balance); transactions: (id, account, type, category, amount, 'yyyy-MM-dd HH:mm:ss')."""
    c = spark.createDataFrame(
        [(i, f, l, f"{f}.{l}{i}@example.com".lower(), city, region, ts("2024-01-01 00:00:00"))
         for i, f, l, city, region in customers], tables.CUSTOMERS)
    a = spark.createDataFrame(
        [(i, cust, typ, status, money(bal), ts("2024-02-01 00:00:00"))
         for i, cust, typ, status, bal in accounts], tables.ACCOUNTS)
    t = spark.createDataFrame(
        [(i, acc, typ, cat, money(amt), ts(when)) for i, acc, typ, cat, amt, when in transactions],
        tables.TRANSACTIONS)
    return c, a, t
