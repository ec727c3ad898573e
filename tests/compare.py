"""Helpers to compare Spark results with DuckDB results."""

import datetime as dt
import decimal
import os

import duckdb

BANK_TABLES = ["bank_customers", "bank_accounts", "bank_transactions", "account_updates",
               "closure_requests", "export_lines", "city_pool"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in BANK_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_multiset(a, b):
    return sorted(a, key=key) == sorted(b, key=key)
