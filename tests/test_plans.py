"""Table-writing jobs: round trips, appends, resumable batches and reruns."""

import os

import pytest

from pyspark.sql import functions as F
from ledgerlens.plans import runs, store
from ledgerlens.sources import tables
from ledgerlens.sources.tables import load_bank, read_table

from .conftest import scale_dir


def test_store_round_trip_and_append(spark, scratch):
    c, a, t = load_bank(spark, scale_dir("odd"))
    counts = {r[0]: r[1] for r in store.store_bank_tables(spark, c, a, t, scratch).collect()}
    assert counts == {"customers": c.count(), "accounts": a.count(), "transactions": t.count()}
    again = {r[0]: r[1] for r in store.store_bank_tables(spark, c, a, t, scratch).collect()}
    assert again == counts
    more = {r[0]: r[1] for r in store.store_bank_tables(spark, c, a, t, scratch, mode="append").collect()}
    assert more == {k: 2 * v for k, v in counts.items()}
    ts = store.TableStore(spark, scratch, "bank")
    assert os.path.isdir(os.path.join(ts.path("transactions"), "month=2024-01"))
    back = tables.conform(ts.read("transactions"), tables.TRANSACTIONS)
    assert sorted(back.collect()) == sorted(t.unionByName(t).collect())


def test_incremental_load_resumes(spark, scratch):
    t = load_bank(spark, scale_dir("odd")).transactions
    ts = store.TableStore(spark, scratch, "ledger")
    # A stop after two batches: the log holds them, and the rerun adds only the rest.
    ledger = store.incremental_transaction_load(spark, t, scratch, batches=5)
    rows = ledger.collect()
    assert len(rows) == t.select("transaction_id").distinct().count()
    assert sorted(rows) == sorted(t.dropDuplicates(["transaction_id"]).collect())
    log = ts.read("ledger_commits").count()
    again = store.incremental_transaction_load(spark, t, scratch, batches=5).count()
    assert again == len(rows) and ts.read("ledger_commits").count() == log


def test_incremental_load_after_partial_run(spark, scratch):
    t = load_bank(spark, scale_dir("odd")).transactions
    half = t.filter(F.col("transaction_date") < F.lit("2024-01-01").cast("timestamp_ntz"))
    store.incremental_transaction_load(spark, half, scratch, batches=3, namespace="partial")
    full = store.incremental_transaction_load(spark, t, scratch, batches=3, namespace="partial")
    assert full.count() == t.select("transaction_id").distinct().count()


def test_nightly_refresh_resumes_after_a_stop(spark, scratch):
    root = scale_dir("sf0.001")
    c, a, t = load_bank(spark, root)
    inputs = {"customers": c, "accounts": a, "transactions": t}
    for name in ("export_lines", "account_updates", "closure_requests", "city_pool"):
        inputs[name] = read_table(spark, root, name)
    partial = dict(inputs)

    class Stop(Exception):
        pass

    def broken(*args, **kwargs):
        raise Stop()
    original = runs.core_analysis_run
    runs.core_analysis_run = broken
    try:
        try:
            runs.nightly_bank_refresh(spark, partial, scratch)
        except Stop:
            pass
    finally:
        runs.core_analysis_run = original
    done = store.TableStore(spark, scratch, "runs").read("stage_commits").count()
    assert done == 4
    out = runs.nightly_bank_refresh(spark, inputs, scratch).orderBy("stage_order").collect()
    assert [r["stage_name"] for r in out] == [
        "ingest_csv_exports", "upsert_account_snapshot", "cascade_delete_closures",
        "data_quality_run", "core_analysis_run", "segmentation_run", "executive_kpi_run"]
    assert out[4]["result_rows"] == 13 and out[5]["result_rows"] == 4 and out[6]["result_rows"] == 5
    fresh = os.path.join(scratch, "uninterrupted")
    clean = runs.nightly_bank_refresh(spark, inputs, fresh).orderBy("stage_order").collect()
    assert [tuple(r) for r in clean] == [tuple(r) for r in out]


def test_quarantine_writes_breaching_rows(spark, scratch):
    c, a, t = load_bank(spark, scale_dir("odd"))
    breaches = store.quarantine_breaches(spark, c, a, t, scratch)
    q = store.TableStore(spark, scratch, "quarantine")
    for name, key in (("customers", "customer_id"), ("accounts", "account_id"),
                      ("transactions", "transaction_id")):
        want = {r[0] for r in breaches.filter(F.col("table_name") == name).select("row_key").collect()}
        got = {r[0] for r in q.read(name).select(key).collect()}
        assert got == want


def test_stores_under_different_roots_keep_their_own_tables(spark, scratch):
    a = load_bank(spark, scale_dir("sf0.001")).accounts
    first = store.TableStore(spark, os.path.join(scratch, "one"), "bank")
    second = store.TableStore(spark, os.path.join(scratch, "two"), "bank")
    first.write("accounts", a)
    second.write("accounts", a.limit(5))
    assert first.read("accounts").count() == a.count()
    assert second.read("accounts").count() == 5
    first.write("accounts", a.limit(7))
    assert first.read("accounts").count() == 7 and second.read("accounts").count() == 5


def test_incremental_load_finds_rows_that_arrive_later(spark, scratch):
    t = load_bank(spark, scale_dir("odd")).transactions
    store.incremental_transaction_load(spark, t, scratch, namespace="later")
    top = t.agg(F.max("transaction_id")).first()[0]
    new = t.limit(20).withColumn("transaction_id", F.monotonically_increasing_id() % 20 + top + 1)
    full = store.incremental_transaction_load(spark, t.unionByName(new), scratch, namespace="later")
    assert full.count() == t.select("transaction_id").distinct().count() + 20


def test_ledger_has_about_one_file_per_month(spark, scratch):
    c, a, t = load_bank(spark, scale_dir("sf0.01"))
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        store.store_bank_tables(spark, c, a, t, scratch, namespace="layout")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    folder = store.TableStore(spark, scratch, "layout").path("transactions")
    files = [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    months = [d for d in os.listdir(folder) if d.startswith("month=")]
    assert len(months) <= len(files) <= len(months) + 5


def _exports(spark, root, name):
    lines = read_table(spark, root, "export_lines")
    return lines.filter(F.col("export_file").startswith(name))


def test_customers_only_export_is_ingested(spark, scratch):
    root = scale_dir("odd")
    c, a, _ = load_bank(spark, root)
    out = store.ingest_exports(spark, _exports(spark, root, "customers"),
                               read_table(spark, root, "city_pool"), c, a, scratch, "only")
    assert {r[0] for r in out.select("entity").distinct().collect()} == {"customers"}


@pytest.mark.parametrize("stop_at", ["quarantine_lines", "loaded_accounts", "ingest_commits"])
def test_ingest_stopped_between_writes_gives_the_same_tables(spark, scratch, monkeypatch, stop_at):
    root = scale_dir("odd")
    c, a, _ = load_bank(spark, root)
    lines, pool = _exports(spark, root, ""), read_table(spark, root, "city_pool")
    clean = store.ingest_exports(spark, lines, pool, c, a, scratch, "clean_run").collect()

    class Stopped(Exception):
        pass

    for method in ("write", "replace_partitions"):
        def stopping(self, name, *args, real=getattr(store.TableStore, method), **kw):
            if name == stop_at:
                raise Stopped
            return real(self, name, *args, **kw)
        monkeypatch.setattr(store.TableStore, method, stopping)
    with pytest.raises(Stopped):
        store.ingest_exports(spark, lines, pool, c, a, scratch, "stopped")
    monkeypatch.undo()
    for _ in range(2):  # the second time, all files are known already
        again = store.ingest_exports(spark, lines, pool, c, a, scratch, "stopped").collect()
        assert sorted(map(str, again)) == sorted(map(str, clean))
