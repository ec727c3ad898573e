"""Jobs that write tables: loads, cleaning, merges, closures and report runs.

Tables are Parquet folders under a warehouse root, ``<root>/<namespace>/<table>``,
and are also registered in the session catalog as external tables of the
namespace so SQL users can query them by name.  The transaction ledger is
partitioned by month, so date-bounded reports prune whole folders.

Every job is safe to rerun: overwrites replace whole tables (or only the
partitions a batch touches), appends skip keys already stored, and multi-step
jobs record finished steps in a small commit log and resume after the last.
"""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.expressions import money_sum, month_of, zero_if_null
from ..functions.rollups import ACTIVE
from ..operators import estimates, identity, quality, upkeep
from ..session import work_dir
from ..sources import tables

PARTITIONS = {"transactions": ["month"], "ledger": ["month"]}


class TableStore:
    """Parquet tables of one namespace under a warehouse root."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "bank"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` "
                       f"LOCATION '{self.root}/{namespace}'")

    def path(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/{name}"

    def _file(self, *parts: str):
        """Hadoop file system and path below the namespace."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path("/".join(
            [self.root, self.namespace, *parts]))
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def exists(self, name: str) -> bool:
        """Whether a write of the table was finished; a half-written folder doesn't count."""
        fs, path = self._file(name, "_SUCCESS")
        return fs.exists(path)

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def _store_schema(self, name: str, schema: StructType) -> None:
        """Keep the schema beside the table: a partitioned table without rows has no file."""
        fs, path = self._file("_schemas", f"{name}.json")
        out = fs.create(path, True)
        out.write(bytearray(schema.json(), "utf-8"))
        out.close()

    def _schema(self, name: str) -> StructType:
        fs, path = self._file("_schemas", f"{name}.json")
        stream = fs.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return StructType.fromJson(json.loads(text))

    def write(self, name: str, df: DataFrame, mode: str = "overwrite", by_month: bool = True) -> None:
        """Write a table; ledgers are partitioned by month, unless ``by_month`` is False.

        Rows are gathered by month first, so a month is one file, or several
        where the session's advisory partition size asks for them.
        """
        parts = PARTITIONS.get(name, []) if by_month else []
        if parts:
            if "month" not in df.columns:
                df = df.withColumn("month", month_of("transaction_date"))
            df = df.hint("rebalance", *parts)
        self._store_schema(name, df.schema)
        df.write.mode(mode).partitionBy(*parts).option(
            "partitionOverwriteMode", "static").parquet(self.path(name))
        self._register(name, df.schema, parts)

    def _register(self, name: str, schema: StructType, parts: list[str]) -> None:
        """Name the folder in the catalog, in place of an entry of another root."""
        table = self.qualified(name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        by = f"PARTITIONED BY ({', '.join(parts)})" if parts else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # external: its files stay
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {by} "
                       f"LOCATION '{self.path(name)}'")
        if parts:
            self.spark.sql(f"MSCK REPAIR TABLE {table}")

    def write_by_key(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Write one row per ``key``, in buckets of it, and return the stored table.

        Reports that make such rows distinct then find equal keys together and
        needn't exchange the table again.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")  # external: its files stay
        (df.dropDuplicates([key]).write.mode("overwrite").bucketBy(buckets, key)
         .option("path", self.path(name)).format("parquet").saveAsTable(self.qualified(name)))
        return self.spark.table(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(self._schema(name)).parquet(self.path(name))
        return df.drop(*PARTITIONS.get(name, []), "run")

    def count(self, name: str) -> int:
        return self.read(name).count()

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions of ``name`` that ``df`` has rows for.

        Spark deletes an old partition before it moves the new one in.  A stop
        in between loses that partition, so use this only for partitions that
        the same run or micro-batch makes again.  ``df`` must not read the table
        itself; checkpoint it first if it does.
        """
        self._store_schema(name, df.schema)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_col.split(",")).parquet(self.path(name)))
        fs, path = self._file(name, "_SUCCESS")  # Spark leaves it out in this mode
        fs.create(path, True).close()

    def read_partitions(self, name: str, partition_col: str, values: list) -> DataFrame | None:
        """Rows of the given partitions, or None if the table does not exist yet."""
        if not self.exists(name):
            return None
        stored = self.spark.read.schema(self._schema(name)).parquet(self.path(name))
        return stored.filter(F.col(partition_col).isin(values))

    def write_generation(self, name: str, df: DataFrame, by: str, generation: int) -> None:
        """Write new contents for the values of ``by`` in ``df``, beside the older ones.

        Older generations stay as they are, so a stop half-way loses nothing,
        and the same generation can be written again.
        """
        self.replace_partitions(name, df.withColumn("generation", F.lit(generation)).checkpoint(), f"{by},generation")

    def read_latest(self, name: str, by: str, before: int | None = None) -> DataFrame | None:
        """The newest generation of each value of ``by``, or the newest one below ``before``."""
        if not self.exists(name):
            return None
        rows = self.spark.read.schema(self._schema(name)).parquet(self.path(name))
        if before is not None:
            rows = rows.where(F.col("generation") < before)
        latest = rows.groupBy(by).agg(F.max("generation").alias("generation"))  # partition columns only
        return rows.join(F.broadcast(latest), [by, "generation"], "left_semi").drop("generation")

    def _versions(self, name: str) -> list[tuple[int, str]]:
        """Finished copies of a two-copy table with their version numbers, newest first."""
        found = []
        for copy in (f"{name}_even", f"{name}_odd"):
            if self.exists(copy):
                row = self.read(copy).select("_version").first()
                found.append((row[0] if row else 0, copy))
        return sorted(found, reverse=True)

    def write_next(self, name: str, df: DataFrame) -> None:
        """Write the next version of a table beside the current one.

        Two copies take turns, so ``df`` may read the current version, and a
        stop half-way leaves that version in force.
        """
        versions = self._versions(name)
        version = versions[0][0] + 1 if versions else 0
        current = versions[0][1] if versions else ""
        copy = f"{name}_even" if current != f"{name}_even" else f"{name}_odd"
        self.write(copy, df.withColumn("_version", F.lit(version)))

    def read_current(self, name: str) -> DataFrame | None:
        """The last finished version of a table written by :meth:`write_next`, if any."""
        versions = self._versions(name)
        return self.read(versions[0][1]).drop("_version") if versions else None


def _counts(spark: SparkSession, pairs: list[tuple[str, int]], label: str = "table_name"):
    return spark.createDataFrame(pairs, f"{label} string, total_rows bigint")


def store_bank_tables(spark: SparkSession, c: DataFrame, a: DataFrame, t: DataFrame,
                      root: str, namespace: str = "bank", mode: str = "overwrite") -> DataFrame:
    """Write the three typed bank tables (overwrite or append) and count them back."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    store = TableStore(spark, root, namespace)
    for name, df, schema in (("customers", c, tables.CUSTOMERS), ("accounts", a, tables.ACCOUNTS),
                             ("transactions", t, tables.TRANSACTIONS)):
        store.write(name, tables.conform(df, schema), mode, )
    # Read back from storage: the row counts are those of the stored tables.
    return _counts(spark, [(n, store.count(n)) for n in ("customers", "accounts", "transactions")])


def write_clean_tables(spark: SparkSession, a: DataFrame, t: DataFrame, root: str,
                       namespace: str = "clean", by_account: bool = False) -> TableStore:
    """Write cleaned accounts and transactions (overwrite, so reruns are identical).

    ``by_account`` keeps an account's transactions together instead of a
    month's.  Sums per account then shrink to few rows as the table is read.
    A busy account still spans several files.
    """
    store = TableStore(spark, root, namespace)
    store.write("accounts", quality.cleaned_accounts(a))
    if by_account:
        t = t.repartitionByRange(*quality.DUPLICATE_KEY)  # cleaning needs no other exchange
    store.write("transactions", quality.cleaned_transactions(t), by_month=not by_account)
    return store


def clean_tables(spark: SparkSession, a: DataFrame, t: DataFrame, root: str) -> DataFrame:
    """Write the cleaned tables and summarise them as read back."""
    store = write_clean_tables(spark, a, t, root)
    return quality.clean_summary(store.read("accounts"), store.read("transactions"))


def data_quality_run(spark: SparkSession, c: DataFrame, a: DataFrame, t: DataFrame,
                     root: str) -> DataFrame:
    """Profile the tables, then write the cleaned accounts and transactions."""
    checks = quality.data_quality_checks(c, a, t).collect()  # six rows
    write_clean_tables(spark, a, t, root)
    return spark.createDataFrame(checks, "check_name string, table_name string, flagged_rows bigint")


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str,
                  namespace: str = "reports") -> DataFrame:
    """Write each report to a table named after it; count the rows written."""
    store = TableStore(spark, root, namespace)
    rows = []
    for name, df in reports.items():
        store.write(name, df)
        rows.append((name, store.count(name)))
    return spark.createDataFrame(rows, "report_name string, total_rows bigint")


def quarantine_breaches(spark: SparkSession, c: DataFrame, a: DataFrame, t: DataFrame,
                        root: str, namespace: str = "quarantine") -> DataFrame:
    """Write the constraint breach list and the breaching rows of each table."""
    store = TableStore(spark, root, namespace)
    breaches = quality.validate_constraints(c, a, t)
    store.write("breaches", breaches)
    stored = store.read("breaches")
    for name, df, key in (("customers", c, "customer_id"), ("accounts", a, "account_id"),
                          ("transactions", t, "transaction_id")):
        keys = stored.filter(F.col("table_name") == name).select(F.col("row_key").alias(key))
        store.write(name, df.join(keys.distinct(), key, "left_semi"))
    return stored


def constrained_bank_load(spark: SparkSession, c: DataFrame, a: DataFrame, t: DataFrame,
                          root: str, namespace: str = "checked",
                          breaches: DataFrame | None = None) -> DataFrame:
    """Load only rows that keep the schema's constraints; return the others with a reason.

    What a row breaks is read from the stored list of ``breaches``, which
    :func:`quarantine_breaches` writes first where none is given.  Children of
    a quarantined row are quarantined too.  ``quarantine`` keeps
    each such row as JSON.  Every table is overwritten, so a rerun after a stop
    gives the same tables.
    """
    store = TableStore(spark, root, namespace)
    work_dir(spark)
    if breaches is None:
        breaches = quarantine_breaches(spark, c, a, t, root)
    customers = quality.customers_with_reason(tables.conform(c, tables.CUSTOMERS), breaches).checkpoint()
    accounts = quality.accounts_with_reason(
        tables.conform(a, tables.ACCOUNTS), customers, breaches).checkpoint()
    transactions = quality.transactions_with_reason(
        tables.conform(t, tables.TRANSACTIONS), accounts, breaches).checkpoint()
    refused = []
    for name, rows, key in (("customers", customers, "customer_id"),
                            ("accounts", accounts, "account_id"),
                            ("transactions", transactions, "transaction_id")):
        store.write(name, rows.filter("reason IS NULL").drop("reason"))
        values = F.to_json(F.struct(*[x for x in rows.columns if x != "reason"]))
        refused.append(rows.filter("reason IS NOT NULL").select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "reason",
            values.alias("row")))
    store.write("quarantine", reduce(DataFrame.unionByName, refused))
    return store.read("quarantine").select("table_name", "row_key", "reason")


def merge_duplicate_customers(spark: SparkSession, c: DataFrame, a: DataFrame, root: str,
                              namespace: str = "merged") -> DataFrame:
    """Keep one customer record per person and pass all accounts to it.

    Writes ``customers`` (survivors, the smallest id of each identity cluster),
    ``accounts`` with their new owners and ``customer_map`` from dropped to
    surviving ids; returns the holdings of each survivor as stored.
    """
    store = TableStore(spark, root, namespace)
    work_dir(spark)
    clusters = identity.customer_identity_clusters(c).checkpoint()
    dropped = clusters.filter("customer_id <> cluster_id").select(
        "customer_id", F.col("cluster_id").alias("survivor_id"))
    store.write("customer_map", dropped)
    moved = store.read("customer_map")
    store.write("customers", tables.conform(c, tables.CUSTOMERS).distinct()
                .join(moved, "customer_id", "left_anti"))
    owned = tables.conform(a, tables.ACCOUNTS).distinct().join(moved, "customer_id", "left")
    store.write("accounts", tables.conform(
        owned.withColumn("customer_id", F.coalesce("survivor_id", "customer_id")), tables.ACCOUNTS))
    active = F.col("account_status") == ACTIVE
    holdings = store.read("accounts").groupBy("customer_id").agg(
        F.count("*").alias("total_accounts"), F.count_if(active).alias("active_accounts"),
        money_sum("balance", active).alias("active_balance"))
    sizes = clusters.filter("customer_id = cluster_id").select(
        "customer_id", F.col("cluster_size").alias("merged_customers"))
    return (store.read("customers").select("customer_id").join(sizes, "customer_id")
            .join(holdings, "customer_id", "left")
            .select("customer_id", "merged_customers",
                    *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
                      for n in ("total_accounts", "active_accounts")],
                    zero_if_null("active_balance").alias("active_balance")))


def upsert_accounts(spark: SparkSession, accounts: DataFrame, updates: DataFrame, root: str,
                    namespace: str = "bank") -> DataFrame:
    """Merge a change batch into the stored account snapshot.

    The store keeps the starting snapshot and the merged change state (last
    insert-or-delete and last update per account).  A batch folds into the
    state with ``max``, so replays and late changes land correctly and a
    rerun of the same batch changes nothing.  The snapshot is derived from
    both and rewritten.
    """
    store = TableStore(spark, root, namespace)
    if not store.exists("accounts_base"):
        store.write("accounts_base", tables.conform(accounts, tables.ACCOUNTS))
    state = upkeep.change_state(updates)
    stored = store.read_current("account_change_state")
    if stored is not None:
        state = upkeep.merge_change_state(stored, state)
    store.write_next("account_change_state", state)
    snapshot = upkeep.snapshot_from_state(store.read("accounts_base"),
                                          store.read_current("account_change_state"))
    store.write("accounts", snapshot)
    return store.read("accounts")


def write_account_history(spark: SparkSession, accounts: DataFrame, updates: DataFrame,
                          root: str, namespace: str = "bank") -> DataFrame:
    """Bring the stored account history up to date with ``updates``.

    Changes already applied are kept in a log and skipped.  Only accounts with
    new changes, late ones included, get their history rebuilt, from the
    starting snapshot and all of their changes.  The log is extended last, so
    a run that stopped before is repeated with the same result.
    """
    store = TableStore(spark, root, namespace)
    if not store.exists("history_base"):
        store.write("history_base", tables.conform(accounts, tables.ACCOUNTS))
    changes = tables.conform(updates, tables.ACCOUNT_UPDATES)
    history = store.read_current("account_history")
    if store.exists("applied_changes"):
        applied = store.read("applied_changes")
        new = changes.join(applied.select("change_id"), "change_id", "left_anti")
    else:
        applied, new = changes.limit(0), changes
    work_dir(spark)
    new = new.dropDuplicates(["change_id"]).checkpoint()
    base = store.read("history_base")
    if history is None:
        store.write_next("account_history",
                         upkeep.account_state_history(base, applied.unionByName(new)))
    elif not new.isEmpty():
        touched = new.select("account_id").distinct()
        rebuilt = upkeep.account_state_history(
            base.join(touched, "account_id", "left_semi"),
            applied.join(touched, "account_id", "left_semi").unionByName(new))
        store.write_next("account_history", history.join(touched, "account_id", "left_anti")
                         .unionByName(rebuilt))
    store.write("applied_changes", new, mode="append")
    return store.read_current("account_history")


def cascade_delete_closures(spark: SparkSession, closures: DataFrame, c: DataFrame,
                            a: DataFrame, t: DataFrame, root: str,
                            namespace: str = "closed") -> DataFrame:
    """Write the surviving tables to a new namespace and report removed/kept rows."""
    counts = upkeep.cascade_delete_counts(closures, c, a, t).collect()  # three rows
    store = TableStore(spark, root, namespace)
    kept_c, kept_a, kept_t = upkeep.cascade_delete(closures, c, a, t)
    store.write("customers", kept_c)
    store.write("accounts", kept_a)
    store.write("transactions", kept_t)
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")


def refresh_activity_sketches(spark: SparkSession, a: DataFrame, t: DataFrame, root: str,
                              namespace: str = "activity") -> DataFrame:
    """Add transactions to the stored daily sketches of active customers.

    Only the new transactions ``t`` are read, not those of earlier loads.  A
    sketch takes each customer once, so rows may come again: as replays, or
    because a stopped load is repeated.
    """
    store = TableStore(spark, root, namespace)
    sketches = estimates.daily_activity_sketches(a, t)
    stored = store.read_current("daily_customers")
    if stored is not None:
        sketches = estimates.merge_activity_sketches(stored.unionByName(sketches))
    store.write_next("daily_customers", sketches)
    return store.read_current("daily_customers")


def _commit_log(store: TableStore, log: str) -> set[str]:
    if not store.exists(log):
        return set()
    return {r[0] for r in store.read(log).select("step").collect()}  # one row per step


def _commit(store: TableStore, log: str, step: str) -> None:
    store.write(log, store.spark.createDataFrame([(step,)], "step string"), mode="append")


def incremental_transaction_load(spark: SparkSession, source: DataFrame, root: str,
                                 batches: int = 4, namespace: str = "ledger") -> DataFrame:
    """Load ``source`` into the stored ledger batch by batch, new ids only.

    Batches cut the arrival order (transaction ids rise with arrival) into
    id ranges at approximate quantiles.  Each batch drops ids it repeats and
    ids already in the ledger, which alone keeps the ledger exact, and is then
    logged with its range, row count and id checksum.  A restart skips a
    logged batch only if all of these are unchanged, so rows that arrive
    later are always found.
    """
    store = TableStore(spark, root, namespace)
    rows = tables.conform(source, tables.TRANSACTIONS)
    cuts = sorted(set(rows.approxQuantile(
        "transaction_id", [i / batches for i in range(1, batches)], 0.001)))
    number = F.lit(0)
    for cut in cuts:
        number = number + F.coalesce(F.col("transaction_id") > cut, F.lit(False)).cast("int")
    contents = {r["batch"]: f"{r['n']}-{r['ids']}" for r in rows.groupBy(number.alias("batch")).agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("transaction_id").cast("decimal(20,0)")).alias("ids")).collect()}
    done = _commit_log(store, "ledger_commits")
    for batch_no, content in sorted(contents.items()):
        lo, hi = [None, *cuts][batch_no], [*cuts, None][batch_no]
        step = f"ids-{lo}-{hi}-{content}"
        if step in done:
            continue
        above = F.lit(True) if lo is None else F.col("transaction_id") > lo
        within = above if hi is None else above & (F.col("transaction_id") <= hi)
        batch = rows.filter(within).dropDuplicates(["transaction_id"])
        if store.exists("ledger"):
            stored = store.read("ledger").filter(within).select("transaction_id")  # skips files of other ids
            batch = batch.join(stored, "transaction_id", "left_anti")
        store.write("ledger", batch.checkpoint(eager=True), mode="append")
        _commit(store, "ledger_commits", step)
    return tables.conform(store.read("ledger"), tables.TRANSACTIONS)


def run_stages(spark: SparkSession, root: str, stages: list[tuple[str, callable]],
               namespace: str = "runs") -> DataFrame:
    """Run named stages in order, each committing once; resume at the first unfinished.

    A stage is a callable returning its result DataFrame; its row count is
    stored with the commit, so a resumed run reports the same rows.
    """
    store = TableStore(spark, root, namespace)
    results = {}
    if store.exists("stage_commits"):
        for r in store.read("stage_commits").collect():  # one row per stage
            results[r["stage_name"]] = r["result_rows"]
    for order, (name, stage) in enumerate(stages, start=1):
        if name in results:
            continue
        rows = stage().count()
        store.write("stage_commits", spark.createDataFrame(
            [(name, order, rows)], "stage_name string, stage_order int, result_rows bigint"),
            mode="append")
        results[name] = rows
    return store.read("stage_commits").select(
        "stage_name", F.col("stage_order").cast("int"), F.col("result_rows").cast("bigint"))


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new folder for one job run under the session's shared work folder."""
    import uuid
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def ingest_exports(spark: SparkSession, lines: DataFrame, city_pool: DataFrame,
                   customers: DataFrame, accounts: DataFrame, root: str,
                   namespace: str = "bank", transactions: DataFrame | None = None) -> DataFrame:
    """Ingest export lines: append loaded rows, write quarantined lines, return outcomes.

    Files already ingested (listed in the ingest log) are skipped.  Each run
    writes to partitions of its own, which a rerun after a stop replaces, and
    commits all of its files in one write at the end.  Ids that earlier runs
    loaded count as stored, like those of ``customers``, ``accounts`` and
    ``transactions``.
    """
    from ..operators import ingest
    store = TableStore(spark, root, namespace)
    run = 0
    known = {"customers": customers, "accounts": accounts, "transactions": transactions}
    if store.exists("ingest_commits"):
        committed = store.read("ingest_commits")
        run = committed.agg(F.max("ingest_run")).first()[0] + 1
        lines = lines.join(committed.select("export_file"), "export_file", "left_anti")
        for name, given in known.items():
            earlier = store.read_partitions(f"loaded_{name}", "run", list(range(run)))
            earlier = earlier.select(*[c for c in earlier.columns if c != "run"])
            known[name] = earlier if given is None else given.unionByName(
                earlier, allowMissingColumns=True)
    result = ingest.ingest_exports(lines, city_pool, *known.values())
    outcomes = result.outcomes.checkpoint(eager=True)
    for name, df in (("export_outcomes", outcomes),
                     ("quarantine_lines", outcomes.filter(F.col("outcome") == "quarantined")),
                     ("loaded_customers", result.customers), ("loaded_accounts", result.accounts),
                     ("loaded_transactions", result.transactions)):
        store.replace_partitions(name, df.withColumn("run", F.lit(run)).checkpoint(), "run")  # reads earlier runs
    files = outcomes.select("export_file").distinct()
    store.write("ingest_commits", files.withColumn("ingest_run", F.lit(run)), mode="append")
    return store.read("export_outcomes")


def generate_bank_dataset(spark: SparkSession, city_pool: DataFrame, root: str,
                          n_customers: int = 200, cap: int = 300, n_transactions: int = 1000,
                          now: str = "2027-01-01 00:00:00", seed: int = 42,
                          namespace: str = "synthetic", last: str = "transactions") -> dict[str, DataFrame]:
    """Write synthetic tables, from customers and accounts to transactions, up to ``last``.

    Returns the stored tables and, if all three are made, the two diagnostics on them.
    """
    from ..operators import reports, synthetic
    store = TableStore(spark, root, namespace)
    steps = {
        "customers": lambda: synthetic.generate_customers(spark, city_pool, n_customers, now, seed),
        "accounts": lambda: synthetic.generate_accounts(store.read("customers"), seed, cap),
        "transactions": lambda: synthetic.generate_transactions(
            spark, store.read("accounts"), n_transactions, now, seed)}
    made = {}
    for name, rows in steps.items():
        store.write(name, rows())
        made[name] = store.read(name)
        if name == last:
            break
    if len(made) == len(steps):
        made["city_region_counts"] = reports.city_region_counts(made["customers"])
        made["table_row_counts"] = reports.table_row_counts(
            made["customers"], made["accounts"], made["transactions"])
    return made


def churn_propensity_job(spark: SparkSession, a: DataFrame, t: DataFrame, root: str,
                         as_of="2027-01-01", horizon: int = 90, namespace: str = "models"
                         ) -> DataFrame:
    """Train the churn model, save it, and write and return the scores table."""
    from ..operators import models
    from pyspark.ml.functions import vector_to_array
    store = TableStore(spark, root, namespace)
    model, features = models.churn_propensity_model(a, t, as_of, horizon)
    model.write().overwrite().save(store.path("churn_model"))
    scores = model.transform(features).select(
        "account_id", vector_to_array("probability")[1].alias("churn_score"))
    store.write("churn_scores", scores)
    return store.read("churn_scores")
