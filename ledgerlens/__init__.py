"""ledgerlens: retail-banking analytics as composable PySpark DataFrame jobs.

The package turns a customer master, an account snapshot and a transaction
ledger into spending, growth, segmentation, churn and executive KPI reports,
and carries the batch and streaming jobs that load, clean and maintain those
tables.  Every report is a plain function from DataFrames to a DataFrame, so
Catalyst sees one logical plan per report and can push filters into the
Parquet scans, prune columns and pick join strategies at run time.

Layout:

* ``sources``    - canonical schemas, table loading, CSV export parsing.
* ``functions``  - shared column expressions, per-account rollups and
                   distributed ranking.
* ``operators``  - the reports, quality checks, estimators and models.
* ``plans``      - jobs that write tables: loads, merges, deletes, runs.
* ``streaming``  - Structured Streaming versions of the feed jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
