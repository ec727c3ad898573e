"""Reports, checks, estimators and models over the bank tables.

Beside the modules lie ``<report>.sql`` files: plain SQL over the stored
tables (``bank_customers``, ``bank_accounts``, ``bank_transactions``, ...)
that states what each report returns in the simplest join-then-group form.
The test suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    """Reports that come with a plain-SQL statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The plain-SQL statement of report ``name``."""
    return (_HERE / f"{name}.sql").read_text()
