"""Each report with a plain-SQL statement matches DuckDB on that statement.

Where the statement ends in an ORDER BY, the row order must match too.
"""

import re

import pytest

from ledgerlens.operators import reference_sql, reference_sql_names
from ledgerlens.plans import jobs

from .compare import duck, rows_of_duck, rows_of_spark, same_multiset
from .conftest import scale_dir


def is_ordered(sql: str) -> bool:
    return re.search(r"\bORDER BY [^()]*$", sql.strip()) is not None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    root = scale_dir(folder)
    sql = reference_sql(name)
    df = getattr(jobs, name)(spark, root)
    columns, expected = rows_of_duck(duck(root), sql)
    assert df.columns == columns
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    assert same_multiset(got, expected)
    if is_ordered(sql):
        assert got == expected
