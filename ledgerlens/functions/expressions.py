"""Column expressions shared by the reports.

Money stays decimal end to end.  Ratios divide decimals with ``try_divide``
(NULL instead of an error on a zero divisor) and round half away from zero to
two places, which is what the reports publish.  Counts are cast to decimal
before a percentage is taken, so 23 of 160 gives 14.38 rather than the 14.37
that double arithmetic produces.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATIO = T.DecimalType(38, 2)
SUM = T.DecimalType(25, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def month_of(ts: str | Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def quarter_of(ts: str | Column) -> Column:
    """Calendar quarter of a timestamp as 'yyyy-Qn'."""
    c = col(ts)
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def as_date(value) -> Column:
    """A date literal from a ``date``, ``datetime`` or 'yyyy-MM-dd' string."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def days_since(ts: str | Column, as_of) -> Column:
    """Calendar days from the day of ``ts`` to ``as_of``; time of day ignored."""
    return F.datediff(as_date(as_of), F.to_date(col(ts)))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places.

    The whole hundredths and the remainder are exact, so the result is rounded
    only once.  A zero or NULL divisor gives NULL.
    """
    n, d = col(numerator), col(denominator)
    hundredths, size = F.abs(n) * F.lit(100).cast(T.DecimalType(3, 0)), F.abs(d)
    rest = F.try_mod(hundredths, size)
    whole = F.round(F.try_divide(hundredths - rest, size), 0) + F.when(rest * 2 >= size, 1).otherwise(0)
    sign = F.when((n < 0) != (d < 0), -1).otherwise(1)
    return (sign * whole.cast(T.DecimalType(35, 0)) * F.lit(Decimal("0.01"))).cast(RATIO)


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """``100 * numerator / denominator``, rounded like :func:`ratio`."""
    n = col(numerator)
    return ratio(n * F.lit(100).cast(T.DecimalType(3, 0)), denominator)


def as_decimal(c: str | Column) -> Column:
    """An integer count as an exact decimal, for ratios of counts."""
    return col(c).cast(T.DecimalType(20, 0))


def money_sum(c: str | Column, when: Column | None = None) -> Column:
    """Exact sum of a money column (optionally of the rows where ``when``)."""
    value = col(c) if when is None else F.when(when, col(c))
    return F.sum(value).cast(SUM)


def zero_if_null(c: str | Column) -> Column:
    """Coalesce a money sum to 0.00 and keep its decimal type."""
    return F.coalesce(col(c), F.lit(0).cast(SUM)).cast(SUM)
