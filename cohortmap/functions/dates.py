"""Date expressions: the report date and whole-year ages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_date(value: _dt.date | str | None = None) -> Column:
    """The report date as a literal; today's date when ``value`` is None.

    The date is fixed once per query so every row sees the same value.
    """
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def year_diff(start: Column, end: Column) -> Column:
    """Calendar-year boundaries crossed between ``start`` and ``end``."""
    return F.year(end) - F.year(start)


def add_years(date: Column, n: Column) -> Column:
    """``date`` plus ``n`` years; 29 February falls back to 28 February in common years."""
    return F.add_months(date, n * 12)


def age_in_years(birth: Column, as_of: Column) -> Column:
    """Completed years on ``as_of``: the year difference, less one while the birthday is ahead.

    Someone born on 29 February has the birthday on 28 February in common years.
    Births after ``as_of`` give negative ages; a NULL birth gives NULL.
    """
    birth = birth.cast("date")
    n = year_diff(birth, as_of)
    return (n - F.when(add_years(birth, n) > as_of, 1).otherwise(0)).cast("int")
