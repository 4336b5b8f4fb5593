"""Projections and optional filters, as composable DataFrame transformations.

Each filter is a plain Column predicate, so Catalyst pushes it to the Parquet
scan. Optional filters take a parameter mapping: a key that is absent adds no
filter, while a key present with value None matches nothing (SQL ``= NULL``).
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registro.functions import instant


def project(df: DataFrame, fields: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """The listed columns in order, or all columns; ``exclude`` applies only to a field list."""
    if fields is None:
        return df
    return df.select(*[f for f in fields if f not in set(exclude)])


def eq(col: str, value) -> Column:
    """Equality; a None value matches nothing, as NULL equals nothing."""
    if value is None:
        return F.lit(False)
    return F.col(col) == F.lit(value)


def eq_if_present(params: Mapping, key: str, col: str | None = None) -> Column | None:
    """Equality on ``col`` when ``key`` is in ``params`` (even with value None), else no filter."""
    if key not in params:
        return None
    return eq(col or key, params[key])


def matches(col: str, pattern: str | None) -> Column:
    """Case-insensitive SQL LIKE; the pattern is used as given, no ``%`` added."""
    if pattern is None:
        return F.lit(False)
    return F.col(col).ilike(pattern)


def contains_any(params: Mapping, key: str, *cols: str) -> Column | None:
    """Optional OR of case-insensitive LIKE over ``cols``; a NULL column does not match."""
    if key not in params:
        return None
    pattern = params[key]
    return reduce(lambda a, b: a | b, [F.coalesce(matches(c, pattern), F.lit(False)) for c in cols])


def year_eq(col: str, year: int) -> Column:
    """The date falls in ``year``, written as a half-open range so it reaches the scan."""
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1)))


def gt(col: str, value) -> Column:
    return F.col(col) > F.lit(value)


def lt(col: str, value) -> Column:
    return F.col(col) < F.lit(value)


def gte(col: str, value) -> Column:
    return F.col(col) >= F.lit(value)


def created_after(params: Mapping, key: str = "created_after", col: str = "created_at") -> Column | None:
    """Optional inclusive lower bound on an instant column."""
    if params.get(key) is None:
        return None
    return F.col(col) >= instant(params[key])


def since(col: str, now: dt.datetime, last: dt.timedelta | None = None, this: str | None = None,
          months: int | None = None) -> Column:
    """Rows at or after ``now - last``, of the last ``months``, or since the start of now's day, week, month or year.

    There is no upper bound: rows after ``now`` match too. Weeks start on Monday.
    """
    if last is not None:
        return F.col(col) >= instant(now - last)
    if months is not None:
        return F.col(col) >= instant(months_before(now, months))
    return F.col(col) >= instant(period_start(now, this))


def months_before(now: dt.datetime, months: int) -> dt.datetime:
    """The same day and time ``months`` calendar months earlier; a day that month lacks becomes its last one."""
    year, month = divmod(now.year * 12 + now.month - 1 - months, 12)
    return now.replace(year=year, month=month + 1, day=min(now.day, calendar.monthrange(year, month + 1)[1]))


def period_start(now: dt.datetime, this: str) -> dt.datetime:
    """Start of ``now``'s day, Monday-based week, month or year (``now`` in UTC)."""
    day = now.replace(hour=0, minute=0, second=0, microsecond=0)
    starts = {
        "day": day,
        "week": day - dt.timedelta(days=day.weekday()),
        "month": day.replace(day=1),
        "year": day.replace(month=1, day=1),
    }
    return starts[this]


def active_during(start: str, end: str, lo, hi) -> Column:
    """Closed-interval overlap of [start, end] with [lo, hi]; NULL bounds never overlap."""
    return (F.col(start) <= F.lit(hi)) & (F.col(end) >= F.lit(lo))


def where_all(df: DataFrame, *conds: Column | None) -> DataFrame:
    """``df`` filtered by every condition given (None conditions are skipped)."""
    present = [c for c in conds if c is not None]
    return df if not present else df.filter(reduce(lambda a, b: a & b, present))
