"""Scalar column expressions: rule ladders, NULL defaults, dates and bounds.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_error(rules: Sequence[tuple[Column, str]]) -> Column:
    """Message of the first rule whose condition holds, else NULL.

    A condition that evaluates to NULL does not hold, so a rule never fires on
    missing data unless it tests for it explicitly.
    """
    expr = None
    for cond, message in rules:
        expr = F.when(cond, F.lit(message)) if expr is None else expr.when(cond, F.lit(message))
    return expr if expr is not None else F.lit(None).cast("string")


def zero_if_null(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """``col`` with NULL read as zero, keeping ``col``'s type when given."""
    col = F.col(col) if isinstance(col, str) else col
    zero = F.lit(0) if dtype is None else F.lit(0).cast(dtype)
    return F.coalesce(col, zero)


def fiscal_cutoff(fiscal_year: int, as_of: dt.date) -> dt.date:
    """Last day counted for a fiscal year: ``as_of`` for the current or a later
    year, otherwise 31 December of that year."""
    return as_of if fiscal_year >= as_of.year else dt.date(fiscal_year, 12, 31)


def month_first_day(anno: Column | str, mese: Column | str) -> Column:
    anno = F.col(anno) if isinstance(anno, str) else anno
    mese = F.col(mese) if isinstance(mese, str) else mese
    return F.make_date(anno, mese, F.lit(1))


def month_last_day(anno: Column | str, mese: Column | str) -> Column:
    return F.last_day(month_first_day(anno, mese))


def instant(value: dt.datetime) -> Column:
    """A timestamp literal; a naive ``value`` is read as UTC, whatever the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast(T.TimestampType())


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    col = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_text(col: Column | str, session_zone: str) -> Column:
    """An instant as UTC wall-clock text (fraction only when not zero), whatever the session zone."""
    col = F.col(col) if isinstance(col, str) else col
    wall = F.convert_timezone(F.lit(session_zone), F.lit("UTC"), col.cast("timestamp_ntz"))
    return wall.cast("string")


def utc_instant(wall_clock: Column | str, session_zone: str) -> Column:
    """A zone-less timestamp (UTC wall clock) as an instant, whatever the session zone."""
    col = F.col(wall_clock) if isinstance(wall_clock, str) else wall_clock
    return F.convert_timezone(F.lit("UTC"), F.lit(session_zone), col).cast("timestamp")


def greatest_strict(*cols: Column) -> Column:
    """Largest value, or NULL when any argument is NULL (Spark's skips NULLs)."""
    guard = None
    for c in cols:
        guard = c.isNotNull() if guard is None else guard & c.isNotNull()
    return F.when(guard, F.greatest(*cols))


def least_strict(*cols: Column) -> Column:
    """Smallest value, or NULL when any argument is NULL (Spark's skips NULLs)."""
    guard = None
    for c in cols:
        guard = c.isNotNull() if guard is None else guard & c.isNotNull()
    return F.when(guard, F.least(*cols))


def month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Every (year, month) from ``first`` to ``last`` inclusive."""
    out = []
    y, m = first
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
