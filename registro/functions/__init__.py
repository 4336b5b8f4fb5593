"""Column expressions shared by the reports."""

from registro.functions.core import (
    first_error,
    fiscal_cutoff,
    greatest_strict,
    instant,
    least_strict,
    month_first_day,
    month_last_day,
    month_range,
    utc_date,
    utc_instant,
    utc_text,
    zero_if_null,
)

__all__ = [
    "first_error",
    "fiscal_cutoff",
    "greatest_strict",
    "instant",
    "least_strict",
    "month_first_day",
    "month_last_day",
    "month_range",
    "utc_date",
    "utc_instant",
    "utc_text",
    "zero_if_null",
]
