"""Calendars derived from the data: padded months and Monday-to-Friday work weeks.

Everything is built from a one-row bounds frame with ``sequence`` and
``explode``, so the calendar's size follows the date span, never the row
count, and no join against a generated range is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registro.functions import greatest_strict, least_strict

MONTH = "mese"
WEEK = "settimana lavorativa"

# Italian month names, January to December, full and short.
MONTH_NAMES = ("gennaio", "febbraio", "marzo", "aprile", "maggio", "giugno",
               "luglio", "agosto", "settembre", "ottobre", "novembre", "dicembre")
MONTH_SHORT = ("gen", "feb", "mar", "apr", "mag", "giu", "lug", "ago", "set", "ott", "nov", "dic")


def date_bounds(df: DataFrame, *cols: Column) -> DataFrame:
    """One row: ``lo`` the earliest and ``hi`` the latest over the date columns.

    NULL when any column has no value at all, as SQL's GREATEST and LEAST give
    NULL when one argument is NULL.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
    row = df.agg(*aggs)
    return row.select(
        least_strict(*[F.col(f"_min{i}") for i in range(len(cols))]).alias("lo"),
        greatest_strict(*[F.col(f"_max{i}") for i in range(len(cols))]).alias("hi"),
    )


def _padded_months(pad: int) -> tuple[Column, Column]:
    first = F.add_months(F.trunc("lo", "month"), -pad)
    last = F.add_months(F.trunc("hi", "month"), pad)
    return first, last


def month_spine(bounds: DataFrame, pad: int = 1) -> DataFrame:
    """Every month from ``pad`` before lo's month to ``pad`` after hi's: data_inizio, data_fine."""
    first, last = _padded_months(pad)
    return (
        bounds.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull())
        .select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("data_inizio"))
        .select(F.lit(MONTH).alias("livello_dettaglio"), "data_inizio", F.last_day("data_inizio").alias("data_fine"))
    )


def workweek_spine(bounds: DataFrame, pad: int = 1) -> DataFrame:
    """Monday-to-Friday weeks, from the last Monday of the first padded month to the
    first Monday of the last padded month, inclusive."""
    first, last = _padded_months(pad)
    first_end = F.last_day(first)
    last_monday_first = F.date_sub(first_end, F.weekday(first_end))
    first_monday_last = F.date_add(last, F.pmod(F.lit(7) - F.weekday(last), F.lit(7)))
    return (
        bounds.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull())
        .select(F.explode(F.sequence(last_monday_first, first_monday_last, F.expr("INTERVAL 7 DAYS")))
                .alias("data_inizio"))
        .select(F.lit(WEEK).alias("livello_dettaglio"), "data_inizio", F.date_add("data_inizio", 4).alias("data_fine"))
    )


def periods(bounds: DataFrame, pad: int = 1) -> DataFrame:
    """Months and work weeks together, tagged by ``livello_dettaglio``."""
    return month_spine(bounds, pad).unionByName(workweek_spine(bounds, pad))


def _names(names: tuple[str, ...], month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), month)


def label_periods(p: DataFrame) -> DataFrame:
    """Adds nome_mese, tra_mesi (a week crossing months) and the Italian label ``etichetta``."""
    is_month = F.col("livello_dettaglio") == MONTH
    crosses = F.month("data_inizio") != F.month("data_fine")
    week_label = F.concat(
        F.dayofmonth("data_inizio").cast("string"), F.lit("-"), F.dayofmonth("data_fine").cast("string"),
        F.lit(" "), _names(MONTH_SHORT, F.month("data_inizio")),
        F.when(crosses, F.concat(F.lit("/"), _names(MONTH_SHORT, F.month("data_fine")))).otherwise(F.lit("")),
    )
    nome = F.when(is_month, _names(MONTH_NAMES, F.month("data_inizio")))
    return p.select(
        "*",
        nome.alias("nome_mese"),
        F.when(~is_month, crosses).alias("tra_mesi"),
        F.when(~is_month, week_label).alias("etichetta_settimana"),
        F.coalesce(nome, F.when(~is_month, week_label)).alias("etichetta"),
    )


def period_days(p: DataFrame) -> DataFrame:
    """Each period exploded into its days, for an equi join of daily facts to periods."""
    return p.select("livello_dettaglio", "data_inizio", "data_fine",
                    F.explode(F.sequence("data_inizio", "data_fine")).alias("giorno"))
