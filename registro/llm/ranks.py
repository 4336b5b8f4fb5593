"""Running totals over a whole table without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 10_000


def uniform(*columns: Column | str) -> Column:
    """A repeatable number in [0, 1) drawn from the hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def running_total(df: DataFrame, group: str, spread: str, weight: str, name: str, ties: tuple[str, ...] = (), cell_rows: int = CELL_ROWS) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of the same ``group`` that come before, by ``spread``.

    ``spread`` lies in [0, 1) and is about evenly spread within a group, so that equal cells
    of it hold about ``cell_rows`` rows each in the largest case. Cells are summed first; then
    each row adds what lies before it in its own cell. ``df`` is read three times: pass a
    written table. Rows that tie in ``spread`` and ``ties`` get their places in any order.
    """
    cells = max(1, df.count() // cell_rows)
    df = df.withColumn("_cell", F.floor(F.col(spread) * cells))
    order = Window.partitionBy("_group").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(F.col(group).alias("_group"), "_cell").agg(F.sum(weight).alias("_sum"))
    totals = totals.select("_group", F.col("_cell").alias("_at"), F.coalesce(F.sum("_sum").over(order), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_cell").orderBy(spread, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_at")))
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .drop("_group", "_cell", "_at", "_before")
    )
