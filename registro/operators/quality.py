"""Data-quality operators: repeated rows, repeated keys and dangling references.

All of them are single aggregations (with map-side partial aggregation), so a
hot key is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registro.sources.sizes import tasks_for

TASK_BYTES = 8 << 20  # stored data that one task sorts; several times as much in memory


def clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` hash-partitioned and sorted on ``keys``.

    A sort-based aggregate on the same keys (de-duplication or per-key
    comparison of whole rows, whose text columns keep it off the hash path)
    then needs no further shuffle or sort: whole rows move once. The number of
    partitions follows the size of the table, so a task's memory does not.
    """
    tasks = tasks_for(df, TASK_BYTES)
    dealt = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return dealt.sortWithinPartitions(*keys)


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; for copies that are equal in every column, which one is immaterial."""
    return clustered(df, [key]).dropDuplicates([key])


def all_equal(cols: Sequence[str]) -> Column:
    """Aggregate: true when every row of the group is equal on ``cols``, NULL equal to NULL.

    The smallest and largest row of the group coincide exactly when all rows do.
    """
    row = F.struct(*[F.col(c) for c in cols])
    return F.min(row).eqNullSafe(F.max(row))


def repeated_rows(df: DataFrame, count_name: str = "copie") -> DataFrame:
    """Each distinct row occurring two or more times, with its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) >= 2)


def repeated_keys(df: DataFrame, key: Sequence[str], compare: Sequence[str], count_name: str,
                  same_name: str, negate: bool = False) -> DataFrame:
    """Each key carried by two or more rows, with the row count and whether the rows agree on ``compare``."""
    same = all_equal(compare)
    return (
        clustered(df, key).groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_name), (~same if negate else same).alias(same_name))
        .filter(F.col(count_name) >= 2)
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """One row: child rows (repeats included) whose non-NULL ``column`` has no parent, and distinct such values.

    Child values are counted per value first, so the anti join moves one row
    per distinct value however skewed the reference is.
    """
    per_value = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    parents = parent.select(F.col(parent_column).alias("_v"))
    missing = per_value.join(parents, "_v", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("righe_orfane"),
        F.count(F.lit(1)).alias("chiavi_orfane"),
    ).select(F.lit(name).alias("relazione"), "righe_orfane", "chiavi_orfane")
