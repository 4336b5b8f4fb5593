"""Row lookups and batch mutations that return a new snapshot of a table.

Parquet tables are immutable here: an insert appends files, while update,
delete and merge compute the new snapshot as a join and write it to a new
folder. Change sets with a repeated key are rejected inside the plan, by an
aggregate that raises, rather than by collecting the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.operators.filters import eq, project


def lookup(df: DataFrame, by: str, value, fields: Sequence[str] | None = None,
           exclude: Sequence[str] = (), limit: int | None = None, only_one: bool = False) -> DataFrame:
    """Rows whose ``by`` column equals ``value`` (None matches nothing), projected to ``fields`` without ``exclude``.

    ``only_one`` keeps at most one row and overrides ``limit``.
    """
    rows = project(df.filter(eq(by, value)), fields, exclude)
    if only_one:
        return rows.limit(1)
    return rows.limit(limit) if limit is not None else rows


def conform(rows: DataFrame, like: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the columns and types of ``like``: absent or excluded columns NULL."""
    have = set(rows.columns) - set(exclude)
    return rows.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in like.schema.fields
    ])


def insert_rows(table: DataFrame, rows: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """The table with ``rows`` appended; columns they do not supply, or that are excluded, are NULL."""
    return table.unionByName(conform(rows, table, exclude))


def append_rows(spark: SparkSession, path: str, like: DataFrame, rows: DataFrame,
                exclude: Sequence[str] = ()) -> DataFrame:
    """Append ``rows`` to the stored Parquet table at ``path`` and return the table read back.

    Only the batch is written; the stored rows are neither reread nor rewritten.
    """
    conform(rows, like, exclude).write.mode("append").parquet(path)
    return spark.read.schema(like.schema).parquet(path)


def unique_keys(changes: DataFrame, key: str) -> DataFrame:
    """``changes`` unchanged, failing the job if a key occurs twice."""
    guard = changes.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(
        F.when(F.col("_n") > 1, F.raise_error(F.concat(
            F.lit("change set repeats key "), F.col(key).cast("string")))).otherwise(F.lit(False))
    )
    return changes.join(guard.select(key), key, "left_anti")


def update_rows(table: DataFrame, changes: DataFrame, key: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Set the columns supplied by ``changes`` on every row with the key; the key is never set.

    A change may assign NULL. Rows without a change, and changes for absent
    keys, leave the table as it was.
    """
    settable = [c for c in changes.columns if c != key and c not in set(exclude) and c in table.columns]
    marked = unique_keys(changes, key).select(
        F.col(key), F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in settable]
    )
    joined = table.join(marked, key, "left")

    def value(c: str) -> Column:
        if c in settable:
            return F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    return joined.select(*[value(c) for c in table.columns])


def delete_rows(table: DataFrame, keys: DataFrame, key: str, keys_column: str | None = None) -> DataFrame:
    """The table without every row whose ``key`` is among ``keys``; NULL keys are kept."""
    doomed = keys.select(F.col(keys_column or key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return table.join(doomed, key, "left_anti").select(*table.columns)


def merge_rows(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert: a change whose key exists replaces that row entirely; others are inserted."""
    checked = conform(unique_keys(changes, key), table)
    return table.join(checked.select(key), key, "left_anti").select(*table.columns).unionByName(checked)


def write_snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a new snapshot to ``path`` (a new folder) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
