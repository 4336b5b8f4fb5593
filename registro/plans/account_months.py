"""Stored totals per bank account and month, kept current by later loads.

A load brings new movements and corrected ones; a correction replaces the movement with its id.
The store keeps, besides the totals, where each movement was counted and with what value. So a
load is compared with the movements of its own ids only, and what it adds to or takes from a
month is a difference that is published beside the earlier totals. Months that a load leaves
alone are neither read nor written.

Both parts are versioned tables (``registro.sources.versions``): a load counts as a whole or not at
all, however its job ends, and taking in the same load again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registro.operators.quality import dedupe
from registro.plans.balances import DIFF, PLAIN, MovementEncoding, movement_value
from registro.session import work_path
from registro.sources.sinks import write_and_read
from registro.sources.versions import Part, VersionedTable, combined, newest

# Ids that share a folder of stored movements: a load reads the folders of its own ids.
IDS_PER_FOLDER = 1 << 24

MONTH = ["anno", "mese"]
PLACE = ["id_conto_corrente", *MONTH]
MOVEMENTS = Part(T.StructType([
    T.StructField("id", T.LongType()), T.StructField("id_conto_corrente", T.LongType()), T.StructField("anno", T.IntegerType()),
    T.StructField("mese", T.IntegerType()), T.StructField("valore", DIFF), T.StructField("gruppo", T.LongType()),
]), newest("id", "gruppo"), ("gruppo",))
TOTALS = Part(T.StructType([
    T.StructField("id_conto_corrente", T.LongType()), T.StructField("anno", T.IntegerType()), T.StructField("mese", T.IntegerType()),
    T.StructField("netto", DIFF), T.StructField("n", T.LongType()),
]), combined(*PLACE), tuple(MONTH))


def month_store(spark: SparkSession, root: str) -> VersionedTable:
    """The store below ``root``; it may not exist yet."""
    return VersionedTable(spark, root, {"movimenti": MOVEMENTS, "mesi": TOTALS})


def account_months(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """The stored totals: account, year, month, ``netto`` and ``n`` (counted movements), for months that have any.

    ``where`` may name account, year and month.
    """
    return month_store(spark, root).read("mesi", where).filter(F.col("n") != 0)


def counted_movements(movements: DataFrame, encoding: MovementEncoding = PLAIN) -> DataFrame:
    """Each movement once, with the month it counts in and its signed value; both missing if it doesn't count."""
    counts = F.coalesce(encoding.by_bank() & F.col("data_pagamento").isNotNull(), F.lit(False))
    rows = movements.select(
        "id", F.when(counts, F.col("id_conto_corrente")).alias("id_conto_corrente"),
        F.when(counts, F.year("data_pagamento")).alias("anno"), F.when(counts, F.month("data_pagamento")).alias("mese"),
        F.when(counts, movement_value(encoding)).cast(DIFF).alias("valore"), F.expr(f"id div {IDS_PER_FOLDER}").alias("gruppo"))
    return dedupe(rows, "id")


def _folders_of(folder: Column, rows: DataFrame) -> Column:
    """Whether a row lies in one of the few folders that ``rows`` touch, as a plain list that prunes the others."""
    return folder.isin([row[0] for row in rows.select(folder).distinct().collect()])


def take_in(spark: SparkSession, movements: DataFrame, root: str) -> DataFrame:
    """Take a load of new and corrected movements into the store, and report every month it restates.

    One row per account and month in which a movement of the load now counts, or no longer
    counts after a correction: its total and number of movements before and after. Movements
    that the store already holds as they are restate nothing. Copies of one id within a load are
    taken to be equal.
    """
    store = month_store(spark, root)
    load = write_and_read(spark, counted_movements(movements), work_path(spark, "load"))
    known = store.read("movimenti", _folders_of(F.col("gruppo"), load))
    place = ["id_conto_corrente", *MONTH, "valore"]
    joined = load.join(known.select("id", F.struct(*place).alias("prima")), "id", "left")
    news = joined.filter(F.col("prima").isNull() | ~F.col("prima").eqNullSafe(F.struct(*place)))
    news = write_and_read(spark, news, work_path(spark, "changed-movements"))

    def counted(row: str, sign: int) -> DataFrame:
        rows = news.select(*[F.col(f"{row}{c}").alias(c) for c in place]).filter(F.col("anno").isNotNull())
        return rows.select(*PLACE, (F.col("valore") * sign).cast(DIFF).alias("netto"), F.lit(sign).cast("long").alias("n"))

    change = counted("", 1).unionByName(counted("prima.", -1)).groupBy(*PLACE).agg(F.sum("netto").cast(DIFF).alias("netto"), F.sum("n").alias("n"))
    change = write_and_read(spark, change, work_path(spark, "changed-months"))
    before = store.read("mesi", _folders_of(F.col("anno") * 12 + F.col("mese"), change))
    if not news.isEmpty():
        store.publish({"movimenti": news.drop("prima"), "mesi": change})

    # Both sides have one row for each account and month, so sums stand in for a join that would lose missing accounts.
    both = before.withColumn("_new", F.lit(0)).unionByName(change.withColumn("_new", F.lit(1)))
    old = F.col("_new") == 0
    totals = both.groupBy(*PLACE).agg(
        F.sum(F.when(old, F.col("netto"))).alias("netto_prima"), F.sum("netto").alias("netto_dopo"),
        F.sum(F.when(old, F.col("n"))).alias("n_prima"), F.sum("n").alias("n_dopo"), F.max("_new").alias("_new"))
    return totals.filter("_new = 1").select(
        *PLACE, *[F.coalesce(F.col(c), F.lit(0)).cast(DIFF).alias(c) for c in ("netto_prima", "netto_dopo")],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_prima", "n_dopo")])
