"""Streaming jobs over arriving movement files: live balances and ingestion.

Re-sent copies are dropped by id in the stream's own state (RocksDB), so a
copy arriving however late adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registro.functions import fiscal_cutoff
from registro.plans.balances import DIFF, PLAIN, PLAIN_MESSAGES, account_error, movement_value
from registro.plans.ingest import classify_movements
from registro.sources.schemas import MOVIMENTI
from registro.sources.versions import Part, VersionedTable, newest
from registro.streaming.common import file_stream, run_available, use_rocksdb_state, version_sink

DAILY_SCHEMA = T.StructType([
    T.StructField("id_conto_corrente", T.LongType()), T.StructField("data_pagamento", T.DateType()),
    T.StructField("valore", T.DecimalType(38, 5)),
])


def stream_daily_net(movements: DataFrame, last_day: dt.date) -> DataFrame:
    """Streaming aggregate: net signed value per (account, payment day) of the bank movements seen.

    Copies are dropped by id in state; the aggregate is partial per task
    before its shuffle, so an account holding a large share of the movements
    reaches its state partition pre-reduced. No join happens in the stream.
    """
    counted = movements.dropDuplicates(["id"]).filter(
        PLAIN.by_bank() & F.col("data_pagamento").isNotNull() & (F.col("data_pagamento") <= F.lit(last_day)))
    return counted.groupBy("id_conto_corrente", "data_pagamento").agg(
        F.sum(movement_value(PLAIN)).cast(DIFF).alias("valore"))


def daily_totals(spark: SparkSession, root: str) -> VersionedTable:
    """What ``stream_account_balances`` publishes: the newest total of every account and day."""
    return VersionedTable(spark, f"{root}/daily", {"giorni": Part(DAILY_SCHEMA, newest("id_conto_corrente", "data_pagamento"))})


def balances_from_daily(accounts: DataFrame, daily: DataFrame, fiscal_year: int, as_of: dt.date) -> DataFrame:
    """Every account with its error, difference and balance from per-day totals (a batch join)."""
    err = account_error(fiscal_year, as_of, PLAIN_MESSAGES)
    tagged = accounts.select("id", "saldo_iniziale", "data_saldo_iniziale", err.alias("_err"))
    sums = (
        daily.join(tagged.filter(F.col("_err").isNull()).select(
            F.col("id").alias("id_conto_corrente"), F.col("data_saldo_iniziale").alias("_opening")),
            "id_conto_corrente")
        .filter(F.col("data_pagamento") >= F.col("_opening"))
        .groupBy(F.col("id_conto_corrente").alias("id")).agg(F.sum("valore").alias("_sum"))
    )
    diff = F.when(F.col("_err").isNull(), F.coalesce(F.col("_sum"), F.lit(0).cast(DIFF))).cast(DIFF)
    return tagged.join(sums, "id", "left").select(
        "id", "_err", diff.alias("_diff"), (F.col("saldo_iniziale") + diff).cast(DIFF).alias("_saldo"))


def stream_account_balances(
    spark: SparkSession, landing: str, accounts: DataFrame, root: str,
    fiscal_year: int = 2023, as_of: dt.date = dt.date(2024, 6, 15), max_files: int | None = None,
) -> DataFrame:
    """Consume the movement files landed so far, then return the current balances.

    The stream keeps per-(account, day) totals in state and publishes the
    totals each micro-batch changed; the balances are a batch join of the
    newest totals with the accounts, where adaptive execution sizes and splits
    the join. Progress and state live under ``root``; calling again after more
    files land continues from there without losing or double counting a movement.
    """
    use_rocksdb_state(spark)
    daily = stream_daily_net(file_stream(spark, landing, MOVIMENTI, max_files), fiscal_cutoff(fiscal_year, as_of))
    totals = daily_totals(spark, root)
    writer = daily.writeStream.outputMode("update").foreachBatch(version_sink(totals, "giorni"))
    run_available(writer, f"{root}/checkpoint", "account_balances")
    return balances_from_daily(accounts, totals.read("giorni"), fiscal_year, as_of)


CLEAN, QUARANTINE = "pulito", "quarantena"
INGESTED_SCHEMA = T.StructType(MOVIMENTI.fields + [
    T.StructField("motivo", T.StringType()), T.StructField("stato", T.StringType()),
    T.StructField("anno", T.IntegerType()), T.StructField("mese", T.IntegerType()),
])


def stream_movement_ingest(
    spark: SparkSession, landing: str, accounts: DataFrame, root: str, max_files: int | None = None,
    tasks_per_month: int = 4,
) -> DataFrame:
    """Ingest the movement files landed so far; return the clean rows.

    One streaming query de-duplicates and classifies each movement once and
    appends it to ``root/movimenti`` partitioned by ``stato`` (clean or
    quarantined), ``anno`` and ``mese``. The file sink's commit log makes the
    append exactly-once across restarts; ``ingested_movements`` reads either
    part back through that log. Rows are clustered on the partition columns
    (spread over ``tasks_per_month`` tasks per month by id) so each batch
    writes a few files per month, not one per month from every task.
    """
    use_rocksdb_state(spark)
    columns = MOVIMENTI.fieldNames()
    classified = classify_movements(file_stream(spark, landing, MOVIMENTI, max_files), accounts)
    out = classified.select(
        *columns, F.col("_motivo").alias("motivo"),
        F.when(F.col("_motivo").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("stato"),
        "anno", "mese",
    ).repartition("stato", "anno", "mese", F.pmod(F.xxhash64("id"), F.lit(tasks_per_month)))
    run_available(
        out.writeStream.format("parquet").outputMode("append").partitionBy("stato", "anno", "mese")
        .option("path", f"{root}/movimenti"),
        f"{root}/checkpoint", "movement_ingest",
    )
    return ingested_movements(spark, root).select(*columns, "anno", "mese")


def ingested_movements(spark: SparkSession, root: str, stato: str = CLEAN) -> DataFrame:
    """Clean (or quarantined, with ``motivo``) rows written by ``stream_movement_ingest``."""
    rows = spark.read.schema(INGESTED_SCHEMA).parquet(f"{root}/movimenti")
    return rows.filter(F.col("stato") == stato).drop("stato")
