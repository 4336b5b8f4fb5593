"""Movement ingestion: raw movement files into a clean, month-partitioned table.

Re-sent copies (same id) are dropped; rows whose account is unknown or whose
payment date is missing go to quarantine partitions with their reason (unknown
account checked first). Clean rows are written partitioned by payment year
and month.

The account check is a left join to the distinct account ids: Spark
broadcasts the ids when they are small and otherwise sort-merges, with
adaptive execution splitting the partition of an account that holds a large
share of all movements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.operators.quality import dedupe
from registro.session import work_path
from registro.sources.sinks import write_and_read
from registro.sources.tables import read_table

UNKNOWN_ACCOUNT = "conto sconosciuto"
MISSING_DATE = "data mancante"


def classify_movements(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """De-duplicated movements with ``anno``, ``mese`` and ``_motivo`` (NULL for clean rows)."""
    known = accounts.select(F.col("id").alias("id_conto_corrente")).distinct().withColumn("_known", F.lit(True))
    # A stream keeps the ids it has seen in its state; a batch clusters by id
    # so whole rows are shuffled and sorted once.
    rows = movements.dropDuplicates(["id"]) if movements.isStreaming else dedupe(movements, "id")
    tagged = rows.join(known, "id_conto_corrente", "left")
    reason: Column = (
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN_ACCOUNT))
        .when(F.col("data_pagamento").isNull(), F.lit(MISSING_DATE))
    )
    return tagged.select(
        *movements.columns,
        F.year("data_pagamento").alias("anno"),
        F.month("data_pagamento").alias("mese"),
        reason.alias("_motivo"),
    )


def ingest_movements(spark: SparkSession, movements: DataFrame, accounts: DataFrame,
                     path: str) -> DataFrame:
    """Write all movements to a new folder in one pass; return the clean ones.

    The table is partitioned by ``stato`` (``clean`` or ``quarantine``), anno and mese.
    Each run writes its own folder, so an id whose date or account was corrected since
    the last run is in one place only.
    """
    classified = classify_movements(movements, accounts)
    stato = F.when(F.col("_motivo").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    rows = classified.select(*movements.columns, F.col("_motivo").alias("motivo"), stato.alias("stato"), "anno", "mese")
    stored = write_and_read(spark, rows, path, ["stato", "anno", "mese"])
    return stored.filter("stato = 'clean'").select(*movements.columns, "anno", "mese")


def run_ingest_movements(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return ingest_movements(spark, read_table(spark, base, "movimenti"), read_table(spark, base, "conti_correnti"),
                            out or work_path(spark, "movements"))


INGEST_MOVEMENTS_SQL = """
SELECT DISTINCT m.*, year(m.data_pagamento)::INTEGER AS anno, month(m.data_pagamento)::INTEGER AS mese
FROM movimenti m
WHERE m.data_pagamento IS NOT NULL AND m.id_conto_corrente IN (SELECT id FROM conti_correnti)
"""
