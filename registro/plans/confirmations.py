"""Whole-month confirmation flags and per-document payment status.

A month-level confirmation is a ``conferme`` row with sequence number -1. The
flags are computed in one conditional aggregate over those rows and attached
to the report's keys with a left join, so a key with no confirmation reads
false, never NULL, and repeated confirmation rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.plans.activity import MONTH_KEY
from registro.sources.tables import read_table

WHOLE_MONTH = -1
# Confirmation kinds, compared exactly (case and spaces matter).
PAYMENT, ATTENDANCE, INVOICE = "PAGAMENTO", "PRESENZA", "FATTURA"


def month_confirmation_flags(conferme: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Per client-month, one boolean column per ``{column: kind}``: a whole-month row of that kind exists."""
    whole = conferme.filter(F.col("progressivo_nel_mese") == WHOLE_MONTH)
    return whole.groupBy(*MONTH_KEY).agg(
        *[F.bool_or(F.col("conferma") == F.lit(kind)).alias(name) for name, kind in kinds.items()]
    )


def flag_keys(keys: DataFrame, conferme: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """``keys`` with the month flags attached, false where no confirmation exists."""
    flags = month_confirmation_flags(conferme, kinds)
    joined = keys.select(*MONTH_KEY).distinct().join(flags, MONTH_KEY, "left")
    return joined.select(*MONTH_KEY, *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in kinds])


def month_payment_confirmed(keys: DataFrame, conferme: DataFrame) -> DataFrame:
    """For each client-month key: whether a whole-month payment confirmation exists."""
    return flag_keys(keys, conferme, {"confermato": PAYMENT})


def month_attendance_invoice_confirmed(keys: DataFrame, conferme: DataFrame) -> DataFrame:
    """For each client-month key: whole-month attendance and invoice confirmations."""
    return flag_keys(keys, conferme, {"confermato_presenza": ATTENDANCE, "confermato_fattura": INVOICE})


def invoice_payment_status(documents: DataFrame, conferme: DataFrame, anno: int, mese: int) -> DataFrame:
    """Payment flag per billing document (client, sequence number) of one month.

    Documents are left-joined to that month's confirmations with the same
    sequence number, only for numbers of 1 or more, without filtering the
    kind: each matching confirmation gives a row, flagged 1 when it is a payment.
    """
    conf = conferme.filter((F.col("anno") == anno) & (F.col("mese") == mese)).select(
        F.col("id_committente").alias("_c"), F.col("progressivo_nel_mese").alias("_p"), "conferma"
    )
    docs = documents.select("id_committente", "numero_in_cartella")
    cond = (
        (docs.id_committente == conf._c)
        & (docs.numero_in_cartella == conf._p)
        & (docs.numero_in_cartella >= 1)
    )
    return docs.join(conf, cond, "left").select(
        "id_committente",
        F.col("numero_in_cartella").alias("progressivo_nel_mese"),
        F.when(F.col("conferma") == PAYMENT, 1).otherwise(0).cast("int").alias("confermato"),
    )


def run_month_payment_confirmed(spark: SparkSession, base: str) -> DataFrame:
    return month_payment_confirmed(read_table(spark, base, "fatture_mensili"), read_table(spark, base, "conferme"))


def run_month_attendance_invoice_confirmed(spark: SparkSession, base: str) -> DataFrame:
    return month_attendance_invoice_confirmed(
        read_table(spark, base, "fatture_mensili"), read_table(spark, base, "conferme")
    )


# --- reference SQL (DuckDB) -------------------------------------------------

MONTH_PAYMENT_CONFIRMED_SQL = """
SELECT k.id_committente, k.anno, k.mese,
       EXISTS (SELECT 1 FROM conferme c WHERE c.id_committente = k.id_committente AND c.anno = k.anno
               AND c.mese = k.mese AND c.conferma = 'PAGAMENTO' AND c.progressivo_nel_mese = -1) AS confermato
FROM (SELECT DISTINCT id_committente, anno, mese FROM fatture_mensili) k
"""

MONTH_ATTENDANCE_INVOICE_CONFIRMED_SQL = """
SELECT k.id_committente, k.anno, k.mese,
       EXISTS (SELECT 1 FROM conferme c WHERE c.id_committente = k.id_committente AND c.anno = k.anno
               AND c.mese = k.mese AND c.conferma = 'PRESENZA' AND c.progressivo_nel_mese = -1) AS confermato_presenza,
       EXISTS (SELECT 1 FROM conferme c WHERE c.id_committente = k.id_committente AND c.anno = k.anno
               AND c.mese = k.mese AND c.conferma = 'FATTURA' AND c.progressivo_nel_mese = -1) AS confermato_fattura
FROM (SELECT DISTINCT id_committente, anno, mese FROM fatture_mensili) k
"""
