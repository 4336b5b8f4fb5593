"""Data-quality reports over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from registro.operators.quality import orphans, repeated_keys, repeated_rows
from registro.plans.activity import MONTH_KEY
from registro.sources.tables import read_table

# Child column, parent table and parent column of every reference checked.
REFERENCES = (
    ("movimenti", "id_conto_corrente", "conti_correnti", "id"),
    ("employee", "id_committente", "contracts", "id"),
    ("fatture_mensili", "id_committente", "contracts", "id"),
    ("conferme_mensili", "id_committente", "contracts", "id"),
    ("conferme", "id_committente", "contracts", "id"),
    ("recupero_crediti", "id_committente", "contracts", "id"),
    ("paghe", "id_dipendente", "employee", "id"),
    ("contracts", "provincia_sede_legale_appaltante", "province", "sigla"),
)


def duplicate_movements(movements: DataFrame) -> DataFrame:
    """Movement ids delivered more than once, and whether the copies are identical."""
    return repeated_keys(movements, ["id"], movements.columns, "n_copie", "identiche")


def duplicate_confirmations(conferme: DataFrame) -> DataFrame:
    """Confirmation rows stored more than once (all columns equal), with their count."""
    return repeated_rows(conferme, "copie")


def invoice_key_conflicts(invoices: DataFrame) -> DataFrame:
    """Client-months with several invoice rows, and whether their amounts differ."""
    return repeated_keys(invoices, MONTH_KEY, ["totale_gestione", "totale_iva", "totale_stipendio"],
                         "righe", "importi_diversi", negate=True)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct values of each reference that point to no parent row."""
    parts = [
        orphans(tables[child], col, tables[parent], pcol, f"{child}.{col}")
        for child, col, parent, pcol in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def run_duplicate_movements(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_movements(read_table(spark, base, "movimenti"))


def run_duplicate_confirmations(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_confirmations(read_table(spark, base, "conferme"))


def run_invoice_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return invoice_key_conflicts(read_table(spark, base, "fatture_mensili"))


def run_orphan_references(spark: SparkSession, base: str) -> DataFrame:
    names = {n for ref in REFERENCES for n in (ref[0], ref[2])}
    return orphan_references({n: read_table(spark, base, n) for n in names})


# --- reference SQL (DuckDB) -------------------------------------------------

DUPLICATE_MOVEMENTS_SQL = """
SELECT id, count(*)::BIGINT AS n_copie, count(DISTINCT (id_conto_corrente, tipo_movimento, metodo_pagamento, pagato,
       importo, quantita, data_pagamento, descrizione, created_at)) = 1 AS identiche
FROM movimenti GROUP BY id HAVING count(*) >= 2
"""

DUPLICATE_CONFIRMATIONS_SQL = """
SELECT id_committente, anno, mese, conferma, progressivo_nel_mese, created_at, count(*)::BIGINT AS copie
FROM conferme GROUP BY ALL HAVING count(*) >= 2
"""

INVOICE_KEY_CONFLICTS_SQL = """
SELECT id_committente, anno, mese, count(*)::BIGINT AS righe,
       count(DISTINCT (totale_gestione, totale_iva, totale_stipendio)) > 1 AS importi_diversi
FROM fatture_mensili GROUP BY ALL HAVING count(*) >= 2
"""


def _orphan_sql() -> str:
    parts = []
    for child, col, parent, pcol in REFERENCES:
        parts.append(
            f"SELECT '{child}.{col}' AS relazione, count(*)::BIGINT AS righe_orfane, "
            f"count(DISTINCT c.{col})::BIGINT AS chiavi_orfane FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
        )
    return "\nUNION ALL\n".join(parts)


ORPHAN_REFERENCES_SQL = _orphan_sql()
