"""Wages billed to clients against wages on the payroll of their employees.

Both sides are unioned and summed once per client and month, so a month with only one
side is kept. Payroll rows are summed per employee and month before they are joined to
the employee's client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.plans.activity import MONTH_KEY
from registro.sources.tables import read_table

AMOUNT = "decimal(28,2)"


def wage_billing_reconciliation(invoices: DataFrame, paghe: DataFrame, employee: DataFrame) -> DataFrame:
    """Wages billed and paid per client and month; payroll without a known client counts under NULL."""

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(AMOUNT)

    none, no_rows = F.lit(0).cast(AMOUNT), F.lit(0).cast("long")
    billed = invoices.groupBy(*MONTH_KEY).agg(total("totale_stipendio").alias("fatturati"), F.count(F.lit(1)).alias("n_fatture"))
    paid = paghe.groupBy("id_dipendente", "anno", "mese").agg(total("stipendio_effettivo").alias("pagati"), F.count(F.lit(1)).alias("n_paghe"))
    paid = paid.join(employee.select(F.col("id").alias("id_dipendente"), "id_committente"), "id_dipendente", "left")
    both = billed.select(*MONTH_KEY, "fatturati", none.alias("pagati"), "n_fatture", no_rows.alias("n_paghe")).union(
        paid.select(*MONTH_KEY, none, "pagati", no_rows, "n_paghe"))
    sums = both.groupBy(*MONTH_KEY).agg(
        total("fatturati").alias("stipendi_fatturati"), total("pagati").alias("stipendi_pagati"),
        F.sum("n_fatture").alias("n_fatture"), F.sum("n_paghe").alias("n_paghe"))
    difference = (F.col("stipendi_fatturati") - F.col("stipendi_pagati")).alias("differenza")
    return sums.select(*MONTH_KEY, "stipendi_fatturati", "stipendi_pagati", difference, "n_fatture", "n_paghe")


def run_wage_billing_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return wage_billing_reconciliation(*(read_table(spark, base, t) for t in ("fatture_mensili", "paghe", "employee")))


# --- reference SQL (DuckDB) -------------------------------------------------

WAGE_BILLING_RECONCILIATION_SQL = """
WITH sides AS (
  SELECT id_committente, anno, mese, totale_stipendio AS billed, NULL AS paid, 1 AS f, 0 AS p FROM fatture_mensili
  UNION ALL
  SELECT e.id_committente, p.anno, p.mese, NULL, p.stipendio_effettivo, 0, 1 FROM paghe p LEFT JOIN employee e ON e.id = p.id_dipendente)
SELECT id_committente, anno, mese, coalesce(sum(billed), 0) AS stipendi_fatturati, coalesce(sum(paid), 0) AS stipendi_pagati,
       coalesce(sum(billed), 0) - coalesce(sum(paid), 0) AS differenza, sum(f)::BIGINT AS n_fatture, sum(p)::BIGINT AS n_paghe
FROM sides GROUP BY ALL
"""
