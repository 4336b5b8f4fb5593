"""Sales commissions per active client and month.

The commission is tiered on the active headcount; from six employees it is 5%
of the month's management fee, raised to 70 when it lands between 1 and 70.
Three flags say whether the month was paid, and whether it was paid with or
without a positive invoice. A reported client-month with two invoice rows
cannot be priced and fails the job, evaluated inside the plan rather than by collecting.

Every source is reduced to one row per client-month before it is joined, so
the joins are one-to-one on (client, year, month).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registro.plans.activity import FIRST_MONTH, LAST_MONTH, MONTH_KEY, headcount_by_month, headcount_in_month
from registro.session import work_path
from registro.sources.sinks import write_and_read
from registro.sources.tables import read_table

COMMISSION = T.DecimalType(22, 4)

# Headcount tiers: 1 employee earns 50, 2-3 earn 60, 4-5 earn 70; from 6 the
# commission is RATE of the fee, raised to FLOOR when it lies in [1, FLOOR].
TIER_1, TIER_2_3, TIER_4_5 = 50, 60, 70
RATE = Decimal("0.05")
FLOOR = 70


def _amount(value: int) -> Column:
    return F.lit(value).cast(COMMISSION)


def commission(headcount: Column, fee: Column) -> Column:
    """Tiered commission from the active headcount and the month's fee."""
    c = (F.coalesce(fee, F.lit(0).cast(T.DecimalType(18, 2))) * F.lit(RATE)).cast(COMMISSION)
    return (
        F.when(headcount == 1, _amount(TIER_1))
        .when(headcount <= 3, _amount(TIER_2_3))
        .when(headcount <= 5, _amount(TIER_4_5))
        .when(c == 0, _amount(0))
        .when((c >= 1) & (c <= FLOOR), _amount(FLOOR))
        .otherwise(c)
    )


def invoice_facts(invoices: DataFrame) -> DataFrame:
    """Per client-month: invoice rows, the fee, and whether a row has a positive fee."""
    return invoices.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("_n_fatture"),
        F.max("totale_gestione").alias("_fee"),
        F.bool_or(F.col("totale_gestione") > 0).alias("_fatturato"),
    )


def paid_facts(month_flags: DataFrame) -> DataFrame:
    """Per client-month: whether a month-flag row says it was paid."""
    return month_flags.groupBy(*MONTH_KEY).agg(F.bool_or(F.col("pagamento") == 1).alias("_pagato"))


def _single_invoice_guard() -> Column:
    """Fails on a reported client-month with several invoice rows.

    The message names the client as stored in the contracts, so the optimizer cannot
    evaluate the guard before the join that picks the reported clients.
    """
    return F.when(
        F.col("_n_fatture") > 1,
        F.raise_error(F.concat(
            F.lit("more than one invoice row for client "), F.col("id_committente").cast("string"),
            F.lit(" "), F.coalesce("committente", F.lit("")),
            F.lit(" in "), F.col("anno").cast("string"), F.lit("-"), F.col("mese").cast("string"),
        )),
    ).otherwise(F.lit(True))


def price_client_months(
    headcount: DataFrame, contracts: DataFrame, invoices: DataFrame, month_flags: DataFrame
) -> DataFrame:
    """Commission and flags for each (client, year, month) with an active headcount."""
    clients = contracts.select(
        F.col("id").alias("id_committente"),
        F.col("ragione_sociale_appaltante").alias("committente"),
        "commerciale",
    )
    # The three per-client-month inputs share their partitioning, so they are
    # joined to each other first; the contracts lookup comes last.
    priced = (
        headcount.join(invoice_facts(invoices), MONTH_KEY, "left")
        .join(paid_facts(month_flags), MONTH_KEY, "left")
        .join(clients, "id_committente")
        .filter(_single_invoice_guard())
    )
    pagato = F.coalesce(F.col("_pagato"), F.lit(False))
    fatturato = F.coalesce(F.col("_fatturato"), F.lit(False))
    return priced.select(
        "anno", "mese", "id_committente", "committente", "commerciale",
        F.col("attivi").alias("tot_dipendenti_attivi"),
        commission(F.col("attivi"), F.col("_fee")).alias("provvigione"),
        (pagato & fatturato).alias("cond_provvigione"),
        pagato.alias("pagato"),
        (pagato & ~fatturato).alias("non_fatturato"),
    )


OUTPUT = ["id_committente", "committente", "tot_dipendenti_attivi", "provvigione",
          "cond_provvigione", "pagato", "non_fatturato"]


def sales_commissions(
    contracts: DataFrame, employee: DataFrame, invoices: DataFrame, month_flags: DataFrame,
    anno: int, mese: int, rep: str | None = None, where: Column | None = None,
) -> DataFrame:
    """Commission report for one month, by headcount descending then client name.

    ``rep`` keeps one sales rep's clients; ``where`` is any further condition
    on the contracts columns.
    """
    if rep is not None:
        contracts = contracts.filter(F.col("commerciale") == F.lit(rep))
    if where is not None:
        contracts = contracts.filter(where)
    month = (F.col("anno") == anno) & (F.col("mese") == mese)
    headcount = headcount_in_month(employee, anno, mese).select(
        "id_committente", F.lit(anno).alias("anno"), F.lit(mese).alias("mese"), "attivi"
    )
    out = price_client_months(headcount, contracts, invoices.filter(month), month_flags.filter(month))
    return out.select(*OUTPUT).orderBy(F.col("tot_dipendenti_attivi").desc(), F.col("committente").asc())


def sales_commissions_all_months(
    contracts: DataFrame, employee: DataFrame, invoices: DataFrame, month_flags: DataFrame,
    first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    """Commission report for every month of the span, tagged with the month."""
    out = price_client_months(headcount_by_month(employee, first, last), contracts, invoices, month_flags)
    return out.select("anno", "mese", *OUTPUT)


def commissions_by_rep(
    contracts: DataFrame, employee: DataFrame, invoices: DataFrame, month_flags: DataFrame,
    first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    """Per rep and month of the span: priced clients, total commission and commission payable."""
    out = price_client_months(headcount_by_month(employee, first, last), contracts, invoices, month_flags)
    total = T.DecimalType(32, 4)
    return out.groupBy("commerciale", "anno", "mese").agg(
        F.count(F.lit(1)).alias("n_committenti"),
        F.sum("provvigione").cast(total).alias("provvigione_totale"),
        F.coalesce(F.sum(F.when(F.col("cond_provvigione"), F.col("provvigione"))), F.lit(0))
        .cast(total).alias("provvigione_pagabile"),
    )


def _inputs(spark: SparkSession, base: str):
    return [read_table(spark, base, t) for t in ("contracts", "employee", "fatture_mensili", "conferme_mensili")]


def run_sales_commissions(spark: SparkSession, base: str, anno: int = 2024, mese: int = 3,
                          rep: str | None = None) -> DataFrame:
    return sales_commissions(*_inputs(spark, base), anno, mese, rep)


def run_sales_commissions_all_months(
    spark: SparkSession, base: str, out: str | None = None,
    first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    """All-months commission report, written partitioned by year and month, read back."""
    df = sales_commissions_all_months(*_inputs(spark, base), first, last)
    return write_and_read(spark, df, out or work_path(spark, "sales_commissions"), ["anno", "mese"])


def run_commissions_by_rep(
    spark: SparkSession, base: str,
    first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    return commissions_by_rep(*_inputs(spark, base), first, last)


# --- reference SQL (DuckDB) -------------------------------------------------

_PRICE_SQL = """
priced AS (
  SELECT h.anno, h.mese, c.id AS id_committente, c.ragione_sociale_appaltante AS committente, c.commerciale,
         h.attivi AS tot_dipendenti_attivi,
         CAST(CASE WHEN h.attivi = 1 THEN 50 WHEN h.attivi <= 3 THEN 60 WHEN h.attivi <= 5 THEN 70
                   WHEN coalesce(f.totale_gestione, 0) * 0.05 = 0 THEN 0
                   WHEN coalesce(f.totale_gestione, 0) * 0.05 BETWEEN 1 AND 70 THEN 70
                   ELSE coalesce(f.totale_gestione, 0) * 0.05 END AS DECIMAL(22,4)) AS provvigione,
         EXISTS (SELECT 1 FROM conferme_mensili cm WHERE cm.id_committente = c.id AND cm.anno = h.anno
                 AND cm.mese = h.mese AND cm.pagamento = 1) AS pagato,
         EXISTS (SELECT 1 FROM fatture_mensili f2 WHERE f2.id_committente = c.id AND f2.anno = h.anno
                 AND f2.mese = h.mese AND f2.totale_gestione > 0) AS fatturato
  FROM hc h JOIN contracts c ON c.id = h.id_committente
  LEFT JOIN fatture_mensili f ON f.id_committente = h.id_committente AND f.anno = h.anno AND f.mese = h.mese)"""

SALES_COMMISSIONS_SQL = f"""
WITH hc AS (
  SELECT id_committente, 2024 AS anno, 3 AS mese, count(*) AS attivi FROM employee
  WHERE inizio_contratto <= DATE '2024-03-31' AND fine_contratto >= DATE '2024-03-01' GROUP BY 1),
{_PRICE_SQL}
SELECT id_committente, committente, tot_dipendenti_attivi::BIGINT AS tot_dipendenti_attivi, provvigione,
       pagato AND fatturato AS cond_provvigione, pagato, pagato AND NOT fatturato AS non_fatturato
FROM priced
"""


def _hc_all_months_sql() -> str:
    from registro.plans.activity import ACTIVE_EMPLOYEE_MONTHS_SQL, MONTHS_SQL

    return f"""{MONTHS_SQL},
{ACTIVE_EMPLOYEE_MONTHS_SQL},
hc AS (SELECT id_committente, anno, mese, count(*) AS attivi FROM active GROUP BY ALL)"""


SALES_COMMISSIONS_ALL_MONTHS_SQL = f"""
WITH {_hc_all_months_sql()},
{_PRICE_SQL}
SELECT anno, mese, id_committente, committente, tot_dipendenti_attivi::BIGINT AS tot_dipendenti_attivi,
       provvigione, pagato AND fatturato AS cond_provvigione, pagato, pagato AND NOT fatturato AS non_fatturato
FROM priced
"""

COMMISSIONS_BY_REP_SQL = f"""
WITH {_hc_all_months_sql()},
{_PRICE_SQL}
SELECT commerciale, anno, mese, count(*)::BIGINT AS n_committenti,
       CAST(sum(provvigione) AS DECIMAL(32,4)) AS provvigione_totale,
       CAST(coalesce(sum(provvigione) FILTER (WHERE pagato AND fatturato), 0) AS DECIMAL(32,4)) AS provvigione_pagabile
FROM priced GROUP BY ALL
"""
