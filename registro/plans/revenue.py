"""Revenue per active client and per region.

Monthly revenue lists each active client with the month's fee and VAT (NULL or
missing read as 0) and its paid flag. The month's invoice and flag rows are
left-joined as they are, so a repeated row gives one output row per match.

Regional revenue maps clients to regions through the province dimension
(de-duplicated first, since a province may be listed twice) and lists every
region, zero-filled. For a span of months the zero-filled grid is generated
from the region list with an array of months, not by a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registro.functions import month_range, zero_if_null
from registro.plans.activity import (
    ACTIVE_EMPLOYEE_MONTHS_SQL, FIRST_MONTH, LAST_MONTH, MONTH_KEY, MONTHS_SQL,
    active_in_month, active_months,
)
from registro.session import work_path
from registro.sources.sinks import write_and_read
from registro.sources.tables import read_table

MONEY = T.DecimalType(18, 2)


def active_client_keys(
    employee: DataFrame, first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH
) -> DataFrame:
    """Distinct (client, year, month) of the span with at least one active employee."""
    return active_months(employee, first, last).select(*MONTH_KEY).distinct()


def _clients(contracts: DataFrame) -> DataFrame:
    return contracts.select(
        F.col("id").alias("id_committente"), F.col("ragione_sociale_appaltante").alias("committente")
    )


def _revenue_columns():
    gestione = zero_if_null("totale_gestione", MONEY)
    iva = zero_if_null("totale_iva", MONEY)
    return [
        gestione.alias("totale_gestione"),
        iva.alias("iva"),
        F.col("pagamento").alias("pagato"),
        (gestione + iva).alias("totale_gestione_e_iva"),
    ]


def monthly_revenue(
    contracts: DataFrame, employee: DataFrame, invoices: DataFrame, month_flags: DataFrame,
    anno: int, mese: int,
) -> DataFrame:
    """Fee, VAT, their sum and the paid flag for every active client in one month."""
    month = (F.col("anno") == anno) & (F.col("mese") == mese)
    active = employee.filter(active_in_month(anno, mese)).select("id_committente")
    clients = _clients(contracts).join(active, "id_committente", "left_semi")
    inv = invoices.filter(month).select("id_committente", "totale_gestione", "totale_iva")
    flags = month_flags.filter(month).select("id_committente", "pagamento")
    return (
        clients.join(inv, "id_committente", "left")
        .join(flags, "id_committente", "left")
        .select("id_committente", "committente", *_revenue_columns())
        .orderBy("committente")
    )


def monthly_revenue_all_months(
    contracts: DataFrame, employee: DataFrame, invoices: DataFrame, month_flags: DataFrame,
    first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    """The monthly revenue report for every month of the span, tagged with the month."""
    keys = active_client_keys(employee, first, last).join(_clients(contracts), "id_committente")
    inv = invoices.select(*MONTH_KEY, "totale_gestione", "totale_iva")
    flags = month_flags.select(*MONTH_KEY, "pagamento")
    return (
        keys.join(inv, MONTH_KEY, "left")
        .join(flags, MONTH_KEY, "left")
        .select("anno", "mese", "id_committente", "committente", *_revenue_columns())
    )


def region_map(province: DataFrame) -> DataFrame:
    """Distinct (sigla, regione, macroregione): a province listed twice counts once."""
    return province.filter(F.col("sigla").isNotNull()).select("sigla", "regione", "macroregione").distinct()


def regions(province: DataFrame) -> DataFrame:
    return province.select("regione", "macroregione").distinct()


def _regional_measures(mapped: DataFrame, keys: list[str]) -> DataFrame:
    return mapped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_g").alias("_g"),
        F.sum("_i").alias("_i"),
        F.sum("_s").alias("_s"),
    )


def _invoice_totals(invoices: DataFrame) -> DataFrame:
    """Per client-month sums of the invoice amounts, NULL as 0 (every row counts)."""
    return invoices.groupBy(*MONTH_KEY).agg(
        F.sum(zero_if_null("totale_gestione", MONEY)).alias("_g"),
        F.sum(zero_if_null("totale_iva", MONEY)).alias("_i"),
        F.sum(zero_if_null("totale_stipendio", MONEY)).alias("_s"),
    )


def _regional_output() -> list:
    def dbl(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    return [
        "regione", "macroregione",
        dbl("_n").alias("tot_committenti_attivi"),
        dbl("_g").alias("totali_gestione"),
        dbl("_i").alias("totali_iva"),
        dbl("_s").alias("totali_stipendio"),
        (F.coalesce(F.col("_g"), F.lit(0)) + F.coalesce(F.col("_i"), F.lit(0))).cast("double")
        .alias("totali_gestione_e_iva"),
    ]


def _mapped_clients(contracts: DataFrame, province: DataFrame) -> DataFrame:
    return contracts.select(
        F.col("id").alias("id_committente"), F.col("provincia_sede_legale_appaltante").alias("sigla")
    ).join(region_map(province), "sigla")


def regional_revenue(
    contracts: DataFrame, employee: DataFrame, invoices: DataFrame, province: DataFrame,
    anno: int, mese: int,
) -> DataFrame:
    """Active clients and invoice totals per region for one month, every region listed."""
    month = (F.col("anno") == anno) & (F.col("mese") == mese)
    active = employee.filter(active_in_month(anno, mese)).select("id_committente")
    mapped = _mapped_clients(contracts, province).join(active, "id_committente", "left_semi")
    totals = _invoice_totals(invoices.filter(month)).drop("anno", "mese")
    measures = _regional_measures(mapped.join(totals, "id_committente", "left"), ["regione", "macroregione"])
    out = regions(province).join(measures, ["regione", "macroregione"], "left").select(*_regional_output())
    return out.orderBy(F.col("totali_gestione_e_iva").desc(), F.col("tot_committenti_attivi").desc())


def regional_revenue_all_months(
    contracts: DataFrame, employee: DataFrame, invoices: DataFrame, province: DataFrame,
    first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    """Regional revenue for every month of the span and every region, zero-filled."""
    keys = ["anno", "mese", "regione", "macroregione"]
    mapped = active_client_keys(employee, first, last).join(_mapped_clients(contracts, province), "id_committente")
    measures = _regional_measures(mapped.join(_invoice_totals(invoices), MONTH_KEY, "left"), keys)
    months = F.array(*[F.struct(F.lit(y).alias("anno"), F.lit(m).alias("mese")) for y, m in month_range(first, last)])
    grid = regions(province).select("regione", "macroregione", F.explode(months).alias("_m")).select(
        F.col("_m.anno").alias("anno"), F.col("_m.mese").alias("mese"), "regione", "macroregione"
    )
    return grid.join(measures, keys, "left").select("anno", "mese", *_regional_output())


def _inputs(spark: SparkSession, base: str, last: str):
    return [read_table(spark, base, t) for t in ("contracts", "employee", "fatture_mensili", last)]


def run_monthly_revenue(spark: SparkSession, base: str, anno: int = 2024, mese: int = 3) -> DataFrame:
    return monthly_revenue(*_inputs(spark, base, "conferme_mensili"), anno, mese)


def run_monthly_revenue_all_months(
    spark: SparkSession, base: str, out: str | None = None,
    first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    """All-months revenue report, written partitioned by year and month, read back."""
    df = monthly_revenue_all_months(*_inputs(spark, base, "conferme_mensili"), first, last)
    return write_and_read(spark, df, out or work_path(spark, "monthly_revenue"), ["anno", "mese"])


def run_regional_revenue(spark: SparkSession, base: str, anno: int = 2024, mese: int = 3) -> DataFrame:
    return regional_revenue(*_inputs(spark, base, "province"), anno, mese)


def run_regional_revenue_all_months(
    spark: SparkSession, base: str,
    first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    return regional_revenue_all_months(*_inputs(spark, base, "province"), first, last)


# --- reference SQL (DuckDB) -------------------------------------------------

MONTHLY_REVENUE_SQL = """
WITH act AS (
  SELECT c.id AS id_committente, c.ragione_sociale_appaltante AS committente FROM contracts c
  WHERE EXISTS (SELECT 1 FROM employee e WHERE e.id_committente = c.id
                AND e.inizio_contratto <= DATE '2024-03-31' AND e.fine_contratto >= DATE '2024-03-01'))
SELECT a.id_committente, a.committente,
       CAST(coalesce(f.totale_gestione, 0) AS DECIMAL(18,2)) AS totale_gestione,
       CAST(coalesce(f.totale_iva, 0) AS DECIMAL(18,2)) AS iva,
       cm.pagamento AS pagato,
       CAST(coalesce(f.totale_gestione, 0) + coalesce(f.totale_iva, 0) AS DECIMAL(19,2)) AS totale_gestione_e_iva
FROM act a
LEFT JOIN fatture_mensili f ON f.id_committente = a.id_committente AND f.anno = 2024 AND f.mese = 3
LEFT JOIN conferme_mensili cm ON cm.id_committente = a.id_committente AND cm.anno = 2024 AND cm.mese = 3
"""

MONTHLY_REVENUE_ALL_MONTHS_SQL = f"""
WITH {MONTHS_SQL},
{ACTIVE_EMPLOYEE_MONTHS_SQL},
k AS (SELECT DISTINCT a.id_committente, a.anno, a.mese, c.ragione_sociale_appaltante AS committente
      FROM active a JOIN contracts c ON c.id = a.id_committente)
SELECT k.anno, k.mese, k.id_committente, k.committente,
       CAST(coalesce(f.totale_gestione, 0) AS DECIMAL(18,2)) AS totale_gestione,
       CAST(coalesce(f.totale_iva, 0) AS DECIMAL(18,2)) AS iva,
       cm.pagamento AS pagato,
       CAST(coalesce(f.totale_gestione, 0) + coalesce(f.totale_iva, 0) AS DECIMAL(19,2)) AS totale_gestione_e_iva
FROM k
LEFT JOIN fatture_mensili f ON f.id_committente = k.id_committente AND f.anno = k.anno AND f.mese = k.mese
LEFT JOIN conferme_mensili cm ON cm.id_committente = k.id_committente AND cm.anno = k.anno AND cm.mese = k.mese
"""

REGIONAL_REVENUE_SQL = """
WITH pm AS (SELECT DISTINCT sigla, regione, macroregione FROM province WHERE sigla IS NOT NULL),
act AS (
  SELECT c.id AS id_committente, pm.regione, pm.macroregione FROM contracts c
  JOIN pm ON pm.sigla = c.provincia_sede_legale_appaltante
  WHERE EXISTS (SELECT 1 FROM employee e WHERE e.id_committente = c.id
                AND e.inizio_contratto <= DATE '2024-03-31' AND e.fine_contratto >= DATE '2024-03-01')),
inv AS (SELECT id_committente, sum(coalesce(totale_gestione, 0)) AS g, sum(coalesce(totale_iva, 0)) AS i,
               sum(coalesce(totale_stipendio, 0)) AS s
        FROM fatture_mensili WHERE anno = 2024 AND mese = 3 GROUP BY 1),
m AS (SELECT a.regione, a.macroregione, count(*) AS n, sum(inv.g) AS g, sum(inv.i) AS i, sum(inv.s) AS s
      FROM act a LEFT JOIN inv ON inv.id_committente = a.id_committente GROUP BY 1, 2),
r AS (SELECT DISTINCT regione, macroregione FROM province)
SELECT r.regione, r.macroregione, CAST(coalesce(m.n, 0) AS DOUBLE) AS tot_committenti_attivi,
       CAST(coalesce(m.g, 0) AS DOUBLE) AS totali_gestione, CAST(coalesce(m.i, 0) AS DOUBLE) AS totali_iva,
       CAST(coalesce(m.s, 0) AS DOUBLE) AS totali_stipendio,
       CAST(coalesce(m.g, 0) + coalesce(m.i, 0) AS DOUBLE) AS totali_gestione_e_iva
FROM r LEFT JOIN m ON m.regione = r.regione AND m.macroregione = r.macroregione
"""

REGIONAL_REVENUE_ALL_MONTHS_SQL = f"""
WITH {MONTHS_SQL},
{ACTIVE_EMPLOYEE_MONTHS_SQL},
pm AS (SELECT DISTINCT sigla, regione, macroregione FROM province WHERE sigla IS NOT NULL),
k AS (SELECT DISTINCT a.id_committente, a.anno, a.mese FROM active a),
act AS (SELECT k.*, pm.regione, pm.macroregione FROM k JOIN contracts c ON c.id = k.id_committente
        JOIN pm ON pm.sigla = c.provincia_sede_legale_appaltante),
inv AS (SELECT id_committente, anno, mese, sum(coalesce(totale_gestione, 0)) AS g,
               sum(coalesce(totale_iva, 0)) AS i, sum(coalesce(totale_stipendio, 0)) AS s
        FROM fatture_mensili GROUP BY 1, 2, 3),
m AS (SELECT a.anno, a.mese, a.regione, a.macroregione, count(*) AS n, sum(inv.g) AS g, sum(inv.i) AS i,
             sum(inv.s) AS s
      FROM act a LEFT JOIN inv ON inv.id_committente = a.id_committente AND inv.anno = a.anno
       AND inv.mese = a.mese GROUP BY 1, 2, 3, 4),
r AS (SELECT DISTINCT regione, macroregione FROM province),
g AS (SELECT months.anno, months.mese, r.regione, r.macroregione FROM months, r)
SELECT g.anno, g.mese, g.regione, g.macroregione, CAST(coalesce(m.n, 0) AS DOUBLE) AS tot_committenti_attivi,
       CAST(coalesce(m.g, 0) AS DOUBLE) AS totali_gestione, CAST(coalesce(m.i, 0) AS DOUBLE) AS totali_iva,
       CAST(coalesce(m.s, 0) AS DOUBLE) AS totali_stipendio,
       CAST(coalesce(m.g, 0) + coalesce(m.i, 0) AS DOUBLE) AS totali_gestione_e_iva
FROM g LEFT JOIN m ON m.anno = g.anno AND m.mese = g.mese AND m.regione = g.regione
 AND m.macroregione = g.macroregione
"""

