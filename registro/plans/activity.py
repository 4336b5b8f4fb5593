"""Active employees and clients per month.

An employee counts as active in a month when the contract starts on or before
the month's last day and ends on or after its first day; a NULL bound never
counts. A client is active when one of its employees is.

For a span of months each contract is expanded into the months it covers,
clipped to the span (a generator over at most span-length months per
employee, no join against a calendar), and counted per client-month with a
map-side partial aggregate, so a client holding a large share of employees
is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registro.functions import month_first_day, month_last_day
from registro.sources.tables import read_table

FIRST_MONTH = (2019, 1)
LAST_MONTH = (2024, 12)
MONTH_KEY = ["id_committente", "anno", "mese"]


def active_in_month(anno: int, mese: int) -> Column:
    """Employee rows active in one month."""
    first = month_first_day(F.lit(anno), F.lit(mese))
    last = month_last_day(F.lit(anno), F.lit(mese))
    return (F.col("inizio_contratto") <= last) & (F.col("fine_contratto") >= first)


def active_months(
    employee: DataFrame,
    first: tuple[int, int] = FIRST_MONTH,
    last: tuple[int, int] = LAST_MONTH,
    strict: bool = False,
) -> DataFrame:
    """One row per (employee, month) the employee is active in, within [first, last].

    ``strict`` also drops contracts ending before they start; without it such a
    contract still counts in the one month where both bounds hold.
    """
    lo = F.lit(dt.date(first[0], first[1], 1))
    hi = F.lit(dt.date(last[0], last[1], 1))
    start = F.greatest(F.trunc("inizio_contratto", "month"), lo)
    end = F.least(F.trunc("fine_contratto", "month"), hi)
    cond = F.col("inizio_contratto").isNotNull() & F.col("fine_contratto").isNotNull() & (start <= end)
    if strict:
        cond = cond & (F.col("fine_contratto") >= F.col("inizio_contratto"))
    month = F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("_m")
    return (
        employee.filter(cond)
        .select(F.col("id").alias("id_dipendente"), "id_committente", month)
        .select("id_dipendente", "id_committente", F.year("_m").alias("anno"), F.month("_m").alias("mese"))
    )


def headcount_by_month(
    employee: DataFrame,
    first: tuple[int, int] = FIRST_MONTH,
    last: tuple[int, int] = LAST_MONTH,
    strict: bool = False,
) -> DataFrame:
    """Active employee rows per (id_committente, anno, mese), as ``attivi``."""
    return active_months(employee, first, last, strict).groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("attivi")
    )


def headcount_in_month(employee: DataFrame, anno: int, mese: int) -> DataFrame:
    """Active employee rows per client in one month, as ``attivi``."""
    return (
        employee.filter(active_in_month(anno, mese))
        .groupBy("id_committente")
        .agg(F.count(F.lit(1)).alias("attivi"))
    )


def active_headcount(employee: DataFrame, first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH) -> DataFrame:
    """Active employees per client and month.

    Contracts with a missing bound or ending before they start never count.
    """
    return headcount_by_month(employee, first, last, strict=True)


def run_active_headcount(
    spark: SparkSession, base: str, first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    return active_headcount(read_table(spark, base, "employee"), first, last)


def client_turnover(
    contracts: DataFrame, employee: DataFrame, first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    """Per month: clients active, new, back after a pause, and lost since the month before.

    A client's months are compared with its own month before and after in a window over the
    client, which holds one row per month of the span at most.
    """
    start, end = (F.lit(dt.date(*m, 1)) for m in (first, last))
    before = (first[0], first[1] - 1) if first[1] > 1 else (first[0] - 1, 12)
    clients = contracts.select(F.col("id").alias("id_committente"))
    began, ended = F.trunc("inizio_contratto", "month"), F.trunc("fine_contratto", "month")
    debut = employee.filter(began <= ended).groupBy("id_committente").agg(F.min(began).alias("esordio"))
    months = active_months(employee, before, last).select("id_committente", F.make_date("anno", "mese", F.lit(1)).alias("m")).distinct()
    months = months.join(clients, "id_committente", "left_semi").join(debut, "id_committente")
    own = Window.partitionBy("id_committente").orderBy("m")
    following = F.add_months("m", 1).cast("date")
    months = months.select(
        "m", following.alias("dopo"), (F.col("m") == F.col("esordio")).alias("nuovo"),
        F.coalesce(F.lag("m").over(own) == F.add_months("m", -1), F.lit(False)).alias("continua"),
        F.coalesce(F.lead("m").over(own) == following, F.lit(False)).alias("resta"),
    )
    event = F.explode(F.array(
        F.struct(F.col("m"), F.lit(1).alias("attivi"), F.col("nuovo").cast("int").alias("nuovi"),
                 (~F.col("nuovo") & ~F.col("continua")).cast("int").alias("rientrati"), F.lit(0).alias("persi")),
        F.struct(F.col("dopo").alias("m"), F.lit(0).alias("attivi"), F.lit(0).alias("nuovi"),
                 F.lit(0).alias("rientrati"), (~F.col("resta")).cast("int").alias("persi")),
    )).alias("e")
    counts = ["attivi", "nuovi", "rientrati", "persi"]
    by_month = months.select(event).groupBy(F.col("e.m").alias("m")).agg(*[F.sum(f"e.{n}").alias(n) for n in counts])
    span = contracts.sparkSession.range(1).select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return span.join(by_month, "m", "left").select(
        F.year("m").alias("anno"), F.month("m").alias("mese"), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in counts])


def run_client_turnover(
    spark: SparkSession, base: str, first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    return client_turnover(read_table(spark, base, "contracts"), read_table(spark, base, "employee"), first, last)


def employee_contract_anomalies(employee: DataFrame) -> DataFrame:
    """Employees whose contract dates make them never count as active, with the first reason."""
    reason = (
        F.when(F.col("inizio_contratto").isNull(), F.lit("inizio mancante"))
        .when(F.col("fine_contratto").isNull(), F.lit("fine mancante"))
        .when(F.col("fine_contratto") < F.col("inizio_contratto"), F.lit("fine prima di inizio"))
    )
    return employee.select("id", "id_committente", reason.alias("anomalia")).filter(
        F.col("anomalia").isNotNull()
    )


def run_employee_contract_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return employee_contract_anomalies(read_table(spark, base, "employee"))


# --- reference SQL (DuckDB) -------------------------------------------------

# Every month of the report span with its first and last day.
MONTHS_SQL = """months AS (
  SELECT year(d)::INTEGER AS anno, month(d)::INTEGER AS mese, d AS first_day, last_day(d) AS last_day
  FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS d))"""

ACTIVE_EMPLOYEE_MONTHS_SQL = """active AS (
  SELECT e.id AS id_dipendente, e.id_committente, m.anno, m.mese
  FROM employee e JOIN months m
    ON e.inizio_contratto <= m.last_day AND e.fine_contratto >= m.first_day)"""

ACTIVE_HEADCOUNT_SQL = f"""
WITH {MONTHS_SQL},
active AS (
  SELECT e.id_committente, m.anno, m.mese
  FROM employee e JOIN months m
    ON e.inizio_contratto <= m.last_day AND e.fine_contratto >= m.first_day
  WHERE e.fine_contratto >= e.inizio_contratto)
SELECT id_committente, anno, mese, count(*)::BIGINT AS attivi FROM active GROUP BY ALL
"""

CLIENT_TURNOVER_SQL = """
WITH m AS (
  SELECT unnest(generate_series((SELECT least(min(date_trunc('month', inizio_contratto)), DATE '2018-12-01') FROM employee),
                                DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS d),
a AS (
  SELECT DISTINCT e.id_committente AS c, m.d
  FROM employee e JOIN m ON e.inizio_contratto <= last_day(m.d) AND e.fine_contratto >= m.d
  WHERE e.id_committente IN (SELECT id FROM contracts)),
f AS (SELECT c, min(d) AS d FROM a GROUP BY c),
present AS (
  SELECT a.d, count(*) AS attivi, count(*) FILTER (f.d = a.d) AS nuovi, count(*) FILTER (f.d < a.d AND p.c IS NULL) AS rientrati
  FROM a JOIN f USING (c) LEFT JOIN a p ON p.c = a.c AND p.d = a.d - INTERVAL 1 MONTH GROUP BY a.d),
lost AS (
  SELECT (a.d + INTERVAL 1 MONTH)::DATE AS d, count(*) AS persi
  FROM a LEFT JOIN a n ON n.c = a.c AND n.d = a.d + INTERVAL 1 MONTH WHERE n.c IS NULL GROUP BY a.d)
SELECT year(m.d)::INTEGER AS anno, month(m.d)::INTEGER AS mese, coalesce(attivi, 0)::BIGINT AS attivi,
       coalesce(nuovi, 0)::BIGINT AS nuovi, coalesce(rientrati, 0)::BIGINT AS rientrati, coalesce(persi, 0)::BIGINT AS persi
FROM m LEFT JOIN present USING (d) LEFT JOIN lost USING (d) WHERE m.d >= DATE '2019-01-01'
"""

EMPLOYEE_CONTRACT_ANOMALIES_SQL = """
SELECT id, id_committente,
       CASE WHEN inizio_contratto IS NULL THEN 'inizio mancante'
            WHEN fine_contratto IS NULL THEN 'fine mancante'
            WHEN fine_contratto < inizio_contratto THEN 'fine prima di inizio' END AS anomalia
FROM employee
WHERE inizio_contratto IS NULL OR fine_contratto IS NULL OR fine_contratto < inizio_contratto
"""
