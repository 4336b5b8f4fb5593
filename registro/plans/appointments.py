"""The appointment funnel: bookings and outcomes per month and work week.

Bookings count by booking date, outcomes by the appointment's date. Instead of
one range join per counter, appointments are scanned once and reduced to one
row per day with all seven counters. That small table is written, which also
yields the date bounds that the calendar needs, and
days are matched to periods by an equi join on the day (periods exploded into
their days). Every join input is bounded by the date span, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from registro.functions import greatest_strict, least_strict, utc_date
from registro.operators.calendar import date_bounds, label_periods, period_days, periods
from registro.session import work_path
from registro.sources.sinks import write_and_read
from registro.sources.tables import read_table

# Appointment outcomes, compared exactly.
AWAITING = "in attesa di esito"
OUTCOME_COUNTERS = {
    "non_esitati": (AWAITING,),
    "firma_precontratto": ("firma precontratto",),
    "preventivo_inviato": ("inviato preventivo",),
    "interessato": ("interessato",),
    "rinviato_o_non_presente": ("rinviato", "non presente"),
}
# An appointment with one of these outcomes, or none, did not take place (yet).
NOT_HELD = (AWAITING, "rinviato", "non presente", "annullato")
COUNTERS = ["presi", "esitati", *OUTCOME_COUNTERS]


def _outcome_flags() -> list[Column]:
    esito = F.col("esito")
    flags = [(esito.isNotNull() & (esito != AWAITING)).alias("esitati")]
    flags += [F.coalesce(esito.isin(*vals), F.lit(False)).alias(n) for n, vals in OUTCOME_COUNTERS.items()]
    return [f.cast("long") for f in flags]


def _dated_rows(appointments: DataFrame, *keys: Column) -> DataFrame:
    """Two rows per appointment, from one scan: one on its booking day (presi), one on its
    appointment day (outcome flags). Each carries ``giorno`` and the keys."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    booked = F.struct(F.col("data_presa_appt").alias("giorno"), one.alias("presi"), *[zero.alias(n) for n in COUNTERS[1:]],
                      one.alias("_b"), zero.alias("_a"))
    held = F.struct(utc_date("data_appt").alias("giorno"), zero.alias("presi"), *[c.alias(n) for c, n in zip(_outcome_flags(), COUNTERS[1:])],
                    zero.alias("_b"), one.alias("_a"))
    return appointments.select(*keys, F.inline(F.array(booked, held))).filter(F.col("giorno").isNotNull())


def daily_counters(appointments: DataFrame) -> DataFrame:
    """One row per day with the seven counters, plus how many bookings (``_b``)
    and appointments (``_a``) fall on it."""
    return _dated_rows(appointments).groupBy("giorno").agg(
        *[F.sum(n).alias(n) for n in COUNTERS], F.sum("_b").alias("_b"), F.sum("_a").alias("_a")
    )


def funnel_bounds(daily: DataFrame) -> DataFrame:
    """Earliest and latest of booking and appointment days; NULL if either never occurs."""
    return date_bounds(
        daily,
        F.when(F.col("_b") > 0, F.col("giorno")),
        F.when(F.col("_a") > 0, F.col("giorno")),
    )


def period_calendar(appointments: DataFrame) -> DataFrame:
    """Padded months and work weeks covering the appointment dates, with Italian labels."""
    days = appointments.select(F.col("data_presa_appt").alias("b"), utc_date("data_appt").alias("a"))
    cal = label_periods(periods(date_bounds(days, F.col("b"), F.col("a"))))
    return cal.select("livello_dettaglio", "data_inizio", "data_fine", "nome_mese", "tra_mesi", "etichetta")


def count_periods(cal: DataFrame, daily: DataFrame) -> DataFrame:
    """Sum the daily counters into each period; periods with no days show zeros."""
    per = (
        period_days(cal).join(daily, "giorno")
        .groupBy("livello_dettaglio", "data_inizio", "data_fine")
        .agg(*[F.sum(n).alias(n) for n in COUNTERS])
    )
    return cal.join(per, ["livello_dettaglio", "data_inizio", "data_fine"], "left").select(
        *cal.columns, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(f"tot_appt_{n}") for n in COUNTERS]
    )


FUNNEL = ["anno_inizio", "anno_fine", "mese_inizio", "mese_fine", "data_inizio", "data_fine",
          "livello_dettaglio", *[f"tot_appt_{n}" for n in COUNTERS], "nome_mese",
          "settimana_lavorativa_e_tra_mesi", "etichetta_settimana_lavorativa", "etichetta"]


def stored_daily(appointments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The daily counters, written once, and their date bounds, which are observed during that write."""
    spark, seen = appointments.sparkSession, Observation("appointment days")
    booked, held = F.when(F.col("_b") > 0, F.col("giorno")), F.when(F.col("_a") > 0, F.col("giorno"))
    watched = daily_counters(appointments).observe(
        seen, F.min(booked).alias("first_booked"), F.min(held).alias("first_held"), F.max(booked).alias("last_booked"), F.max(held).alias("last_held"))
    daily = write_and_read(spark, watched, work_path(spark, "appointment-days"))
    day = {name: F.lit(value).cast("date") for name, value in seen.get.items()}
    bounds = spark.range(1).select(least_strict(day["first_booked"], day["first_held"]).alias("lo"),
                                   greatest_strict(day["last_booked"], day["last_held"]).alias("hi"))
    return daily, bounds


def funnel_from_daily(daily: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """The funnel from daily counters; ``bounds`` (lo, hi) are worked out from them unless given."""
    cal = label_periods(periods(funnel_bounds(daily) if bounds is None else bounds))
    counted = count_periods(cal, daily)
    return counted.select(
        F.year("data_inizio").alias("anno_inizio"), F.year("data_fine").alias("anno_fine"),
        F.month("data_inizio").alias("mese_inizio"), F.month("data_fine").alias("mese_fine"),
        "data_inizio", "data_fine", "livello_dettaglio", *[f"tot_appt_{n}" for n in COUNTERS],
        "nome_mese", F.col("tra_mesi").alias("settimana_lavorativa_e_tra_mesi"),
        F.col("etichetta_settimana").alias("etichetta_settimana_lavorativa"), "etichetta",
    ).select(*FUNNEL)


def appointment_funnel(appointments: DataFrame) -> DataFrame:
    """Seven funnel counters for every padded month and work week, by start then end."""
    return funnel_from_daily(*stored_daily(appointments)).orderBy("data_inizio", "data_fine")


def appointment_funnel_by_rep(appointments: DataFrame) -> DataFrame:
    """Monthly funnel counters per sales rep (bookings by booking month, outcomes by appointment month)."""
    rows = _dated_rows(appointments, F.col("commerciale"))
    out = rows.groupBy("commerciale", F.year("giorno").alias("anno"), F.month("giorno").alias("mese")).agg(
        *[F.sum(n).alias(n) for n in COUNTERS]
    )
    any_positive = F.lit(False)
    for n in COUNTERS:
        any_positive = any_positive | (F.col(n) > 0)
    return out.filter(any_positive)


def appointment_conversion_by_rep(appointments: DataFrame) -> DataFrame:
    """Per sales rep and month of the appointment: held appointments, those signed, and their share."""
    day, esito = utc_date("data_appt"), F.col("esito")
    held = appointments.filter(F.col("data_appt").isNotNull() & esito.isNotNull() & ~esito.isin(*NOT_HELD))
    counts = held.groupBy("commerciale", F.year(day).alias("anno"), F.month(day).alias("mese")).agg(
        F.count(F.lit(1)).alias("svolti"), F.count_if(esito == "firma precontratto").alias("firmati"))
    return counts.withColumn("quota_firmati", F.col("firmati") / F.col("svolti"))


def run_appointment_conversion_by_rep(spark: SparkSession, base: str) -> DataFrame:
    return appointment_conversion_by_rep(read_table(spark, base, "appuntamenti"))


def run_appointment_funnel(spark: SparkSession, base: str) -> DataFrame:
    return appointment_funnel(read_table(spark, base, "appuntamenti"))


def run_period_calendar(spark: SparkSession, base: str) -> DataFrame:
    return period_calendar(read_table(spark, base, "appuntamenti"))


def run_appointment_funnel_by_rep(spark: SparkSession, base: str) -> DataFrame:
    return appointment_funnel_by_rep(read_table(spark, base, "appuntamenti"))


# --- reference SQL (DuckDB) -------------------------------------------------

APPOINTMENT_CONVERSION_BY_REP_SQL = """
SELECT commerciale, year(giorno)::INTEGER AS anno, month(giorno)::INTEGER AS mese, count(*)::BIGINT AS svolti,
       (count(*) FILTER (esito = 'firma precontratto'))::BIGINT AS firmati, avg((esito = 'firma precontratto')::INTEGER) AS quota_firmati
FROM (SELECT commerciale, esito, timezone('UTC', data_appt) AS giorno FROM appuntamenti)
WHERE giorno IS NOT NULL AND esito NOT IN ('in attesa di esito', 'rinviato', 'non presente', 'annullato')
GROUP BY ALL
"""

_CALENDAR_SQL = """
d AS (SELECT data_presa_appt AS b, CAST(timezone('UTC', data_appt) AS DATE) AS a FROM appuntamenti),
bounds AS (SELECT CASE WHEN min(b) IS NOT NULL AND min(a) IS NOT NULL THEN least(min(b), min(a)) END AS lo,
                  CASE WHEN max(b) IS NOT NULL AND max(a) IS NOT NULL THEN greatest(max(b), max(a)) END AS hi
           FROM d),
pad AS (SELECT CAST(date_trunc('month', lo) - INTERVAL 1 MONTH AS DATE) AS f,
               CAST(date_trunc('month', hi) + INTERVAL 1 MONTH AS DATE) AS l FROM bounds WHERE lo IS NOT NULL),
months AS (SELECT 'mese' AS livello_dettaglio, CAST(m AS DATE) AS data_inizio, last_day(CAST(m AS DATE)) AS data_fine
           FROM pad, unnest(generate_series(f, l, INTERVAL 1 MONTH)) t(m)),
wk AS (SELECT CAST(last_day(f) - CAST((isodow(last_day(f)) - 1) AS INTEGER) AS DATE) AS s,
              CAST(l + CAST(((8 - isodow(l)) % 7) AS INTEGER) AS DATE) AS e FROM pad),
weeks AS (SELECT 'settimana lavorativa' AS livello_dettaglio, CAST(w AS DATE) AS data_inizio,
                 CAST(w AS DATE) + 4 AS data_fine
          FROM wk, unnest(generate_series(s, e, INTERVAL 7 DAY)) t(w)),
cal AS (SELECT * FROM months UNION ALL SELECT * FROM weeks),
labelled AS (
  SELECT *,
    CASE WHEN livello_dettaglio = 'mese' THEN ['gennaio','febbraio','marzo','aprile','maggio','giugno','luglio',
         'agosto','settembre','ottobre','novembre','dicembre'][month(data_inizio)] END AS nome_mese,
    CASE WHEN livello_dettaglio <> 'mese' THEN month(data_inizio) <> month(data_fine) END AS tra_mesi,
    CASE WHEN livello_dettaglio <> 'mese' THEN
      day(data_inizio)::VARCHAR || '-' || day(data_fine)::VARCHAR || ' ' ||
      ['gen','feb','mar','apr','mag','giu','lug','ago','set','ott','nov','dic'][month(data_inizio)] ||
      CASE WHEN month(data_inizio) <> month(data_fine)
           THEN '/' || ['gen','feb','mar','apr','mag','giu','lug','ago','set','ott','nov','dic'][month(data_fine)]
           ELSE '' END END AS etichetta_settimana
  FROM cal)"""

PERIOD_CALENDAR_SQL = f"""
WITH {_CALENDAR_SQL}
SELECT livello_dettaglio, data_inizio, data_fine, nome_mese, tra_mesi,
       coalesce(nome_mese, etichetta_settimana) AS etichetta
FROM labelled
"""

APPOINTMENT_FUNNEL_SQL = f"""
WITH {_CALENDAR_SQL}
SELECT year(p.data_inizio)::INTEGER AS anno_inizio, year(p.data_fine)::INTEGER AS anno_fine,
       month(p.data_inizio)::INTEGER AS mese_inizio, month(p.data_fine)::INTEGER AS mese_fine,
       p.data_inizio, p.data_fine, p.livello_dettaglio,
       (SELECT count(*) FROM appuntamenti x WHERE x.data_presa_appt BETWEEN p.data_inizio AND p.data_fine)::BIGINT
         AS tot_appt_presi,
       (SELECT count(*) FROM appuntamenti x WHERE CAST(timezone('UTC', x.data_appt) AS DATE) BETWEEN p.data_inizio AND p.data_fine
         AND x.esito <> 'in attesa di esito')::BIGINT AS tot_appt_esitati,
       (SELECT count(*) FROM appuntamenti x WHERE CAST(timezone('UTC', x.data_appt) AS DATE) BETWEEN p.data_inizio AND p.data_fine
         AND x.esito = 'in attesa di esito')::BIGINT AS tot_appt_non_esitati,
       (SELECT count(*) FROM appuntamenti x WHERE CAST(timezone('UTC', x.data_appt) AS DATE) BETWEEN p.data_inizio AND p.data_fine
         AND x.esito = 'firma precontratto')::BIGINT AS tot_appt_firma_precontratto,
       (SELECT count(*) FROM appuntamenti x WHERE CAST(timezone('UTC', x.data_appt) AS DATE) BETWEEN p.data_inizio AND p.data_fine
         AND x.esito = 'inviato preventivo')::BIGINT AS tot_appt_preventivo_inviato,
       (SELECT count(*) FROM appuntamenti x WHERE CAST(timezone('UTC', x.data_appt) AS DATE) BETWEEN p.data_inizio AND p.data_fine
         AND x.esito = 'interessato')::BIGINT AS tot_appt_interessato,
       (SELECT count(*) FROM appuntamenti x WHERE CAST(timezone('UTC', x.data_appt) AS DATE) BETWEEN p.data_inizio AND p.data_fine
         AND x.esito IN ('rinviato', 'non presente'))::BIGINT AS tot_appt_rinviato_o_non_presente,
       p.nome_mese, p.tra_mesi AS settimana_lavorativa_e_tra_mesi,
       p.etichetta_settimana AS etichetta_settimana_lavorativa,
       coalesce(p.nome_mese, p.etichetta_settimana) AS etichetta
FROM labelled p
"""

APPOINTMENT_FUNNEL_BY_REP_SQL = """
WITH r AS (
  SELECT commerciale, year(data_presa_appt)::INTEGER AS anno, month(data_presa_appt)::INTEGER AS mese,
         1 AS presi, 0 AS esitati, 0 AS non_esitati, 0 AS firma_precontratto, 0 AS preventivo_inviato,
         0 AS interessato, 0 AS rinviato_o_non_presente
  FROM appuntamenti WHERE data_presa_appt IS NOT NULL
  UNION ALL
  SELECT commerciale, year(CAST(timezone('UTC', data_appt) AS DATE))::INTEGER, month(CAST(timezone('UTC', data_appt) AS DATE))::INTEGER, 0,
         CASE WHEN esito IS NOT NULL AND esito <> 'in attesa di esito' THEN 1 ELSE 0 END,
         CASE WHEN esito = 'in attesa di esito' THEN 1 ELSE 0 END,
         CASE WHEN esito = 'firma precontratto' THEN 1 ELSE 0 END,
         CASE WHEN esito = 'inviato preventivo' THEN 1 ELSE 0 END,
         CASE WHEN esito = 'interessato' THEN 1 ELSE 0 END,
         CASE WHEN esito IN ('rinviato', 'non presente') THEN 1 ELSE 0 END
  FROM appuntamenti WHERE data_appt IS NOT NULL),
g AS (SELECT commerciale, anno, mese, sum(presi)::BIGINT AS presi, sum(esitati)::BIGINT AS esitati,
             sum(non_esitati)::BIGINT AS non_esitati, sum(firma_precontratto)::BIGINT AS firma_precontratto,
             sum(preventivo_inviato)::BIGINT AS preventivo_inviato, sum(interessato)::BIGINT AS interessato,
             sum(rinviato_o_non_presente)::BIGINT AS rinviato_o_non_presente
      FROM r GROUP BY ALL)
SELECT * FROM g WHERE presi > 0 OR esitati > 0 OR non_esitati > 0 OR firma_precontratto > 0
  OR preventivo_inviato > 0 OR interessato > 0 OR rinviato_o_non_presente > 0
"""
