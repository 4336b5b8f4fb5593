import datetime as dt

from table_folders import sf_dir
from oracle import assert_matches_sql
from registro.plans import appointments as A
from registro.sources.schemas import APPUNTAMENTI


def _appt(id_, booked, held, esito, rep="r"):
    return (id_, booked, held, esito, rep)


def test_weekend_booking_and_crossing_week(spark):
    # One appointment booked on Saturday 2024-01-06 and held on 2024-01-31.
    df = spark.createDataFrame([_appt(1, dt.date(2024, 1, 6), dt.datetime(2024, 1, 31, 10), "interessato")],
                               APPUNTAMENTI)
    rows = A.appointment_funnel(df).collect()
    months = [r for r in rows if r["livello_dettaglio"] == "mese"]
    weeks = [r for r in rows if r["livello_dettaglio"] == "settimana lavorativa"]
    assert [r["nome_mese"] for r in months] == ["dicembre", "gennaio", "febbraio"]
    assert [r["data_inizio"] for r in weeks][0] == dt.date(2023, 12, 25)
    assert [r["data_inizio"] for r in weeks][-1] == dt.date(2024, 2, 5)
    assert len(weeks) == 7
    jan = months[1]
    assert jan["tot_appt_presi"] == 1 and jan["tot_appt_interessato"] == 1 and jan["tot_appt_esitati"] == 1
    assert sum(w["tot_appt_presi"] for w in weeks) == 0
    crossing = [w for w in weeks if w["etichetta"] == "29-2 gen/feb"]
    assert len(crossing) == 1 and crossing[0]["tot_appt_interessato"] == 1
    assert crossing[0]["settimana_lavorativa_e_tra_mesi"] is True
    assert weeks[0]["etichetta"] == "25-29 dic"
    assert all(r["tot_appt_rinviato_o_non_presente"] == 0 for r in rows)


def test_null_outcome_and_empty_column(spark):
    df = spark.createDataFrame([
        _appt(1, dt.date(2024, 3, 4), dt.datetime(2024, 3, 5, 9), None),
        _appt(2, dt.date(2024, 3, 4), dt.datetime(2024, 3, 5, 9), "in attesa di esito"),
        _appt(3, dt.date(2024, 3, 4), dt.datetime(2024, 3, 5, 9), "non presente"),
    ], APPUNTAMENTI)
    march = [r for r in A.appointment_funnel(df).collect() if r["etichetta"] == "marzo"][0]
    assert march["tot_appt_presi"] == 3 and march["tot_appt_esitati"] == 1
    assert march["tot_appt_non_esitati"] == 1 and march["tot_appt_rinviato_o_non_presente"] == 1
    only_bookings = spark.createDataFrame([_appt(1, dt.date(2024, 3, 4), None, None)], APPUNTAMENTI)
    assert A.appointment_funnel(only_bookings).count() == 0
    assert A.period_calendar(only_bookings).count() == 0


def test_month_counters_sum_to_input(spark):
    base = sf_dir()
    df = A.run_appointment_funnel(spark, base)
    months = df.filter("livello_dettaglio = 'mese'").agg({"tot_appt_presi": "sum"}).first()[0]
    raw = spark.read.parquet(base + "/appuntamenti.parquet").filter("data_presa_appt IS NOT NULL").count()
    assert months == raw


def test_funnel_matches_sql(spark):
    base = sf_dir()
    assert_matches_sql(A.run_appointment_funnel(spark, base), base, A.APPOINTMENT_FUNNEL_SQL)
    assert_matches_sql(A.run_period_calendar(spark, base), base, A.PERIOD_CALENDAR_SQL)
    assert_matches_sql(A.run_appointment_funnel_by_rep(spark, base), base, A.APPOINTMENT_FUNNEL_BY_REP_SQL)
