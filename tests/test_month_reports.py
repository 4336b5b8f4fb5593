"""Turnover, conversion, billed against paid wages, payment orders and movement search."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from oracle import assert_matches_sql
from table_folders import sf_dir
from registro.operators.filters import months_before
from registro.plans import activity, appointments, lookups, reconciliation
from registro.sources import schemas as S

UTC = dt.timezone.utc


@pytest.mark.parametrize(("run", "sql"), [
    (activity.run_client_turnover, activity.CLIENT_TURNOVER_SQL),
    (appointments.run_appointment_conversion_by_rep, appointments.APPOINTMENT_CONVERSION_BY_REP_SQL),
    (reconciliation.run_wage_billing_reconciliation, reconciliation.WAGE_BILLING_RECONCILIATION_SQL),
    (lookups.run_search_movements, lookups.SEARCH_MOVEMENTS_SQL),
])
def test_matches_sql_on_stored_tables(spark, run, sql):
    assert_matches_sql(run(spark, sf_dir()), sf_dir(), sql)


def clients(spark, *ids):
    return spark.createDataFrame([(i, *[None] * 7) for i in ids], S.CONTRACTS)


def employee(n, client, start=None, end=None, iban=None):
    return n, client, start, end, "Ada", "Neri", iban  # made up for the test


def test_turnover(spark):
    staff = spark.createDataFrame([
        employee(1, 1, dt.date(2024, 1, 5), dt.date(2024, 2, 1)), employee(2, 1, dt.date(2024, 2, 9), dt.date(2024, 2, 10)),
        employee(3, 1, dt.date(2024, 4, 30), dt.date(2030, 1, 1)),  # back in April
        employee(4, 2, dt.date(2020, 1, 1), dt.date(2024, 1, 1)),  # active before the span
        employee(5, 3, dt.date(2020, 1, 1), dt.date(2020, 2, 1)), employee(6, 3, dt.date(2024, 3, 1), dt.date(2024, 3, 1)),
        employee(7, 9, dt.date(2024, 1, 1), dt.date(2024, 5, 1)),  # no such client
        employee(8, 2, dt.date(2024, 2, 1), None),
    ], S.EMPLOYEE)
    rows = activity.client_turnover(clients(spark, 1, 2, 3), staff, (2024, 1), (2024, 5)).orderBy("anno", "mese").collect()
    assert [tuple(r) for r in rows] == [
        (2024, 1, 2, 1, 0, 0), (2024, 2, 1, 0, 0, 1), (2024, 3, 1, 0, 1, 1), (2024, 4, 1, 0, 1, 1), (2024, 5, 1, 0, 0, 0)]


def test_conversion(spark):
    day = dt.datetime(2024, 3, 31, 23, 30, tzinfo=UTC)
    rows = spark.createDataFrame([
        (1, None, day, "firma precontratto", "Rossi"), (2, None, day, "Interessato", "Rossi"), (3, None, day, "annullato", "Rossi"),
        (4, None, day, None, "Rossi"), (5, None, None, "interessato", "Rossi"), (6, None, day, "interessato", None),
        (7, None, day, "rinviato", "Verdi"),
    ], S.APPUNTAMENTI)
    found = {tuple(r) for r in appointments.appointment_conversion_by_rep(rows).collect()}
    assert found == {("Rossi", 2024, 3, 2, 1, 0.5), (None, 2024, 3, 1, 0, 0.0)}


def test_billed_against_paid(spark):
    invoices = spark.createDataFrame([(1, 2024, 3, None, None, D(100)), (1, 2024, 3, None, None, None), (8, 2024, 3, None, None, D(5))], S.FATTURE_MENSILI)
    wages = spark.createDataFrame([(1, 2024, 3, 1, D(30), None, 1), (1, 2024, 3, 1, D(30), None, 1), (2, 2024, 3, 1, D(7), None, 1), (3, 2024, 3, 1, D(2), None, 1)], S.PAGHE)
    staff = spark.createDataFrame([employee(1, 1), employee(2, None)], S.EMPLOYEE)
    found = {tuple(r) for r in reconciliation.wage_billing_reconciliation(invoices, wages, staff).collect()}
    assert found == {(1, 2024, 3, D(100), D(60), D(40), 2, 2), (8, 2024, 3, D(5), D(0), D(5), 1, 0), (None, 2024, 3, D(0), D(9), D(-9), 0, 2)}


def test_search_is_sorted_and_takes_calendar_months(spark):
    assert months_before(dt.datetime(2024, 12, 31, 12), 3) == dt.datetime(2024, 9, 30, 12)
    assert months_before(dt.datetime(2024, 2, 29), 12) == dt.datetime(2023, 2, 28)
    now = dt.datetime(2024, 12, 31, 12)

    def row(n, amount, text, created):
        return n, 1, None, None, None, amount, None, None, text, created and created.replace(tzinfo=UTC)

    edge = dt.datetime(2024, 9, 30, 12)
    rows = spark.createDataFrame([
        row(1, D(5), "AFFITTO sede", edge), row(2, D(9), "affitto", now), row(3, None, "un affitto", now), row(4, D(7), None, now),
        row(5, D(8), "affitto", edge - dt.timedelta(seconds=1)), row(6, D(8), "affitto", None), row(7, D(6), "altro", now)], S.MOVIMENTI)
    assert [r.id for r in lookups.search_movements(rows, now, 3, {"contains": "%Affitto%"}).collect()] == [3, 2, 1]
    assert lookups.search_movements(rows, now, 3, {}).count() == 5
