"""Month reports over a span of the caller's choice, and what they do with repeated invoices."""

import datetime as dt
from decimal import Decimal

import pytest

from registro.plans import commissions, ingest
from registro.sources.csv import export_csv
from registro.sources.schemas import RAW_TABLES, SCHEMAS
from registro.sources.tables import load_raw_tables

SPAN = ((2025, 2), (2025, 3))
MONEY = "decimal(18,2)"


@pytest.fixture()
def tables(spark):
    """Three clients: one active with an invoice, one whose contract ended, and an active one of another rep."""
    contracts = spark.createDataFrame(
        [(1, "Alfa", "A", "MI"), (2, "Beta", "A", "MI"), (3, "Gamma", "B", "MI")],
        "id long, ragione_sociale_appaltante string, commerciale string, provincia_sede_legale_appaltante string")
    day = dt.date
    employee = spark.createDataFrame(
        [(1, 1, day(2025, 3, 1), day(2025, 6, 1)), (2, 2, day(2024, 1, 1), day(2024, 2, 1)), (3, 3, day(2025, 3, 5), day(2025, 4, 1)),
         (4, 9, day(2025, 3, 1), day(2025, 6, 1))],
        "id long, id_committente long, inizio_contratto date, fine_contratto date")
    flags = spark.createDataFrame([(1, 2025, 3, 1, 0)], "id_committente long, anno int, mese int, fattura int, pagamento int")
    return contracts, employee, flags


def invoices(spark, *clients):
    return spark.createDataFrame(
        [(c, 2025, 3, Decimal("10.00"), Decimal("2.00"), Decimal("5.00")) for c in clients],
        f"id_committente long, anno int, mese int, totale_gestione {MONEY}, totale_iva {MONEY}, totale_stipendio {MONEY}")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("broadcast", ["-1", "10485760"])
def test_repeated_invoices_fail_only_for_reported_clients(spark, tables, broadcast):
    contracts, employee, flags = tables
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        # Client 2 has no active employee, client 3 belongs to another rep, client 9 has no contract.
        others = invoices(spark, 1, 2, 2, 3, 3, 9, 9)
        assert len(rows(commissions.sales_commissions(contracts, employee, others, flags, 2025, 3, rep="A"))) == 1
        unlisted = invoices(spark, 1, 2, 2, 9, 9)
        assert len(rows(commissions.sales_commissions_all_months(contracts, employee, unlisted, flags, *SPAN))) == 2
        with pytest.raises(Exception, match="more than one invoice row"):
            commissions.sales_commissions_all_months(contracts, employee, others, flags, *SPAN).collect()
        with pytest.raises(Exception, match="more than one invoice row"):
            commissions.sales_commissions(contracts, employee, others, flags, 2025, 3).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_ingested_movement_is_clean_or_quarantined(spark, scratch):
    accounts = spark.createDataFrame([(1,)], "id long")
    movements = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 5)), (1, 1, dt.date(2024, 1, 5)), (2, 7, dt.date(2024, 1, 6)), (3, 1, None)],
        "id long, id_conto_corrente long, data_pagamento date")
    clean = ingest.ingest_movements(spark, movements, accounts, scratch + "/movements")
    assert rows(clean) == [(1, 1, dt.date(2024, 1, 5), 2024, 1)]
    stored = spark.read.parquet(scratch + "/movements").filter("stato = 'quarantine'")
    assert rows(stored.select("id", "motivo")) == [(2, "conto sconosciuto"), (3, "data mancante")]


def test_exported_value_with_line_breaks_is_one_row(spark, scratch):
    df = spark.createDataFrame([(1, "a\nb\r\nc"), (2, None)], "id int, note string").coalesce(1)
    lines = [r["line"] for r in export_csv(spark, df, scratch + "/csv").collect()]
    assert lines == ["id,note", '"1","a\nb\r\nc"', '"2","null"']


def test_second_file_with_another_type_fails(spark, scratch):
    for name in RAW_TABLES:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    other = spark.createDataFrame([], SCHEMAS["employee"]).selectExpr("cast(id as string) id", "* except (id)")
    other.write.mode("append").parquet(f"{scratch}/employee.parquet")
    with pytest.raises(Exception, match="(?i)schema|merge"):
        load_raw_tables(spark, scratch, register=False)
