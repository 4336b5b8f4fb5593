"""Stored account-month totals: taking in loads one by one equals one run over everything."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from registro.plans.account_months import account_months, month_store, take_in
from registro.plans.balances import monthly_account_flows
from registro.sources.schemas import MOVIMENTI
from registro.sources.tables import read_table
from table_folders import sf_dir


def movement(id_, account, amount, day, method="conto corrente", kind="entrata"):
    # Movements made up for the test.
    return id_, account, kind, method, True, amount and D(amount), D("1.000"), day, None, None


def rows(df):
    return {tuple(r[:3]): tuple(map(int, r[3:])) for r in df.collect()}


def test_corrections_move_between_months(spark, scratch):
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    first = [movement(1, 7, "10.00", jan), movement(2, 7, "5.00", jan), movement(2, 7, "5.00", jan), movement(3, None, "2.00", jan),
             movement(4, 7, "1.00", jan, "contanti"), movement(5, 8, "4.00", feb), movement(6, 9, "4.00", None)]
    second = [movement(2, 7, "6.00", feb), movement(4, 7, "1.00", jan), movement(5, 8, "4.00", feb, "contanti"), movement(1, 7, "10.00", jan),
              movement(3, None, "2.00", jan, kind="uscita"), movement(6, 9, "3.00", feb)]
    root = f"{scratch}/months"
    report = take_in(spark, spark.createDataFrame(first, MOVIMENTI), root)
    assert rows(report) == {(7, 2024, 1): (0, 15, 0, 2), (None, 2024, 1): (0, 2, 0, 1), (8, 2024, 2): (0, 4, 0, 1)}
    load = spark.createDataFrame(second, MOVIMENTI)
    expected = {(7, 2024, 1): (15, 11, 2, 2), (7, 2024, 2): (0, 6, 0, 1), (8, 2024, 2): (4, 0, 1, 0), (None, 2024, 1): (2, -2, 1, 1), (9, 2024, 2): (0, 3, 0, 1)}
    assert rows(take_in(spark, load, root)) == expected
    # The same load again restates nothing, and publishes nothing.
    versions = month_store(spark, root).live()
    assert rows(take_in(spark, load, root)) == {} and month_store(spark, root).live() == versions
    assert rows(account_months(spark, root)) == {(7, 2024, 1): (11, 2), (7, 2024, 2): (6, 1), (None, 2024, 1): (-2, 1), (9, 2024, 2): (3, 1)}


def test_later_files_read_only_their_months(spark, scratch):
    """Loads one by one equal a full run; a load of one month writes only that month."""
    movements, root = read_table(spark, sf_dir("sf0.001"), "movimenti"), f"{scratch}/months"
    month = F.date_format("data_pagamento", "yyyy-MM")
    late = movements.filter(month == "2024-03")
    others = movements.filter(F.coalesce(month != "2024-03", F.lit(True)))
    for part in range(2):
        take_in(spark, others.filter(F.col("id") % 2 == part), root)
    report = take_in(spark, late, root)
    assert {(r.anno, r.mese) for r in report.collect()} == {(2024, 3)}
    written = spark.read.parquet(f"{month_store(spark, root).live()[-1].path}/mesi").inputFiles()
    assert written and all("anno=2024/mese=3/" in path for path in written)
    read = account_months(spark, root, (F.col("anno") == 2024) & (F.col("mese") == 3))
    assert "PartitionFilters: [isnotnull(anno" in read._jdf.queryExecution().toString()
    full = monthly_account_flows(movements).select("id_conto_corrente", "anno", "mese", "netto", "n_movimenti")
    assert sorted(map(str, account_months(spark, root).collect())) == sorted(str(r).replace("n_movimenti=", "n=") for r in full.collect())
