import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from table_folders import sf_dir
from oracle import assert_matches_sql
from registro.plans import balances as B
from registro.sources.schemas import CONTI_CORRENTI, MOVIMENTI
from registro.sources.tables import read_table

AS_OF = dt.date(2024, 6, 15)


def _account(id_, saldo, opening, id_ass=1):
    return (id_, id_ass, "Banca", "N1", "IT00", False, saldo, opening, "Ag", None)


def _move(id_, acct, tipo, metodo, pagato, importo, quantita, day):
    return (id_, acct, tipo, metodo, pagato, importo, quantita, day, None, None)


def test_balance_edge_cases(spark):
    d0 = dt.date(2023, 1, 1)
    accounts = spark.createDataFrame([
        _account(1, Decimal("100.00"), d0),
        _account(2, Decimal("50.00"), d0),
        _account(3, None, d0),
        _account(4, Decimal("1.00"), None),
        _account(5, Decimal("1.00"), dt.date(2024, 7, 1)),
        _account(6, Decimal("1.00"), dt.date(2024, 1, 1)),
        _account(7, None, None),
    ], CONTI_CORRENTI)
    q1 = Decimal("1.000")
    moves = spark.createDataFrame([
        _move(10, 1, "entrata", "conto corrente", True, Decimal("10.00"), Decimal("2.000"), dt.date(2023, 5, 1)),
        _move(10, 1, "entrata", "conto corrente", True, Decimal("10.00"), Decimal("2.000"), dt.date(2023, 5, 1)),
        _move(11, 1, "entrata", "conto corrente", False, Decimal("50.00"), q1, dt.date(2023, 5, 1)),
        _move(12, 1, "uscita", "conto corrente", False, Decimal("5.00"), q1, dt.date(2023, 5, 1)),
        _move(13, 1, "Entrata", "conto corrente", True, Decimal("7.00"), q1, dt.date(2023, 5, 1)),
        _move(14, 1, "entrata", "Conto Corrente", True, Decimal("7.00"), q1, dt.date(2023, 5, 1)),
        _move(15, 1, "entrata", "conto corrente", True, Decimal("7.00"), q1, dt.date(2024, 1, 1)),
        _move(16, 1, "entrata", "conto corrente", True, Decimal("7.00"), q1, dt.date(2022, 12, 31)),
        _move(17, 1, "uscita", "conto corrente", None, None, q1, dt.date(2023, 6, 1)),
        _move(18, 1, "entrata", "conto corrente", True, Decimal("3.00"), None, dt.date(2023, 6, 1)),
    ], MOVIMENTI)
    out = {r["id"]: r for r in B.account_balances(accounts, moves, 2023, AS_OF).collect()}
    assert out[1]["_err"] is None and out[1]["_diff"] == Decimal("15") and out[1]["_saldo"] == Decimal("115")
    assert out[2]["_diff"] == 0 and out[2]["_saldo"] == Decimal("50")
    assert out[3]["_err"] == "saldo iniz. nullo" and out[3]["_diff"] is None and out[3]["_saldo"] is None
    assert out[4]["_err"] == "data saldo iniz. nulla"
    assert out[5]["_err"] == "data saldo iniz. non valida"
    assert out[6]["_err"] == "non disp."
    assert out[7]["_err"] == "saldo iniz. nullo"
    coded = B.account_balances_coded(accounts, moves.select(
        *[c for c in moves.columns if c not in ("tipo_movimento", "metodo_pagamento")],
        F.when(F.col("tipo_movimento") == "entrata", 1).when(F.col("tipo_movimento") == "uscita", 0).alias("tipo_movimento"),
        F.when(F.col("metodo_pagamento") == "conto corrente", 1).when(F.col("metodo_pagamento").isNotNull(), 2).alias("metodo_pagamento"),
    ), 2023, AS_OF)
    coded_rows = {r["id"]: r for r in coded.collect()}
    assert coded.columns == ["id", "nome_banca", "numero_conto", "data_saldo_iniziale", "saldo_iniziale",
                             "created_at", "diff", "saldo", "err"]
    assert coded_rows[1]["diff"] == Decimal("15")
    assert coded_rows[3]["err"] == "saldo iniziale nullo"


def test_fiscal_cutoff():
    assert B.fiscal_cutoff(2023, AS_OF) == dt.date(2023, 12, 31)
    assert B.fiscal_cutoff(2024, AS_OF) == AS_OF
    assert B.fiscal_cutoff(2025, AS_OF) == AS_OF


def test_account_balances_matches_sql(spark, scratch):
    base = sf_dir()
    df = B.run_account_balances(spark, base, out=scratch + "/bal")
    assert_matches_sql(df, base, B.ACCOUNT_BALANCES_SQL)


def test_all_years_matches_sql(spark):
    base = sf_dir()
    assert_matches_sql(B.run_account_balances_all_years(spark, base), base, B.ACCOUNT_BALANCES_ALL_YEARS_SQL)


def test_all_years_agrees_with_single_year(spark):
    base = sf_dir("sf0.001")
    acc, mv = read_table(spark, base, "conti_correnti"), read_table(spark, base, "movimenti")
    many = B.account_balances_all_years(acc, mv, AS_OF).filter("fiscal_year = 2021")
    one = B.account_balances(acc, mv, 2021, AS_OF).select(
        "id", F.lit(2021).alias("fiscal_year"), F.col("_err").alias("err"),
        F.col("_diff").alias("diff"), F.col("_saldo").alias("saldo"))
    assert many.exceptAll(one).count() == 0 and one.exceptAll(many).count() == 0


def test_validation_and_totals_match_sql(spark, scratch):
    base = sf_dir()
    assert_matches_sql(B.run_account_validation(spark, base, quarantine=scratch + "/q"), base,
                       B.ACCOUNT_VALIDATION_SQL)
    quarantined = spark.read.parquet(scratch + "/q")
    assert quarantined.filter("err IS NULL").count() == 0
    assert_matches_sql(B.run_tenant_balance_totals(spark, base), base, B.TENANT_BALANCE_TOTALS_SQL)


def test_monthly_flows_match_sql(spark):
    base = sf_dir()
    assert_matches_sql(B.run_monthly_account_flows(spark, base), base, B.MONTHLY_ACCOUNT_FLOWS_SQL)
