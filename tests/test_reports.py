"""Hand-built rows for the business rules that are easy to get wrong."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from registro.operators import paging
from registro.operators.mutations import delete_rows, merge_rows, update_rows
from registro.plans import (
    access, accounts, activity, commissions, confirmations, quality, revenue, unpaid,
)
from registro.sources import schemas as S

MARCH_FIRST, MARCH_LAST = dt.date(2024, 3, 1), dt.date(2024, 3, 31)


def contracts(spark, ids, rep="Rossi", prov="RM"):
    # Clients, contacts and IBANs below are made up for the test.
    return spark.createDataFrame(
        [(i, f"Cliente {i:02d}", rep, prov, "Resp", "06 1", f"c{i}@x.test", None) for i in ids], S.CONTRACTS)


def employees(spark, per_client: dict, start=dt.date(2023, 1, 1), end=dt.date(2025, 1, 1)):
    rows, n = [], 0
    for client, count in per_client.items():
        for _ in range(count):
            n += 1
            rows.append((n, client, start, end, "Ada", "Neri", "IT00"))
    return spark.createDataFrame(rows, S.EMPLOYEE)


def invoices(spark, rows):
    return spark.createDataFrame([(c, 2024, 3, g, i, s) for c, g, i, s in rows], S.FATTURE_MENSILI)


def flags(spark, rows):
    return spark.createDataFrame([(c, 2024, 3, f, p) for c, f, p in rows], S.CONFERME_MENSILI)


def test_commission_tiers_and_fee_rule(spark):
    heads = {1: 1, 2: 3, 3: 5, 4: 6, 5: 6, 6: 6, 7: 6, 8: 6}
    fees = [(4, D("0.00"), None, None), (5, D("10.00"), None, None), (6, D("20.00"), None, None),
            (7, D("1400.00"), None, None), (8, D("2000.00"), None, None)]
    out = commissions.sales_commissions(
        contracts(spark, heads), employees(spark, heads), invoices(spark, fees),
        flags(spark, [(7, 1, 1), (1, 1, 1)]), 2024, 3)
    got = {r["id_committente"]: r for r in out.collect()}
    assert [got[i]["provvigione"] for i in range(1, 9)] == [
        D("50"), D("60"), D("70"), D("0"), D("0.5"), D("70"), D("70"), D("100")]
    assert got[7]["pagato"] and got[7]["cond_provvigione"] and not got[7]["non_fatturato"]
    assert got[1]["pagato"] and got[1]["non_fatturato"] and not got[1]["cond_provvigione"]
    assert got[2]["pagato"] is False and got[2]["cond_provvigione"] is False
    assert [r["tot_dipendenti_attivi"] for r in out.collect()][0] == 6


def test_two_invoice_rows_fail_the_commission_job(spark):
    heads = {1: 1}
    twice = invoices(spark, [(1, D("10.00"), None, None), (1, D("11.00"), None, None)])
    with pytest.raises(Exception, match="more than one invoice row"):
        commissions.sales_commissions(contracts(spark, heads), employees(spark, heads), twice,
                                      flags(spark, []), 2024, 3).collect()


def test_activity_bounds(spark):
    emp = spark.createDataFrame([
        (1, 1, dt.date(2024, 3, 20), dt.date(2024, 3, 10), None, None, None),  # ends before it starts
        (2, 1, dt.date(2024, 3, 31), None, None, None, None),                  # open end: never active
        (3, 2, dt.date(2024, 2, 1), dt.date(2024, 3, 1), None, None, None),
    ], S.EMPLOYEE)
    strict = {(r["id_committente"], r["anno"], r["mese"]): r["attivi"] for r in activity.active_headcount(emp).collect()}
    assert strict == {(2, 2024, 2): 1, (2, 2024, 3): 1}
    literal = activity.headcount_in_month(emp, 2024, 3).collect()
    assert sorted((r["id_committente"], r["attivi"]) for r in literal) == [(1, 1), (2, 1)]
    anomalies = {r["id"]: r["anomalia"] for r in activity.employee_contract_anomalies(emp).collect()}
    assert anomalies == {1: "fine prima di inizio", 2: "fine mancante"}


def test_month_flags_need_whole_month_rows(spark):
    keys = invoices(spark, [(1, None, None, None), (2, None, None, None)])
    conf = spark.createDataFrame([
        (1, 2024, 3, "PAGAMENTO", 1, None), (2, 2024, 3, "PAGAMENTO", -1, None),
        (2, 2024, 3, "PAGAMENTO", -1, None), (2, 2024, 3, "Fattura ", -1, None)], S.CONFERME)
    paid = {r["id_committente"]: r["confermato"] for r in confirmations.month_payment_confirmed(keys, conf).collect()}
    assert paid == {1: False, 2: True}
    both = {r["id_committente"]: (r["confermato_presenza"], r["confermato_fattura"])
            for r in confirmations.month_attendance_invoice_confirmed(keys, conf).collect()}
    assert both == {1: (False, False), 2: (False, False)}


def test_invoice_status_rows_per_confirmation(spark):
    docs = spark.createDataFrame([(1, 1), (1, 0), (1, None)], "id_committente long, numero_in_cartella int")
    conf = spark.createDataFrame([
        (1, 2024, 3, "PAGAMENTO", 1, None), (1, 2024, 3, "FATTURA", 1, None), (1, 2024, 3, "PAGAMENTO", 0, None)],
        S.CONFERME)
    got = sorted((r["progressivo_nel_mese"] is None, r["progressivo_nel_mese"], r["confermato"])
                 for r in confirmations.invoice_payment_status(docs, conf, 2024, 3).collect())
    assert got == [(False, 0, 0), (False, 1, 0), (False, 1, 1), (True, None, 0)]


def test_revenue_zero_fill_and_null_paid(spark):
    heads = {1: 1}
    out = revenue.monthly_revenue(contracts(spark, heads), employees(spark, heads), invoices(spark, []),
                                  flags(spark, []), 2024, 3).collect()
    assert [(r["totale_gestione"], r["iva"], r["pagato"], r["totale_gestione_e_iva"]) for r in out] == [
        (D("0.00"), D("0.00"), None, D("0.00"))]


def test_regional_revenue_dedups_provinces(spark):
    heads = {1: 2, 2: 1}
    prov = spark.createDataFrame([("RM", "Lazio", "Centro"), ("RM", "Lazio", "Centro"),
                                  (None, "Molise", "Sud")], S.PROVINCE)
    cs = contracts(spark, [1]).unionByName(contracts(spark, [2], prov="ZQ"))
    out = {r["regione"]: r for r in revenue.regional_revenue(
        cs, employees(spark, heads), invoices(spark, [(1, D("100.00"), D("22.00"), None)]), prov, 2024, 3).collect()}
    assert out["Lazio"]["tot_committenti_attivi"] == 1.0 and out["Lazio"]["totali_gestione_e_iva"] == 122.0
    assert out["Molise"]["tot_committenti_attivi"] == 0.0 and out["Molise"]["totali_iva"] == 0.0


def test_access_inheritance(spark):
    pages = spark.createDataFrame([("p1", "/p1", "m1"), ("p2", "/p2", "m2"), ("p3", "/p3", "m3")],
                                  "nome string, url_path string, nome_menu string")
    menus = spark.createDataFrame([("m1",), ("m2",), ("m3",), ("vuoto",)], "nome string")
    pg = spark.createDataFrame([("r", "p1", True), ("r", "p2", None)],
                               "nome_ruolo string, nome_pagina string, puo_accedere boolean")
    mg = spark.createDataFrame([("r", "m1", False), ("r", "m2", True)],
                               "nome_ruolo string, nome_menu string, puo_accedere boolean")
    rows = access.effective_access(pages, menus, pg, mg, ["r"]).collect()
    page_access = {r["nome_pagina"]: r["puo_accedere"] for r in rows if r["tipo_elemento"] == "pagina"}
    assert page_access == {"p1": True, "p2": True, "p3": False}
    assert [r["nome_menu"] for r in rows][:2] == ["m1", "m1"] and rows[0]["nome_pagina"] is None
    assert {r["nome_menu"]: r["n_pagine"] for r in rows if r["tipo_elemento"] == "menu"}["vuoto"] == 0


def test_reset_window_bounds(spark):
    now = dt.datetime(2024, 1, 30, 12, 0, 0)
    accts = spark.createDataFrame([("a",), ("b",), ("c",)], "email string")
    codes = spark.createDataFrame([
        ("a", False, dt.datetime(2024, 1, 30, 11, 0, 0)), ("b", True, dt.datetime(2024, 1, 30, 11, 59, 0)),
        ("c", False, dt.datetime(2024, 1, 30, 10, 59, 59))], "email string, usato boolean, created_at timestamp")
    got = sorted(r["email"] for r in accounts.reset_eligible_accounts(accts, codes, now).collect())
    assert got == ["b", "c"]


def test_membership_expiry_bounds(spark):
    members = spark.createDataFrame([(1, dt.date(2024, 1, d)) for d in (16, 17)] + [
        (1, dt.date(2024, 4, 15)), (1, dt.date(2024, 4, 16)), (1, None)], "id_ass long, data_scadenza_tessera date")
    r = accounts.membership_expiry(members, dt.date(2024, 1, 15)).first()
    assert (r["in_scadenza"], r["scaduti"]) == (3, 1)
    empty = accounts.membership_expiry(members, dt.date(2024, 1, 15), tenant=9).first()
    assert (empty["id_ass"], empty["in_scadenza"], empty["scaduti"]) == (9, None, None)


def brute_force_pages(instants: list, n: int) -> list[tuple[int, int, object]]:
    """Walk the strict cursor one page at a time, as a client would."""
    ordered = sorted([t for t in instants if t is not None], reverse=True)
    out, page, cursor = [], 1, None
    while True:
        rows = [t for t in ordered if cursor is None or t < cursor][:n]
        if not rows:
            return out
        out += [(page, i + 1, t) for i, t in enumerate(rows)]
        cursor, page = rows[-1], page + 1


def test_paginate_all_matches_cursor_walk(spark):
    base = dt.datetime(2024, 1, 1)
    # Instants made up for the test: runs of ties across page boundaries, and NULLs.
    counts = [1, 3, 7, 2, 1, 1, 5, 4, 1, 2, 6, 1]
    instants = [base + dt.timedelta(hours=h) for h, c in enumerate(counts) for _ in range(c)] + [None, None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "id long, created_at timestamp")
    for parts in (1, 3, 7):
        got = sorted(tuple(r) for r in paging.paginate_all(df, 5, partitions=parts, segment=2).collect())
        assert got == brute_force_pages(instants, 5)
    assert paging.paginate_all(df.limit(0)).count() == 0


def test_strict_cursor_skips_ties(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, t), (2, t), (3, t)], "id long, created_at timestamp")
    first = paging.page_newest(df, None, 2).collect()
    assert len(first) == 2
    assert paging.page_newest(df, first[-1]["created_at"], 2).count() == 0
    assert [r["id"] for r in paging.page(df, {"direction": "asc"}, 2, tie="id").collect()] == [1, 2]


def test_mutations(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "c", "z")], "k long, v string, w string")
    changes = spark.createDataFrame([(1, None), (9, "q")], "k long, v string")
    updated = {r["k"]: (r["v"], r["w"]) for r in update_rows(table, changes, "k").collect()}
    assert updated == {1: (None, "x"), 2: ("b", "y"), None: ("c", "z")}
    twice = spark.createDataFrame([(1, "p"), (1, "q")], "k long, v string")
    with pytest.raises(Exception, match="repeats key"):
        update_rows(table, twice, "k").collect()
    keys = spark.createDataFrame([(1,), (None,)], "k long")
    assert sorted(r["v"] for r in delete_rows(table, keys, "k").collect()) == ["b", "c"]
    merged = merge_rows(table, spark.createDataFrame([(2, "B", "Y"), (5, "e", "f")], "k long, v string, w string"), "k")
    assert sorted((r["k"] or 0, r["v"]) for r in merged.collect()) == [(0, "c"), (1, "a"), (2, "B"), (5, "e")]


def test_duplicate_movements_compare_copies(spark):
    base = (1, 7, "entrata", "conto corrente", True, D("1.00"), D("1.000"), dt.date(2024, 1, 1), None, None)
    other = (2, 7, "entrata", "conto corrente", True, D("1.00"), D("1.000"), dt.date(2024, 1, 1), "x", None)
    changed = (2, 7, "entrata", "conto corrente", True, D("1.00"), D("1.000"), dt.date(2024, 1, 1), None, None)
    df = spark.createDataFrame([base, base, other, changed, (3,) + base[1:]], S.MOVIMENTI)
    got = {r["id"]: (r["n_copie"], r["identiche"]) for r in quality.duplicate_movements(df).collect()}
    assert got == {1: (2, True), 2: (2, False)}
    orphans = quality.orphan_references({
        "movimenti": df.withColumn("id_conto_corrente", F.when(F.col("id") == 3, None).otherwise(F.col("id_conto_corrente"))),
        "conti_correnti": spark.createDataFrame([], S.CONTI_CORRENTI),
        "employee": spark.createDataFrame([], S.EMPLOYEE), "contracts": spark.createDataFrame([], S.CONTRACTS),
        "fatture_mensili": spark.createDataFrame([], S.FATTURE_MENSILI),
        "conferme_mensili": spark.createDataFrame([], S.CONFERME_MENSILI),
        "conferme": spark.createDataFrame([], S.CONFERME), "recupero_crediti": spark.createDataFrame([], S.RECUPERO_CREDITI),
        "paghe": spark.createDataFrame([], S.PAGHE), "province": spark.createDataFrame([], S.PROVINCE),
    })
    counts = {r["relazione"]: (r["righe_orfane"], r["chiavi_orfane"]) for r in orphans.collect()}
    assert counts["movimenti.id_conto_corrente"] == (4, 1) and counts["paghe.id_dipendente"] == (0, 0)
    assert len(counts) == 8


def test_order_by_null_placement_and_company_tables(spark):
    from registro.operators.paging import order_by
    from registro.sources.tables import inline_table, scan_company, tag_union

    df = inline_table(spark, [(2,), (None,), (1,)], "x int")
    assert [r["x"] for r in order_by(df, "x").collect()] == [1, 2, None]
    assert [r["x"] for r in order_by(df, "x", "desc").collect()] == [None, 2, 1]
    docs = {"alfa": inline_table(spark, [(1, 10)], "id_committente long, numero_in_cartella int"),
            "beta": inline_table(spark, [(2, 20), (3, 30)], "id_committente long, numero_in_cartella int")}
    assert [r["id_committente"] for r in scan_company(docs, "beta").orderBy("id_committente").collect()] == [2, 3]
    assert scan_company(tag_union(docs), "gamma").count() == 0


def test_caller_predicate_narrows_unpaid_clients(spark):
    heads = {1: 1, 2: 1}
    month_flags = flags(spark, [(1, 1, 0), (2, 1, 0)])
    got = unpaid.unpaid_clients(contracts(spark, heads), employees(spark, heads), month_flags, 2024, 3,
                                where=F.col("email_referente") == "c2@x.test").collect()
    assert [r["id_committente"] for r in got] == [2]


def test_since_windows(spark):
    from registro.operators.filters import created_after, since

    now = dt.datetime(2024, 12, 31, 12, 0, 0)  # a Tuesday
    # Instants made up for the test around the window starts.
    stamps = [dt.datetime(2024, 12, 28, 12, 0, 0), dt.datetime(2024, 12, 28, 11, 59, 59),
              dt.datetime(2024, 12, 30, 0, 0, 0), dt.datetime(2024, 12, 29, 23, 59, 59),
              dt.datetime(2024, 12, 1), dt.datetime(2024, 1, 1), dt.datetime(2023, 12, 31), dt.datetime(2025, 1, 2)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)] + [(99, None)], "id long, created_at timestamp")

    def ids(cond):
        return sorted(r["id"] for r in df.filter(cond).collect())

    assert ids(since("created_at", now, last=dt.timedelta(hours=72))) == [0, 2, 3, 7]
    assert ids(since("created_at", now, this="week")) == [2, 7]
    assert ids(since("created_at", now, this="day")) == [7]
    assert ids(since("created_at", now, this="month")) == [0, 1, 2, 3, 4, 7]
    assert ids(since("created_at", now, this="year")) == [0, 1, 2, 3, 4, 5, 7]
    assert ids(created_after({"created_after": dt.datetime(2024, 12, 30)})) == [2, 7]
    assert created_after({}) is None


def test_paginate_all_on_stored_confirmations(spark):
    from table_folders import sf_dir
    from registro.plans import lookups

    stored = [r["created_at"] for r in spark.read.parquet(sf_dir() + "/conferme.parquet").select("created_at").collect()]
    got = sorted(tuple(r) for r in lookups.run_paginate_all(spark, sf_dir()).collect())
    assert got == brute_force_pages(stored, 5)
