"""Streaming jobs: a stop and restart between two landings gives the batch result,
re-sent and late rows are handled once, and nothing is lost or repeated."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F
from pyspark.sql import types as T

from registro.plans import appointments as A
from registro.plans import balances as B
from registro.plans import ingest as I
from registro.sources import schemas as S
from registro.streaming import common
from registro.streaming import movements as SM
from registro.streaming import reports as SR

AS_OF = dt.date(2024, 6, 15)


def land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _move(id_, acct, tipo, pagato, importo, day, created):
    # Movements made up for the test.
    return (id_, acct, tipo, "conto corrente", pagato, importo, D("1.000"), day, None, created)


def test_balances_survive_restart_with_late_and_resent_rows(spark, scratch):
    accounts = spark.createDataFrame([
        (1, 1, "B", "N", "I", False, D("100.00"), dt.date(2023, 1, 1), None, None),
        (2, 1, "B", "N", "I", False, None, dt.date(2023, 1, 1), None, None),
    ], S.CONTI_CORRENTI)
    first = [_move(1, 1, "entrata", True, D("10.00"), dt.date(2023, 2, 1), dt.datetime(2023, 2, 1)),
             _move(2, 1, "uscita", False, D("3.00"), dt.date(2023, 3, 1), dt.datetime(2023, 3, 1))]
    # Second landing: a re-sent copy of id 1, and a row paid in 2023 arriving a year late.
    second = [first[0], _move(3, 1, "entrata", True, D("5.00"), dt.date(2023, 4, 1), dt.datetime(2024, 4, 1))]
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(spark.createDataFrame(first, S.MOVIMENTI), landing)
    one = {r["id"]: r for r in SM.stream_account_balances(spark, landing, accounts, root).collect()}
    assert one[1]["_diff"] == D("7") and one[2]["_err"] == "saldo iniz. nullo"
    land(spark.createDataFrame(second, S.MOVIMENTI), landing)
    two = SM.stream_account_balances(spark, landing, accounts, root)
    every = spark.createDataFrame(first + second, S.MOVIMENTI)
    batch = B.account_balances(accounts, every, 2023, AS_OF).select("id", "_err", "_diff", "_saldo")
    assert sorted(map(tuple, two.collect())) == sorted(map(tuple, batch.collect()))
    assert {r["id"]: r["_saldo"] for r in two.collect()}[1] == D("112")
    # A third run with nothing new changes nothing.
    three = SM.stream_account_balances(spark, landing, accounts, root)
    assert sorted(map(tuple, three.collect())) == sorted(map(tuple, batch.collect()))


def test_ingest_stream_exactly_once(spark, scratch):
    accounts = spark.createDataFrame([(1, 1, None, None, None, None, None, None, None, None)], S.CONTI_CORRENTI)
    rows = [_move(1, 1, "entrata", True, D("1.00"), dt.date(2024, 1, 5), None),
            _move(2, 9, "entrata", True, D("1.00"), dt.date(2024, 1, 5), None),
            _move(3, 1, "entrata", True, D("1.00"), None, None)]
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(spark.createDataFrame(rows, S.MOVIMENTI), landing)
    SM.stream_movement_ingest(spark, landing, accounts, root)
    land(spark.createDataFrame([rows[0], _move(4, 1, "uscita", None, None, dt.date(2024, 2, 1), None)], S.MOVIMENTI),
         landing)
    clean = SM.stream_movement_ingest(spark, landing, accounts, root)
    assert sorted((r["id"], r["anno"], r["mese"]) for r in clean.collect()) == [(1, 2024, 1), (4, 2024, 2)]
    reasons = {r["id"]: r["motivo"] for r in SM.ingested_movements(spark, root, SM.QUARANTINE).collect()}
    assert reasons == {2: I.UNKNOWN_ACCOUNT, 3: I.MISSING_DATE}


def test_funnel_stream_grows_range(spark, scratch):
    early = [(1, dt.date(2024, 3, 4), dt.datetime(2024, 3, 5, 9), "interessato", "r")]
    late = [(2, dt.date(2024, 1, 8), dt.datetime(2024, 1, 9, 9), "rinviato", "r")]
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(spark.createDataFrame(early, S.APPUNTAMENTI), landing)
    SR.stream_appointment_funnel(spark, landing, root)
    land(spark.createDataFrame(late, S.APPUNTAMENTI), landing)
    got = SR.stream_appointment_funnel(spark, landing, root)
    want = A.appointment_funnel(spark.createDataFrame(early + late, S.APPUNTAMENTI)).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_confirmation_and_reset_streams(spark, scratch):
    conf = [(1, 2024, 3, "PAGAMENTO", -1, dt.datetime(2024, 3, 1)), (1, 2024, 3, "FATTURA", 2, dt.datetime(2024, 3, 2)),
            (2, 2024, 3, "PRESENZA", -1, dt.datetime(2024, 6, 1))]
    landing, root = os.path.join(scratch, "c_landing"), os.path.join(scratch, "c_state")
    land(spark.createDataFrame(conf[:2], S.CONFERME), landing)
    SR.stream_month_confirmations(spark, landing, root)
    land(spark.createDataFrame(conf[2:] + conf[:1], S.CONFERME), landing)
    flags = {r["id_committente"]: (r["pagamento"], r["presenza"], r["fattura"])
             for r in SR.stream_month_confirmations(spark, landing, root).collect()}
    assert flags == {1: (True, False, False), 2: (False, True, False)}

    now = dt.datetime(2024, 1, 30, 12)
    codes_landing, codes_root = os.path.join(scratch, "r_landing"), os.path.join(scratch, "r_state")
    schema = "email string, usato boolean, created_at timestamp"
    land(spark.createDataFrame([("a", False, dt.datetime(2024, 1, 30, 11, 30)), ("b", False, dt.datetime(2024, 1, 29))],
                               schema), codes_landing)
    stream = spark.readStream.schema(schema).parquet(codes_landing)
    assert sorted(r["email"] for r in SR.stream_reset_eligibility(spark, stream, codes_root, now).collect()) == ["b"]
    land(spark.createDataFrame([("b", False, dt.datetime(2024, 1, 31)), ("c", True, now)], schema), codes_landing)
    stream = spark.readStream.schema(schema).parquet(codes_landing)
    got = sorted(r["email"] for r in SR.stream_reset_eligibility(spark, stream, codes_root, now).collect())
    assert got == ["c"]


def test_listing_stream_appends_once(spark, scratch):
    html = ('<ul class="items_listing"><li><article><div class="item_list_inner"><div class="item_description">'
            '<h2><a>Uno - #1</a></h2></div></div></article></li></ul>')
    schema = S.LISTING_PAGES
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(spark.createDataFrame([(1, "u", None, html)], schema), landing)
    SR.stream_listing_extraction(spark, landing, root)
    land(spark.createDataFrame([(2, "u", None, html)], schema), landing)
    out = SR.stream_listing_extraction(spark, landing, root)
    SR.stream_listing_extraction(spark, landing, root)
    assert sorted((r["page_id"], r["id_annuncio"]) for r in out.collect()) == [(1, "1"), (2, "1")]
    assert out.filter(F.col("titolo") == "Uno ").count() == 2


def test_a_large_landing_is_read_in_several_batches(spark, scratch, monkeypatch):
    for i in range(3):
        spark.range(i * 10, i * 10 + 10).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    monkeypatch.setattr(common, "BATCH_BYTES", 1)
    batches = []
    stream = common.file_stream(spark, f"{scratch}/landing", T.StructType([T.StructField("id", T.LongType())]))
    common.run_available(stream.writeStream.foreachBatch(lambda df, n: batches.append(df.count())), f"{scratch}/checkpoint")
    assert batches == [10, 10, 10]
