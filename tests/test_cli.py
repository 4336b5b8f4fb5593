import datetime as dt
import os

import pytest

from table_folders import sf_dir
from registro.__main__ import READERS, REPORTS, arguments, main, parameters


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in listed] == sorted(REPORTS)
    assert "sales_commissions anno mese rep" in listed


def test_unknown_report_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_report", "--data", "/nowhere"])


def test_every_parameter_can_be_set():
    assert {kind for report in REPORTS.values() for kind in parameters(report).values()} <= set(READERS)


@pytest.mark.parametrize("wrong", ["meze=3", "mese", "mese=March"])
def test_wrong_parameter_is_refused(wrong):
    with pytest.raises(SystemExit):
        main(["monthly_revenue", "--data", "/nowhere", "--set", wrong])


def test_recent_means_now_and_unset_filters_pass_everything():
    now = dt.datetime(2027, 3, 4, 5, 6)
    assert arguments(REPORTS["recent_movements"], ["hours=5"], now.date(), now) == {"now": now, "hours": 5}
    assert arguments(REPORTS["active_headcount"], [], now.date(), now) == {"last": (2027, 3)}
    assert arguments(REPORTS["search_clients"], ["q=%srl%"], now.date(), now) == {"rep": None, "q": "%srl%"}
    assert arguments(REPORTS["page_newest"], ["cursor=2024-06-01T12:00"], now.date(), now) == {"cursor": dt.datetime(2024, 6, 1, 12)}


def test_lookup_and_first_page(spark, scratch):
    data = sf_dir("sf0.001")
    stored = spark.read.parquet(f"{data}/province.parquet").filter("sigla IS NOT NULL").first()
    assert main(["lookup_rows", "--data", data, "--set", "table=province", "--set", "by=sigla", "--set", f"value={stored.sigla}", "--set", "fields=regione", "--out", f"{scratch}/l"]) == 0
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/l").collect()} == {(stored.regione,)}
    assert main(["page_newest", "--data", data, "--set", "rows=3", "--out", f"{scratch}/p"]) == 0
    newest = spark.read.parquet(f"{data}/movimenti.parquet").selectExpr("max(created_at)").first()[0]
    page = spark.read.parquet(f"{scratch}/p").collect()
    assert len(page) == 3 and max(r.created_at for r in page) == newest
