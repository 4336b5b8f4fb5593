import csv
import glob
import io
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_folders import sf_dir
from registro.functions.text import collapse_space
from registro.plans import listings as L
from registro.sources.csv import csv_lines, export_csv

PAGES = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("html", T.StringType())])

# Listing markup made up for the test, with the kinds of dirt stored pages carry.
ITEM = ('<li><article><div class="item_list_inner"><div class="item_description">'
        '<h2><a>{h}</a></h2><span class="item_info"><time>{t}</time>'
        '<span class="item_location">{loc}</span></span></div></div></article></li>')


def page(*items, cls="items_listing"):
    return f'<html><body><ul class="{cls}">' + "".join(items) + "</ul></body></html>"


def test_heading_rules_and_missing_parts(spark):
    html = page(
        ITEM.format(h="Cuoco - part-time - #12#3", t=" Oggi ", loc="Roma   (RM)"),
        ITEM.format(h="Cuoco", t="Ieri", loc="Sita&nbsp;(VB)"),
        ITEM.format(h="  Barista – serale - #77 ", t="", loc="  Lodi  (LO) "),
        ITEM.format(h="Fish &amp; chips - #9", t="x", loc="y"),
        '<li><article><div class="item_list_inner"><div class="item_description"></div></div></article></li>',
    )
    sponsored = '<ul class="sponsored">' + ITEM.format(h="Spam - #1", t="", loc="") + "</ul>"
    df = spark.createDataFrame([(1, html), (2, html + sponsored), (3, None), (4, "<p>Nessun risultato</p>"),
                                (5, page(ITEM.format(h="A - #5", t="", loc=""), cls="big items_listing x"))], PAGES)
    rows = [tuple(r) for r in L.extract_listings(df).filter("page_id = 1").collect()]
    assert rows == [
        (1, "Cuoco - part-time ", "123", "Oggi", "Roma (RM)"),
        (1, "", "", "Ieri", "Sita (VB)"),
        (1, "Barista – serale ", "77", "", "Lodi (LO)"),
        (1, "Fish & chips ", "9", "x", "y"),
        (1, "", "", "", ""),
    ]
    counts = {r["page_id"]: 0 for r in df.collect()}
    for r in L.extract_listings(df).collect():
        counts[r["page_id"]] += 1
    assert counts == {1: 5, 2: 5, 3: 0, 4: 0, 5: 1}


def test_unclosed_items_and_repeated_pages(spark):
    html = ('<ul class="items_listing"><li><article><div class="item_list_inner"><div class="item_description">'
            '<h2><a>Uno - #1</a></h2></div></div></article>'
            '<li><article><div class="item_list_inner"><div class="item_description">'
            '<h2><a>Due - #2</a></h2></div></div></article></ul>')
    df = spark.createDataFrame([(7, html), (7, html)], PAGES)
    ids = sorted(r["id_annuncio"] for r in L.extract_listings(df).collect())
    assert ids == ["1", "1", "2", "2"]
    counts = {r["dove"]: (r["annunci"], r["righe"]) for r in L.listing_counts_by_location(L.extract_listings(df)).collect()}
    assert counts == {"": (2, 4)}


def concatenated(folder: str) -> list[str]:
    """The lines of the part files of a folder, files in name order."""
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_csv_lines_quote_and_empty(spark, scratch):
    # Values made up for the test: a quote inside a value and a NULL.
    df = spark.createDataFrame([('a"b', None)], "x string, y string")
    export_csv(spark, df, scratch + "/one")
    assert concatenated(scratch + "/one") == ["x,y", '"a""b","null"']
    empty = spark.createDataFrame([], "x string, y string")
    assert export_csv(spark, empty, scratch + "/empty").count() == 0
    assert csv_lines(empty).count() == 0


def test_listing_csv_roundtrip(spark, scratch):
    pages = spark.read.parquet(sf_dir() + "/listing_pages.parquet")
    records = L.extract_listings(pages)
    lines = L.write_csv_lines(spark, L.listing_csv_lines(pages), scratch + "/csv", "x")
    text = concatenated(scratch + "/csv")
    assert lines.count() == records.count() + 1 == len(text)
    assert text[0] == "titolo,id_annuncio,quando,dove"
    parsed = list(csv.reader(io.StringIO("\n".join(text))))
    assert parsed[0] == ["titolo", "id_annuncio", "quando", "dove"]
    got = sorted(tuple(r) for r in parsed[1:])
    want = sorted(tuple(r) for r in records.drop("page_id").collect())
    assert got == want


def _brute_force_records(html: str):
    """Listing records found with plain regular expressions, for pages laid out like the stored ones."""
    import html as htmllib
    import re

    white = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
    out = []
    for block in re.findall(r'<ul class="[^"]*\bitems_listing\b[^"]*">(.*?)</ul>', html or "", re.S):
        for item in re.split(r"<li\b[^>]*>", block)[1:]:
            def text(pattern):
                m = re.search(pattern, item, re.S)
                return htmllib.unescape(re.sub(r"<[^>]+>", "", m.group(1))) if m else ""
            heading = text(r'<div class="item_description">.*?<h2[^>]*>.*?<a[^>]*>(.*?)</a>').strip(white)
            parts = heading.split("-")
            title = "-".join(parts[:-1])
            ident = "".join(parts[-1].split("#")[1:])
            when = text(r'<span class="item_info">.*?<time[^>]*>(.*?)</time>').strip(white)
            where = re.sub(f"[{white}]+", " ", text(r'<span class="item_location">(.*?)</span>')).strip(white)
            out.append((title, ident, when, where))
    return out


def test_white_space_is_unicodes(spark):
    rows = [("\x85 a\u3000\x0bb\u2007",), ("\ufeffa\ufeff",), ("\x1fa",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    assert [r[0] for r in df.select(collapse_space(F.col("t"))).collect()] == ["a b", "\ufeffa\ufeff", "\x1fa", None]


def test_extraction_matches_brute_force_on_stored_pages(spark):
    pages = spark.read.parquet(sf_dir() + "/listing_pages.parquet")
    want = sorted(r for p in pages.collect() for r in _brute_force_records(p["html"]))
    got = sorted(tuple(r) for r in L.extract_listings(pages).drop("page_id").collect())
    assert len(got) == len(want) > 0
    assert got == want


def test_location_counts_match_pandas(spark):
    pages = spark.read.parquet(sf_dir() + "/listing_pages.parquet")
    records = L.extract_listings(pages)
    frame = records.toPandas()
    want = {}
    for dove, group in frame.groupby("dove"):
        want[dove] = (group.loc[group["id_annuncio"] != "", "id_annuncio"].nunique(), len(group))
    got = {r["dove"]: (r["annunci"], r["righe"]) for r in L.listing_counts_by_location(records).collect()}
    assert got == want


def test_a_worker_gets_few_pages_at_a_time(spark, scratch, monkeypatch):
    # Made-up pages with one empty listing each.
    spark.range(2000).selectExpr("id as page_id", "concat('<ul class=\"items_listing\"><li>', id, '</li></ul>') as html").write.parquet(f"{scratch}/p")
    monkeypatch.setattr(L, "TASK_BYTES", 500)
    found = L.raw_listings(spark.read.parquet(f"{scratch}/p"))
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 250
