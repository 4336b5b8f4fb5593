"""Searches through the stored text index against searches of all movements."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from registro.functions.text import text_pieces
from registro.operators.filters import matches
from registro.plans.text_index import LIST, MOVEMENT_TEXT_INDEX_SQL, add_to_index, candidates, indexed, pattern_pieces, run_movement_text_index, search
from registro.sources.tables import read_table
from table_folders import sf_dir


def test_pieces(spark):
    texts = ["Affi", "ab", "", None, "a😀b c", "aaaa"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(text_pieces(F.col("t"), 3)).collect()
    assert [r[0] for r in found] == [["Aff", "ffi"], None, None, None, ["a😀b", "😀b ", "b c"], ["aaa", "aaa"]]
    assert pattern_pieces("%Affi%to_") == ["aff", "ffi"] and pattern_pieces("%a%") == []
    assert pattern_pieces(r"10\%x%") == ["0%x", "10%"]


def test_index_matches_sql(spark):
    assert_matches_sql(run_movement_text_index(spark, sf_dir("sf0.001")), sf_dir("sf0.001"), MOVEMENT_TEXT_INDEX_SQL)


@pytest.fixture(scope="module")
def two_loads(spark, tmp_path_factory):
    movements = read_table(spark, sf_dir("sf0.001"), "movimenti")
    root = str(tmp_path_factory.mktemp("index"))
    add_to_index(movements.filter(F.col("id") % 3 > 0), f"{root}/i")
    return movements, add_to_index(movements.filter(F.col("id") % 3 < 2), f"{root}/i")


@pytest.mark.parametrize("pattern", ["%affitto%", "AFFITTO%2023", "%no such text%", "%a%", "%fit%to_s%", "%"])
def test_search_equals_full_search(two_loads, pattern):
    movements, index = two_loads
    every = movements.filter(matches("descrizione", pattern))
    assert sorted(map(str, search(movements, index, pattern).collect())) == sorted(map(str, every.collect()))
    ids = candidates(index, pattern)
    if pattern == "%affitto%":
        assert 0 < ids.count() == every.select("id").distinct().count() < movements.count() / 2


def test_lists_hold_every_pair_once(spark):
    # Made-up texts: copies of a movement, one of them with another text, and a piece that more movements hold than fit a list.
    rows = [(1, "Affitto aaaa 😀😀😀"), (1, "Affitto aaaa 😀😀😀"), (1, "affitti"), (2, "ab"), (3, None), (4, "a\x00b\x00"), *((i, "Bonifico") for i in range(10, 260))]
    lists = indexed(spark.createDataFrame(rows, "id long, descrizione string").repartition(3)).collect()
    found = [(r.pezzo, i) for r in lists for i in r.id]
    assert sorted(found) == sorted({(t.lower()[k:k + 3], i) for i, t in rows if t for k in range(len(t) - 2)})
    assert max(len(r.id) for r in lists) <= LIST and len(lists) < len(found) / 10
    assert indexed(spark.createDataFrame([(2, "ab")], "id long, descrizione string")).count() == 0
