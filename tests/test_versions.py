"""Versions merged in levels: same rows as without merging, few folders to read, safe after a lost merge."""

import pytest

from registro.sources.versions import Part, VersionedTable, combined, newest


def table(spark, root, fan_in=3):
    keyed = spark.createDataFrame([], "chiave int, valore long").schema
    return VersionedTable(spark, root, {"ultimo": Part(keyed, newest("chiave")), "somma": Part(keyed, combined("chiave"), ("chiave",))}, fan_in)


def batch(spark, n):
    rows = spark.createDataFrame([(n % 4, n), (None, 100 + n)], "chiave int, valore long").coalesce(1)
    return {"ultimo": rows, "somma": rows}


def expected(count):
    last, total = {}, {}
    for n in range(count):
        for key, value in ((n % 4, n), (None, 100 + n)):
            last[key], total[key] = value, total.get(key, 0) + value
    return last, total


def found(versions):
    return tuple({r.chiave: r.valore for r in versions.read(name).collect()} for name in ("ultimo", "somma"))


def test_merged_versions_equal_all_versions(spark, scratch):
    versions = table(spark, f"{scratch}/t")
    assert versions.live() == [] and versions.read("somma").count() == 0
    for n in range(11):
        assert versions.publish(batch(spark, n)) == n
        if n in (1, 8, 10):
            assert found(versions) == expected(n + 1)
    # 11 versions: one block of nine, and two single ones.
    assert [(run.first, run.last) for run in versions.live()] == [(0, 8), (9, 9), (10, 10)]
    # A version that runs again changes nothing.
    versions.publish(batch(spark, 77), version=10)
    assert found(versions) == expected(11)
    assert {run.path for run in versions.live()}.isdisjoint(versions.superseded())


def test_lost_merge_is_made_up_for(spark, scratch):
    versions = table(spark, f"{scratch}/t")
    for n in range(2):
        versions.publish(batch(spark, n))

    def lost(rows):
        raise RuntimeError("executor lost")

    broken = VersionedTable(spark, versions.root, {**versions.parts, "somma": Part(versions.parts["somma"].schema, lost)}, 3)
    with pytest.raises(RuntimeError, match="executor lost"):
        broken.publish(batch(spark, 2))
    assert len(versions.live()) == 3 and found(versions) == expected(3)
    versions.publish(batch(spark, 3))
    assert [(run.first, run.last) for run in versions.live()] == [(0, 2), (3, 3)]
    assert found(versions) == expected(4)
