import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from registro.llm import jaccard_join
from registro.llm.jaccard_join import similar_documents, sketch_parts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, percent, width):
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()
    lowest = {i: i for i in sets}
    ids = sorted(sets)

    def root(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                lowest[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize(("percent", "width"), [(85, 4), (80, 5), (60, 1)])
def test_matches_brute_force(spark, percent, width):
    draw = random.Random(percent)
    words = [f"W{k}" for k in range(300)] + ["é", "Ünder"]
    rows, n = [(0, None), (1, ""), (2, "a b"), (3, "A b"), (4, "a"), (5, " \n")], 10
    for _ in range(25):
        text = [draw.choice(words) for _ in range(draw.choice([1, 3, 8, 20, 60, 150, 700]))]
        for _ in range(draw.randint(1, 9)):
            rows.append((n, " ".join(text)))
            n += draw.randint(1, 3)
            for _ in range(draw.randint(0, 2 + len(text) // 60)):  # edits pile up, so that links form chains
                text[draw.randrange(len(text))] = draw.choice(words)
            if draw.random() < 0.3:
                text = text + [draw.choice(words)] * draw.randint(0, len(text) // 12)
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, percent, width).collect()}
    assert found == brute_force(rows, percent, width)


def test_similar_sets_always_share_a_part():
    draw = np.random.default_rng(3)
    for size in [*range(1, 60), 97, 300, 1001, 4000] * 3:
        a = np.unique(draw.integers(0, 2**64 - 1, size, dtype=np.uint64))
        gone = draw.integers(0, int(0.15 * size) + 1)
        added = int(len(a[gone:]) / 0.85 - size + 1e-9)
        b = np.unique(np.concatenate((a[gone:], draw.integers(0, 2**64 - 1, max(added, 0), dtype=np.uint64))))
        if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)):
            assert len(np.intersect1d(sketch_parts(a, 85), sketch_parts(b, 85))), size


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = sorted([(r.doc_id, r.component_id) for r in similar_documents(docs).collect()], key=str)
    assert found == sorted([(None, None), (None, None), (7, 7), (7, 7), (9, 7)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0


def test_a_common_line_and_a_family_of_copies_leave_few_pairs(spark, monkeypatch):
    """Invented texts: some share only a line, others are edited copies of one text."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(5000)]
    line, base = draw.choices(words, k=16), draw.choices(words, k=150)
    rows = [(i, " ".join(line + draw.choices(words, k=76))) for i in range(300)]
    for i in range(300, 500):
        copy = list(base)
        for _ in range(draw.randint(0, 3)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        rows.append((i, " ".join(copy)))

    tables, write = {}, jaccard_join.written
    monkeypatch.setattr(jaccard_join, "written", lambda df, name: tables.setdefault(name, []).append(write(df, name)) or tables[name][-1])
    found = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: min(i, 300) for i in range(500)}

    last = tables["jaccard-apart"][-1]  # what the last comparison of all pairs starts from
    pairs = last.alias("a").join(last.alias("b"), F.expr("a.key = b.key and a.node < b.node and a.part <> b.part")).count()
    assert pairs <= len(rows)


def test_keys_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def work(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    rows = [(node, [2 * (node // 3), 2 * node + 1]) for node in range(90)]
    parts = spark.createDataFrame(rows, "node long, keys array<long>").mapInArrow(work, "node long, keys array<long>")
    spare = spark.createDataFrame([(node, 0, 0) for node in range(90)], "node long, even long, odd long")
    found = jaccard_join._buckets(parts.select("node", F.explode("keys").alias("key")), spare)
    assert sorted((r.key, r.node) for r in found.collect()) == [(2 * (node // 3), node) for node in range(90)]
    assert made.value == 90
