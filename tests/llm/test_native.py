"""Brute-force checks of the operators that are made of column expressions."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from registro.llm.line_quality import clean_lines
from registro.llm.line_windows import without_repeated_lines
from registro.llm.mixing import mix_sources, schedule
from registro.llm.sharding import interleaved_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \t\n ", "one", "\n\n\n", "x" * 20000, "a b\x0bc\x0cd\re", "é ß 日本 😀"]


def made_up_texts(n, seed=1):
    """Invented texts with repeated phrases, repeated lines and symbols."""
    draw = random.Random(seed)
    lines = [" ".join(draw.choice(["alpha", "beta", "c#", "$5", "dé", "x|y", "zeta."]) for _ in range(draw.randint(0, 12))) for _ in range(30)]
    return ODD_TEXTS + [draw.choice(["\n", "\n\n", "\n \n"]).join(draw.choice(lines) for _ in range(draw.randint(1, 14))) for _ in range(n)]


def under_repeats(words, window=8):
    seen = Counter(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    return len({k for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for k in range(i, i + window)})


def test_line_quality_counts(spark):
    rows = list(enumerate(made_up_texts(150)))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, quality string")
    found = {r.doc_id: r.quality for r in clean_lines(docs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        got, repeats = found[i], under_repeats(words)
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), repeats), text
        assert got.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert got.n_dup_lines == len(lines) - len(set(lines))
        assert got.base_failed == (len(words) < 20 or 100 * repeats > 30 * len(words))
        assert not (got.kept and got.base_failed)
    assert clean_lines(docs.limit(0)).count() == 0


def test_line_quality_verdicts(spark):
    """Invented pages: prose stays, menus, shouting and symbols go, and a licence line is cut."""
    prose = "\n".join(f"The {a} river runs past the {b} mill, and {c} boats wait there." for a, b, c in ["old new six".split(), "wide red two".split(), "slow low ten".split()])
    menu = " | ".join("Home Shop News Blog Jobs Help Maps Mail Play More Less Next Prev Last Best Most Ours Hers Mine Your Team".split())
    pages = [(1, prose), (2, menu), (3, prose.upper()), (4, re.sub(r" ", "*** ", prose)), (5, prose + "\nReleased under the MIT License.")]
    found = {r.doc_id: r.quality for r in clean_lines(spark.createDataFrame(pages, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, False, False, False, True]
    assert found[1].text == found[5].text == prose


def test_long_lines_outlive_single_mentions(spark):
    """Invented articles on one line: a phrase or a few marks in 1,600 words are no menu and no notice."""
    article = " ".join(f"The river {i} runs past the mill." for i in range(200))
    texts = [article + " We read the privacy policy.", article + " a > b > c > d > e", article + " No!! No!! No!!", "Released under the MIT License. " * 2 + "All rights reserved, see the terms of use."]
    found = {r.doc_id: r.quality for r in clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].lost for i in range(4)] == [0, 0, 0, 1]


def test_line_windows(spark):
    rows = list(enumerate(made_up_texts(120, seed=2)))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, hash int").repartition(3)
    seen, expected = set(), {}
    for i, text in rows:
        lines, gone = (text or "").split("\n"), set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k:k + 3])
            if window in seen:
                gone.update(range(k, k + 3))
            seen.add(window)
        expected[i] = (0 if text is None else len(lines), len(gone), None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone))
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in without_repeated_lines(docs).collect()} == expected
    twice = spark.createDataFrame([(None, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc")], "doc_id long, text string")
    assert sorted((r.n_removed, r.text) for r in without_repeated_lines(twice).collect()) == [(0, "a\nb\nc"), (0, "a\nb\nc"), (3, "")]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_shards_are_even_and_mixed(spark):
    rows = [(i if i % 50 else None, "big" if i % 3 else (None if i % 2 else "small"), i % 7) for i in range(1000)] + [(3, "big", 1)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard int")
    found = interleaved_shards(docs, 7, seed=5).collect()
    assert interleaved_shards(docs.limit(0), 7).count() == 0
    shards, mixture = defaultdict(list), defaultdict(Counter)
    for r in found:
        shards[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    assert len(found) == len(rows) and set(shards) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(max(c.values()) - min(c[k] for k in range(7)) <= 2 for c in mixture.values())


def test_mix_meets_targets(spark):
    draw = random.Random(4)
    rows = [(i, "word " * draw.randint(0, 60), draw.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(1500)] + [(9999, None, "empty")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, draw int")
    mix = mix_sources(docs)
    sources = {r.source: r for r in mix.sources.collect()}
    sizes = {i: (len((t or "").split()), s) for i, t, s in rows}
    total = sum(n for n, _ in sizes.values())
    assert abs(sum(r.target for r in sources.values()) - total) < 1e-6 * total
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in sources.values())
    assert [sources[s].weight for s in ("a", "b", "c", "empty", None)] == [1, 2, 3, 1, 2]
    taken, by_source = Counter(), Counter()
    for r in mix.pieces.groupBy("id", "source").agg(F.sum("words").alias("n")).collect():
        taken[r.id] += r.n
        by_source[r.source] += r.n
    assert all(n <= 3 * sizes[i][0] for i, n in taken.items())
    assert all(abs(by_source[s] - r.target) <= 0.01 * total / len(sources) for s, r in sources.items())
    assert mix_sources(docs.limit(0)).pieces.count() == 0


def test_schedule_follows_golden_ratio_points(spark):
    """Invented targets, against a plain walk over the points."""
    targets, block = [("a", 5230.0), ("b", 3.5), ("c", 2500.0), (None, 2266.5)], 10
    total, golden = sum(t for _, t in targets), 0.6180339887498949
    ranks, walk = Counter(), []
    for i in range(int(total // block)):
        point, edge = (i + 1) * golden % 1, 0.0
        for source, target in targets:
            edge += target
            if point < edge / total:
                break
        if ranks[source] < -(-target // block):
            walk.append((source, ranks[source]))
        ranks[source] += 1
    found = schedule(spark.createDataFrame(targets, "source string, target double"), block).collect()
    slots = [(r.source, r.rank) for r in sorted(found, key=lambda r: r.at)]
    assert sorted(slots, key=str) == sorted(((s, k) for s, t in targets for k in range(int(-(-t // block)))), key=str)
    assert [x for x in slots if x in set(walk)] == walk and len(slots) - len(walk) <= 2 * len(targets)


def test_mix_holds_tiny_sources_beside_a_large_one(spark):
    """Invented sources of 5 words each, where a slot of the mix is longer than all they may give."""
    large = [(i, "word " * 50_000, "large") for i in range(60)]
    tiny = [(100 + i, "just a few words here", f"tiny {i}") for i in range(30)]
    mix = mix_sources(spark.createDataFrame(large + tiny, "doc_id long, text string, source string").repartition(4))
    taken = {r.source: r.n for r in mix.pieces.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    assert {s: n for s, n in taken.items() if s != "large"} == {s: 15 for _, _, s in tiny}
    assert abs(taken["large"] - (60 * 50_000 + 30 * 5 - 30 * 15)) <= 1
    slots = sorted(r.slot for r in mix.pieces.select("slot").distinct().collect())
    assert slots == list(range(len(slots)))
