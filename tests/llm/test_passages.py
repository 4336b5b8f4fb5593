import hashlib
import random
import re

import pytest

from registro.llm.passages import repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, width):
    """Each row's words without those covered by a stretch that starts in a document with a smaller id."""
    first = {}
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - width + 1):
            key = tuple(words[k:k + width])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - width + 1):
            if first[tuple(words[k:k + width])] < i:
                gone.update(range(k, k + width))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def made_up_rows(seed, n=60):
    """Invented texts that share passages, copies with edits, and runs of one word."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(40)] + ["é", "ß x", "日本"]
    pieces = [[draw.choice(words) for _ in range(draw.randint(5, 40))] for _ in range(12)]
    rows = []
    for i in range(n):
        text = [w for _ in range(draw.randint(0, 6)) for w in draw.choice(pieces)]
        for _ in range(draw.randint(0, 2)):
            if text:
                text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((i * 3, draw.choice([" ", "\n", "  ", "\t"]).join(text)))
    return rows + [(1000, None), (1001, ""), (1002, "a " * 100), (1003, "a " * 70), (1004, " \n "), (1005, "x" * 5000)]


@pytest.mark.parametrize(("width", "seed_words"), [(10, 4), (12, 12), (5, 1)])
def test_matches_brute_force(spark, width, seed_words):
    rows = made_up_rows(width)
    docs = spark.createDataFrame([(*r, "clash", 7) for r in rows], "doc_id long, text string, anchor string, key long").repartition(5)
    found = sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in repeated_passages(docs, width, seed_words).collect())
    assert found == brute_force(rows, width)
    assert hashlib.sha256(found[0][3].encode()).hexdigest()


def test_odd_rows(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (None, None)], "doc_id long, text string")
    found = [(r.doc_id, r.n_removed) for r in repeated_passages(docs, 10, 4).collect()]
    assert sorted(found, key=str) == sorted([(None, 30), (5, 0), (5, 0), (None, 0)], key=str)
    assert repeated_passages(docs.limit(0), 10, 4).count() == 0
