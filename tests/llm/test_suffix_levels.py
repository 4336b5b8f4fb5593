import random
from collections import Counter

import pytest

from registro.llm.fingerprints import CHUNK
from registro.llm.suffix_levels import repeated_strings


def brute_force(rows, width):
    """Each row's bytes without those covered by a string that starts at two places or more."""
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[k:k + width] for _, d in data for k in range(len(d) - width + 1))
    out = []
    for i, d in data:
        gone = [False] * len(d)
        for k in range(len(d) - width + 1):
            if seen[d[k:k + width]] > 1:
                gone[k:k + width] = [True] * width
        n_spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(d), sum(gone), n_spans, bytes(b for b, g in zip(d, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize(("width", "seed_bytes", "batches"), [(20, 8, 3), (33, 33, 4), (12, 3, 1), (70, 20, 2)])
def test_matches_brute_force(spark, width, seed_bytes, batches):
    draw = random.Random(width)
    pieces = ["".join(draw.choice("abcdé ß日\n") for _ in range(draw.randint(5, 60))) for _ in range(25)]
    rows = [(i, "".join(draw.choice(pieces) for _ in range(draw.randint(0, 4)))) for i in range(60)]
    rows = [(i, t[:k] + "#" + t[k:] if (k := draw.randrange(200)) < len(t) else t) for i, t in rows]
    rows += [(100, None), (101, ""), (102, "a" * 300), (103, "xy" * 90), (104, "q" * (width - 1)), (105, "q" * (width - 1))]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string").repartition(4)
    found = repeated_strings(docs, width, seed_bytes, batches)
    rows_found = sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.spans or ()), bytes(r.kept)) for r in found.collect())
    assert rows_found == brute_force(rows, width)


def test_texts_longer_than_a_piece(spark):
    """Random letters, longer than what is hashed at once, with a repeat across the edge between pieces."""
    draw = random.Random(9)
    long = "".join(draw.choices("abcdefgh", k=CHUNK + 5000))
    rows = [(1, long), (2, "x" + long[CHUNK - 700:CHUNK + 300] + "y"), (3, long[CHUNK - 90:CHUNK + 60] + "z" + long[:45])]
    found = repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), 40, 16).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.spans or ()), bytes(r.kept)) for r in found) == brute_force(rows, 40)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "abcdefghijkl"), (5, "abcdefghijkl"), (5, "abcdefghijkl"), (6, "other")], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in repeated_strings(docs, 10, 4).collect()) == [(5, 0), (12, 12), (12, 12), (12, 12)]
    assert repeated_strings(docs.limit(0), 10, 4).count() == 0
