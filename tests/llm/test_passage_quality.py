"""The classifier's gradients, its held-out accuracy, and odd rows. All texts are made up."""

import random

import numpy as np

from registro.llm import fingerprints as fp
from registro.llm import passage_quality as pq


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    x, edges, label = draw.normal(size=(9, 6)), np.array([0, 1, 5, 9]), np.array([1.0, 0.0, 1.0])
    m = {"encode": draw.normal(size=(6, 4)), "encode_bias": draw.normal(size=4), "content": draw.normal(size=(4, 3)), "gate": draw.normal(size=(4, 3)),
         "attention": draw.normal(size=3), "score": draw.normal(size=4), "score_bias": draw.normal(size=1)}

    def loss():
        p = pq._attend(m, pq._encode(m, x), edges)["score"]
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    for name, gradient in pq._gradients(m, x, edges, label).items():
        for i in np.ndindex(m[name].shape):
            old = m[name][i]
            m[name][i] = old + 1e-5
            up = loss()
            m[name][i] = old - 1e-5
            assert abs((up - loss()) / 2e-5 - gradient[i]) < 1e-6, (name, i)
            m[name][i] = old


def text(draw, bad):
    """Prose; a bad text has one passage of symbols among its good ones."""
    words = ["the", "river", "mill", "boats", "wait", "there.", "Old", "stone", "and", "water"]
    parts = [" ".join(draw.choice(words) for _ in range(110)) for _ in range(draw.randint(1, 6))]
    if bad:
        at = draw.randrange(len(parts))
        parts[at] = " ".join(f"{draw.choice(words)}{draw.choice(['***', '$$', '%%%'])}" for _ in range(90))
    return " ".join(parts)


def test_held_out_documents_and_odd_rows(spark):
    draw = random.Random(2)
    rows = [(i, text(draw, i % 3 == 0), int(i % 3 != 0)) for i in range(900)]
    columns = "doc_id long, text string, quality int"
    known = spark.createDataFrame(rows[:600] + [(None, None, 1), (-7, "x", None)], columns)
    model = pq.train(known.drop("quality"), known.drop("text"))
    odd = [(-1, None, 5), (-2, "", 5), (-3, "x", 5), (None, rows[0][1], 5), (-4, text(draw, False) * 800, 5), (-4, text(draw, False) * 800, 5)]
    assert len(odd[-1][1]) > fp.CHUNK
    found = pq.score(spark.createDataFrame(rows[600:] + odd, columns).withColumnRenamed("quality", "score"), model).collect()
    assert len(found) == 306 and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r for r in found}
    assert np.mean([(by_id[i].score >= 0.5) == bool(label) for i, _, label in rows[600:]]) > 0.97
    assert by_id[-1].score == by_id[-2].score and by_id[-4].score > 0.5 and by_id[None].score < 0.5
    # The gate finds the passage that spoils a long text: most weight lies on it more often than by chance.
    assert np.mean([by_id[i].weight for i, t, label in rows[600:] if not label and len(t) > 2 * pq.PASSAGE]) > 0.2


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert pq.train(docs, docs.selectExpr("doc_id", "1 AS quality").limit(0)) is None
    assert [r.score for r in pq.score(docs, None).collect()] == [0.5]
    assert pq.score(docs.limit(0), None).count() == 0
