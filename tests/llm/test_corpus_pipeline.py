"""Every stage of the corpus pipeline keeps the right rows where ids are missing or repeated."""

import random
from collections import Counter

import corpus_pipeline as pipeline
from registro.llm.mixing import run_mixing

COLUMNS = "doc_id long, text string, source string, n_chars long"


def made_up_text(seed, n=60):
    """Invented words in sentences, none of them repeated."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(3, 8))) for _ in range(n)]
    return "\n".join("The " + " ".join(words[i:i + 10]) + " and that." for i in range(0, n, 10))


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t)) for i, t, s in rows], COLUMNS).repartition(3)


def kept(df):
    return Counter((r.doc_id, r.text, r.source) for r in df.collect())


A, B, C, D = map(made_up_text, range(4))
ROWS = [(None, A, "web"), (None, B, "web"), (5, C, "web"), (5, C, "web"), (5, C, "web"), (5, D, "web")]


def test_quality_rules(spark):
    assert kept(pipeline.apply_quality_rules(spark, table(spark, ROWS), "")) == Counter(ROWS)


def test_near_duplicates(spark):
    near = C + " more"
    docs = table(spark, [*ROWS, (9, near, "web"), (None, C, "web"), (7, A, "web"), (None, B, "web")])
    assert kept(pipeline.drop_near_duplicates(spark, docs, "")) == Counter([(7, A, "web"), (None, B, "web"), (5, C, "web"), (5, D, "web")])


def test_benchmark_copies(spark, scratch):
    spark.createDataFrame([(1, A), (2, D)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert kept(pipeline.drop_benchmark_copies(spark, table(spark, ROWS), scratch)) == Counter(r for r in ROWS if r[1] in (B, C))


def test_source_mixing(spark):
    assert kept(pipeline.mix_to_weights(spark, table(spark, ROWS), "")) == Counter(ROWS)
    large = [(100 + i, made_up_text(100 + i), "a") for i in range(60)]
    found = kept(pipeline.mix_to_weights(spark, table(spark, ROWS + large), ""))
    assert {r: n for r, n in found.items() if r[2] == "web"} == {r: 3 * n for r, n in Counter(ROWS).items()}


def test_words_taken_of_each_row(spark, scratch):
    table(spark, ROWS).write.parquet(f"{scratch}/documents.parquet")
    found = run_mixing(spark, scratch).collect()
    assert Counter((r.doc_id, r.taken) for r in found) == Counter((i, len(t.split())) for i, t, _ in ROWS)


def test_token_index(spark):
    found = Counter(r.doc_id for r in pipeline.write_tokens(spark, table(spark, ROWS), "").collect())
    assert found == {None: 2, 5: 4}


def test_quality_rules_keep_a_column_of_that_name(spark):
    """An invented text beside a caller's own ``quality``."""
    text = " ".join(f"The river {i} runs past the mill." for i in range(9))
    docs = spark.createDataFrame([(1, text, len(text), "mine"), (2, None, None, "yours")], "doc_id long, text string, n_chars long, quality string")
    assert [tuple(r) for r in pipeline.apply_quality_rules(spark, docs, "").collect()] == [(1, text, len(text), "mine")]
