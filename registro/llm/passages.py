"""Remove passages that an earlier document already holds, by seed and extension.

Documents are joined on winnowed anchors (the seeds). From a shared anchor a match is
extended both ways over the run of stretches around it, whole where the contexts are
equal and stretch by stretch where they part. Matches that touch are joined into
maximal repeats; none is shorter than the length threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm.long_matches import find_runs, merged_spans, single_stretches
from registro.llm.tables import by_batch, keyed_texts, written

LAST = 2**63 - 1  # stands for a missing id: such a document is never the earlier one


def repeated_passages(docs: DataFrame, min_words: int = 50, seed_words: int = 16,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with its later copies of passages of ``min_words`` words and more taken out.

    Returns, per input row, ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (maximal
    repeats as word positions [start, end)) and ``kept`` (the other words, joined by one
    space). A word goes if one of the ``min_words``-word stretches around it also occurs
    in a document with a smaller id. Missing and empty texts have no words; a document
    without id is compared, but never counts as the earlier one; rows that repeat an id
    don't count as earlier than each other. Other columns are ignored.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    texts = keyed_texts(docs, id_column, text_column)
    runs = written(find_runs(texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST))), min_words, seed_words, words=True).drop("lead"), "passage-runs")

    shared = (
        runs.groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("context").alias("one"), F.max("context").alias("other"))
        .filter("low < high").select("anchor", (F.col("one") != F.col("other")).alias("parts"))
    )
    seeded = written(runs.join(shared, "anchor"), "passage-seeds")
    earliest = seeded.groupBy("anchor", "context").agg(F.min("doc_id").alias("earliest"))
    extended = seeded.join(earliest, ["anchor", "context"])
    whole = extended.filter("doc_id > earliest").select("key", F.col("first").alias("start"), (F.col("first") + F.col("count") + (min_words - 1)).alias("end"))

    rims = extended.filter("doc_id = earliest and parts").withColumn("weight", F.col("doc_id"))
    single = written(single_stretches(texts, rims, min_words, words=True), "passage-rims")
    oldest = single.groupBy("anchor", "stretch").agg(F.min("weight").alias("earliest"), F.max("weight").alias("latest")).filter("earliest < latest")
    rest = single.join(oldest, ["anchor", "stretch"]).filter("weight > earliest").select("key", F.col("first").alias("start"), (F.col("first") + min_words).alias("end"))

    spans = merged_spans(whole.unionByName(rest))
    return (
        texts.join(spans, "key", "left").select("doc_id", "text", "spans")
        .mapInArrow(by_batch(_cut, ["doc_id", "n_words", "n_removed", "spans", "kept"]),
                    "doc_id long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, kept string")
    )


def _cut(batch: pa.RecordBatch) -> Iterator[list]:
    totals, removed, texts = [], [], []
    for text, spans in zip(batch.column("text"), batch.column("spans")):
        words = (text.as_py() or "").encode().split()
        kept, at = [], 0
        for span in spans.as_py() or ():
            kept += words[at:span["start"]]
            at = span["end"]
        kept += words[at:]
        totals.append(len(words))
        removed.append(len(words) - len(kept))
        texts.append(b" ".join(kept).decode())
    spans = batch.column("spans")
    yield [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), spans, pa.array(texts, pa.string())]


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier document holds, with a digest of what is kept."""
    found = repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), min_words=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.size(F.coalesce("spans", F.array())).alias("n_repeats"))
