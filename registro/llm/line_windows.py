"""Remove repeated blocks of lines: overlapping windows of three lines, compared over all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm.expressions import let
from registro.llm.tables import keyed_texts, written


def without_repeated_lines(docs: DataFrame, window: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the lines that repeat an earlier window of ``window`` lines.

    Returns, per input row, ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` (the lines
    left; null stays null). Windows overlap and are hashed; of equal ones only the first by
    id and line stays, and all lines under the others go. A text of fewer lines has no
    window and stays whole. Rows without id come last; rows equal in id and text count as
    one document and get the same result. Lines compare exactly. Other columns are ignored.
    """
    texts = keyed_texts(docs, id_column, text_column)
    lines = F.split("text", "\n")
    # Windows hash the hashes of their lines, so that no line is copied for each of its windows.
    hashed = texts.select("key", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), F.transform(lines, lambda x: F.xxhash64(x)).alias("lines")).filter(F.size("lines") >= window)
    places = F.transform(F.sequence(F.lit(1), F.size("lines") - window + 1), lambda i: F.xxhash64(F.slice("lines", i, window)))
    windows = written(hashed.select("key", "doc_id", F.posexplode(places).alias("line", "hash")), "line-windows")

    first = windows.groupBy("hash").agg(F.min(F.struct("doc_id", "key", "line")).alias("first"), F.max(F.struct("doc_id", "key", "line")).alias("last"))
    first = first.filter("first < last").select("hash", "first")
    later = windows.join(first, "hash").filter(F.struct("doc_id", "key", "line") > F.col("first"))
    gone = later.groupBy("key").agg(F.collect_set("line").alias("starts"))

    covered = F.array_distinct(F.flatten(F.transform("starts", lambda i: F.sequence(i, i + (window - 1)))))
    marked = texts.join(gone, "key", "left").withColumn("gone", covered)
    stay = let(F.struct(lines.alias("lines"), F.col("gone")), lambda x: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x["lines"]) - 1), x["gone"]), lambda i: F.get(x["lines"], i)))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n"))
    return marked.select(
        "doc_id", F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"), kept.alias("text"),
    )



def run_line_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without repeated blocks of three lines."""
    return without_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
