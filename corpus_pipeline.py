"""From raw documents to a token index for language-model training, in five stages.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it kept, and
returns a table; ``run`` writes it and reads it back before the next stage starts, so a
stage never repeats the work of another. Documents are told apart by their whole row, as ids
may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm.decontamination import benchmark_hits
from registro.llm.jaccard_join import similar_documents
from registro.llm.line_quality import clean_lines
from registro.llm.mixing import mix_sources
from registro.llm.tables import written
from registro.llm.token_index import index_documents


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take failing lines out of the documents, and drop documents that the rules reject, missing and empty texts among them."""
    kept = clean_lines(docs, into="_judged").filter("_judged.kept")
    text = F.col("_judged.text")
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group that shares 80 percent of its 5-word shingles."""
    keyed = _keyed(docs)
    groups = similar_documents(keyed, percent=80, width=5, id_column="_key").distinct()
    members = written(keyed.select("_key", "doc_id").distinct().join(groups.select(F.col("doc_id").alias("_key"), "component_id"), "_key"), "group-members")
    first = F.min_by("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("_first")
    groups = members.groupBy("component_id").agg(first, F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    others = written(members.join(groups, "component_id").filter("_key <> _first").select("_key"), "near-duplicates")
    return _one_of_each(keyed.join(others, "_key", "left_anti")).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or edited."""
    keyed = _keyed(docs)
    hits = benchmark_hits(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="_key")
    return keyed.join(hits.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources does: not at all, once, or up to three times."""
    keyed = _keyed(docs)
    starts = mix_sources(keyed, id_column="_key").pieces.filter("first").groupBy(F.col("id").alias("_key")).agg(F.count(F.lit(1)).cast("int").alias("_times"))
    # Equal rows share a key, and their starts are added up: one of them stands for all.
    return _one_of_each(keyed).join(starts, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``, which only rows that are equal in all columns share."""
    return docs.withColumn("_key", F.xxhash64(*docs.columns))


def _one_of_each(keyed: DataFrame) -> DataFrame:
    """One row for each ``_key``. Only rows that occur more than once are shuffled."""
    repeated = written(keyed.groupBy("_key").count().filter("count > 1").select("_key"), "repeated-rows")
    once = keyed.join(repeated, "_key", "left_anti")
    return once.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token index, and return where each document lies in it."""
    return index_documents(spark, docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_to_weights),
    ("token index", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
