"""Deal documents into shards that all have the mixture of the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm.ranks import running_total, uniform
from registro.llm.tables import written


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0, stratum: str = "source", id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the place in the shard, from 0 without gaps).

    Rows are ranked in a seeded shuffle within their stratum, sorted by rank over stratum
    size, and cut into shards whose row counts differ by one at most. So each shard has its
    share of every stratum, to within a row or two. A missing stratum is a stratum of its
    own; rows with equal or missing ids are dealt out like others. ``docs`` should hold few,
    narrow columns, as it is shuffled whole; columns named like the result's are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    rows = docs.drop("shard", "slot").withColumn("_one", F.lit(1)).withColumn("_draw", uniform(F.lit(seed), id_column))
    others = tuple(c for c, kind in docs.dtypes if c not in ("shard", "slot") and not kind.startswith("map"))
    ranked = running_total(written(rows, "shard-rows"), stratum, "_draw", "_one", "_rank", ties=others)
    sizes = rows.groupBy(F.col(stratum).alias("_stratum")).agg(F.count(F.lit(1)).alias("_size"))
    placed = ranked.join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum"))).withColumn("_part", (F.col("_rank") + 0.5) / F.col("_size"))
    placed = written(placed.withColumn("_all", F.lit(0)).drop("_stratum", "_draw", "_rank", "_size"), "shard-parts")
    total = placed.count()
    place = running_total(placed, "_all", "_part", "_one", "_place", ties=(stratum, *others))
    # Shard k starts at the first place p with p * shards >= k * total; whole numbers keep this exact.
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    begins = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        place.withColumn("shard", shard).withColumn("slot", F.col("_place") - begins)
        .withColumn("shard", F.col("shard").cast("int")).drop("_one", "_all", "_part", "_place")
    )


def run_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts and equal source mixture, with size and checksum of each text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    return interleaved_shards(docs, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source",
    )
