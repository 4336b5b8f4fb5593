"""Mix sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. The multiples of the golden ratio, taken
modulo 1, fill [0, 1) evenly however many of them there are. Slot i belongs to the source in
whose share of [0, 1), the cumulative weights, the i-th of them falls. So every stretch of the
sequence, not only the whole, is close to the target mixture, and a rerun gives the same one.

The k-th slot of a source takes the k-th block of its shuffled documents, which start over when
they run out. What a source's slots lack to its target, less than a slot for a small source,
goes into slots of its own, so that no source is left out.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registro.llm.ranks import running_total, uniform
from registro.llm.tables import written

GOLDEN = 0.6180339887498949
WORD_BREAK = r"[\x20\x09-\x0D]+"
MIN_SLOTS, MAX_BLOCK = 1 << 16, 1 << 20
SLOT_CELL = 1000
SHARE_CELLS = 1000


class Mix(NamedTuple):
    """``sources``: source, source_size, weight, target. ``placed``: row (a number of
    each document's own), id, source, size and begin (words before the document in its source's
    shuffled order). ``pieces``: slot, source, row, id, pass, words, first: which documents fill
    which slot, and whether a document begins there."""

    sources: DataFrame
    placed: DataFrame
    pieces: DataFrame


def word_count(text: str) -> Column:
    """Number of words (runs without ASCII white space) of a text; 0 for a missing one."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WORD_BREAK), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_passes: int) -> DataFrame:
    """Words to take of each source (source, source_size, weight): shares of the whole by weight,
    none above ``max_passes`` times the source; what is above is shared among the others."""
    limit = F.col("source_size") * max_passes
    by_ratio = Window.orderBy(F.col("_limit") / F.col("weight"), "source")  # one row for each source
    everything = Window.partitionBy()
    # With sources in the order in which they reach their limit, the level (words for one unit of
    # weight) computed as if all before were at their limit is highest at the true level.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("_limit", limit).withColumn("_level", level)
        .withColumn("target", F.least(F.col("_limit").cast("double"), F.col("weight") * F.max("_level").over(everything)))
        .drop("_limit", "_level")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_passes: int = 3, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> Mix:
    """Mix all documents so that their sources' words stand in the proportion of their weights.

    Sources in code point order, the missing source last, weigh ``weights`` in turn. The mix
    has as many words as ``docs``, with each source's target rounded up to whole words. No
    document is taken more than ``max_passes`` times.
    Missing, empty and blank texts have no words and fill no slot. Rows that repeat an id or
    have none are documents of their own. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), word_count(text_column).alias("size"), uniform(F.lit(seed), id_column, text_column).alias("draw"))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "mix-rows")
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = written(source_targets(sizes.withColumn("weight", weight), max_passes), "mix-sources")

    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    block = max(1, min(total // MIN_SLOTS, MAX_BLOCK))
    slots = written(running_total(schedule(sources, block), "mix", "at", "one", "slot", ties=("source", "rank"), cell_rows=SLOT_CELL), "mix-slots")

    placed = written(running_total(rows, "source", "draw", "size", "begin", ties=("id", "size")), "mix-placed")
    filled = placed.filter("size > 0").join(
        sources.select(F.col("source").alias("_source"), "source_size", F.ceil("target").alias("quota")), F.col("source").eqNullSafe(F.col("_source")),
    )
    # A document's pass p fills the words from begin + p * source_size on of its source's endless stream.
    passes = filled.withColumn("pass", F.explode(F.expr("sequence(0, cast((quota - 1) div source_size as int))"))).withColumn("from", F.col("begin") + F.col("pass") * F.col("source_size"))
    passes = passes.filter("from < quota").withColumn("upto", F.least(F.col("from") + F.col("size"), "quota"))
    blocks = passes.withColumn("block", F.explode(F.expr(f"sequence(from div {block}, (upto - 1) div {block})")))
    words = F.expr(f"least(b.upto, (b.block + 1) * {block}) - greatest(b.from, b.block * {block})")
    pieces = blocks.alias("b").join(slots.alias("s"), F.expr("b.source <=> s.source and b.block = s.rank")).select("s.slot", "b.source", "b.row", "b.id", "b.pass", words.alias("words"), F.expr(f"b.block = b.from div {block}").alias("first"))
    return Mix(sources, placed, pieces)


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """All slots of all sources: source, rank (slots of the source before it), at (its place in the mix, 0 to 1), mix, one.

    ``sources`` has source and target. A source gets as many slots of ``block`` words as hold its target.
    """
    spark, order = sources.sparkSession, Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    shares = sources.filter("target > 0").select("source", F.ceil(F.ceil("target") / block).alias("n"), "target", F.row_number().over(order).alias("place"))
    total, number = shares.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count(F.lit(1))).first()
    points, cells = int(total // block), SHARE_CELLS + number
    high = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.lit(total or 1.0)
    shares = shares.withColumn("high", high).withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
    # Points meet shares in equal cells of [0, 1), not each with each. The last share takes what rounding leaves.
    shares = written(shares.withColumn("high", F.when(F.col("place") == number, 1.0).otherwise(F.col("high"))), "mix-shares")
    edges = shares.withColumn("cell", F.explode(F.expr(f"sequence(cast(low * {cells} as long), cast(high * {cells} as long))")))
    drawn = spark.range(points).select("id", ((F.col("id") + 1) * F.lit(GOLDEN) % 1).alias("point")).withColumn("cell", F.floor(F.col("point") * cells))
    drawn = drawn.join(edges, "cell").filter("point >= low and point < high").select("place", "source", "n", (F.col("id") / F.lit(max(points, 1))).alias("at"), F.lit(1).alias("one"))
    ranked = written(running_total(written(drawn, "mix-points"), "place", "at", "one", "rank", cell_rows=SLOT_CELL), "mix-ranks")

    held = ranked.groupBy("place").agg(F.count(F.lit(1)).alias("held"))
    short = shares.join(held, "place", "left").withColumn("held", F.coalesce("held", F.lit(0))).filter("held < n")
    extra = short.withColumn("rank", F.explode(F.expr("sequence(held, n - 1)"))).select("source", "rank", ((F.col("place") + F.col("rank")) * F.lit(GOLDEN) % 1).alias("at"))
    return ranked.filter("rank < n").select("source", "rank", "at").unionByName(extra).withColumns({"mix": F.lit(0), "one": F.lit(1)})


def run_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources by weights 1, 2, 3 takes."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    taken = mix.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    sources = mix.sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        mix.placed.join(taken, "row", "left").join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
    )
