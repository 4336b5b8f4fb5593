"""Find long repeats with a family of suffix indexes that grows by whole batches.

A batch of documents gets a suffix array of its own. It is scanned against the arrays
of all levels for shared suffixes, then joins the family, where arrays of equal size
merge. So every suffix is merged about log2(batches) times, and a new batch never
rebuilds what is there.

The arrays are sparse: they hold the suffixes that start at anchors (see
:mod:`fingerprints`), one for about 150 bytes, which any two copies of a long string
share. They are sorted by the hash of the suffix's first bytes, as equal beginnings are
all that the scan asks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm.block_matches import repeated_in_blocks
from registro.llm.long_matches import find_runs, merged_spans
from registro.llm.tables import by_batch, keyed_texts, written


def _suffix_array(entries: DataFrame) -> DataFrame:
    """One entry for each distinct suffix context, with how often it occurs and one place of it."""
    merged = entries.groupBy("anchor", "context").agg(F.sum("weight").alias("weight"), F.min("place").alias("place"))
    return written(merged.sortWithinPartitions("anchor", "context"), "suffix-array")


class SuffixLevels:
    """A logarithmic family of sparse suffix arrays; ``add`` takes the next batch of runs."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []  # (number of batches, array), largest first
        self.repeated: list[DataFrame] = []  # anchors met more than once, by batch

    def add(self, runs: DataFrame) -> None:
        """Index a batch (the columns of ``find_runs``) and note the anchors it shares with itself or any level."""
        array = _suffix_array(runs.withColumn("weight", F.lit(1)).withColumn("place", F.struct("key", "first", "count", "lead")))
        within = array.groupBy("anchor").agg(F.sum("weight").alias("n")).filter("n > 1").select("anchor")
        across = [array.select("anchor").join(level.select("anchor"), "anchor", "left_semi") for _, level in self.levels]
        self.repeated.append(written(reduce(DataFrame.unionByName, across, within).distinct(), "suffix-matches"))
        size = 1
        while self.levels and self.levels[-1][0] == size:
            _, level = self.levels.pop()
            array, size = _suffix_array(array.unionByName(level)), 2 * size
        self.levels.append((size, array))

    def matches(self) -> DataFrame:
        """All entries whose anchor repeats: anchor, context, weight, place, and whether the anchor has several contexts."""
        anchors = reduce(DataFrame.unionByName, self.repeated).distinct()
        entries = reduce(DataFrame.unionByName, [level for _, level in self.levels]).join(anchors, "anchor", "left_semi")
        entries = written(entries.groupBy("anchor", "context").agg(F.sum("weight").alias("weight"), F.min("place").alias("place")), "suffix-repeats")
        parts = entries.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("parts"))
        return entries.join(parts, "anchor")


def repeated_strings(docs: DataFrame, min_bytes: int = 400, seed_bytes: int = 128, batches: int = 3,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the strings of ``min_bytes`` bytes and more that occur more than once.

    Returns, per input row, ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal
    removed runs as byte positions [start, end)) and ``kept`` (the remaining UTF-8 bytes;
    a cut may fall inside a character). All places of a repeated string go, the first
    included, within one document as well as across documents. Missing texts count as
    empty; rows without id and repeated rows are documents like any other. ``batches`` is
    the number of index batches; the result doesn't depend on it. Other columns are ignored.
    """
    if not 0 < seed_bytes <= min_bytes:
        raise ValueError("seed_bytes must lie between 1 and min_bytes")
    texts = keyed_texts(docs, id_column, text_column)
    runs = written(find_runs(texts, min_bytes, seed_bytes, words=False).drop("doc_id"), "suffix-runs")
    family = SuffixLevels()
    for batch in range(batches):
        family.add(runs.filter(F.pmod("key", F.lit(batches)) == batch))
    entries = written(family.matches(), "suffix-entries")

    whole = (
        runs.join(entries.filter("weight > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")
        .select("key", F.col("first").alias("start"), (F.col("first") + F.col("count") + (min_bytes - 1)).alias("end"))
    )
    rims = entries.filter("parts").select("place.*", "anchor", "weight")
    rest = repeated_in_blocks(texts, rims, min_bytes)

    spans = merged_spans(whole.unionByName(rest))
    return (
        texts.join(spans, "key", "left").select("doc_id", "text", "spans")
        .mapInArrow(by_batch(_cut, ["doc_id", "n_bytes", "n_removed", "spans", "kept"]),
                    "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")
    )


def _cut(batch: pa.RecordBatch) -> Iterator[list]:
    sizes, kept = [], []
    for text, spans in zip(batch.column("text"), batch.column("spans")):
        data, parts, at = (text.as_py() or "").encode(), [], 0
        for span in spans.as_py() or ():
            parts.append(data[at:span["start"]])
            at = span["end"]
        kept.append(b"".join([*parts, data[at:]]))
        sizes.append(len(data))
    removed = np.array(sizes, dtype=np.int64) - np.fromiter(map(len, kept), np.int64, len(kept))
    yield [batch.column("doc_id"), pa.array(sizes, pa.int64()), removed, batch.column("spans"), pa.array(kept, pa.binary())]


def run_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once, with a digest of what is kept."""
    found = repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"), min_bytes=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size(F.coalesce("spans", F.array())).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
