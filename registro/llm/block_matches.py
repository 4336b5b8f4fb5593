"""Which byte strings of runs with a common anchor occur twice, found block by block.

A run holds neighbouring strings of ``width`` bytes that share an anchor (see
:mod:`fingerprints`). Its strings are taken in blocks, aligned on the anchor so that equal
strings lie in the same block wherever they occur. All strings of a block share its middle,
``common``; they differ only in how far they reach into the few bytes before (``left``) and
after it (``right``). So

- a block whose middle occurs nowhere else holds no repeated string, and is dropped;
- blocks equal in middle and both sides repeat as a whole, and go on as one;
- only middles with different sides are split into smaller blocks, down to single strings.

Texts are read once, for the largest blocks; the smaller ones are cut out of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.llm import fingerprints as fp
from registro.llm.tables import by_batch, written

BLOCK_SIZES = (32, 8, 1)  # strings in a block; each size divides the one before
BLOCK_SCHEMA = "key long, at long, anchor long, block int, common long, left binary, right binary, weight long"
PLACE = ["anchor", "block", "common"]


def repeated_in_blocks(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Covers (key, start, end) of the strings of ``width`` bytes that occur in several of ``runs``.

    ``runs`` (key, first, count, lead, anchor, weight) are distinct; ``weight`` is how often each
    occurs. Those that occur more than once repeat as a whole and get no covers here.
    """
    sizes = [size for size in BLOCK_SIZES if size <= width]
    blocks, covers = _first_blocks(texts, runs, width, sizes[0]), []
    for size, smaller in zip(sizes, [*sizes[1:], None]):
        blocks = written(blocks, f"blocks-{size}")
        variants = blocks.groupBy(*PLACE, "left", "right").agg(F.sum("weight").alias("weight"), F.min("key").alias("key"), F.min("at").alias("at"))
        if smaller:
            variants = written(variants, f"variants-{size}")
        whole = F.xxhash64("common", "left", "right").alias("whole")
        often = variants.filter("weight > 1").select("anchor", "block", whole)
        # A block of size n lacks the strings for which its left side is short of n - 1 bytes.
        low, high = F.lit(size - 1) - F.length("left"), F.length("right")
        members = blocks.filter("weight = 1").select("anchor", "block", whole, "key", (F.col("at") + low).alias("start"), (F.col("at") + high + width).alias("end"))
        covers.append(members.join(often, ["anchor", "block", "whole"], "left_semi").select("key", "start", "end"))
        if smaller:
            differing = variants.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*PLACE)
            blocks = _split(variants.join(differing, PLACE, "left_semi"), size, smaller)
    return reduce(DataFrame.unionByName, covers)


def _first_blocks(texts: DataFrame, runs: DataFrame, width: int, size: int) -> DataFrame:
    """The blocks of ``size`` strings of all runs, read from the texts.

    Texts that occur more than once give their blocks more than once; their runs have a weight above 1 as it is.
    """
    wanted = runs.groupBy("key").agg(F.collect_list(F.struct("first", "count", "lead", "anchor", "weight")).alias("runs"))
    reach = -(-width // size) * size  # from an anchor back to the first aligned block, in bytes

    def work(batch: pa.RecordBatch) -> Iterator[list]:
        data, offsets = fp.text_bytes(batch.column("text"))
        keys, own = batch.column("key").to_numpy(), batch.column("runs")
        for row in range(len(keys)):
            text, of = data[offsets[row]:offsets[row + 1]], pa.array(own[row].values)
            first, count, lead, anchor, weight = (of.field(n).to_numpy() for n in ("first", "count", "lead", "anchor", "weight"))
            base = first + lead - reach
            low, high = (first - base) // size, (first + count - 1 - base) // size
            n = high - low + 1
            run = np.repeat(np.arange(len(first)), n)
            block = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = base[run] + block * size
            begin, last = np.maximum(at, first[run]), np.minimum(at + size, (first + count)[run]) - 1
            common = fp.grams_at(text, width - size + 1, at + size - 1)
            yield [np.full(len(at), keys[row]), at, anchor[run], block.astype(np.int32), common.view(np.int64),
                   _slices(text, begin, at + size - 1), _slices(text, at + width, last + width), weight[run]]

    return (
        texts.select("key", "text").join(wanted, "key")
        .mapInArrow(by_batch(work, ["key", "at", "anchor", "block", "common", "left", "right", "weight"]), BLOCK_SCHEMA)
    )


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes of ``data`` in each range [start, end)."""
    edges = np.concatenate(([0], np.cumsum(end - start)))
    chosen = data[np.repeat(start - edges[:-1], end - start) + np.arange(edges[-1])]
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(chosen)])


def _split(blocks: DataFrame, size: int, smaller: int) -> DataFrame:
    """Cut blocks of ``size`` strings into blocks of ``smaller`` ones; the middle grows by what all of these share."""
    parts = F.expr(f"sequence(cast(({size - 1} - length(left)) div {smaller} as int), cast(length(right) div {smaller} as int))")
    blocks = blocks.withColumn("part", F.explode(parts))
    inner = f"({size} - (part + 1) * {smaller})"  # bytes of the left side that join the middle
    outer = f"(length(left) - {inner})"
    return blocks.selectExpr(
        "key", f"at + part * {smaller} as at", "anchor", f"cast(block * {size // smaller} + part as int) as block",
        f"xxhash64(common, substring(left, {outer} + 1, {inner}), substring(right, 1, part * {smaller})) as common",
        f"substring(left, greatest({outer} - {smaller - 1}, 0) + 1, least({outer}, {smaller - 1})) as left",
        f"substring(right, part * {smaller} + 1, {smaller - 1}) as right", "weight",
    )
