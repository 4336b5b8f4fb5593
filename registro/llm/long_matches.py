"""Stretches of symbols (words or bytes) that occur more than once in a table of texts.

Shared by the operators that remove repeated passages. Every stretch of ``width``
symbols belongs to one *run* (see :mod:`fingerprints`). Runs with equal anchor and
equal context repeat as a whole. Only where an anchor occurs in several contexts, at
the rims of a repeat, are single stretches hashed and compared. Equality is that of two
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.llm import fingerprints as fp
from registro.llm.tables import by_batch

RUN_SCHEMA = "key long, doc_id long, first long, count long, lead long, anchor long, context long"
STRETCH_SCHEMA = "key long, first long, anchor long, stretch long, weight long"


def _symbols(texts: pa.Array, words: bool) -> Iterator[tuple[int, np.ndarray]]:
    """The row number and the hashed symbols of each text of a batch."""
    data, offsets = fp.text_bytes(texts)
    for i, j in fp.text_groups(offsets):
        part, edges = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        if words:
            symbols, edges = fp.word_hashes(part, edges)
        else:
            symbols = fp.BYTE_VALUES[part]
        for n in range(j - i):
            yield i + n, symbols[edges[n]:edges[n + 1]]


def find_runs(texts: DataFrame, width: int, seed: int, words: bool) -> DataFrame:
    """The runs of all stretches of ``width`` symbols in ``texts`` (key, doc_id, text)."""

    def work(batch: pa.RecordBatch) -> Iterator[list]:
        rows, found, size = [], [], 0
        for row, symbols in _symbols(batch.column("text"), words):
            if len(symbols) >= width:
                found.append(fp.anchor_runs(symbols, width, seed))
                rows.append(np.full(len(found[-1].first), row))
                size += len(rows[-1])
            if size > fp.CHUNK:
                yield columns(batch, rows, found)
                rows, found, size = [], [], 0
        if rows:
            yield columns(batch, rows, found)

    def columns(batch: pa.RecordBatch, rows: list, found: list) -> list:
        at = np.concatenate(rows)
        first, count, lead, anchor, context = (np.concatenate(x) for x in zip(*found))
        return [batch.column("key").take(pa.array(at)), batch.column("doc_id").take(pa.array(at)),
                first, count, lead, anchor.view(np.int64), context.view(np.int64)]

    return texts.mapInArrow(by_batch(work, ["key", "doc_id", "first", "count", "lead", "anchor", "context"]), RUN_SCHEMA)


def single_stretches(texts: DataFrame, runs: DataFrame, width: int, words: bool) -> DataFrame:
    """Every stretch of ``runs`` (key, first, count, anchor, weight) with its own hash."""
    wanted = runs.groupBy("key").agg(F.collect_list(F.struct("first", "count", "anchor", "weight")).alias("runs"))

    def work(batch: pa.RecordBatch) -> Iterator[list]:
        keys = batch.column("key").to_numpy()
        runs = batch.column("runs")
        for row, symbols in _symbols(batch.column("text"), words):
            of = pa.array(runs[row].values)
            first, count, anchor, weight = (of.field(n).to_numpy() for n in ("first", "count", "anchor", "weight"))
            if len(first):
                stretches = [fp.stretch_hashes(symbols[a:a + n + width - 1], width) for a, n in zip(first, count)]
                starts = np.concatenate([np.arange(a, a + n) for a, n in zip(first, count)])
                yield [np.full(len(starts), keys[row]), starts, np.repeat(anchor, count),
                       np.concatenate(stretches).view(np.int64), np.repeat(weight, count)]

    return (
        texts.select("key", "text").join(wanted, "key")
        .mapInArrow(by_batch(work, ["key", "first", "anchor", "stretch", "weight"]), STRETCH_SCHEMA)
    )


def merged_spans(covers: DataFrame) -> DataFrame:
    """Per key, the sorted maximal ``spans`` [start, end) of its covers (key, start, end); touching ones are joined.

    A text has at most one cover for each of its positions, so a list is bounded by its text.
    """
    step = F.struct(F.col("start"), F.col("end"))
    ordered = F.array_sort(F.collect_set(step))
    return covers.groupBy("key").agg(ordered.alias("covers")).mapInArrow(by_batch(_merge, ["key", "spans"]), "key long, spans array<struct<start:long,end:long>>")


def _merge(batch: pa.RecordBatch) -> Iterator[list]:
    covers = batch.column("covers")
    if len(covers) == 0:
        return
    offsets = covers.offsets.to_numpy()
    of = covers.values
    start, end = of.field("start").to_numpy().copy(), of.field("end").to_numpy().copy()
    offsets, start, end = offsets - offsets[0], start[offsets[0]:offsets[-1]], end[offsets[0]:offsets[-1]]
    # Rows are set apart by a distance larger than any position, so that one running maximum serves all of them.
    rows = np.repeat(np.arange(len(covers)), np.diff(offsets))
    apart = rows * (int(end.max(initial=0)) + 2)
    reach = np.maximum.accumulate(end + apart)
    new = np.concatenate(([True], (start + apart)[1:] > reach[:-1])) if len(start) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(start)) - 1
    spans = pa.StructArray.from_arrays([pa.array(start[at]), pa.array(reach[last] - apart[at])], names=["start", "end"])
    edges = np.searchsorted(rows[at], np.arange(len(covers) + 1))
    yield [batch.column("key"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans)]
