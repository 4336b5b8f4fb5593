"""Find training documents that hold copies of benchmark items, edited ones included.

Documents and items meet on short word n-grams, the seeds. A place that holds one is a candidate
if enough of the item's words occur there, as no alignment matches more. There the item is
aligned with the document by the Smith-Waterman algorithm, which bears replaced, missing and
added words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm import fingerprints as fp
from registro.llm.tables import by_batch, written

BLOCK_WORDS = 1 << 20  # words of benchmark items that a task holds at once
HIT_SCHEMA = "doc_id long, item_id long, score double, start long, end long"


class Block(NamedTuple):
    """Some items: ids, hashed words end to end, their offsets, and the sorted seeds with the item and position of each."""

    ids: np.ndarray
    words: np.ndarray
    edges: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    position: np.ndarray


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return fp.word_hashes(*fp.text_bytes(texts), lower=True, breaks=fp.IS_BREAK)


def _block(rows: list, seed_words: int) -> Block:
    words, edges = _words(pa.array([r[1] for r in rows], pa.string()))
    item = np.repeat(np.arange(len(rows)), np.maximum(np.diff(edges) - seed_words + 1, 0))
    at = np.concatenate([np.arange(a, max(a, b - seed_words + 1)) for a, b in zip(edges[:-1], edges[1:])])
    seeds = fp.gram_hashes(words, seed_words)[at] if len(at) else words[:0]
    order = np.argsort(seeds, kind="stable")
    return Block(np.array([r[0] for r in rows], dtype=np.int64), words, edges, seeds[order], item[order], (at - edges[item])[order])


def _blocks(items: DataFrame, seed_words: int) -> Iterator[Block]:
    """The items in blocks of bounded size; only one is held at a time."""
    rows, size = [], 0
    for row in items.toLocalIterator():
        rows.append(row)
        size += len(row[1].split())
        if size >= BLOCK_WORDS:
            yield _block(rows, seed_words)
            rows, size = [], 0
    if rows:
        yield _block(rows, seed_words)


def _seed_hits(texts: pa.Array, seeds: np.ndarray, seed_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text that holds seeds: its row, its words, the places of seeds, and their indices in distinct ``seeds``."""
    known = np.zeros(1 << 20, dtype=bool)  # most n-grams are told apart from all seeds by 20 bits
    known[seeds >> np.uint64(44)] = True
    data, offsets = fp.text_bytes(texts)
    for i, j in fp.text_groups(offsets):
        words, edges = fp.word_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], lower=True, breaks=fp.IS_BREAK)
        grams = fp.gram_hashes(words, seed_words)
        at = np.flatnonzero(known[grams >> np.uint64(44)])
        found = np.minimum(np.searchsorted(seeds, grams[at]), len(seeds) - 1)
        hit = seeds[found] == grams[at]
        at, found = at[hit], found[hit]
        row = np.searchsorted(edges, at, side="right") - 1
        inside = at + seed_words <= edges[row + 1]
        at, found, row = at[inside], found[inside], row[inside]
        for r in np.unique(row):
            own = row == r
            yield i + r, words[edges[r]:edges[r + 1]], at[own] - edges[r], found[own]


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman: the best local score (match 1, mismatch and gap -1), and the range of ``words`` it spans."""
    steps = np.arange(len(words) + 1)
    score = np.zeros(len(words) + 1, dtype=np.int64)
    start = steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(words == word, 1, -1)
        above = score[1:] - 1
        new = np.concatenate(([0], np.maximum(np.maximum(diagonal, above), 0)))
        begin = np.concatenate(([0], np.where(diagonal >= above, start[:-1], start[1:])))
        begin[new == 0] = steps[new == 0]
        # A gap in the item costs 1 a word: the best way in from the left is a running maximum.
        lifted = new + steps
        source = np.maximum.accumulate(np.where(lifted == np.maximum.accumulate(lifted), steps, 0))
        score = lifted[source] - steps
        start = np.where(score > 0, begin[source], steps)
        end = int(np.argmax(score))
        if score[end] > best[0]:
            best = (int(score[end]), int(start[end]), end)
    return best


def benchmark_hits(docs: DataFrame, items: DataFrame, min_score: float = 0.5, seed_words: int = 3, id_column: str = "doc_id",
                   text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Places where a document holds a copy of a benchmark item.

    Returns ``doc_id``, ``item_id``, ``score`` (the alignment score over the item's length,
    1 for an exact copy), and ``start`` and ``end`` (the document's words under the best
    alignment), one row for each document and item with a score of ``min_score`` or more.
    Words are runs of letters and digits, lower-cased in A-Z. Items of fewer than
    ``seed_words`` words, missing ids and missing texts give no rows; repeated rows of either
    table give one. Items are taken in blocks of bounded size, each against all documents.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).dropna()
    items = items.select(F.col(item_id_column).cast("long"), F.col(item_text_column).cast("string")).dropna()
    found = [written(_block_hits(texts, block, min_score, seed_words), "benchmark-hits") for block in _blocks(items, seed_words) if len(block.seeds)]
    if not found:
        return docs.sparkSession.createDataFrame([], HIT_SCHEMA)
    best = F.max(F.struct("score", "start", "end")).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _block_hits(texts: DataFrame, block: Block, min_score: float, seed_words: int) -> DataFrame:
    seeds, first = np.unique(block.seeds, return_index=True)
    last = np.append(first[1:], len(block.seeds))
    shared = texts.sparkSession.sparkContext.broadcast((block, seeds, first, last))

    def search(batch: pa.RecordBatch) -> Iterator[list]:
        block, seeds, first, last = shared.value
        ids, hits = batch.column("doc_id").to_numpy(), []
        for row, words, at, found in _seed_hits(batch.column("text"), seeds, seed_words):
            n = last[found] - first[found]
            place = np.repeat(first[found], n) + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
            item, begins = block.item[place], np.repeat(at, n) - block.position[place]
            order = np.lexsort((begins, item))
            item, begins = item[order], begins[order]
            length = np.diff(block.edges)[item]
            # Seeds of an item whose implied beginnings lie within half its length are one place.
            cuts = np.flatnonzero(np.concatenate(([True], (item[1:] != item[:-1]) | (np.diff(begins) > length[1:] // 2))))
            for a, b in zip(cuts, np.append(cuts[1:], len(item))):
                k, spare = item[a], int(length[a]) // 2
                low, high = max(0, int(begins[a]) - spare), int(begins[b - 1]) + int(length[a]) + spare
                wanted, there = block.words[block.edges[k]:block.edges[k + 1]], words[low:high]
                if np.isin(wanted, there).sum() < min_score * length[a]:
                    continue
                score, start, end = align(wanted, there)
                if score >= min_score * length[a]:
                    hits.append((ids[row], block.ids[k], score / length[a], low + start, low + end))
        if hits:
            yield [pa.array(x, kind) for x, kind in zip(zip(*hits), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))]

    return texts.mapInArrow(by_batch(search, ["doc_id", "item_id", "score", "start", "end"]), HIT_SCHEMA)


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies of benchmark items in all documents."""
    return benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
