"""A stored index of movement descriptions, so that a text search reads few of them.

The index lists, for every three consecutive characters of a description in lower case, the
movements that hold them. Rows are sorted by piece, so looking one up reads a few row groups
of the files. A LIKE pattern is cut into the pieces of its fixed parts; only movements
that hold all of them are compared with the pattern itself. New movements are added as another
version of the table (``registro.sources.versions``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registro.operators.filters import matches
from registro.operators.quality import clustered
from registro.session import work_path
from registro.sources.sinks import write_and_read
from registro.sources.tables import read_table
from registro.sources.versions import Part, VersionedTable, combined

PIECE = 3
LIST = 100  # ids that are sorted as one
SCHEMA = T.StructType([T.StructField("pezzo", T.StringType()), T.StructField("id", T.LongType())])


def text_index(spark: SparkSession, root: str) -> VersionedTable:
    """The index below ``root``; it may not exist yet."""
    return VersionedTable(spark, root, {"pezzi": Part(SCHEMA, combined("pezzo", "id"), sort_by=("pezzo", "id"))})


def _numbered(ids: pa.Array) -> pa.DictionaryArray:
    return ids.dictionary_encode(null_encoding="encode")


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by id in batches that never part the copies of a movement."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        if len(rows):
            number = _numbered(rows.column("id")).indices.to_numpy()
            end = int(np.searchsorted(number, number[-1]))
            yield rows.slice(0, end)
            rest = rows.slice(end)
    if rest is not None:
        yield rest


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece in a batch of movements, lists of up to ``LIST`` of the ids that hold it, each once."""
    for batch in filter(len, _whole(batches)):
        ids, texts = _numbered(batch.column("id")), batch.column("testo")
        movement = ids.indices.to_numpy()
        chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
        text = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
        inside = text[:1 - PIECE] == text[PIECE - 1:]
        pieces = (chars[:-2] << np.uint64(42) | chars[1:-1] << np.uint64(21) | chars[2:])[inside]
        holder = movement[text[:1 - PIECE][inside]]
        order = np.argsort(pieces, kind="stable")
        pieces, holder = pieces[order], holder[order]
        once = np.append(True, (pieces[1:] != pieces[:-1]) | (holder[1:] != holder[:-1]))[:len(pieces)]
        pieces, holder = pieces[once], holder[once]
        first = np.flatnonzero(np.append(True, pieces[1:] != pieces[:-1])[:len(pieces)])
        place = np.arange(len(pieces)) - np.repeat(first, np.diff(np.append(first, len(pieces))))
        starts = np.flatnonzero(place % LIST == 0)
        found = pieces[starts]
        letters = np.stack([found >> np.uint64(42), found >> np.uint64(21) & np.uint64(0x1FFFFF), found & np.uint64(0x1FFFFF)], axis=1)
        letters = letters.astype(np.uint32).tobytes().decode("utf-32-le")
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(pieces)), pa.int32()), ids.dictionary.take(pa.array(holder)))
        yield pa.RecordBatch.from_arrays([pa.array([letters[i:i + PIECE] for i in range(0, len(letters), PIECE)], pa.string()), lists], names=["pezzo", "id"])


def indexed(movements: DataFrame, column: str = "descrizione") -> DataFrame:
    """Each distinct pair of piece and movement id, packed: ``id`` is an array of ids. A missing or shorter text has none.

    Copies of a movement are brought together before its text is cut up, and what is then sorted
    are lists of ids: both are far fewer than the pairs.
    """
    texts = movements.select("id", F.lower(column).alias("testo")).filter(F.char_length("testo") >= PIECE)
    return clustered(texts, ["id"]).mapInArrow(_lists, "pezzo string, id array<long>")


def add_to_index(movements: DataFrame, root: str) -> VersionedTable:
    """Index newly arrived movements. Those that are in the index already may come again: it lists them once."""
    spark = movements.sparkSession
    index = text_index(spark, root)
    # Written first, as sorting reads the lists twice.
    index.publish({"pezzi": write_and_read(spark, indexed(movements), work_path(spark, "text-lists"))})
    return index


def pattern_pieces(pattern: str) -> list[str]:
    """The pieces that every text LIKE ``pattern`` holds: those between its wildcards, in lower case."""
    fixed = re.findall(r"(?:\\.|[^%_\\])+", pattern, re.DOTALL)
    texts = [re.sub(r"\\(.)", r"\1", part, flags=re.DOTALL).lower() for part in fixed]
    return sorted({text[i:i + PIECE] for text in texts for i in range(len(text) - PIECE + 1)})


def candidates(index: VersionedTable, pattern: str) -> DataFrame | None:
    """Ids of the movements that hold all pieces of ``pattern``; None if it has none, so that any may match."""
    pieces = pattern_pieces(pattern)
    if not pieces:
        return None
    found = index.read("pezzi", F.col("pezzo").isin(pieces))
    return found.groupBy("id").agg(F.count_distinct("pezzo").alias("_n")).filter(F.col("_n") == len(pieces)).select("id")


def search(movements: DataFrame, index: VersionedTable, pattern: str, column: str = "descrizione") -> DataFrame:
    """Movements whose description is LIKE ``pattern`` in any case: the same rows as a search of all of them.

    The candidates' range of ids is passed to the scan, which skips files and row groups outside it.
    """
    ids = candidates(index, pattern)
    if ids is not None:
        low, high = ids.agg(F.min("id"), F.max("id")).first()
        movements = movements.filter(F.col("id").between(low, high)).join(ids, "id", "left_semi")
    return movements.filter(matches(column, pattern))


def run_movement_text_index(spark: SparkSession, base: str) -> DataFrame:
    return add_to_index(read_table(spark, base, "movimenti"), work_path(spark, "text_index")).read("pezzi")


# --- reference SQL (DuckDB) -------------------------------------------------

MOVEMENT_TEXT_INDEX_SQL = """
SELECT DISTINCT substring(t, i::BIGINT, 3) AS pezzo, id
FROM (SELECT id, lower(descrizione) AS t FROM movimenti WHERE length(descrizione) > 2), unnest(range(1, length(t) - 1)) r(i)
"""
