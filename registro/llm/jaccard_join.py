"""Join documents whose sets of word n-grams are similar, by parity sketches.

A set is dealt by hash into the parts of a sketch, and each part is the exclusive or of
its members' hashes. A member that only one of two sets has changes one part, so the
number of differing parts never exceeds the symmetric difference. Similar sets differ in
fewer members than the sketch has parts; so at least one part agrees, and documents are
joined on single parts. Sketches are made per band of set sizes, and a set close to
the end of its band also joins the next one. A sketch has spare parts, so similar sets agree
in several; each set leaves out as many of its most frequent keys as it can spare, which are
mostly those of lines that many texts hold.

Pairs found that way pass a finer sketch of single parity bits, whose Hamming distance is
a lower bound of the same kind, and are then verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registro.llm import fingerprints as fp
from registro.llm.components import connected_components
from registro.llm.tables import by_batch, keyed_texts, written

BAND = 1.6  # largest over smallest set size of a band
SHORT = 16  # 64-bit words of the shortest sketch of parity bits
MERGING = 0.5  # groups are merged further while each round leaves less than this share of the close pairs it samples


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles (fewer words: the whole sequence)."""
    data, offsets = fp.text_bytes(texts)
    for i, j in fp.text_groups(offsets):
        words, edges = fp.word_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], lower=True)
        grams = fp.mix(fp.gram_hashes(words, width))
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a >= width:
                yield np.unique(grams[a:b - width + 1])
            else:
                yield fp.mix(fp.gram_hashes(words[a:b], int(b - a)) + np.uint64(b - a)) if b > a else words[a:a]


def set_id(members: np.ndarray) -> int:
    """A hash of a whole set; equal sets share it."""
    return int(fp.mix(np.array([fp.mix(members ^ np.uint64(len(members))).sum(dtype=np.uint64)]))[0].view(np.int64))


def _bands(size: int, percent: int) -> Iterator[int]:
    """The band of a set size and, if a similar set may be in the next one, that too."""
    band = int(np.floor(np.log(size) / np.log(BAND) + 1e-9))
    yield band
    if size * 100 / percent >= BAND ** (band + 1) - 1e-6:
        yield band + 1


@lru_cache(maxsize=None)
def _spare_parts(band: int, differing: int, percent: int) -> int:
    """How many parts a sketch has beyond ``differing`` + 1, so that its smallest sets leave fewer than that many empty."""
    smallest, spare = BAND**band * percent / 100, 2
    while True:
        parts = differing + spare + 1
        empty = parts * np.exp(-smallest / parts)
        if spare >= empty + 3 * np.sqrt(empty) or spare > 2 * differing + 8:
            return spare
        spare += 1 + differing // 50


def _dealt(members: np.ndarray, percent: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """For each band of a set: the band, the number of parts, how many of them are spare, and each member's part."""
    for band in _bands(len(members), percent):
        largest = int(np.ceil(BAND ** (band + 1) + 1e-6))
        differing = (100 - percent) * 2 * largest // (100 + percent)  # at most, between similar sets up to that size
        spare = _spare_parts(band, differing, percent)
        parts = differing + spare + 1
        yield band, parts, spare, ((members >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def spare_keys(members: np.ndarray, percent: int) -> list[int]:
    """How many keys a set can do without, in its even and in its odd band.

    Similar sets agree in more parts than are spare. Parts that are empty in both have no key, and
    count as used up. So if all sets leave out the last of their keys in one common order, at most
    this many, the first key that two similar sets share is still there in both.
    """
    out = [0, 0]
    for band, parts, spare, place in _dealt(members, percent):
        out[band & 1] = max(spare - (parts - len(np.unique(place))), 0)
    return out


def sketch_parts(members: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set's sketch parts, for each of its bands. The lowest bit tells even bands from odd ones."""
    keys = []
    for band, parts, spare, place in _dealt(members, percent):
        order = np.argsort(place, kind="stable")
        filled, first = np.unique(place[order], return_index=True)
        values = np.bitwise_xor.reduceat(fp.mix(members)[order], first)
        if parts - len(filled) > spare:
            # So many parts are empty that the one part that agrees could be among them; they become keys too.
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), filled)
            filled, values = np.concatenate((filled, empty)), np.concatenate((values, np.zeros(len(empty), np.uint64)))
        keys.append(fp.mix(values + fp.mix(filled + np.uint64(band << 40))) & ~np.uint64(1) | np.uint64(band & 1))
    return np.concatenate(keys)


def parity_bits(members: np.ndarray) -> np.ndarray:
    """A sketch of single bits, each the parity of the members that hash to it, in 64-bit words.

    There are at least four bits for each member, which tells sets a little below the wanted
    similarity from those above it, and a power of two of words, so that a long sketch can
    be folded to the length of a shorter one.
    """
    bits = max(64 * SHORT, 4 << (len(members) - 1).bit_length())
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _per_set(texts: DataFrame, width: int, columns: dict[str, str], make) -> DataFrame:
    """One row for each text with words, with what ``make`` returns for its row and set."""

    def work(batch: pa.RecordBatch) -> Iterator[list]:
        rows = zip(*(batch.column(n).to_pylist() for n in ("key", "doc_id", "text")))
        found, size = [], 0
        for row, members in zip(rows, shingle_sets(batch.column("text"), width)):
            if len(members):
                found.append(make(row, members))
                size += len(members)
            if size > fp.CHUNK:
                yield arrays(found)
                found, size = [], 0
        if found:
            yield arrays(found)

    def arrays(found: list) -> list:
        out = []
        for values in zip(*found):
            if isinstance(values[0], np.ndarray):
                edges = np.concatenate(([0], np.cumsum([len(v) for v in values])))
                out.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(values).view(np.int64))))
            else:
                out.append(pa.array(values, pa.string() if isinstance(values[0], str) else pa.int64()))
        return out

    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return texts.mapInArrow(by_batch(work, list(columns)), schema)


def _close(x: str, y: str, percent: int) -> Column:
    """Whether the sizes and parity bits of two sets (column prefixes) allow the similarity.

    The short sketches are compared first, which costs little and rules out most pairs.
    """
    most = (100 - percent) * (F.col(f"{x}size") + F.col(f"{y}size"))
    sizes = 100 * F.least(f"{x}size", f"{y}size") >= percent * F.greatest(f"{x}size", f"{y}size")
    short = reduce(Column.__add__, [F.bit_count(F.col(f"{x}short")[i].bitwiseXOR(F.col(f"{y}short")[i])) for i in range(SHORT)])
    return F.when(sizes & ((100 + percent) * short <= most), (100 + percent) * _bit_distance(x, y) <= most).otherwise(False)


def _bit_distance(x: str, y: str) -> Column:
    """Number of differing parity bits, after folding the longer sketch (similar sizes differ by one fold at most)."""
    a, b = F.col(f"{x}bits"), F.col(f"{y}bits")
    size = F.least(F.size(a), F.size(b))

    def folded(bits: Column) -> Column:
        return F.when(F.size(bits) == size, bits).otherwise(F.zip_with(F.slice(bits, F.lit(1), size), F.slice(bits, size + 1, size), lambda v, w: v.bitwiseXOR(w)))

    return F.aggregate(F.zip_with(folded(a), folded(b), lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0), lambda total, n: total + n)


def _shared(rows: DataFrame) -> DataFrame:
    """The keys that several nodes have, with their number of rows."""
    return rows.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("n")).filter("low < high").select("key", "n")


def _buckets(parts: DataFrame, spare: DataFrame) -> DataFrame:
    """The nodes of each shared key, after every node left out its most frequent keys.

    ``parts`` (node, key) may repeat rows; ``spare`` (node, even, odd) is how many keys a node can do without.
    """
    # One shuffle serves both the search for shared keys and the join with them. Without this filter, which the
    # later join on nodes implies for one of the two only, they would differ, and all keys be made and shuffled twice.
    parts = parts.filter("node is not null").repartition("key")
    odd = F.col("key").bitwiseAND(F.lit(1))
    order = Window.partitionBy("node", odd).orderBy(F.desc("n"), "key")
    ranked = parts.join(_shared(parts), "key").distinct().join(spare, "node").withColumn("rank", F.row_number().over(order))
    kept = written(ranked.filter(F.col("rank") > F.when(odd == 0, F.col("even")).otherwise(F.col("odd"))).select("key", "node"), "jaccard-keys")
    return written(kept.join(_shared(kept), "key", "left_semi"), "jaccard-buckets")


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` or more of their union.

    Returns, per input row, ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id
    reachable over links, itself included). Words are lower-cased in A-Z. A text of fewer
    words is one shingle; a missing or blank one has an empty set and links with nothing.
    Rows without id get no group, rows that repeat an id share the group. Equal sets are
    joined as one node, and no group of similar documents is expanded into all its pairs:
    each node is first verified against one likely partner, and only pairs across the
    components found that way are looked at again. Other columns are ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must lie above 50, up to 100")
    texts = keyed_texts(docs, id_column, text_column)
    columns = {"key": "long", "doc_id": "long", "node": "long", "n_shingles": "long", "even": "long", "odd": "long"}
    sets = written(_per_set(texts, width, columns, lambda row, m: (*row[:2], set_id(m), len(m), *spare_keys(m, percent))), "jaccard-sets")

    parts = _per_set(texts, width, {"node": "long", "keys": "array<long>"}, lambda row, m: (set_id(m), sketch_parts(m, percent)))
    buckets = _buckets(parts.select("node", F.explode("keys").alias("key")), sets.select("node", "even", "odd").distinct())

    one_text = sets.join(buckets.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("key").alias("key"))
    wanted = texts.join(one_text.select("key"), "key", "left_semi").dropDuplicates(["key"])
    columns = {"node": "long", "size": "long", "short": "array<long>", "bits": "array<long>", "text": "string"}

    def sketched(row: tuple, m: np.ndarray) -> tuple:
        bits = parity_bits(m)
        return set_id(m), len(m), np.bitwise_xor.reduce(bits.reshape(-1, SHORT), axis=0), bits, row[2]

    members = written(_per_set(wanted, width, columns, sketched), "jaccard-members")
    sketches = members.select("node", "size", "short", "bits")

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.select("a", "b").join(members.select(F.col("node").alias("a"), F.col("text").alias("x")), "a")
        both = both.join(members.select(F.col("node").alias("b"), F.col("text").alias("y")), "b")
        return both.mapInArrow(by_batch(_overlapping(percent, width), ["a", "b"]), "a long, b long")

    # Each round compares the nodes of a bucket with one of them, another one in each bucket, and merges what
    # links. So a group of near copies grows together in linear steps, and few pairs are left for the last comparison.
    links, close, step = None, None, 0
    groups = buckets.select("node", F.col("node").alias("part")).distinct()
    while True:
        placed = buckets.join(groups, "node", "left").withColumn("part", F.coalesce("part", "node"))
        target = F.min_by(F.struct("node", "part"), F.xxhash64("node", "key", F.lit(step))).alias("target")
        apart = placed.groupBy("key").agg(F.min("part").alias("one"), F.max("part").alias("other"), target).filter("one < other")
        placed = written(placed.join(apart.select("key", "target"), "key"), "jaccard-apart")
        stars = placed.filter("part <> target.part").select(F.col("node").alias("a"), F.col("target.node").alias("b")).distinct()
        stars = stars.join(sketches.toDF("a", "a_size", "a_short", "a_bits"), "a").join(sketches.toDF("b", "b_size", "b_short", "b_bits"), "b").filter(_close("a_", "b_", percent))
        closest = stars.groupBy("a").agg(F.min_by("b", F.struct(_bit_distance("a_", "b_"), "b")).alias("b"), F.count(F.lit(1)).alias("n"))
        closest = written(closest, "jaccard-closest")
        before, close = close, closest.agg(F.sum("n")).first()[0] or 0
        if before is not None and (not close or close > MERGING * before):
            break
        found = written(verified(closest), "jaccard-links")
        links, step = found if links is None else links.union(found), step + 1
        groups = connected_components(links).withColumnRenamed("component", "part")

    placed = placed.drop("target").join(sketches, "node")
    rest = placed.alias("a").join(placed.alias("b"), F.expr("a.key = b.key and a.node < b.node and a.part <> b.part") & _close("a.", "b.", percent))
    rest = rest.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    more = written(verified(rest), "jaccard-links")

    nodes = sets.groupBy("node").agg(F.min("doc_id").alias("lowest"))
    groups = connected_components(links.union(more))
    groups = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = groups.groupBy("component").agg(F.min("lowest").alias("component_id"))
    by_node = written(groups.join(lowest, "component").select("node", "component_id"), "jaccard-groups")
    found = sets.join(by_node, "node").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
    return (
        texts.select("doc_id").join(found, "doc_id", "left")
        .select("doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _overlapping(percent: int, width: int):
    def work(batch: pa.RecordBatch) -> Iterator[list]:
        keep = np.zeros(len(batch), dtype=bool)
        for i, (x, y) in enumerate(zip(*(shingle_sets(batch.column(n), width) for n in ("x", "y")))):
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
        yield [batch.column(n).filter(pa.array(keep)) for n in ("a", "b")]

    return work


def run_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 4-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85, width=4)
