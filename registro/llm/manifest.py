"""A hash tree over a table, which proves that a row is unchanged without reading the others.

Every row is a leaf. The leaves of a group (a source, say) ascend by id; runs of ``FAN`` nodes
are hashed into one, level by level, until one node remains: the group's subroot. Subroots form
a tree of the same kind, with the root on top. All hashes are SHA-256 as hex text.

A parent keeps a copy of its hash state from before each child. To see what a changed child
would make of the parent, the copy takes in the new child and the siblings to its right; those
to its left are never hashed again.

Trees are built in blocks of ``FAN ** DEPTH`` neighbouring nodes, each in a task of its own, so a
group of any size spreads over the cluster and a layer of blocks is several thousand times
smaller than the one below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registro.llm.tables import written

FAN = 16
DEPTH = 3  # levels of a block
BLOCK = FAN**DEPTH

_LAYER = "group string, place long, node string, size long"
_SLOTS = "group string, place long, lefts array<string>, rights array<string>, subroot string, root string"


def leaf_hash(columns: Sequence[str], changed: Mapping[str, Column] | None = None) -> Column:
    """The hash of a row: each value as its byte length, a colon and its text, or ``-`` if it is null.

    ``changed`` gives other values for some columns.
    """
    parts = []
    for name in columns:
        value = (changed or {}).get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order`` within ``group``) and ``size`` (rows of the group).

    Rows are sorted over the whole cluster. Only the row count of each group in each partition
    is added up afterwards, so no group is brought into one task.
    """
    keys = ["group", *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    dealt = written(dealt, "manifest-rows").withColumn("_part", F.shiftright("_at", 33))
    parts = dealt.groupBy("group", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_count"))
    whole = Window.partitionBy("group")
    before = F.sum("_count").over(whole.orderBy("_part")) - F.col("_count")
    parts = parts.select("group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_count").over(whole).alias("size"))
    return dealt.join(parts, ["group", "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


class _Parent:
    """The hash of a run of nodes, with the state from before each of them."""

    def __init__(self, nodes: list[str]):
        self.text = "".join(nodes).encode()
        self.before, state = [], hashlib.sha256()
        for node in nodes:
            self.before.append(state.copy())
            state.update(node.encode())
        self.node = state.hexdigest()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        return self.text[:64 * slot], self.text[64 * (slot + 1):]


def _parents(nodes: list[str], size: int) -> tuple[list[list[_Parent]], str]:
    """The parents in a block, level by level, and the node on top. ``size`` is the node count of the whole group."""
    levels = []
    while len(levels) < DEPTH and (size > BLOCK or len(nodes) > 1):
        levels.append([_Parent(nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)])
        nodes = [parent.node for parent in levels[-1]]
    return levels, nodes[0]


def _top(rows: pd.DataFrame) -> pd.DataFrame:
    size = int(rows["size"].iloc[0])
    top = _parents(rows.sort_values("place")["node"].tolist(), size)[1]
    return pd.DataFrame({"group": rows["group"].iloc[:1], "place": rows["place"].min() // BLOCK, "node": top, "size": -(-size // BLOCK)})


def _layers(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the layers of block tops above them; the last has one node for each group."""
    layers = [leaves]
    while len(layers) == 1 or (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        below = layers[-1].select("group", "place", "node", "size")
        layers.append(written(below.groupBy("group", _block()).applyInPandas(_top, _LAYER), "manifest-layer"))
    return layers


def _slots(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The siblings of each node on its way up to the root, left and right ones apart."""
    rows, above = rows.sort_values("place"), above.iloc[0]
    levels = _parents(rows["node"].tolist(), int(rows["size"].iloc[0]))[0]
    lefts, rights = [], []
    for i in range(len(rows)):
        own = [levels[k][i // FAN**(k + 1)].siblings(i // FAN**k % FAN) for k in range(len(levels))]
        lefts.append([left.decode() for left, _ in own] + list(above["lefts"]))
        rights.append([right.decode() for _, right in own] + list(above["rights"]))
    return pd.DataFrame({"group": rows["group"], "place": rows["place"], "lefts": lefts, "rights": rights, "subroot": above["subroot"], "root": above["root"]})


def _down(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The slots of the blocks over the lowest layer, from those of the nodes in the last one."""
    for layer in layers[-2:0:-1]:
        above = layer.groupBy("group", _block()).cogroup(above.groupBy("group", "place")).applyInPandas(_slots, _SLOTS)
    return above


def _folded(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """What the claimed leaf of each row makes of the root, and the hash of all siblings on the way."""
    rows, above = rows.sort_values("place"), above.iloc[0]
    levels = _parents(rows["node"].tolist(), int(rows["size"].iloc[0]))[0]
    lefts, rights = [x.encode() for x in above["lefts"]], [x.encode() for x in above["rights"]]
    states, rest = [hashlib.sha256(left) for left in lefts], b"".join(left + right for left, right in zip(lefts, rights))
    proofs, roots = [], []
    for i, node in enumerate(rows["claimed"].tolist()):
        proof = hashlib.sha256()
        for level in levels:
            i, slot = divmod(i, FAN)
            left, right = level[i].siblings(slot)
            proof.update(left + right)
            state = level[i].before[slot].copy()
            state.update(node.encode() + right)
            node = state.hexdigest()
        for before, right in zip(states, rights):
            state = before.copy()
            state.update(node.encode() + right)
            node = state.hexdigest()
        proof.update(rest)
        proofs.append(proof.hexdigest())
        roots.append(node)
    return rows[["id"]].assign(leaf=rows["node"], subroot=above["subroot"], root=above["root"], proof_sha256=proofs, folded_root=roots)


def build_manifest(docs: DataFrame, columns: Sequence[str], claimed: Column | None = None, id_column: str = "doc_id", group_column: str = "source") -> DataFrame:
    """One row per document: its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    The tree covers ``columns`` and ignores all others. ``claimed`` is the leaf hash that someone
    holds for the row (its own unless given); ``folded_root`` is the root that follows from it
    and the row's siblings, and ``verified`` tells whether that is the root of the table.
    ``proof_sha256`` is the hash of those siblings.

    Groups are in byte order with the missing one first, as are missing ids within a group. Rows
    with equal ids are ordered by their hash. A null, an empty text and the text ``-`` have
    different hashes. An empty table gives no rows.
    """
    leaf = leaf_hash(columns)
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    rows = docs.select(group.alias("group"), F.col(id_column).alias("id"), leaf.alias("node"), (leaf if claimed is None else claimed).alias("claimed"))
    leaves = written(_placed(rows, ["id", "node", "claimed"]), "manifest-leaves")
    layers = _layers(leaves)
    groups = layers[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "node")
    groups = written(_placed(groups, ["name"]), "manifest-groups")
    upper = _layers(groups)
    nothing = F.array().cast("array<string>")
    top = upper[-1].select("group", "place", nothing.alias("lefts"), nothing.alias("rights"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    blocks = _down(upper, top)
    slots = groups.groupBy("group", _block()).cogroup(blocks.groupBy("group", "place")).applyInPandas(_slots, _SLOTS)
    above = groups.join(slots.drop("group", "subroot"), "place").select(
        F.col("name").alias("group"), F.lit(0).cast("long").alias("place"), "lefts", "rights", F.col("node").alias("subroot"), "root")
    above = written(_down(layers, above), "manifest-slots")
    kind = dict(docs.dtypes)[id_column]
    schema = f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    folded = leaves.groupBy("group", _block()).cogroup(above.groupBy("group", "place")).applyInPandas(_folded, schema)
    return folded.withColumnRenamed("id", id_column).withColumn("verified", F.col("folded_root") == F.col("root"))
