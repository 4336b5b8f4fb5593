"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Each row of a conversation is one symbol: the first letter of its role and its
fault. What editing a stretch of rows costs is a matrix over the states of that pattern, and the
matrix of two stretches in a row is their min-plus product. So repeated stretches are worked out
once: frequent pairs of symbols are replaced by new symbols, again and again (Re-Pair), and each
new symbol gets its matrix from those of its two parts. Conversations with equal symbols are
solved once, and all others share the new symbols.

Matrices hold the edits beside their cost, as ropes: pairs of ropes that are only read out when
two ways cost the same, and for the final answer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registro.llm.tables import written

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping a row is free
FAULTS = ("", "blank", "duplicate", "truncated")
ROLES = "sua?"  # first letters; the last stands for all others
NAMES = {"u": "user", "a": "assistant"}
WHITE_SPACE = "\x20\x09\x0A\x0B\x0C\x0D"
SHARED_TURNS = 1 << 20  # conversations of about this many turns are solved together
FIRST_SYMBOL = 0x41  # symbols of rows are the characters from here on, one for each role and fault

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def symbol(role: int, fault: int) -> str:
    return chr(FIRST_SYMBOL + 4 * fault + role)


def rope_text(rope: Rope) -> str:
    """The characters of a rope, left to right."""
    out, rest = [], [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            rest += part[::-1]
    return "".join(out)


def _better(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Whether way ``a`` is cheaper than ``b``, or costs the same and has the smaller text."""
    return b is None or a[0] < b[0] or (a[0] == b[0] and a[1] is not b[1] and rope_text(a[1]) < rope_text(b[1]))


def product(a: Matrix, b: Matrix) -> Matrix:
    """The matrix of two stretches in a row.

    The edits of a stretch end with those of its last row, never with an insertion. So of two
    different ways through a stretch, neither begins with the other, and the smaller one stays
    smaller whatever follows: the best whole is made of best parts, ties included.
    """
    out: Matrix = {}
    for (p, m), (cost, rope) in a.items():
        for q in STATES:
            if (m, q) in b:
                way = cost + b[m, q][0], (rope, b[m, q][1])
                if _better(way, out.get((p, q))):
                    out[p, q] = way
    return out


def _inserted(state: int, most: int = 2) -> Iterator[tuple[int, int]]:
    """States reached by inserting 0 to ``most`` turns, and how many. More than two never pay."""
    for n in range(most + 1):
        yield state, n
        state = NEXT[state][1]


@lru_cache(maxsize=None)
def row_matrix(char: str) -> Matrix:
    """The ways to edit one row, with insertions before it."""
    fault, role = divmod(ord(char) - FIRST_SYMBOL, 4)
    out: Matrix = {}
    for p in STATES:
        for state, n in _inserted(p):
            ways = [(state, DELETE, "D")]
            if FAULTS[fault] not in ("blank", "duplicate"):
                extra = TRUNCATED * (FAULTS[fault] == "truncated")
                wanted, then = NEXT[state]
                ways.append((then, REROLE + extra, "R"))
                if ROLES[role] == wanted:
                    ways.append((then, extra, "K"))
                if ROLES[role] == "s" and state == START:
                    ways.append((SYSTEM, extra, "K"))
            for q, cost, edit in ways:
                way = cost + n * INSERT, "I" * n + edit
                if _better(way, out.get((p, q))):
                    out[p, q] = way
    return out


def _cheapest_end(matrix: Matrix | None) -> tuple[int, str]:
    """The best way from the start to a sound end."""
    best = None
    for q in STATES:
        found = matrix.get((START, q)) if matrix else ((0, "") if q == START else None)
        if found:
            n = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}[q]
            way = found[0] + n * INSERT, (found[1], "I" * n)
            if _better(way, best):
                best = way
    return best[0], rope_text(best[1])


def solve(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of each distinct symbol sequence. All of them share one grammar."""
    text = "\n".join(sequences)
    matrices = {char: row_matrix(char) for char in set(text) - {"\n"}}
    new = 0xE000  # new symbols: from the private area on
    while new < 0x10FFFF:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        pairs = codes[:-1] << np.uint64(32) | codes[1:]
        pairs, counts = np.unique(pairs[(codes[:-1] != 10) & (codes[1:] != 10)], return_counts=True)
        # A new symbol has to save more than the pass over the text that brings it in.
        if not len(counts) or counts.max() < max(3, len(text) // 2000):
            break
        pair = int(pairs[counts.argmax()])
        left, right = chr(pair >> 32), chr(pair & 0xFFFFFFFF)
        text, matrices[chr(new)] = text.replace(left + right, chr(new)), product(matrices[left], matrices[right])
        new += 1
    return [_cheapest_end(_whole([matrices[char] for char in sequence])) for sequence in text.split("\n")]


def _whole(parts: list[Matrix]) -> Matrix | None:
    """The product of all matrices, neighbours first, so that ropes stay shallow."""
    while len(parts) > 1:
        parts = [product(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0] if parts else None


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _faults(symbols: str) -> list[int]:
    """How many rows have each fault, and how many neighbours have roles that may not follow each other."""
    codes = np.frombuffer(symbols.encode("ascii"), np.uint8) - FIRST_SYMBOL
    roles = codes % 4
    sound = np.isin(roles[:-1] * 4 + roles[1:], [4 * ROLES.index(a) + ROLES.index(b) for a, b in ("su", "ua", "au")])
    return [*np.bincount(codes // 4, minlength=4)[1:].tolist(), int((~sound).sum())]


def _turns(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def _judged(kind: pa.DataType):
    """Sorted narrow turns to one row per conversation: its faults, and the cost and letters of its edits."""

    def solved(held: list[tuple]) -> pa.RecordBatch:
        distinct = list(dict.fromkeys(symbols for _, symbols, _ in held))
        answers = {s: (*_faults(s), *answer) for s, answer in zip(distinct, solve(distinct))}
        rows = [(conv, gaps, *answers[symbols]) for conv, symbols, gaps in held]
        types = [kind, *[pa.int64()] * len(COUNTS), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=["conv", *COUNTS, "audit"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for conv, rows in groupby(_turns(batches, ["conv", "turn", "symbol"]), itemgetter(0)):
            symbols, first, last, distinct = [], None, None, 0
            for _, turn, char in rows:
                symbols.append(char)
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            held.append((conv, "".join(symbols), last - first + 1 - distinct if distinct else 0))
            size += len(symbols)
            if size > SHARED_TURNS:
                yield solved(held)
                held, size = [], 0
        if held:
            yield solved(held)

    return run


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits, then turns, of each conversation to the hash of what the edits leave. Turns pass one by one."""
    kind = None

    def batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([h for _, h in done])], names=["conv", "repaired_sha256"])

    def watched() -> Iterator[pa.RecordBatch]:
        nonlocal kind
        for b in batches:
            kind = b.schema.field("conv").type
            yield b

    done = []
    for conv, rows in groupby(_turns(watched(), ["conv", "audit", "role", "text"]), itemgetter(0)):
        edits, digest, state, started = iter(next(rows)[1]), hashlib.sha256(), START, False
        for edit in edits:
            role, text = "", ""
            if edit != "I":
                _, _, role, text = next(rows)
                if edit == "D":
                    continue
            if edit == "K" and state == START and role[:1] == "s":
                state = SYSTEM
            else:
                role = role if edit == "K" else NAMES[NEXT[state][0]]
                state = NEXT[state][1]
            digest.update(("\n" * started + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            started = True
        done.append((conv, digest.hexdigest()))
        if len(done) == 10_000:
            yield batch(done)
            done = []
    if done:
        yield batch(done)


def repair_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the hash of the repaired text.

    ``turns`` has the id, ``turn``, ``role`` and ``text``; other columns are ignored. A missing role
    or text counts as one space. Turns are taken by number, those without one first; equal
    numbers are ordered by role and then by a hash, and a missing id is a conversation of its own.

    A row is ``blank`` (nothing but white space), else ``duplicate`` (an earlier row has its role
    and text), else ``truncated`` (its last character ends no sentence). ``illegal`` counts
    neighbouring roles that may not follow each other, and ``gaps`` the missing turn numbers.
    ``audit`` spells the edits in order: Keep, Delete, Rerole (to user or assistant), Insert (an
    empty turn). Of equally cheap repairs it is the one that comes first in the alphabet.

    Texts are shuffled once and pass one at a time, so a conversation takes one byte of memory
    for each turn however long its texts are.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    rows = turns.select(F.col(id_column).alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("role", "text"))

    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == r, i) for i, r in enumerate(ROLES[:-1])], F.lit(len(ROLES) - 1))
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    narrow = rows.select("conv", "turn", "role", "hash", role.alias("kind"), last.alias("last"))
    # By the hash as well, so that one long conversation spreads over many tasks.
    earlier = F.row_number().over(Window.partitionBy("conv", "hash").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", 1).when(earlier, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    narrow = narrow.select("conv", "turn", "role", "hash", F.char(FIRST_SYMBOL + 4 * fault + F.col("kind")).alias("symbol"))
    order = ["conv", "turn", "role", "hash"]
    kind = dict(rows.dtypes)["conv"]
    arrow = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    judged = narrow.repartition("conv").sortWithinPartitions(*order).mapInArrow(_judged(arrow), f"conv {kind}, {counts}, audit string")
    judged = written(judged, "turn-edits")

    # The edits of a conversation come before its turns.
    edits = judged.select("conv", "audit", F.lit(0).alias("part"))
    both = edits.unionByName(rows.withColumn("part", F.lit(1)), allowMissingColumns=True)
    both = both.repartition("conv").sortWithinPartitions("conv", "part", *order[1:]).select("conv", "audit", "role", "text")
    hashes = both.mapInArrow(_repaired, f"conv {kind}, repaired_sha256 string")
    return judged.join(hashes, judged.conv.eqNullSafe(hashes.conv)).select(judged.conv.alias(id_column), *COUNTS, "audit", "repaired_sha256")
