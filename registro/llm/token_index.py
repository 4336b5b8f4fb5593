"""Tokenize documents into shards that are stored as wavelet matrices.

A shard holds the token ids of consecutive documents, one bit-plane for each bit of an id.
A plane is kept in compressed blocks with the number of ones before each. So one file
gives the token at a position, counts a token up to a position and finds its n-th
occurrence, reading a block or two of each plane, and still is smaller than plain ids.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm.tables import by_batch
from registro.session import work_path

SHARD_TOKENS = 1 << 20
BLOCK_BITS = 1 << 16
HEADER = struct.Struct("<4sIIQ")  # magic, planes, documents, tokens
MAGIC = b"WVM1"
SHARD_SCHEMA = "part int, before long, tokens long, payload binary"


def write_shard(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray, planes: int) -> bytes:
    """One shard as bytes: header, document table, then each plane's directory and compressed blocks."""
    n = len(ids)
    pack = zstandard.ZstdCompressor(level=1).compress
    table = pack(np.concatenate((doc_ids, lengths)).astype("<i8").tobytes())
    out = [HEADER.pack(MAGIC, planes, len(doc_ids), n), struct.pack("<Q", len(table)), table]
    for k in reversed(range(planes)):
        ones = (ids & (1 << k)) != 0
        packed = np.packbits(ones, bitorder="little")
        blocks = [pack(packed[i:i + BLOCK_BITS // 8].tobytes()) for i in range(0, len(packed), BLOCK_BITS // 8)]
        counts = [np.count_nonzero(ones[i:i + BLOCK_BITS]) for i in range(0, n, BLOCK_BITS)]
        ranks, ends = np.cumsum([0, *counts]), np.cumsum([0, *map(len, blocks)])
        out += [np.concatenate((ranks, ends)).astype("<i8").tobytes(), *blocks]
        ids = np.concatenate((ids[~ones], ids[ones]))
    return b"".join(out)


class Shard:
    """Read access to the bytes of one shard."""

    def __init__(self, data: bytes) -> None:
        magic, self.planes, docs, self.tokens = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet shard")
        self._data, self._unpack = data, zstandard.ZstdDecompressor().decompress
        at = HEADER.size + 8
        size = struct.unpack_from("<Q", data, HEADER.size)[0]
        self.doc_ids, self.lengths = np.frombuffer(self._unpack(data[at:at + size]), "<i8").reshape(2, docs)
        at += size
        blocks = -(-self.tokens // BLOCK_BITS)
        self._planes = []  # for each: ones before each block, ends of the blocks, where they begin
        for _ in range(self.planes):
            ranks, ends = np.frombuffer(data, "<i8", 2 * (blocks + 1), at).reshape(2, blocks + 1)
            at += 16 * (blocks + 1)
            self._planes.append((ranks, ends, at))
            at += int(ends[-1])
        self._bits = lru_cache(maxsize=64)(self._read_bits)

    def _read_bits(self, plane: int, block: int) -> np.ndarray:
        _, ends, at = self._planes[plane]
        packed = self._unpack(self._data[at + int(ends[block]):at + int(ends[block + 1])])
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=min(BLOCK_BITS, self.tokens - block * BLOCK_BITS), bitorder="little").view(bool)

    def _rank(self, plane: int, i: int) -> int:
        """Ones before position ``i``."""
        block, rest = divmod(i, BLOCK_BITS)
        return int(self._planes[plane][0][block]) + (int(self._bits(plane, block)[:rest].sum()) if rest else 0)

    def _select(self, plane: int, bit: int, k: int) -> int:
        """The position of the ``k``-th one or zero, from 0."""
        ranks = self._planes[plane][0]
        if not bit:
            ranks = np.minimum(np.arange(len(ranks)) * BLOCK_BITS, self.tokens) - ranks
        block = int(np.searchsorted(ranks, k, side="right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self._bits(plane, block) == bool(bit))[k - int(ranks[block])])

    def _zeros(self, plane: int) -> int:
        return self.tokens - int(self._planes[plane][0][-1])

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        token = 0
        for p in range(self.planes):
            bit = int(self._bits(p, i // BLOCK_BITS)[i % BLOCK_BITS])
            token, ones = 2 * token + bit, self._rank(p, i)
            i = self._zeros(p) + ones if bit else i - ones
        return token

    def _range(self, token: int, upto: int) -> tuple[int, int]:
        low, high = 0, upto
        for p in range(self.planes):
            ones = self._rank(p, low), self._rank(p, high)
            bit = token >> (self.planes - 1 - p) & 1
            low, high = (self._zeros(p) + ones[0], self._zeros(p) + ones[1]) if bit else (low - ones[0], high - ones[1])
        return low, high

    def count(self, token: int, upto: int | None = None) -> int:
        """How often ``token`` occurs before position ``upto`` (default: in the whole shard)."""
        if token >> self.planes:
            return 0
        low, high = self._range(token, self.tokens if upto is None else upto)
        return high - low

    def locate(self, token: int, k: int) -> int:
        """The position of the ``k``-th occurrence of ``token``, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError("no such occurrence")
        i = self._range(token, 0)[0] + k
        for p in reversed(range(self.planes)):
            bit = token >> (self.planes - 1 - p) & 1
            i = self._select(p, bit, i - self._zeros(p) if bit else i)
        return i

    def ids(self) -> np.ndarray:
        """All tokens in order."""
        out = np.zeros(self.tokens, dtype=np.uint16 if self.planes <= 16 else np.uint32)
        for p in reversed(range(self.planes)):
            _, ends, at = self._planes[p]
            packed = b"".join(self._unpack(self._data[at + int(a):at + int(b)]) for a, b in zip(ends[:-1], ends[1:]))
            ones = np.unpackbits(np.frombuffer(packed, np.uint8), count=self.tokens, bitorder="little").view(bool)
            above, zeros = np.empty_like(out), self._zeros(p)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | (1 << (self.planes - 1 - p))
            out = above
        return out


NO_ID = -2**63  # stands for a missing document id in a shard


class Encoder:
    """Texts to token ids with a tokenizer file, remembering the ids of recent words.

    A byte-level tokenizer never joins text across the border between a word and the white
    space after it, so words can be looked up alone. Texts with white space other than
    single blanks and line feeds, texts that hold one of the tokenizer's special strings, and
    tokenizers of another kind take the direct way.
    """

    REMEMBERED = 1_000_000
    # White space (by any definition) other than blank and line feed, and the mark used below.
    ODD = "[\\0\\t\\r\\x0b\\x0c\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

    def __init__(self, file: str) -> None:
        import json
        import re

        from tokenizers import Tokenizer

        with open(file, encoding="utf-8") as source:
            text = source.read()
        self.tokenizer = Tokenizer.from_str(text)
        self.planes = max(self.tokenizer.get_vocab_size(with_added_tokens=True) - 1, 1).bit_length()
        self.width = np.dtype(np.uint16 if self.planes <= 16 else np.uint32)
        setup = json.loads(text)
        splits = setup.get("pre_tokenizer") or {}
        self.by_word = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space") and not setup.get("normalizer")
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = re.compile("|".join([self.ODD, *added])).search
        self.known: dict[str, bytes] = {}
        self.marks = ByteMarks(self.tokenizer.pre_tokenizer)

    def __call__(self, text: str) -> np.ndarray:
        if not self.by_word or self.odd(text) or any(x in text for x in ("  ", " \n", "\n ", "\n\n")):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.width)
        words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        try:
            data = b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > self.REMEMBERED:
                self.known.clear()
            self._learn([w for w in dict.fromkeys(words) if w not in self.known])
            data = b"".join(map(self.known.__getitem__, words))
        return np.frombuffer(data, dtype=self.width)

    def _pieces(self, word: str) -> list[str]:
        """What the tokenizer's own splitting gives; letters with a full stop or comma after them are split here, which is faster."""
        stem = word.rstrip(".,")
        if (stem[1:] if stem[:1] == " " else stem).isalpha():
            return [stem.translate(self.marks), word[len(stem):]] if len(stem) < len(word) else [stem.translate(self.marks)]
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)] if word else []

    def _learn(self, words: list[str]) -> None:
        model = self.tokenizer.model.tokenize
        for word in words:
            self.known[word] = np.array([t.id for piece in self._pieces(word) for t in model(piece)], dtype=self.width).tobytes()


class ByteMarks(dict):
    """For ``str.translate``: the characters by which a byte-level tokenizer writes the bytes of a character."""

    def __init__(self, splitter) -> None:
        self.splitter = splitter

    def __missing__(self, point: int) -> str:
        self[point] = "".join(piece for piece, _ in self.splitter.pre_tokenize_str(chr(point)))
        return self[point]


@lru_cache(maxsize=1)
def _encoder(file: str) -> Encoder:
    return Encoder(file)


def write_token_index(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize all documents in id order and write them to ``path`` as wavelet shards; returns the shards.

    ``end_id`` follows every document. ``tokenizer`` is a file of the tokenizers library that
    every executor can open. Shards hold whole documents and about ``shard_tokens`` tokens.
    Missing texts count as empty, missing ids come first (stored as ``NO_ID``), and rows that repeat an id are all kept. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=encoder.width)
        ids, docs, size = [], [], 0

        def flush() -> pa.RecordBatch:
            lengths = np.array([len(x) + 1 for x in ids[::2]], dtype=np.int64)
            payload = write_shard(np.concatenate(ids), np.array(docs, dtype=np.int64), lengths, encoder.planes)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([size], pa.int64()), pa.array([payload], pa.binary())],
                names=["part", "before", "tokens", "payload"])

        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids += (encoder(text.as_py()), end)
                docs.append(doc.as_py())
                size += len(ids[-2]) + 1
                if size >= shard_tokens:
                    yield flush()
                    before += size
                    ids, docs, size = [], [], 0
        if docs:
            yield flush()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "uncompressed").parquet(path)
    return docs.sparkSession.read.schema(SHARD_SCHEMA).parquet(path)


def read_token_index(shards: DataFrame) -> DataFrame:
    """Every document of the index, decoded: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``ids_crc32``
    (of its ids as little-endian unsigned 32-bit integers, end id included)."""
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("n")).orderBy("part").collect()  # a row for each written partition
    starts, total = {}, 0
    for part, n in parts:
        starts[part] = total
        total += n

    def decode(batch: pa.RecordBatch) -> Iterator[list]:
        for part, before, payload in zip(batch.column("part"), batch.column("before"), batch.column("payload")):
            shard = Shard(payload.as_py())
            data, ends = shard.ids().astype("<u4"), np.cumsum(shard.lengths)
            first = ends - shard.lengths
            sums = [zlib.crc32(data[a:b]) for a, b in zip(first, ends)]
            yield [shard.doc_ids, first + (starts[part.as_py()] + before.as_py()), shard.lengths, pa.array(sums, pa.int64())]

    found = shards.select("part", "before", "payload").mapInArrow(
        by_batch(decode, ["doc_id", "start", "n_tokens", "ids_crc32"]), "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def run_token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token index of all documents and read every document back from it."""
    return index_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))


def index_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents read back from a token index in the cluster's work folder, made with the byte-level tokenizer in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_index(write_token_index(docs, work_path(spark, "token-index"), tokenizer))
