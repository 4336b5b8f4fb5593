"""Score the quality of documents from labels that cover whole documents only.

A document is a bag of passages (multiple-instance learning). Each passage is encoded by what its
bytes look like; a gate weighs the passages against each other, and the weighted mean of their
codes gives the score. So a long document is judged by the passages that matter, and the model
learns which those are without a label for any of them.

Gate and score follow the gated attention of Ilse, Tomczak and Welling (2018).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm import fingerprints as fp
from registro.llm.tables import by_batch

PASSAGE = 600  # bytes
BUCKETS = 1024  # inputs of a passage
CODE, GATE = 24, 16  # numbers that encode a passage, and that weigh it
EPOCHS, BATCH, RATE = 12, 64, 0.01
LABELLED_ROWS = 6000

Model = dict[str, np.ndarray]

# What a byte looks like: letters by case, digits, and white space are alike in all languages.
_LOOKS = np.arange(256, dtype=np.uint64)
_LOOKS[[i for i in range(256) if i >= 128 or chr(i).islower()]] = ord("a")
_LOOKS[[i for i in range(128) if chr(i).isupper()]] = ord("A")
_LOOKS[[i for i in range(128) if chr(i).isdigit()]] = ord("0")


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of all passages (rows) of some texts, and the n + 1 passage offsets of the texts.

    Half of the inputs count the looks of four bytes in a row, the other half the bytes in pairs.
    The last two tell how varied these are, which is little where words are repeated. A text is cut into equal parts of at most ``PASSAGE`` bytes; an empty one is one empty passage.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // PASSAGE), 1)
    edges = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(lengths)), lengths)
    passage = edges[text] + (np.arange(len(data)) - offsets[text]) * counts[text] // np.maximum(lengths[text], 1)
    looks, half = _LOOKS[data], BUCKETS // 2
    shapes = looks[:-3] << np.uint64(24) | looks[1:-2] << np.uint64(16) | looks[2:-1] << np.uint64(8) | looks[3:]
    pairs = data[:-1].astype(np.uint64) << np.uint64(8) | data[1:]
    out = np.zeros(edges[-1] * BUCKETS, dtype=np.float32)
    for grams, width, shift in ((shapes, 4, 0), (pairs, 2, half)):
        if len(data) < width:
            continue
        inside = passage[width - 1:] == passage[:len(grams)]
        bucket = (fp.mix(grams[inside]) % np.uint64(half)).astype(np.int64) + shift
        out += np.bincount(passage[:len(grams)][inside] * BUCKETS + bucket, minlength=len(out)).astype(np.float32)
    out = np.sqrt(out.reshape(-1, BUCKETS) / PASSAGE)
    size = np.sqrt(np.repeat(lengths / counts, counts) + 1)
    varied = [np.count_nonzero(part, axis=1) / size for part in (out[:, :half], out[:, half:])]
    return np.column_stack([out, *varied]).astype(np.float32), edges


def _encode(m: Model, x: np.ndarray) -> np.ndarray:
    return np.tanh(x @ m["encode"] + m["encode_bias"])


def _attend(m: Model, code: np.ndarray, edges: np.ndarray) -> dict[str, np.ndarray]:
    """Everything that the score of each document is made of, from the codes of its passages."""
    first, bag = edges[:-1], np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    content, gate = np.tanh(code @ m["content"]), 1 / (1 + np.exp(-(code @ m["gate"])))
    weight = (content * gate) @ m["attention"]
    weight = np.exp(weight - np.maximum.reduceat(weight, first)[bag])
    weight /= np.add.reduceat(weight, first)[bag]
    mean = np.add.reduceat(weight[:, None] * code, first)
    score = 1 / (1 + np.exp(-(mean @ m["score"] + m["score_bias"])))
    return {"bag": bag, "code": code, "content": content, "gate": gate, "weight": weight, "mean": mean, "score": score}


def _coded(m: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all passages and the passage offsets of the texts. One long text is taken in pieces."""
    if len(offsets) > 2 or len(data) <= fp.CHUNK:
        x, edges = passages(data, offsets)
        return _encode(m, x), edges
    pieces = [data[i:i + fp.CHUNK] for i in range(0, len(data), fp.CHUNK)]
    code = np.concatenate([_encode(m, passages(piece, np.array([0, len(piece)]))[0]) for piece in pieces])
    return code, np.array([0, len(code)])


def _gradients(m: Model, x: np.ndarray, edges: np.ndarray, label: np.ndarray) -> Model:
    """How the mean cross-entropy of a batch changes with each parameter."""
    f = _attend(m, _encode(m, x), edges)
    bag, code, weight = f["bag"], f["code"], f["weight"]
    error = (f["score"] - label) / len(label)
    to_mean = error[:, None] * m["score"]
    by_passage = (code * to_mean[bag]).sum(1)
    to_weight = weight * (by_passage - np.add.reduceat(weight * by_passage, edges[:-1])[bag])
    to_content = to_weight[:, None] * m["attention"] * f["gate"] * (1 - f["content"] ** 2)
    to_gate = to_weight[:, None] * m["attention"] * f["content"] * f["gate"] * (1 - f["gate"])
    to_code = weight[:, None] * to_mean[bag] + to_content @ m["content"].T + to_gate @ m["gate"].T
    to_code *= 1 - code**2
    return {
        "encode": x.T @ to_code, "encode_bias": to_code.sum(0), "content": code.T @ to_content, "gate": code.T @ to_gate,
        "attention": (f["content"] * f["gate"]).T @ to_weight, "score": f["mean"].T @ error, "score_bias": error.sum(keepdims=True),
    }


def fit(x: np.ndarray, edges: np.ndarray, label: np.ndarray, seed: int = 0) -> Model:
    """Parameters learned from documents (``edges`` into the passages ``x``) and their labels, with Adam."""
    draw = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], CODE), "encode_bias": (CODE,), "content": (CODE, GATE), "gate": (CODE, GATE), "attention": (GATE,), "score": (CODE,), "score_bias": (1,)}
    m = {k: (draw.normal(size=s) / np.sqrt(s[0]) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    first, second, step = {k: 0 * v for k, v in m.items()}, {k: 0 * v for k, v in m.items()}, 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(label))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            sizes = np.diff(edges)[chosen]
            rows = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in chosen])
            step += 1
            for k, g in _gradients(m, x[rows], np.concatenate(([0], np.cumsum(sizes))), label[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                rate = RATE * (1 - epoch / EPOCHS)
                m[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return m


def train(docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text",
          most_rows: int = LABELLED_ROWS) -> Model | None:
    """A model from ``docs`` and their ``labels`` (0 or 1, joined on the id); None if there are none.

    At most ``most_rows`` labels are used, drawn by a hash of the id. So few rows can be sent to
    every task that reads the documents, which then never move. The model is learned in one task,
    and only its parameters come to the driver. Missing ids and labels are left out.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("id"), "label").limit(most_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["id", "text", "label"])
        x, edges = passages(*fp.text_bytes(pa.array(frame["text"], pa.string())))
        return pd.DataFrame({"model": [pickle.dumps(fit(x, edges, frame["label"].to_numpy(np.float32)))]})

    rows = texts.join(F.broadcast(known), "id").withColumn("all", F.lit(0))
    found = rows.groupBy("all").applyInPandas(learn, "model binary").first()
    return pickle.loads(found.model) if found else None


def score(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for label 1), ``passage`` and ``weight`` (the one that weighs most, from 0).

    Every row gives one row, and whole texts are read. Missing texts count as empty, and an empty
    text gets the score that the model gives to no evidence. Without a model all scores are 0.5.
    """

    def work(batch: pa.RecordBatch) -> Iterator[list]:
        data, offsets = fp.text_bytes(batch.column("text"))
        for i, j in fp.text_groups(offsets, fp.CHUNK):
            ids = batch.column("doc_id")[i:j]
            if model is None:
                yield [ids, np.full(j - i, 0.5), np.zeros(j - i, np.int32), np.ones(j - i)]
                continue
            code, edges = _coded(model, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            f = _attend(model, code, edges)
            top = np.maximum.reduceat(f["weight"], edges[:-1])
            at = np.flatnonzero(f["weight"] == top[f["bag"]])
            at = at[np.unique(f["bag"][at], return_index=True)[1]] - edges[:-1]
            yield [ids, f["score"].astype(float), at.astype(np.int32), top.astype(float)]

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(by_batch(work, ["doc_id", "score", "passage", "weight"]), "doc_id long, score double, passage int, weight double")


def run_passage_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of all documents, learned from the labels of two thirds of them by a hash of the id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score(docs, train(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passage", "weight")
