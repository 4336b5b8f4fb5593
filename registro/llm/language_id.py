"""Tell the language of documents with character models, trained from labelled documents.

Each language has an interpolated Kneser-Ney model of 4-character grams. Counting runs over
all training texts in Spark. The models are kept together in sorted arrays of gram hashes,
with one column of log-probabilities for each language. A text gets the language whose
model needs the fewest bits per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm import fingerprints as fp
from registro.llm.tables import by_batch, written

ORDER = 4  # characters of a gram, 16 bits each in a 64-bit key
DISCOUNT = 0.75
SHARPNESS = 20.0  # how fast the score falls off with the difference in nats per character
UNKNOWN = "und"


class Model(NamedTuple):
    """``grams[n]`` and ``contexts[n]``: sorted hashes, and a row of log values for each (language in columns)."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, its 16-bit symbol: 0 if it is no letter."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(i).isalpha() for i in points), bool, len(points))
    return np.where(letter, np.where(points < 0x10000, points, points % 0xFFFF + 1), 0).astype(np.uint64)


def character_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The packed grams of all texts, one ending at each letter or word end, and the n + 1 offsets of the texts.

    Case is folded, and what stands between two words counts as one symbol.
    """
    joined = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    symbols = _letters()[points]
    edges = np.concatenate(([0], np.cumsum([len(t) for t in joined])))
    keep = np.concatenate(([True], (symbols[1:] != 0) | (symbols[:-1] != 0))) if len(symbols) else np.zeros(0, bool)
    keep[edges[:-1]] = True
    place = np.concatenate(([0], np.cumsum(keep)))
    symbols, edges = symbols[keep], place[edges]
    grams = symbols.copy()
    for k in range(1, ORDER):
        grams[k:] |= symbols[:-k] << np.uint64(16 * k)
    whole = np.ones(len(grams), dtype=bool)  # grams that don't begin in the text before
    for k in range(ORDER - 1):
        at = edges[:-1] + k
        whole[at[at < edges[1:]]] = False
    return grams[whole], np.concatenate(([0], np.cumsum(whole)))[edges]


def _single_letter(text: str) -> int:
    """The symbol of the letter of a text that has only one, and so no whole gram; 0 if it has none."""
    return int(_letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")].max(initial=0))


def _text_lists(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    offsets = fp.text_bytes(column)[1]
    for i, j in fp.text_groups(offsets, fp.CHUNK):
        yield i, [t or "" for t in column[i:j].to_pylist()]


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each gram occurs in each language: lang, gram, n. Counts are added up in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def add(lang: str, grams: np.ndarray, n: np.ndarray) -> None:
            parts = held.setdefault(lang, [])
            parts.append((grams, n))
            if len(parts) > 16:
                held[lang] = [merged(parts)]

        def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
            grams, inverse = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            return grams, np.bincount(inverse, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)

        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for i, texts in _text_lists(batch.column("text")):
                own = langs[i:i + len(texts)]
                for lang in set(own):
                    add(lang, *np.unique(character_grams([t for t, x in zip(texts, own) if x == lang])[0], return_counts=True))
        for lang, parts in held.items():
            grams, n = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    return docs.select("lang", "text").dropna().mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> Model:
    """Models of all languages in ``docs``. Rows without text or language are left out; no rows give a model without languages."""
    counts = written(count_grams(docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"))), "gram-counts")
    levels = []
    for length in range(ORDER, 0, -1):
        # Shorter grams count the distinct characters before them, not their occurrences.
        context = F.shiftrightunsigned("gram", 16)
        contexts = counts.groupBy("lang", context.alias("gram")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds"))
        levels.append([x.toPandas() for x in (counts, contexts)])  # a row for each distinct gram of a language
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * (length - 1)) - 1))
        counts = counts.groupBy("lang", shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    return _model(levels[::-1])


def _table(frame, languages: list[str], column: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams, sorted, and a matrix of ``column`` by gram and language."""
    grams, row = np.unique(frame["gram"].to_numpy(dtype=np.int64).view(np.uint64), return_inverse=True)
    out = np.zeros((len(grams), len(languages)))
    out[row, np.searchsorted(languages, frame["lang"].to_numpy(dtype=str))] = frame[column].to_numpy(dtype=float)
    return grams, out


def _rows(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _model(levels: list) -> Model:
    languages = sorted(set(levels[0][0]["lang"]))
    grams_out, contexts_out = [], []
    if not languages:
        return Model([], [], [])
    shorter = None
    for length, (grams, contexts) in enumerate(levels, 1):
        keys, n = _table(grams, languages, "n")
        context_keys, total = _table(contexts, languages, "n")
        kinds = _table(contexts, languages, "kinds")[1]
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)  # left to the shorter gram
        row, _ = _rows(context_keys, keys >> np.uint64(16))
        if shorter is None:
            lower = np.full(n.shape, 1 / 0x10000)
        else:
            at, known = _rows(shorter[0], keys & np.uint64((1 << 16 * (length - 1)) - 1))
            lower = np.where(known[:, None], shorter[1][at], 1 / 0x10000)
        chance = np.maximum(n - DISCOUNT, 0) / np.maximum(total[row], 1) + rest[row] * lower
        shorter = keys, chance
        for out, k, values in ((grams_out, keys, chance), (contexts_out, context_keys, rest)):
            hashes = fp.mix(k)
            order = np.argsort(hashes)
            out.append((hashes[order], np.log(values[order]).astype(np.float32)))
    return Model(languages, grams_out, contexts_out)


def log_chances(model: Model, grams: np.ndarray, length: int = ORDER) -> np.ndarray:
    """The log-probability of each gram's last character after those before it, by language."""
    if length == 0:
        return np.full((len(grams), len(model.languages)), -np.log(0x10000), dtype=np.float32)
    keys, values = model.grams[length - 1]
    at, known = _rows(keys, fp.mix(grams))
    out = values[at]
    if not known.all():
        rare = grams[~known]
        at, seen = _rows(model.contexts[length - 1][0], fp.mix(rare >> np.uint64(16)))
        left = np.where(seen[:, None], model.contexts[length - 1][1][at], 0)
        out[~known] = left + log_chances(model, rare & np.uint64((1 << 16 * (length - 1)) - 1), length - 1)
    return out


def predict(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1, how far the language is ahead) and ``entropy`` (nats per character).

    Only the text counts. Missing texts and texts without a letter are ``und`` with score 0
    and no entropy. Every input row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> Iterator[list]:
        model, names, scores, entropies = shared.value, [], [], []
        for _, texts in _text_lists(batch.column("text")):
            grams, edges = character_grams(texts)
            sums = np.zeros((len(grams) + 1, len(model.languages)))
            if model.languages:
                np.cumsum(log_chances(model, grams), axis=0, dtype=np.float64, out=sums[1:])
            for text, a, b in zip(texts, edges[:-1], edges[1:]):
                if model.languages and grams[a:b].any():
                    entropy = (sums[a] - sums[b]) / (b - a)
                elif model.languages and (letter := _single_letter(text)):
                    entropy = -log_chances(model, np.array([letter << 16], dtype=np.uint64), 3)[0].astype(float)
                else:
                    names.append(UNKNOWN), scores.append(0.0), entropies.append(None)
                    continue
                best = int(np.argmin(entropy))
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(SHARPNESS * (entropy[best] - entropy)).sum()))
                entropies.append(float(entropy[best]))
        yield [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(entropies, pa.float64())]

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(by_batch(work, ["doc_id", "lang_pred", "score", "entropy"]), "doc_id long, lang_pred string, score double, entropy double")


def with_rejection(predicted: DataFrame, sure_share: float = 0.995) -> DataFrame:
    """Add ``accepted``: whether a text's entropy is among the lowest ``sure_share`` of its predicted language.

    Text that is in none of the languages fits its best model worse than nearly all others.
    The limit is set for each language, as languages differ in entropy.
    """
    limits = predicted.groupBy("lang_pred").agg(F.percentile_approx("entropy", sure_share, 1000).alias("limit"))
    return predicted.join(limits, "lang_pred").withColumn("accepted", F.coalesce(F.col("entropy") <= F.col("limit"), F.lit(False))).drop("limit")


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them by a hash of the id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = written(predict(docs, train(docs.filter(~held_out))), "languages")
    return with_rejection(found).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
