"""Token index, language models and benchmark search: round trips, held-out accuracy and planted copies."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registro.llm.decontamination import align, benchmark_hits
from registro.llm.language_id import character_grams, predict, train, with_rejection
from registro.llm.token_index import Encoder, Shard, read_token_index, write_shard, write_token_index

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_wavelet_shard_answers_like_the_plain_ids():
    draw = np.random.default_rng(1)
    ids = np.concatenate((draw.integers(0, 40, 70_000), draw.integers(0, 50_000, 70_000), np.full(9, 7))).astype(np.uint16)
    shard = Shard(write_shard(ids, np.array([5, 9]), np.array([9, len(ids) - 9]), 16))
    assert (shard.ids() == ids).all() and list(shard.doc_ids) == [5, 9]
    for i in [0, 65_535, 65_536, len(ids) - 1, *draw.integers(0, len(ids), 20)]:
        assert shard.access(int(i)) == ids[i]
    for token in (0, 7, 39, 41, 49_999, 60_000, int(ids[80_000])):
        places = np.flatnonzero(ids == token)
        assert shard.count(token) == len(places) and shard.count(token, 66_000) == (places < 66_000).sum()
        for k in {0, len(places) // 2, len(places) - 1} if len(places) else ():
            assert shard.locate(token, k) == places[k]
        with pytest.raises(IndexError):
            shard.locate(token, len(places))
    assert Shard(write_shard(ids[:0], np.zeros(0, np.int64), np.zeros(0, np.int64), 16)).count(3) == 0


def odd_texts():
    draw = random.Random(2)
    parts = ["word", " two", "  ", "\n", "\n\n", " \n", "\t", "it's", "Übung", "日本語", "!!", "...", "42", " 1,000", "\x1c", "\xa0", "\0", "😀", "don't", ".", " ", "\r\n", "a_b", "<|endoftext|>"]
    return ["", " ", "\n", " a", "a ", "see <|endoftext|> here", *("".join(draw.choice(parts) for _ in range(draw.randint(1, 20))) for _ in range(800))]


def test_remembered_words_encode_like_whole_texts():
    encoder, tokenizer = Encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    assert encoder.by_word
    for text in odd_texts():
        assert encoder(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_index_round_trip(spark, scratch):
    texts = [None, *odd_texts(), "long " * 30_000]
    rows = [(i * 7 % 1009 or None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, payload string").repartition(5)
    found = {r.doc_id: r for r in read_token_index(write_token_index(docs, f"{scratch}/index", TOKENIZER, shard_tokens=2000)).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for i, text, _ in sorted(rows, key=lambda r: r[0] or 0):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), repr(text)
        start += len(ids)
    assert len(found) == len(rows)
    assert read_token_index(write_token_index(docs.limit(0), f"{scratch}/none", TOKENIZER)).count() == 0


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    test = F.col("doc_id") % 4 == 0
    found = with_rejection(predict(docs.filter(test), train(docs.filter(~test)))).join(docs, "doc_id").filter("length(text) > 60").collect()
    assert len(found) > 200
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_odd_rows(spark):
    labelled = [("the cat and a dog", "en"), ("der hund und die katze", "de"), (None, "de"), ("le chat", None), ("", "en")]
    model = train(spark.createDataFrame(labelled, "text string, lang string"))
    texts = spark.createDataFrame([(1, "the dog"), (2, None), (3, " 12 ... "), (None, "die katze"), (5, ""), (5, "日本"), (6, "a"), (7, "1 k 2")], "doc_id long, text string")
    found = {(r.doc_id, r.lang_pred) for r in predict(texts, model).collect()}
    assert model.languages == ["de", "en"]
    assert {(1, "en"), (2, "und"), (3, "und"), (None, "de"), (5, "und"), (6, "en")} <= found and len(found) == 8
    assert (7, "und") not in found
    nothing = train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in predict(texts, nothing).collect()} == {"und"}


def plain_alignment(item, words):
    best, above = 0, [0] * (len(words) + 1)
    for x in item:
        row = [0]
        for j, y in enumerate(words):
            row.append(max(0, above[j] + (1 if x == y else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best


def test_alignment_matches_the_plain_recurrence():
    draw = np.random.default_rng(5)
    for _ in range(200):
        item, words = draw.integers(0, 4, draw.integers(1, 15)), draw.integers(0, 4, draw.integers(1, 30))
        score, start, end = align(item, words)
        assert score == plain_alignment(item.tolist(), words.tolist()) == plain_alignment(item.tolist(), words[start:end].tolist())


def test_benchmark_copies(spark):
    """Invented items, planted whole, edited and in part among unrelated text."""
    draw = random.Random(8)
    text = lambda n: [f"w{draw.randrange(900)}" for _ in range(n)]
    items = [text(30) for _ in range(20)]
    edited = [w if k % 6 else "other" for k, w in enumerate(items[1])]
    shorter = [w for k, w in enumerate(items[2]) if k % 7]
    docs = [(0, text(200)), (1, text(90) + items[0] + text(50)), (2, text(9) + edited), (3, shorter + text(300)), (4, text(50) + items[3][:8] + text(50)),
            (5, items[4] + text(400) + items[5]), (6, [w.upper() + "," for w in items[6]])]
    docs += [(100 + k, text(5) + items[7] + text(5)) for k in range(60)]  # a copy so frequent that its seeds are common
    table = spark.createDataFrame([(i, " ".join(t), 1) for i, t in docs] + [(8, None, 1), (None, " ".join(items[0]), 1), (9, "", 1)], "doc_id long, text string, score int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (51, ""), (52, "w1 w2"), (0, " ".join(items[0]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_hits(table, bench).collect()}
    assert set(found) == {(1, 0), (2, 1), (3, 2), (5, 4), (5, 5), (6, 6), *((100 + k, 7) for k in range(60))}
    assert (found[1, 0].score, found[1, 0].start, found[1, 0].end) == (1.0, 90, 120)
    assert benchmark_hits(table.limit(0), bench).count() == benchmark_hits(table, bench.limit(0)).count() == 0


def test_frequent_copies_of_items_with_few_seeds(spark):
    """Invented items that are copied so often that all their word n-grams are common; the longest has four words replaced."""
    items = ["red fox runs", "blue owls sleep late", " ".join(f"v{k}" for k in range(16))]
    edited = " ".join("other" if k in (3, 7, 10, 13) else f"v{k}" for k in range(16))
    copies = [*items[:2], edited]
    docs = [(i, f"a{i} b{i} c{i} {copies[i % 3]} d{i} e{i} f{i}") for i in range(180)]
    found = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.score) for r in found.collect()} == {(i, i % 3, (1.0, 1.0, 0.5)[i % 3]) for i in range(180)}


def test_large_language_keeps_its_rare_words(spark):
    """Two invented, related languages: the larger one has three million characters, and the asked words once."""
    large, small = ["the cat sat on a mat " * 5000] * 30 + ["quixotic zephyr"], ["the cat sat on a mat", "quixotik zephir"]
    model = train(spark.createDataFrame([(t, "large") for t in large] + [(t, "small") for t in small], "text string, lang string"))
    assert len(model.grams[-1][0]) == len(np.unique(character_grams([large[0], large[-1], *small])[0]))
    asked = spark.createDataFrame([(1, "quixotic zephyr"), (2, "quixotik zephir")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in predict(asked, model).collect()} == {1: "large", 2: "small"}
