"""Clean documents line by line, then reject those that lose too much text.

Rules judge single lines: symbols and shouting (punctuation), menus (navigation) and stock
phrases (boilerplate). Failing lines are taken out. A document is rejected if little of it
is left, if it is very short, or if it mostly repeats itself. All rules are column
expressions, and each row is judged by itself, so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.llm.expressions import let

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MENU_MARKS = ("|", ">", "»", "·")
# A line fails only if such a sign comes once in so many words or more often, so that a long
# text on one line outlives a single mention.
WORDS_PER_MARK, WORDS_PER_SHOUT, WORDS_PER_PHRASE = 8, 20, 40

# Stock phrases of licences, cookie banners and page furniture, in lower case.
BOILERPLATE = (
    "licensed under", "released under", "rights reserved", "copyright (c)", "terms of use", "privacy policy", "use of cookies",
    "enable javascript", "our newsletter", "lorem ipsum",
)


def _count(text: Column, part: str) -> Column:
    """How often ``part`` occurs in ``text``."""
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def _symbols(text: Column) -> Column:
    """Number of symbol characters. Most texts have none, and a search is cheaper than a replacement."""
    return F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0)


def words_of(text: Column) -> Column:
    """The words of a text: its runs without ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def line_fails(line: Column) -> Column:
    """Whether a line is symbols, shouting, a menu or boilerplate rather than prose."""
    words = _count(line, " ") + 1

    def dense(part: str, per: int) -> Column:
        return _count(line, part) >= F.greatest(F.lit(3), words / per)

    counts = [_symbols(line) * 5 > words, dense("!!", WORDS_PER_SHOUT), dense("??", WORDS_PER_SHOUT), *(dense(f" {mark} ", WORDS_PER_MARK) for mark in MENU_MARKS)]
    marked = line.rlike(f"[!?»·{SYMBOLS}]") & reduce(or_, counts)
    shouting = (line == F.upper(line)) & (line != F.lower(line)) & (words >= 5)
    phrases = let(F.lower(line), lambda x: reduce(add, [x.contains(phrase).cast("int") for phrase in BOILERPLATE]))
    return marked | shouting | ((phrases > 0) & (phrases * WORDS_PER_PHRASE >= words))  # most lines hold none and need no word count


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words under a window of ``window`` (a power of two) words that occurs twice or more in the array."""

    def under_repeats(keys: Column) -> Column:
        places = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return let(places, lambda p: let(
            F.sort_array(F.transform(
                F.filter(p, lambda x, i: (F.get(p, i - 1)["key"] == x["key"]) | (F.get(p, i + 1)["key"] == x["key"])), lambda x: x["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window)))), F.lit(0), lambda a, b: a + b)))

    def pairs(hashes: Column, apart: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + apart))))

    # Hashes of one word make those of two, these make those of four, and so on.
    keys, size = F.transform(words, lambda w: F.xxhash64(w)), 1
    while size < window:
        keys, size = pairs(keys, size), 2 * size
    keys = F.slice(keys, 1, F.greatest(F.size(words) - (window - 1), F.lit(0)))
    return let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(under_repeats(k)))


def clean_lines(docs: DataFrame, max_lost: float = 0.4, text_column: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column, named by ``into``: the counts, the verdict and the cleaned text.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``lost`` (share of the characters that is in failing lines), ``base_failed`` (under 20
    words, or over 30 percent of them in repeated 8-word windows), ``kept`` (neither that
    nor more than ``max_lost`` lost) and ``text`` (the lines that pass, in order). A missing
    text counts as empty, and so is rejected. Rows are judged alone: repeated rows, missing
    ids and other columns change nothing; an existing column of that name is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words")))
    lines = let(F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(SPACES))) > 0), lambda own: F.struct(
        (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"), F.length(F.array_join(own, "\n")).alias("chars"),
        F.array_join(F.filter(own, lambda x: ~line_fails(x)), "\n").alias("text")))
    lost = 1 - F.length("_lines.text") / F.greatest("_lines.chars", F.lit(1))
    failed = (F.col("_base.n_words") < MIN_WORDS) | (100 * F.col("_base.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("_base.n_words"))
    return (
        docs.withColumns({"_base": base, "_lines": lines, "_symbols": _symbols(text).cast("long")})
        .withColumn("_lost", lost)
        .withColumn(into, F.struct(
            F.col("_base.n_words"), F.col("_base.word_chars"), F.col("_symbols").alias("n_symbols"), F.col("_lines.n_dup_lines"),
            F.col("_base.n_repeat_words"), F.col("_lost").alias("lost"), failed.alias("base_failed"),
            (~failed & (F.col("_lost") <= max_lost)).alias("kept"), F.col("_lines.text")))
        .drop("_base", "_lines", "_symbols", "_lost")
    )


def run_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for all documents."""
    judged = clean_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
    return judged.select("doc_id", *(F.col(f"quality.{n}") for n in names))
