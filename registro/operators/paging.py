"""Keyset pagination over an instant column.

A page is the first ``n`` rows past a strict cursor, which Spark plans as a
per-partition top-k plus one merge (TakeOrderedAndProject). Rows tying with a
page's last row across the boundary are skipped by a strict cursor, as in the
source; an optional tie-break column orders rows within an instant.

``paginate_all`` walks a whole table page by page without walking it on one
machine: what a stretch of rows does to the page state is a small list, and the
lists of neighbouring stretches combine into that of both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registro.functions import instant
from registro.session import work_path
from registro.sources.sinks import write_and_read

DEFAULT_PAGE_SIZE = 5


def _order(col: str, tie: str | None, descending: bool):
    cols = [col] + ([tie] if tie else [])
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def page_newest(df: DataFrame, cursor: dt.datetime | None, n: int = DEFAULT_PAGE_SIZE,
                tie: str | None = None, col: str = "created_at") -> DataFrame:
    """The ``n`` newest rows strictly older than ``cursor`` (all rows for the first page)."""
    rows = df.filter(F.col(col).isNotNull())
    if cursor is not None:
        rows = rows.filter(F.col(col) < instant(cursor))
    return rows.orderBy(*_order(col, tie, True)).limit(n)


def page_oldest(df: DataFrame, cursor: dt.datetime | None, n: int = DEFAULT_PAGE_SIZE,
                tie: str | None = None, col: str = "created_at") -> DataFrame:
    """The ``n`` oldest rows strictly newer than ``cursor`` (all rows for the first page)."""
    rows = df.filter(F.col(col).isNotNull())
    if cursor is not None:
        rows = rows.filter(F.col(col) > instant(cursor))
    return rows.orderBy(*_order(col, tie, False)).limit(n)


def page(df: DataFrame, params: Mapping, n: int = DEFAULT_PAGE_SIZE, tie: str | None = None,
         col: str = "created_at") -> DataFrame:
    """Direction exactly ``"desc"`` pages backwards in time; any other value forwards."""
    cursor = params.get("cursor")
    if params.get("direction") == "desc":
        return page_newest(df, cursor, n, tie, col)
    return page_oldest(df, cursor, n, tie, col)


def order_by(df: DataFrame, col: str, direction: str = "asc") -> DataFrame:
    """Sort on one column with PostgreSQL's NULL placement: NULLs last ascending, first descending."""
    if direction.lower() == "desc":
        return df.orderBy(F.col(col).desc_nulls_first())
    return df.orderBy(F.col(col).asc_nulls_last())


# --- whole-table pagination -------------------------------------------------

# A walk over pages has placed so many rows that it stands at place ``p``: p // n full pages, and
# p % n rows on the next. What a stretch of instants does to it depends on p % n only. So the
# effect of a stretch is a list of n numbers: the place reached from each place below n.

SEGMENT = 512  # stretches joined into one; a power of two, so that no segment spans two partitions


def _after(place: Column, effect: Column, n: int) -> Column:
    """The place reached from ``place`` by a stretch with this ``effect``."""
    filled = place % n
    return place - filled + F.get(effect, filled.cast("int"))


def _segments(rows: DataFrame, order: Column, n: int, segment: int, partitions: int) -> DataFrame:
    """``rows`` (key, effect) in order, joined into segments: key, effect and the parts.

    Joining is associative, so stretches may be grouped in any way.
    """
    placed = rows.repartitionByRange(partitions, order).sortWithinPartitions(order).withColumn("_at", F.monotonically_increasing_id())
    parts = F.sort_array(F.collect_list(F.struct("_at", "key", "effect"))).alias("parts")
    grouped = placed.groupBy(F.shiftright("_at", segment.bit_length() - 1).alias("key")).agg(parts)
    joined = F.aggregate("parts.effect", F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")),
                         lambda sofar, effect: F.transform(sofar, lambda place: _after(place, effect, n)))
    return write_and_read(rows.sparkSession, grouped.select("key", joined.alias("effect"), "parts"), work_path(rows.sparkSession, "page-segments"))


def paginate_all(df: DataFrame, n: int = DEFAULT_PAGE_SIZE, descending: bool = True, col: str = "created_at",
                 partitions: int | None = None, segment: int = SEGMENT) -> DataFrame:
    """Every row reachable by strict-cursor pagination, with its page and position.

    Rows tying with a page's last row but not placed on it are skipped, as a
    strict cursor skips them; which of the tied rows is placed is immaterial,
    so rows are represented by their instant.

    Instants are sorted over the cluster and joined into segments, those into longer ones, until
    one is left. On the way back down each segment learns the place at its start. Each step
    is a Spark job over ``segment`` times fewer rows than the one below.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.unix_micros(F.col(col)).alias("key")).agg(F.count(F.lit(1)).alias("_count"))
    # An instant fills its page at most to the end.
    effect = F.array(*[F.least(F.col("_count") + filled, F.lit(n).cast("long")) for filled in range(n)])
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = [_segments(counts.select("key", effect.alias("effect")), F.col("key").desc() if descending else F.col("key").asc(), n, segment, partitions)]
    while (size := levels[-1].count()) > 1:
        # Fewer partitions at each level, so that segments fill up.
        levels.append(_segments(levels[-1].select("key", "effect"), F.col("key").asc(), n, segment, -(-size // segment**2)))

    starts = levels[-1].select("key", F.lit(0).cast("long").alias("start"))
    for level in reversed(levels):
        places = F.aggregate("parts.effect", F.array("start"), lambda sofar, effect: F.concat(sofar, F.array(_after(F.element_at(sofar, -1), effect, n))))
        known = level.join(starts, "key").select("parts", places.alias("places"))
        starts = known.select(F.inline(F.arrays_zip(F.col("parts.key").alias("key"), F.slice("places", 1, F.size("parts")).alias("start"),
                                                    F.slice("places", 2, F.size("parts")).alias("end"))))
    rows = starts.filter("start < end").select("key", F.explode(F.sequence("start", F.col("end") - 1)).alias("place"))
    return rows.select(F.expr(f"place div {n} + 1").alias("pagina"), (F.col("place") % n + 1).cast("int").alias("posizione"),
                       F.timestamp_micros("key").alias("created_at"))
