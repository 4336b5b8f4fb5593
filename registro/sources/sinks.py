"""Table and file sinks.

Parquet has no in-place update or delete, so every mutation writes a new
snapshot to a new folder, and so does every report: a folder never mixes the
rows of two runs. A caller may ask to replace single partitions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_spread(df: DataFrame, path: str, partition_by: Sequence[str], most_open: int = 100) -> None:
    """Write rows that already lie together by ``partition_by``, without moving or sorting them again.

    A task keeps up to ``most_open`` files open, one per partition, instead of sorting its rows.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES, None)
    conf.set(OPEN_FILES, most_open)
    try:
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    finally:
        conf.unset(OPEN_FILES) if before is None else conf.set(OPEN_FILES, before)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet to a new folder, partitioned by ``partition_by``.

    With mode "overwrite", a partitioned table keeps the partitions that are not in
    ``df``, and the others are replaced. Rows are rebalanced on the partition columns first, so adaptive execution sizes the write tasks:
    small partitions share a task, a large one is split over several, and
    each task writes few, well-sized files instead of one per partition.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a written table with the columns and types of ``like``.

    Partition columns come back last from a partitioned folder; this restores
    the column order and types of the frame that was written.
    """
    back = spark.read.schema(like.schema).parquet(path)
    return back.select(*like.columns)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    write_table(df, path, partition_by)
    return read_written(spark, path, df)


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write a one-column frame of text lines as text files, one line per row."""
    lines.select(F.col(column)).write.mode("errorifexists").text(path)
