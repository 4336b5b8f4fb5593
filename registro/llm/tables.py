"""Tables that operators hand from one Spark job to the next."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: later jobs, and retries after a lost executor, read the
    files and do not repeat the work that made them.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``key``, ``doc_id`` and ``text`` of every row, without any other column.

    ``key`` stands for the row in joins. Rows equal in id and text share it, and get the same result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def by_batch(work: Callable[[pa.RecordBatch], Iterator[list]], names: list[str]) -> Callable:
    """A function for ``mapInArrow``: ``work`` yields lists of columns, named ``names``, for each input batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in work(batch):
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=names)

    return run
