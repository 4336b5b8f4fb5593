"""Shared pieces of the streaming jobs.

Sources are file streams with a declared schema. Every job runs with an
``availableNow`` trigger: it processes whatever has landed, commits its
progress to its checkpoint folder and stops, so the next run resumes exactly
where the last one stopped (or where it was killed). Appending jobs use the
file sink, which is exactly-once through its commit log. Jobs that keep a
running aggregate publish, per micro-batch, the keys it changed as one version
of a table (``registro.sources.versions``). Versions are merged as they
accumulate, so reading the current result costs the same after ten batches and
after thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from registro.sources.versions import VersionedTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed), not on the JVM heap,
    unless the session already names a provider."""
    current = spark.conf.get(PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_KEY, ROCKSDB)


BATCH_BYTES = 256 << 20


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``path``, read with ``schema``.

    A micro-batch takes up to ``max_files`` files or else ``BATCH_BYTES``, so the memory of its
    tasks doesn't depend on how much has landed. A larger file is a batch of its own.
    """
    reader = spark.readStream.schema(schema)
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option(*limit).parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job {name or ''} failed: {error}")


def version_sink(table: VersionedTable, part: str):
    """foreachBatch writer: what a micro-batch emits (in update mode, the keys it changed) becomes the version
    of its number. A batch that runs again after a failure finds its version there and leaves it."""

    def write(df: DataFrame, batch_id: int) -> None:
        table.publish({part: df}, batch_id)

    return write
