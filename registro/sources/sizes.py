"""Into how many parts a table's rows should be dealt."""

from __future__ import annotations

from pyspark.sql import DataFrame

UNKNOWN = 1 << 50  # the planner gives a table of unknown size a larger number than this


def files_for(df: DataFrame, file_bytes: int) -> int | None:
    """Number of parts with about ``file_bytes`` of stored data each, by the planner's estimate; None if the size is unknown."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return None if size > UNKNOWN else max(1, -(-size // file_bytes))


def tasks_for(df: DataFrame, task_bytes: int) -> int | None:
    """The same for tasks: at least one for each core."""
    parts = files_for(df, task_bytes)
    return parts and max(df.sparkSession.sparkContext.defaultParallelism, parts)
