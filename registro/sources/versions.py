"""Tables that grow by versions, which are merged in levels.

A job that runs again and again (a micro-batch, a nightly load) publishes what it adds or
changes as a numbered version. Ten versions in a row are merged into one, ten of those into the
next, and so on, so a reader opens a few folders however many versions there have been, and a
row is rewritten once per level.

A version is a folder, ``<first>-<last>-<attempt>``, with one subfolder for each of its parts. It
counts once its marker is there, which is written last. What a lost job leaves behind has no
marker: readers pass it by, and the next ``publish`` makes up for a merge that was cut off. Merged
versions replace those they cover. The old folders stay, as somebody may still be reading them;
``superseded`` lists them for whoever cleans up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registro.sources.sinks import write_table

VERSION = "versione"
MARKER = "_COMPLETE"


class Run(NamedTuple):
    """One folder: the versions ``first`` to ``last``."""

    first: int
    last: int
    path: str


@dataclass(frozen=True)
class Part:
    """One table of a version. ``merge`` turns the rows of several versions into those of one.

    With ``sort_by``, files hold ranges of those columns in order, so that a filter on them skips most.
    Published rows may be packed: an array in place of a plain value stands for a row with each of its
    values. They are unpacked as they are written, after sorting.
    """

    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def stored(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(VERSION, T.LongType())])

    def packed(self, rows: DataFrame) -> list[str]:
        arrays = {f.name for f in rows.schema if isinstance(f.dataType, T.ArrayType)}
        return [f.name for f in self.schema if f.name in arrays and not isinstance(f.dataType, T.ArrayType)]


def newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merge by keeping the row of the highest version for each key; missing keys are a key of their own."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        kept = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), VERSION).alias("_kept"))
        return kept.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}") for c in rows.columns])

    return merge


def combined(*keys: str, by: Callable[[str], Column] = F.sum) -> Callable[[DataFrame], DataFrame]:
    """Merge by adding up the other columns for each key, or by any other aggregate that may be taken in steps."""

    def merge(rows: DataFrame) -> DataFrame:
        types = dict(rows.dtypes)
        values = [by(c).cast(types[c]).alias(c) for c in rows.columns if c not in (*keys, VERSION)]
        return rows.groupBy(*keys).agg(*values, F.max(VERSION).alias(VERSION)).select(*rows.columns)

    return merge


@dataclass(frozen=True)
class VersionedTable:
    """Versions below ``root``, each with the same parts."""

    spark: SparkSession
    root: str
    parts: Mapping[str, Part] = field(default_factory=dict)
    fan_in: int = 10

    def _file_system(self, path: str):
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop

    def _complete(self, run: Run) -> bool:
        files, path = self._file_system(f"{run.path}/{MARKER}")
        return files.exists(path)

    def _folders(self) -> list[Run]:
        """All versions, complete or not; of those that begin together, the widest first."""
        files, path = self._file_system(self.root)
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        spans = [(*map(int, name.split("-")[:2]), f"{self.root.rstrip('/')}/{name}") for name in names]
        return sorted((Run(*span) for span in spans), key=lambda run: (run.first, -run.last, run.path))

    def live(self) -> list[Run]:
        """The fewest complete versions that hold everything, oldest first."""
        found: list[Run] = []
        for run in self._folders():
            if (not found or run.first > found[-1].last) and self._complete(run):
                found.append(run)
        return found

    def superseded(self) -> list[str]:
        """Folders that no new reader opens: merged versions, and what lost jobs left behind.

        Ask only while nothing is being published.
        """
        needed = {run.path for run in self.live()}
        return [run.path for run in self._folders() if run.path not in needed]

    def _write(self, first: int, last: int, tables: Mapping[str, DataFrame]) -> Run:
        run = Run(first, last, f"{self.root.rstrip('/')}/{first:09d}-{last:09d}-{uuid.uuid4().hex[:8]}")
        for name, rows in tables.items():
            part = self.parts[name]
            if part.sort_by:
                rows = rows.repartitionByRange(*part.sort_by).sortWithinPartitions(*part.sort_by)
            for column in part.packed(rows):
                rows = rows.withColumn(column, F.explode(column))
            write_table(rows, f"{run.path}/{name}", part.partition_by)
        files, path = self._file_system(f"{run.path}/{MARKER}")
        files.create(path).close()
        return run

    def _rows(self, runs: list[Run], name: str) -> DataFrame:
        schema = self.parts[name].stored()
        if not runs:
            return self.spark.createDataFrame([], schema)
        read = [self.spark.read.schema(schema).parquet(f"{run.path}/{name}").select(*schema.fieldNames()) for run in runs]
        return reduce(DataFrame.unionByName, read)

    def publish(self, tables: Mapping[str, DataFrame], version: int | None = None) -> int:
        """Add a version (the next one unless given) and merge what is due; returns its number.

        A version that is already there stays as it is, so a job may safely run twice.
        """
        live = self.live()
        version = version if version is not None else live[-1].last + 1 if live else 0
        if not any(run.first <= version <= run.last for run in live):
            self._write(version, version, {name: rows.withColumn(VERSION, F.lit(version).cast("long")) for name, rows in tables.items()})
        self.merge(version)
        return version

    def merge(self, version: int) -> None:
        """Merge the last full block of each level up to ``version``, unless that has been done."""
        width = self.fan_in
        while width <= version + 1:
            end = (version + 1) // width * width
            inside = [run for run in self.live() if end - width <= run.first and run.last < end]
            if len(inside) > 1:
                self._write(inside[0].first, inside[-1].last, {name: part.merge(self._rows(inside, name)) for name, part in self.parts.items()})
            width *= self.fan_in

    def read(self, name: str, where: Column | None = None) -> DataFrame:
        """The rows of a part as if all versions were one. ``where`` may use the part's keys only, and prunes its folders."""
        runs = self.live()
        rows = self._rows(runs, name)
        rows = rows if where is None else rows.filter(where)
        return (self.parts[name].merge(rows) if len(runs) > 1 else rows).drop(VERSION)

    def read_last(self, name: str) -> DataFrame:
        """Only the last version of a part, for versions that each hold everything."""
        return self._rows(self.live()[-1:], name).drop(VERSION)
