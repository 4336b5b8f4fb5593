"""Checked table reads.

Every table is read with its declared schema. The file's own schema (its
footer, read without touching any data page) must match the declared one
column for column; a mismatch fails the job instead of being coerced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from registro.sources.schemas import FILLED, RAW_TABLES, SCHEMAS


MOST_NAMED = 20  # files of a table that an error lists


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _comparable(dtype: T.DataType) -> str:
    # Nullability is not part of the comparison: Parquet marks every column
    # optional, and the never-NULL promises are checked on the data instead.
    return dtype.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless ``found`` has the declared columns and types."""
    have = [(f.name, _comparable(f.dataType)) for f in found.fields]
    want = [(f.name, _comparable(f.dataType)) for f in declared.fields]
    if have != want:
        missing = [w for w in want if w not in have]
        extra = [h for h in have if h not in want]
        raise SchemaMismatch(
            f"table {name!r} does not match its declared schema: "
            f"expected but absent {missing}, present but undeclared {extra}"
        )


# Paths whose stored schema was already found to match, per session.
_CHECKED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` below folder ``base`` with its declared schema.

    The stored schema is compared once per session and path.
    """
    declared = SCHEMAS[name]
    path = table_path(base, name)
    key = (spark.sparkContext.applicationId, path)
    if check and key not in _CHECKED:
        check_schema(spark.read.parquet(path).schema, declared, name)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


def tag_union(tables: dict[str, DataFrame], tag: str = "societa") -> DataFrame:
    """Same-shaped tables, one per company, as one table with the company in column ``tag``."""
    parts = [df.withColumn(tag, F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def scan_company(tables: dict[str, DataFrame] | DataFrame, company: str, tag: str = "societa") -> DataFrame:
    """The rows of one company's table, picked by parameter instead of by table name.

    Given the tagged union (or the per-company tables), the choice is a filter
    on the tag, which partition pruning turns into reading that company's files
    when the union is stored partitioned by ``tag``.
    """
    union = tag_union(tables, tag) if isinstance(tables, dict) else tables
    return union.filter(F.col(tag) == F.lit(company)).drop(tag)


def inline_table(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A small constant relation (a lookup list written in the query), with an explicit schema."""
    return spark.createDataFrame(rows, schema)


def null_in_filled(df: DataFrame, name: str) -> F.Column:
    """True for rows with a NULL in a column the table promises to fill."""
    cols = FILLED.get(name, ())
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


FOOTER_CHECK = "tabella string, file string, letto boolean, trovate array<string>"


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The columns of each file as ``name type``, from its footer alone; unread where only Spark can open the file."""
    for batch in batches:
        found = []
        for path in batch["file"]:
            try:
                files, name = pafs.FileSystem.from_uri(path)
            except pa.ArrowInvalid:
                found.append(None)
                continue
            with files.open_input_file(name) as file:
                footer = pq.ParquetFile(file)
                # Older writers store instants as INT96, which comes back as nanoseconds without a zone.
                fields = [f.with_type(pa.timestamp("us", "UTC")) if f.type == pa.timestamp("ns") else f for f in footer.schema_arrow]
                found.append([f"{f.name} {f.dataType.simpleString()}" for f in from_arrow_schema(pa.schema(fields))])
        yield batch.assign(letto=[x is not None for x in found], trovate=found)


def check_files(spark: SparkSession, base: str, names: Sequence[str]) -> None:
    """Raise SchemaMismatch, naming the files, unless every file of every table has the declared columns and types.

    The footers are read in one Spark job, each file by itself: a column that is absent from
    some files only would otherwise be read as NULL there.
    """
    files = [(name, file) for name in names for file in spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name)).inputFiles()]
    listed = spark.createDataFrame(files, "tabella string, file string")
    tasks = min(len(files), spark.sparkContext.defaultParallelism * 4) or 1
    footers = listed.repartition(tasks).mapInPandas(_read_footers, FOOTER_CHECK)
    declared = {name: [f"{f.name} {_comparable(f.dataType)}" for f in SCHEMAS[name]] for name in names}
    wanted = F.create_map(*[x for name, columns in declared.items() for x in (F.lit(name), F.array(*map(F.lit, columns)))])
    wrong = footers.filter(~F.col("letto") | (F.col("trovate") != wanted[F.col("tabella")]))
    wrong = wrong.groupBy("tabella", "letto").agg(F.slice(F.collect_list(F.struct("file", "trovate")), 1, MOST_NAMED).alias("files")).collect()
    for name in [row.tabella for row in wrong if not row.letto]:
        # Merging fails where two files disagree on a type, but not where one lacks a column.
        check_schema(spark.read.option("mergeSchema", "true").parquet(table_path(base, name)).schema, SCHEMAS[name], name)
    problems = []
    for table in [row for row in wrong if row.letto]:
        columns = set(declared[table.tabella])
        for file in table.files:
            found = set(file.trovate)
            problems.append(f"{file.file}: expected but absent {sorted(columns - found)}, present but undeclared {sorted(found - columns)}")
    if problems:
        raise SchemaMismatch("files that do not match the declared schema of their table:\n" + "\n".join(problems))


def load_raw_tables(spark: SparkSession, base: str, register: bool = True) -> DataFrame:
    """Read every raw table with its declared schema and register it under its name.

    Returns one row per table: rows as read (repeats included), declared column
    count and rows breaking the table's never-NULL promise. A file that does not
    match fails the load before a single data page is read.
    """
    check_files(spark, base, RAW_TABLES)
    parts = []
    for name in RAW_TABLES:
        df = read_table(spark, base, name, check=False)
        if register:
            df.createOrReplaceTempView(name)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("righe"),
                F.count_if(null_in_filled(df, name)).alias("nulli_nei_filled"),
            ).select(
                F.lit(name).alias("tabella"),
                F.col("righe"),
                F.lit(len(df.columns)).cast("int").alias("colonne"),
                F.col("nulli_nei_filled"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def run_load_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    return load_raw_tables(spark, base)
