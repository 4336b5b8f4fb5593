"""CSV text export: a bare header, then every value quoted with quotes doubled.

NULL is written as ``"null"`` and values are not trimmed; an empty input gives
no line at all, not even the header. Lines are produced as a DataFrame and
written as text files ordered header-first by a range-partitioned sort, so no
single task holds the export and the part files concatenate in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registro.functions import utc_text
from registro.session import work_path


def quoted(col: Column) -> Column:
    """A value as quoted CSV text: NULL as "null", inner quotes doubled."""
    text = F.coalesce(col.cast("string"), F.lit("null"))
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    if isinstance(dtype, T.TimestampType):
        return utc_text(col, df.sparkSession.conf.get("spark.sql.session.timeZone"))
    return col.cast("string")


def csv_lines(df: DataFrame, columns: Sequence[str] | None = None, order: Sequence[str] = ()) -> DataFrame:
    """The header line followed by one quoted line per record.

    The header is derived from the first record (``limit(1)``), so it exists
    exactly when there is a record, without a count on the driver. It forms
    the first partition of the union, so written part files start with it;
    ``order`` sorts records inside each partition, without a shuffle.
    """
    columns = list(columns or df.columns)
    if order:
        df = df.sortWithinPartitions(*order)
    records = df.select(F.concat_ws(",", *[quoted(_as_text(df, c)) for c in columns]).alias("line"))
    head = records.limit(1).select(F.lit(",".join(columns)).alias("line"))
    return head.union(records)


def write_csv_lines(spark: SparkSession, lines: DataFrame, out: str | None, name: str = "csv") -> DataFrame:
    """Write the lines as text files under ``out`` (a new folder) and return them.

    Reading the files back would cut values with line breaks into several rows.
    """
    lines.write.mode("errorifexists").text(out or work_path(spark, name))
    return lines


def export_csv(spark: SparkSession, df: DataFrame, out: str | None = None, order: Sequence[str] = ()) -> DataFrame:
    """Export any table as CSV text files; returns the written lines."""
    return write_csv_lines(spark, csv_lines(df, order=order), out, "export_csv")


def run_export_csv(spark: SparkSession, base: str, table: str = "contracts", out: str | None = None) -> DataFrame:
    """Export one raw table below ``base`` as CSV text files; returns the lines written."""
    from registro.sources.tables import read_table

    return export_csv(spark, read_table(spark, base, table), out)


# Reference SQL (DuckDB) for the contracts export: header, then quoted values,
# instants as UTC text with fractional seconds only when not zero.
def _export_contracts_sql() -> str:
    cols = ["id", "ragione_sociale_appaltante", "commerciale", "provincia_sede_legale_appaltante",
            "legale_rappresentante_appaltante", "telefono_referente", "email_referente"]
    ts = ("regexp_replace(strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f'), '\\.?0+$', '')")
    values = [f"'\"' || replace(coalesce(CAST({c} AS VARCHAR), 'null'), '\"', '\"\"') || '\"'" for c in cols]
    values.append(f"'\"' || coalesce({ts}, 'null') || '\"'")
    header = ",".join(cols + ["created_at"])
    joined = " || ',' || ".join(values)
    return (f"SELECT '{header}' AS line WHERE EXISTS (SELECT 1 FROM contracts)\n"
            f"UNION ALL\nSELECT {joined} AS line FROM contracts")


EXPORT_CSV_SQL = _export_contracts_sql()
