import os

import pytest
from pyspark.sql import functions as F

from table_folders import sf_dir
from registro.sources.schemas import FILLED, RAW_TABLES
from registro.sources.tables import SchemaMismatch, load_raw_tables, read_table


def test_loader_counts_and_registers(spark):
    base = sf_dir("sf0.001")
    rows = {r["tabella"]: r for r in load_raw_tables(spark, base).collect()}
    assert set(rows) == set(RAW_TABLES)
    for name in RAW_TABLES:
        raw = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        assert rows[name]["righe"] == raw.count()
        assert rows[name]["colonne"] == len(raw.columns)
        assert rows[name]["nulli_nei_filled"] == 0, name
        assert spark.table(name).count() == raw.count()
    assert set(FILLED) == set(RAW_TABLES)


def test_mismatching_file_fails(spark, scratch):
    base = sf_dir("sf0.001")
    for name in RAW_TABLES:
        df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        if name == "paghe":
            df = df.withColumn("numero_in_cartella", F.col("numero_in_cartella").cast("long"))
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="paghe"):
        load_raw_tables(spark, scratch, register=False)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "paghe")
    assert read_table(spark, scratch, "employee").count() > 0


def test_one_file_without_a_column_is_named(spark, scratch):
    base = sf_dir("sf0.001")
    for name in RAW_TABLES:
        spark.read.parquet(os.path.join(base, f"{name}.parquet")).coalesce(1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert load_raw_tables(spark, scratch, register=False).count() == len(RAW_TABLES)
    lacking = spark.read.parquet(os.path.join(base, "contracts.parquet")).drop("created_at").coalesce(1)
    before = set(os.listdir(os.path.join(scratch, "contracts.parquet")))
    lacking.write.mode("append").parquet(os.path.join(scratch, "contracts.parquet"))
    added = next(f for f in set(os.listdir(os.path.join(scratch, "contracts.parquet"))) - before if f.endswith(".parquet") and not f.startswith("."))
    with pytest.raises(SchemaMismatch, match=f"{added}: expected but absent .'created_at timestamp'.") as error:
        load_raw_tables(spark, scratch, register=False)
    assert str(error.value).count(".parquet:") == 1
