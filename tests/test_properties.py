"""Properties: results do not depend on partitioning, and paging over unique
instants walks the full sort."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_folders import sf_dir
from oracle import norm_rows
from registro.operators import paging, quality
from registro.plans import appointments


def _rows(df):
    return norm_rows(df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=0, max_size=40, unique=True),
       st.integers(min_value=1, max_value=6))
def test_pages_over_unique_instants_concatenate_to_the_sort(spark, minutes, n):
    start = dt.datetime(2024, 1, 1)
    # Instants made up for the test, unique so that no row is skipped at a page boundary.
    rows = [(i, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "id long, created_at timestamp")
    walked, cursor = [], None
    while True:
        page = [r["created_at"] for r in paging.page_newest(df, cursor, n).collect()]
        if not page:
            break
        walked += page
        cursor = page[-1]
    assert walked == sorted((t for _, t in rows), reverse=True)
    numbered = sorted(paging.paginate_all(df, n, partitions=3).collect(), key=lambda r: (r["pagina"], r["posizione"]))
    assert [r["created_at"] for r in numbered] == walked


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from registro.plans import lookups
    from registro.sources.csv import csv_lines
    from registro.sources.tables import read_table

    base = sf_dir("sf0.001")
    runs = [appointments.run_appointment_funnel, appointments.run_period_calendar, lookups.run_paginate_all,
            lookups.run_recent_movements, lookups.run_page_newest,
            lambda s, b: csv_lines(read_table(s, b, "contracts"))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [_rows(run(spark, base)) for run in runs]
        assert results["UTC"] == results["America/Los_Angeles"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_more_data_is_clustered_into_more_tasks(spark, scratch, monkeypatch):
    spark.range(20_000).selectExpr("id % 15000 as id", "cast(id as string) as t").write.parquet(f"{scratch}/t")
    rows = spark.read.parquet(f"{scratch}/t")
    monkeypatch.setattr(quality, "TASK_BYTES", 4000)
    found = quality.dedupe(rows, "id")
    assert found.groupBy(F.spark_partition_id()).count().count() > 20
    assert found.count() == 15_000
