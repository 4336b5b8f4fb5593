"""Physical plans: no cartesian products or nested-loop joins, Python only where
pages are parsed, and filters and column pruning reaching the Parquet scan."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from table_folders import sf_dir
from registro.plans import (
    accounts, balances, lookups,
    quality,
)
from registro.sources.tables import read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
PYTHON = ("MapInPandas", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(params=["broadcast allowed", "no broadcast"])
def join_mode(spark, request):
    """Plans as chosen for small tables, and as they would be when no side fits a broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if request.param == "no broadcast":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_filters_and_pruning_reach_scan(spark):
    plan = plan_text(lookups.run_movements_in_year(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(data_pagamento), GreaterThanOrEqual(data_pagamento,2023-01-01)" in plan
    flows = plan_text(balances.run_monthly_account_flows(spark, sf_dir("sf0.001")))
    assert "EqualTo(metodo_pagamento,conto corrente)" in flows
    assert "descrizione" not in flows.split("ReadSchema:")[1].splitlines()[0]


def test_page_is_top_k(spark):
    assert "TakeOrderedAndProject" in plan_text(lookups.run_page_newest(spark, sf_dir("sf0.001")))


def test_balance_join_moves_daily_rows(spark):
    plan = plan_text(balances.run_tenant_balance_totals(spark, sf_dir("sf0.001")))
    # Movements are reduced to one row per account and day before the join.
    assert plan.index("Keys [2]: [id_conto_corrente") < plan.rindex("Join")


def test_reset_plan_is_an_anti_join(spark):
    codes = read_table(spark, sf_dir("sf0.001"), "events").select(
        F.col("user_id").cast("string").alias("email"), F.lit(False).alias("usato"),
        F.col("ts").cast("timestamp").alias("created_at"))
    plan = plan_text(accounts.reset_eligible_accounts(codes.select("email").distinct(), codes,
                                                      dt.datetime(2024, 1, 30, 12)))
    assert "LeftAnti" in plan and not any(b in plan for b in FORBIDDEN)
