"""Month-end close: run the month's reports and write each to its own table.

The reports are independent plans over the same inputs; each is written once
under ``out_root/<report>`` and the returned frame lists the reports with the
rows written, read back from the written tables. A report that cannot be
computed (the commission report refuses a client-month with two invoice rows)
is listed with its error instead of stopping the others.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.plans import commissions, confirmations, payroll, revenue, unpaid
from registro.session import work_path
from registro.sources.tables import read_table

# How Spark words an error that a query raises about its own data.
REFUSAL = re.compile(r"\[USER_RAISED_EXCEPTION\] (.+?)(?: SQLSTATE.*)?$", re.MULTILINE)


def month_end_reports(
    tables: Mapping[str, DataFrame], sick_leaves: Sequence[DataFrame], anno: int, mese: int
) -> dict[str, DataFrame]:
    """The month-end reports for one month, by name (not yet run)."""
    t = tables
    month = (F.col("anno") == anno) & (F.col("mese") == mese)
    keys = t["fatture_mensili"].filter(month)
    return {
        "sales_commissions": commissions.sales_commissions(
            t["contracts"], t["employee"], t["fatture_mensili"], t["conferme_mensili"], anno, mese),
        "unpaid_clients": unpaid.unpaid_clients(t["contracts"], t["employee"], t["conferme_mensili"], anno, mese),
        "monthly_revenue": revenue.monthly_revenue(
            t["contracts"], t["employee"], t["fatture_mensili"], t["conferme_mensili"], anno, mese),
        "regional_revenue": revenue.regional_revenue(
            t["contracts"], t["employee"], t["fatture_mensili"], t["province"], anno, mese),
        "payroll_due": payroll.payroll_due(
            t["conferme"], t["employee"], t["contracts"], t["paghe"], sick_leaves, anno, mese),
        "month_payment_confirmed": confirmations.month_payment_confirmed(keys, t["conferme"]),
        "month_attendance_invoice_confirmed": confirmations.month_attendance_invoice_confirmed(keys, t["conferme"]),
    }


def monthly_close(
    spark: SparkSession, tables: Mapping[str, DataFrame], sick_leaves: Sequence[DataFrame],
    anno: int, mese: int, out_root: str,
) -> DataFrame:
    """Write every month-end report under ``out_root``; one row per report.

    A report that refuses its data is recorded with its reason, and the close goes on. Any
    other error stops the close.
    """
    parts = []
    for name, df in month_end_reports(tables, sick_leaves, anno, mese).items():
        path = f"{out_root.rstrip('/')}/{name}"
        try:
            df.write.mode("errorifexists").parquet(path)
        except Exception as exc:
            refusal = REFUSAL.search(str(exc))
            if refusal is None:
                raise
            message = refusal[1]
            rows = spark.range(1).select(F.lit(None).cast("long").alias("righe"), F.lit(message).alias("errore"))
        else:
            rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("righe")).select(
                "righe", F.lit(None).cast("string").alias("errore"))
        parts.append(rows.select(
            F.lit(name).alias("report"), F.lit(anno).alias("anno"), F.lit(mese).alias("mese"),
            F.lit(path).alias("percorso"), "righe", "errore",
        ))
    return reduce(DataFrame.unionByName, parts)


INPUTS = ("contracts", "employee", "fatture_mensili", "conferme_mensili", "conferme", "paghe", "province")


def run_monthly_close(
    spark: SparkSession, base: str, anno: int, mese: int, sick_leave: str | None = None, folder: str | None = None,
) -> DataFrame:
    """Close one month; ``sick_leave`` is the path of the table of sick-leave months, if there is one."""
    sick = [spark.read.parquet(sick_leave)] if sick_leave else []
    tables = {name: read_table(spark, base, name) for name in INPUTS}
    return monthly_close(spark, tables, sick, anno, mese, folder or work_path(spark, "monthly_close"))
