"""Run one report from the command line.

    python -m registro list
    python -m registro account_balances --data /data/backoffice --out /data/reports/balances
    python -m registro sales_commissions --data /data/backoffice --set anno=2025 --set mese=2
    python -m registro monthly_revenue_all_months --data /data/backoffice --set first=2024-01 --set last=2025-06

Reports run over the tables below ``--data``. ``--set`` gives a report's parameters, which
``list`` names; dates are written 2024-06-15, months 2024-06, instants 2024-06-15T12:00, and lists
with commas. The day, year and month of a report are today's unless they are set, spans of months
end with this month, and "recent" counts back from now (UTC). Filters that are not set let everything pass.
With ``--out`` the result is written there as Parquet (a new folder); without
it, the first ``--show`` rows are printed. ``--checkpoint-dir`` names the
shared folder for intermediate output when the session has none.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable
from decimal import Decimal, InvalidOperation

from registro.plans import (
    activity, appointments, balances, collection, commissions, confirmations, ingest, listings, lookups,
    monthly_close, payroll, quality, reconciliation, revenue, scorecard, unpaid,
)
from registro.sources import csv, tables

REPORTS = {
    "load_raw_tables": tables.run_load_raw_tables,
    "account_balances": balances.run_account_balances,
    "account_validation": balances.run_account_validation,
    "account_balances_all_years": balances.run_account_balances_all_years,
    "account_daily_balance": balances.run_account_daily_balance,
    "monthly_account_flows": balances.run_monthly_account_flows,
    "tenant_balance_totals": balances.run_tenant_balance_totals,
    "active_headcount": activity.run_active_headcount,
    "employee_contract_anomalies": activity.run_employee_contract_anomalies,
    "sales_commissions": commissions.run_sales_commissions,
    "sales_commissions_all_months": commissions.run_sales_commissions_all_months,
    "commissions_by_rep": commissions.run_commissions_by_rep,
    "unpaid_clients": unpaid.run_unpaid_clients,
    "unpaid_clients_all_months": unpaid.run_unpaid_clients_all_months,
    "monthly_revenue": revenue.run_monthly_revenue,
    "monthly_revenue_all_months": revenue.run_monthly_revenue_all_months,
    "regional_revenue": revenue.run_regional_revenue,
    "regional_revenue_all_months": revenue.run_regional_revenue_all_months,
    "rep_monthly_scorecard": scorecard.run_rep_monthly_scorecard,
    "client_month_summary": scorecard.run_client_month_summary,
    "month_payment_confirmed": confirmations.run_month_payment_confirmed,
    "month_attendance_invoice_confirmed": confirmations.run_month_attendance_invoice_confirmed,
    "payroll_by_company": payroll.run_payroll_by_company,
    "payroll_unconfirmed": payroll.run_payroll_unconfirmed,
    "collection_worklist": collection.run_collection_worklist,
    "client_open_exposure": collection.run_client_open_exposure,
    "collection_stats": collection.run_collection_stats,
    "collection_stats_by_rep": collection.run_collection_stats_by_rep,
    "collection_recovery_rate": collection.run_collection_recovery_rate,
    "period_calendar": appointments.run_period_calendar,
    "appointment_funnel": appointments.run_appointment_funnel,
    "appointment_funnel_by_rep": appointments.run_appointment_funnel_by_rep,
    "duplicate_movements": quality.run_duplicate_movements,
    "duplicate_confirmations": quality.run_duplicate_confirmations,
    "invoice_key_conflicts": quality.run_invoice_key_conflicts,
    "orphan_references": quality.run_orphan_references,
    "lookup_rows": lookups.run_lookup_rows,
    "search_clients": lookups.run_search_clients,
    "movements_in_year": lookups.run_movements_in_year,
    "movements_in_range": lookups.run_movements_in_range,
    "accounts_created_after": lookups.run_accounts_created_after,
    "page_newest": lookups.run_page_newest,
    "page_oldest": lookups.run_page_oldest,
    "recent_movements": lookups.run_recent_movements,
    "paginate_all": lookups.run_paginate_all,
    "ingest_movements": ingest.run_ingest_movements,
    "extract_listings": listings.run_extract_listings,
    "export_listings_csv": listings.run_export_listings_csv,
    "listing_counts_by_location": listings.run_listing_counts_by_location,
    "export_csv": csv.run_export_csv,
    "monthly_close": monthly_close.run_monthly_close,
    "wage_billing_reconciliation": reconciliation.run_wage_billing_reconciliation,
    "client_turnover": activity.run_client_turnover,
    "appointment_conversion_by_rep": appointments.run_appointment_conversion_by_rep,
    "search_movements": lookups.run_search_movements,
}

# Reports whose inputs the back-office tables do not hold as such (menus and
# grants, reset codes, memberships, sick leave, billing documents) are run from
# Python with those DataFrames: see registro.plans.access, registro.plans.accounts,
# registro.plans.payroll.payroll_due and registro.plans.confirmations.


def _month(text: str) -> tuple[int, int]:
    day = dt.date.fromisoformat(f"{text}-01")
    return day.year, day.month


# How the text of a parameter is read, by the type that the report declares.
READERS: dict[str, Callable] = {
    "int": int,
    "str": str,
    "Decimal": Decimal,
    "dt.date": dt.date.fromisoformat,
    "dt.datetime": dt.datetime.fromisoformat,
    "tuple[int, int]": _month,
    "Sequence[str]": lambda text: text.split(","),
    "Sequence[int]": lambda text: tuple(int(n) for n in text.split(",")),
    "list[tuple[int, int]]": lambda text: [_month(m) for m in text.split(",")],
}


def parameters(report: Callable) -> dict[str, str]:
    """Names and declared types of what a report takes besides the session and the folder."""
    return {p.name: p.annotation.removesuffix(" | None") for p in list(inspect.signature(report).parameters.values())[2:]}


def arguments(report: Callable, given: list[str], today: dt.date, now: dt.datetime | None = None) -> dict:
    """The report's arguments from ``name=value`` texts. What is not given follows from the day, or filters nothing."""
    takes = parameters(report)
    found = {}
    for item in given:
        name, equals, text = item.partition("=")
        if not equals or name not in takes:
            raise ValueError(f"cannot set {item!r}; the report takes {', '.join(takes) or 'no parameters'}")
        try:
            found[name] = READERS[takes[name]](text)
        except InvalidOperation:
            raise ValueError(f"cannot read {item!r} as a number") from None
    day = found.get("as_of", today)
    usual = {
        "as_of": day, "fiscal_year": day.year, "year": day.year, "anno": day.year, "mese": day.month, "last": (day.year, day.month),
        "years": (day.year - 1, day.year), "now": now or dt.datetime.combine(today, dt.time()), "cursor": None, "created_after": None,
        "rep": None, "q": None, "contains": None, "value": None, "above": Decimal("-1e16"), "below": Decimal("1e16"), "since": dt.date.min,
    }
    if takes.get("months") == "Sequence[int]":  # a span of months within each year
        usual["months"] = (1, 12)
    return {name: value for name, value in usual.items() if name in takes} | found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m registro", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("--data", help="folder holding <table>.parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the report")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate output, if the session has none")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.report == "list":
        for name in sorted(REPORTS):
            print(name, *parameters(REPORTS[name]))
        return 0
    if args.report not in REPORTS or not args.data:
        parser.error(f"unknown report {args.report!r} or missing --data; see 'list'")
    try:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        chosen = arguments(REPORTS[args.report], args.set, now.date(), now)
    except ValueError as error:
        parser.error(str(error))

    from pyspark.sql import SparkSession

    from registro.session import BASE_CONF

    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"registro-{args.report}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = REPORTS[args.report](spark, args.data, **chosen)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
