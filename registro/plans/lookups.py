"""Lookups, searches, time-window selections and pages over the raw tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from registro.operators import filters as P
from registro.operators import paging
from registro.operators.mutations import lookup
from registro.sources.tables import read_table

PAGE_COLUMNS = ["id", "id_conto_corrente", "importo", "data_pagamento", "created_at"]


def search_clients(contracts: DataFrame, params: Mapping) -> DataFrame:
    """Clients by exact rep (``commerciale``) and a case-insensitive LIKE ``q`` over name or email.

    A parameter absent from ``params`` adds no filter; present with None it matches nothing.
    """
    rows = P.where_all(
        contracts,
        P.eq_if_present(params, "commerciale"),
        P.contains_any(params, "q", "ragione_sociale_appaltante", "email_referente"),
    )
    return rows.select("id", "ragione_sociale_appaltante", "commerciale", "email_referente")


def movements_in_year(movements: DataFrame, year: int) -> DataFrame:
    return movements.filter(P.year_eq("data_pagamento", year))


def movements_in_range(movements: DataFrame, above: Decimal, below: Decimal, since_day: dt.date) -> DataFrame:
    """Movements with ``above < importo < below`` paid on or after ``since_day``."""
    return P.where_all(movements, P.gt("importo", above), P.lt("importo", below), P.gte("data_pagamento", since_day))


def accounts_created_after(accounts: DataFrame, created_after: dt.datetime | None) -> DataFrame:
    return P.where_all(accounts, P.created_after({"created_after": created_after}))


def recent_movements(movements: DataFrame, now: dt.datetime, last: dt.timedelta | None = None,
                     this: str | None = None) -> DataFrame:
    return movements.filter(P.since("created_at", now, last=last, this=this))


def search_movements(movements: DataFrame, now: dt.datetime, months: int, params: Mapping) -> DataFrame:
    """Movements created in the last ``months`` whose description is LIKE ``contains``, largest amount first."""
    rows = P.where_all(movements, P.since("created_at", now, months=months), P.contains_any(params, "contains", "descrizione"))
    return paging.order_by(rows, "importo", "desc")


def run_lookup_rows(spark: SparkSession, base: str, table: str = "contracts", by: str = "commerciale", value: str | None = "Marzani Lia",
                    fields: Sequence[str] = ("id", "ragione_sociale_appaltante", "email_referente")) -> DataFrame:
    return lookup(read_table(spark, base, table), by, value, fields)


def run_search_clients(spark: SparkSession, base: str, rep: str | None = "Pavone Irma", q: str | None = "%servizi%") -> DataFrame:
    """A filter that is None is left out."""
    params = {"commerciale": rep, "q": q}
    return search_clients(read_table(spark, base, "contracts"), {k: v for k, v in params.items() if v is not None})


def run_movements_in_year(spark: SparkSession, base: str, year: int = 2023) -> DataFrame:
    return movements_in_year(read_table(spark, base, "movimenti"), year)


def run_movements_in_range(spark: SparkSession, base: str, above: Decimal = Decimal("1000.00"), below: Decimal = Decimal("5000.00"),
                           since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    return movements_in_range(read_table(spark, base, "movimenti"), above, below, since)


def run_accounts_created_after(spark: SparkSession, base: str, created_after: dt.datetime | None = dt.datetime(2024, 1, 1)) -> DataFrame:
    return accounts_created_after(read_table(spark, base, "conti_correnti"), created_after)


def run_recent_movements(spark: SparkSession, base: str, now: dt.datetime = dt.datetime(2024, 12, 31, 12), hours: int = 72,
                         this: str | None = None) -> DataFrame:
    """Movements of the last ``hours``, or since the start of ``this`` day, week, month or year."""
    return recent_movements(read_table(spark, base, "movimenti"), now, None if this else dt.timedelta(hours=hours), this)


def run_search_movements(spark: SparkSession, base: str, contains: str | None = "%affitto%", months: int = 3,
                         now: dt.datetime = dt.datetime(2024, 12, 31, 12)) -> DataFrame:
    return search_movements(read_table(spark, base, "movimenti"), now, months, {} if contains is None else {"contains": contains})


def run_page_newest(spark: SparkSession, base: str, cursor: dt.datetime | None = dt.datetime(2024, 6, 1), rows: int = 5) -> DataFrame:
    found = paging.page(read_table(spark, base, "movimenti"), {"direction": "desc", "cursor": cursor}, rows, tie="id")
    return found.select(*PAGE_COLUMNS)


def run_page_oldest(spark: SparkSession, base: str, cursor: dt.datetime | None = dt.datetime(2020, 3, 1), rows: int = 5) -> DataFrame:
    found = paging.page(read_table(spark, base, "movimenti"), {"direction": "asc", "cursor": cursor}, rows, tie="id")
    return found.select(*PAGE_COLUMNS)


def run_paginate_all(spark: SparkSession, base: str) -> DataFrame:
    return paging.paginate_all(read_table(spark, base, "conferme"), 5, descending=True)


# --- reference SQL (DuckDB) -------------------------------------------------

LOOKUP_ROWS_SQL = ("SELECT id, ragione_sociale_appaltante, email_referente FROM contracts "
                   "WHERE commerciale = 'Marzani Lia'")
SEARCH_CLIENTS_SQL = """
SELECT id, ragione_sociale_appaltante, commerciale, email_referente FROM contracts
WHERE commerciale = 'Pavone Irma'
  AND (coalesce(ragione_sociale_appaltante ILIKE '%servizi%', false) OR coalesce(email_referente ILIKE '%servizi%', false))
"""
MOVEMENTS_IN_YEAR_SQL = ("SELECT * FROM movimenti WHERE data_pagamento >= DATE '2023-01-01' "
                         "AND data_pagamento <= DATE '2023-12-31'")
MOVEMENTS_IN_RANGE_SQL = ("SELECT * FROM movimenti WHERE importo > 1000.00 AND importo < 5000.00 "
                          "AND data_pagamento >= DATE '2024-01-01'")
ACCOUNTS_CREATED_AFTER_SQL = "SELECT * FROM conti_correnti WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"
RECENT_MOVEMENTS_SQL = "SELECT * FROM movimenti WHERE created_at >= TIMESTAMPTZ '2024-12-28 12:00:00+00'"
SEARCH_MOVEMENTS_SQL = ("SELECT * FROM movimenti WHERE created_at >= TIMESTAMPTZ '2024-09-30 12:00:00+00' "
                        "AND descrizione ILIKE '%affitto%'")
PAGE_NEWEST_SQL = """
SELECT id, id_conto_corrente, importo, data_pagamento, created_at FROM movimenti
WHERE created_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' ORDER BY created_at DESC, id DESC LIMIT 5
"""
PAGE_OLDEST_SQL = """
SELECT id, id_conto_corrente, importo, data_pagamento, created_at FROM movimenti
WHERE created_at > TIMESTAMPTZ '2020-03-01 00:00:00+00' ORDER BY created_at ASC, id ASC LIMIT 5
"""
