"""Active clients invoiced in a month who have not paid.

A client-month is unpaid when a month-flag row says it was invoiced
(``fattura = 1``) and its payment flag is 0 or NULL. A client with no flag row
at all is not listed: only invoiced months can be unpaid. Both conditions are
semi joins, so many employees or flag rows never multiply a client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.plans.activity import FIRST_MONTH, LAST_MONTH, MONTH_KEY, active_in_month
from registro.plans.revenue import active_client_keys
from registro.sources.tables import read_table


def invoiced_unpaid() -> Column:
    return (F.col("fattura") == 1) & (F.col("pagamento").isNull() | (F.col("pagamento") == 0))


def unpaid_clients(
    contracts: DataFrame, employee: DataFrame, month_flags: DataFrame, anno: int, mese: int,
    rep: str | None = None, where: Column | None = None,
) -> DataFrame:
    """One row per active client unpaid in the month, sorted by name.

    ``rep`` keeps one sales rep's clients; ``where`` is any further condition
    on the contracts columns.
    """
    if rep is not None:
        contracts = contracts.filter(F.col("commerciale") == F.lit(rep))
    if where is not None:
        contracts = contracts.filter(where)
    active = employee.filter(active_in_month(anno, mese)).select("id_committente")
    unpaid = month_flags.filter((F.col("anno") == anno) & (F.col("mese") == mese) & invoiced_unpaid())
    return (
        contracts.select(F.col("id").alias("id_committente"), F.col("ragione_sociale_appaltante").alias("committente"))
        .join(active, "id_committente", "left_semi")
        .join(unpaid.select("id_committente"), "id_committente", "left_semi")
        .orderBy("committente")
    )


def unpaid_clients_all_months(
    contracts: DataFrame, employee: DataFrame, month_flags: DataFrame,
    first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    """Unpaid active clients for every month of the span."""
    clients = contracts.select(
        F.col("id").alias("id_committente"), F.col("ragione_sociale_appaltante").alias("committente")
    )
    unpaid = month_flags.filter(invoiced_unpaid()).select(*MONTH_KEY)
    return (
        active_client_keys(employee, first, last)
        .join(unpaid, MONTH_KEY, "left_semi")
        .join(clients, "id_committente")
        .select("anno", "mese", "id_committente", "committente")
    )


def run_unpaid_clients(spark: SparkSession, base: str, anno: int = 2024, mese: int = 3,
                       rep: str | None = None) -> DataFrame:
    tables = [read_table(spark, base, t) for t in ("contracts", "employee", "conferme_mensili")]
    return unpaid_clients(*tables, anno, mese, rep)


def run_unpaid_clients_all_months(
    spark: SparkSession, base: str,
    first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH,
) -> DataFrame:
    tables = [read_table(spark, base, t) for t in ("contracts", "employee", "conferme_mensili")]
    return unpaid_clients_all_months(*tables, first, last)


# --- reference SQL (DuckDB) -------------------------------------------------

UNPAID_CLIENTS_SQL = """
SELECT c.id AS id_committente, c.ragione_sociale_appaltante AS committente FROM contracts c
WHERE EXISTS (SELECT 1 FROM employee e WHERE e.id_committente = c.id
              AND e.inizio_contratto <= DATE '2024-03-31' AND e.fine_contratto >= DATE '2024-03-01')
  AND EXISTS (SELECT 1 FROM conferme_mensili cm WHERE cm.id_committente = c.id AND cm.anno = 2024
              AND cm.mese = 3 AND cm.fattura = 1 AND (cm.pagamento = 0 OR cm.pagamento IS NULL))
"""


def _all_months_sql() -> str:
    from registro.plans.activity import ACTIVE_EMPLOYEE_MONTHS_SQL, MONTHS_SQL

    return f"""
WITH {MONTHS_SQL},
{ACTIVE_EMPLOYEE_MONTHS_SQL}
SELECT DISTINCT a.anno, a.mese, c.id AS id_committente, c.ragione_sociale_appaltante AS committente
FROM active a JOIN contracts c ON c.id = a.id_committente
WHERE EXISTS (SELECT 1 FROM conferme_mensili cm WHERE cm.id_committente = a.id_committente
              AND cm.anno = a.anno AND cm.mese = a.mese AND cm.fattura = 1
              AND (cm.pagamento = 0 OR cm.pagamento IS NULL))
"""


UNPAID_CLIENTS_ALL_MONTHS_SQL = _all_months_sql()
