"""Bank-account balances.

An account's balance at a cut-off date is its opening balance plus the signed
value of its bank movements between the opening date and the cut-off. Accounts
whose opening data make that impossible keep their row, tagged with the first
rule they fail.

Plan: movements are filtered at the scan (method, date bound), de-duplicated
by id (re-sent copies are identical; rows are shuffled and sorted by id once),
and reduced to one net value per account and payment day before anything is
joined. The join to accounts then moves at
most one row per account-day, so an account holding a large share of all
movements does not land in one task. Several fiscal years are answered by
conditional sums in that same single pass.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registro.functions import first_error, fiscal_cutoff, zero_if_null
from registro.operators.quality import dedupe
from registro.session import work_path
from registro.sources.sinks import write_and_read
from registro.sources.tables import read_table

DIFF = T.DecimalType(38, 5)

# Error messages of the plain report, in rule order: NULL opening balance,
# NULL opening date, opening date after as_of, fiscal year before the opening year.
PLAIN_MESSAGES = ("saldo iniz. nullo", "data saldo iniz. nulla", "data saldo iniz. non valida", "non disp.")
# The same four rules as worded by the integer-coded variant.
CODED_MESSAGES = ("saldo iniziale nullo", "data saldo iniziale nulla", "data saldo iniziale non valida", "non disp.")


@dataclass(frozen=True)
class MovementEncoding:
    """How a movements table spells income, expense and the bank method."""

    income: object
    expense: object
    bank: object

    def is_income(self) -> Column:
        return F.col("tipo_movimento") == F.lit(self.income)

    def is_expense(self) -> Column:
        return F.col("tipo_movimento") == F.lit(self.expense)

    def by_bank(self) -> Column:
        return F.col("metodo_pagamento") == F.lit(self.bank)


# Text values compare exactly: case and trailing spaces matter.
PLAIN = MovementEncoding(income="entrata", expense="uscita", bank="conto corrente")
# Integer codes: type 1 income, 0 expense; method 1 bank.
CODED = MovementEncoding(income=1, expense=0, bank=1)


def account_error(fiscal_year: int | Column, as_of: dt.date, messages=PLAIN_MESSAGES) -> Column:
    """First rule an account fails before its balance can be computed."""
    fy = fiscal_year if isinstance(fiscal_year, Column) else F.lit(fiscal_year)
    return first_error([
        (F.col("saldo_iniziale").isNull(), messages[0]),
        (F.col("data_saldo_iniziale").isNull(), messages[1]),
        (F.col("data_saldo_iniziale") > F.lit(as_of), messages[2]),
        (fy < F.year("data_saldo_iniziale"), messages[3]),
    ])


def validate_accounts(accounts: DataFrame, fiscal_year: int, as_of: dt.date) -> DataFrame:
    """Every account with ``err`` (first failing rule, NULL when valid) and ``valid``."""
    err = account_error(fiscal_year, as_of)
    return accounts.select("id", "id_ass", err.alias("err")).withColumn("valid", F.col("err").isNull())


def movement_value(encoding: MovementEncoding) -> Column:
    """Signed value of one movement: paid income adds, any expense subtracts."""
    value = zero_if_null("importo", T.DecimalType(18, 2)) * zero_if_null("quantita", T.DecimalType(12, 3))
    return (
        F.when(encoding.is_income() & F.col("pagato"), value)
        .when(encoding.is_expense(), -value)
        .otherwise(F.lit(0).cast(value_type()))
    )


def value_type() -> T.DecimalType:
    return T.DecimalType(31, 5)


def daily_net(movements: DataFrame, encoding: MovementEncoding, last_day: dt.date) -> DataFrame:
    """Net signed value per (account, payment day) of bank movements up to ``last_day``.

    Filters run before the de-duplication so they reach the Parquet scan.
    """
    counted = movements.filter(
        encoding.by_bank()
        & F.col("data_pagamento").isNotNull()
        & (F.col("data_pagamento") <= F.lit(last_day))
    ).select("id", "id_conto_corrente", "data_pagamento", movement_value(encoding).alias("valore"))
    return (
        dedupe(counted, "id")
        .groupBy("id_conto_corrente", "data_pagamento")
        .agg(F.sum("valore").alias("valore"))
    )


def balances_by_year(
    accounts: DataFrame,
    movements: DataFrame,
    years: list[int],
    as_of: dt.date,
    encoding: MovementEncoding = PLAIN,
    messages=PLAIN_MESSAGES,
) -> DataFrame:
    """One row per (account id, fiscal year): ``err``, ``diff``, ``saldo``.

    Accounts keep every column; years are independent of one another.
    """
    cutoffs = {y: fiscal_cutoff(y, as_of) for y in years}
    # The first three rules do not depend on the year; the fourth does.
    base_err = first_error([
        (F.col("saldo_iniziale").isNull(), messages[0]),
        (F.col("data_saldo_iniziale").isNull(), messages[1]),
        (F.col("data_saldo_iniziale") > F.lit(as_of), messages[2]),
    ])
    tagged = accounts.withColumn("_base_err", base_err)
    opening = tagged.filter(F.col("_base_err").isNull()).select(
        F.col("id").alias("id_conto_corrente"), F.col("data_saldo_iniziale").alias("_opening")
    )
    daily = daily_net(movements, encoding, max(cutoffs.values()))
    sums = (
        daily.join(opening, "id_conto_corrente")
        .filter(F.col("data_pagamento") >= F.col("_opening"))
        .groupBy("id_conto_corrente")
        .agg(*[
            F.sum(F.when(F.col("data_pagamento") <= F.lit(c), F.col("valore"))).alias(f"_d{y}")
            for y, c in cutoffs.items()
        ])
        .withColumnRenamed("id_conto_corrente", "id")
    )
    per_year = F.explode(F.array(*[
        F.struct(F.lit(y).alias("fiscal_year"), F.col(f"_d{y}").alias("_sum")) for y in years
    ])).alias("_y")
    joined = tagged.join(sums, "id", "left").select(*accounts.columns, "_base_err", per_year)
    err = F.coalesce(
        F.col("_base_err"),
        F.when(F.col("_y.fiscal_year") < F.year("data_saldo_iniziale"), F.lit(messages[3])),
    )
    diff = F.when(err.isNull(), zero_if_null(F.col("_y._sum"), DIFF)).cast(DIFF)
    return joined.select(
        *accounts.columns,
        F.col("_y.fiscal_year").cast("int").alias("fiscal_year"),
        err.alias("err"),
        diff.alias("diff"),
        (F.col("saldo_iniziale") + diff).cast(DIFF).alias("saldo"),
    )


def _scope(accounts: DataFrame, tenant: int | None, where: Column | None) -> DataFrame:
    if tenant is not None:
        accounts = accounts.filter(F.col("id_ass") == F.lit(tenant))
    if where is not None:
        accounts = accounts.filter(where)
    return accounts


def account_balances(
    accounts: DataFrame,
    movements: DataFrame,
    fiscal_year: int,
    as_of: dt.date,
    tenant: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Balance of every account at the fiscal year's cut-off.

    Nine account columns, then ``_err``, ``_diff`` and ``_saldo``; ``tenant``
    and ``where`` narrow the accounts reported.
    """
    accounts = _scope(accounts, tenant, where)
    out = balances_by_year(accounts, movements, [fiscal_year], as_of)
    return out.select(
        *accounts.columns,
        F.col("err").alias("_err"),
        F.col("diff").alias("_diff"),
        F.col("saldo").alias("_saldo"),
    )


def account_balances_coded(
    accounts: DataFrame,
    coded_movements: DataFrame,
    fiscal_year: int,
    as_of: dt.date,
    tenant: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The balance report over integer-coded movements, with its own messages and columns."""
    accounts = _scope(accounts, tenant, where)
    out = balances_by_year(accounts, coded_movements, [fiscal_year], as_of, CODED, CODED_MESSAGES)
    return out.select(
        "id", "nome_banca", "numero_conto", "data_saldo_iniziale", "saldo_iniziale", "created_at",
        "diff", "saldo", "err",
    )


def account_balances_all_years(
    accounts: DataFrame, movements: DataFrame, as_of: dt.date, first_year: int = 2019
) -> DataFrame:
    """Balance of every account for each fiscal year from ``first_year`` to as_of's year."""
    years = list(range(first_year, as_of.year + 1))
    return balances_by_year(accounts, movements, years, as_of).select(
        "id", "fiscal_year", "err", "diff", "saldo"
    )


def tenant_balance_totals(balances: DataFrame) -> DataFrame:
    """Per tenant: accounts, accounts that can be balanced, and their total balance."""
    return balances.groupBy("id_ass").agg(
        F.count(F.lit(1)).alias("n_conti"),
        F.count_if(F.col("_err").isNull()).alias("n_validi"),
        F.coalesce(F.sum(F.when(F.col("_err").isNull(), F.col("_saldo"))), F.lit(0).cast(DIFF))
        .cast(DIFF)
        .alias("saldo_totale"),
    )


def monthly_account_flows(movements: DataFrame, encoding: MovementEncoding = PLAIN) -> DataFrame:
    """Paid income, expenses and net flow per account and calendar month of payment."""
    value = zero_if_null("importo", T.DecimalType(18, 2)) * zero_if_null("quantita", T.DecimalType(12, 3))
    counted = movements.filter(encoding.by_bank() & F.col("data_pagamento").isNotNull()).select(
        "id",
        "id_conto_corrente",
        F.year("data_pagamento").alias("anno"),
        F.month("data_pagamento").alias("mese"),
        F.when(encoding.is_income() & F.col("pagato"), value).alias("_in"),
        F.when(encoding.is_expense(), value).alias("_out"),
    )
    zero = F.lit(0).cast(DIFF)
    return (
        dedupe(counted, "id")
        .groupBy("id_conto_corrente", "anno", "mese")
        .agg(
            F.coalesce(F.sum("_in"), zero).cast(DIFF).alias("entrate"),
            F.coalesce(F.sum("_out"), zero).cast(DIFF).alias("uscite"),
            F.count(F.lit(1)).alias("n_movimenti"),
        )
        .select(
            "id_conto_corrente", "anno", "mese", "entrate", "uscite",
            (F.col("entrate") - F.col("uscite")).cast(DIFF).alias("netto"),
            "n_movimenti",
        )
    )


# --- jobs over a folder of tables -------------------------------------------

AS_OF = dt.date(2024, 6, 15)
FISCAL_YEAR = 2023


def run_account_balances(
    spark: SparkSession, base: str, fiscal_year: int = FISCAL_YEAR, as_of: dt.date = AS_OF,
    tenant: int | None = None, out: str | None = None,
) -> DataFrame:
    """Balance report written as a table partitioned by tenant, read back."""
    accounts = read_table(spark, base, "conti_correnti")
    movements = read_table(spark, base, "movimenti")
    df = account_balances(accounts, movements, fiscal_year, as_of, tenant)
    return write_and_read(spark, df, out or work_path(spark, "account_balances"), ["id_ass"])


def run_account_validation(
    spark: SparkSession, base: str, fiscal_year: int = FISCAL_YEAR, as_of: dt.date = AS_OF,
    quarantine: str | None = None,
) -> DataFrame:
    """Tag every account; invalid ones are also written, with their reason, to a quarantine table."""
    accounts = read_table(spark, base, "conti_correnti")
    tagged = validate_accounts(accounts, fiscal_year, as_of)
    bad = accounts.join(tagged.filter(~F.col("valid")).select("id", "err"), "id")
    bad.write.mode("errorifexists").parquet(quarantine or work_path(spark, "account_quarantine"))
    return tagged


def run_account_balances_all_years(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    accounts = read_table(spark, base, "conti_correnti")
    movements = read_table(spark, base, "movimenti")
    return account_balances_all_years(accounts, movements, as_of)


def run_tenant_balance_totals(
    spark: SparkSession, base: str, fiscal_year: int = FISCAL_YEAR, as_of: dt.date = AS_OF
) -> DataFrame:
    accounts = read_table(spark, base, "conti_correnti")
    movements = read_table(spark, base, "movimenti")
    return tenant_balance_totals(account_balances(accounts, movements, fiscal_year, as_of))


def run_monthly_account_flows(spark: SparkSession, base: str) -> DataFrame:
    return monthly_account_flows(read_table(spark, base, "movimenti"))


# --- reference SQL (DuckDB) over the raw tables, for tests ------------------

_ERR_SQL = """CASE WHEN saldo_iniziale IS NULL THEN 'saldo iniz. nullo'
       WHEN data_saldo_iniziale IS NULL THEN 'data saldo iniz. nulla'
       WHEN data_saldo_iniziale > DATE '2024-06-15' THEN 'data saldo iniz. non valida'
       WHEN {fy} < year(data_saldo_iniziale) THEN 'non disp.' END"""

_VALUE_SQL = "coalesce(m.importo, 0) * coalesce(m.quantita, 0)"

ACCOUNT_BALANCES_SQL = f"""
WITH acc AS (SELECT *, {_ERR_SQL.format(fy=2023)} AS _err FROM conti_correnti),
mv AS (SELECT DISTINCT * FROM movimenti),
d AS (
  SELECT a.id, sum(CASE WHEN m.tipo_movimento = 'entrata' AND m.pagato THEN {_VALUE_SQL}
                        WHEN m.tipo_movimento = 'uscita' THEN -({_VALUE_SQL})
                        ELSE 0 END) AS diff
  FROM acc a JOIN mv m ON m.id_conto_corrente = a.id
   AND m.metodo_pagamento = 'conto corrente'
   AND m.data_pagamento BETWEEN a.data_saldo_iniziale AND DATE '2023-12-31'
  WHERE a._err IS NULL GROUP BY a.id)
SELECT a.id, a.id_ass, a.nome_banca, a.numero_conto, a.iban, a.virtuale, a.saldo_iniziale,
       a.data_saldo_iniziale, a.agenzia, a.created_at, a._err,
       CAST(CASE WHEN a._err IS NULL THEN coalesce(d.diff, 0) END AS DECIMAL(38,5)) AS _diff,
       CAST(CASE WHEN a._err IS NULL THEN a.saldo_iniziale + coalesce(d.diff, 0) END AS DECIMAL(38,5)) AS _saldo
FROM acc a LEFT JOIN d ON d.id = a.id
"""

ACCOUNT_VALIDATION_SQL = f"""
SELECT id, id_ass, {_ERR_SQL.format(fy=2023)} AS err, ({_ERR_SQL.format(fy=2023)}) IS NULL AS valid
FROM conti_correnti
"""

ACCOUNT_BALANCES_ALL_YEARS_SQL = f"""
WITH years AS (SELECT range::INTEGER AS fiscal_year FROM range(2019, 2025)),
acc AS (SELECT a.*, y.fiscal_year,
               CASE WHEN saldo_iniziale IS NULL THEN 'saldo iniz. nullo'
                    WHEN data_saldo_iniziale IS NULL THEN 'data saldo iniz. nulla'
                    WHEN data_saldo_iniziale > DATE '2024-06-15' THEN 'data saldo iniz. non valida'
                    WHEN y.fiscal_year < year(data_saldo_iniziale) THEN 'non disp.' END AS err,
               CASE WHEN y.fiscal_year >= 2024 THEN DATE '2024-06-15'
                    ELSE make_date(y.fiscal_year, 12, 31) END AS cutoff
        FROM conti_correnti a, years y),
mv AS (SELECT DISTINCT * FROM movimenti),
d AS (
  SELECT a.id, a.fiscal_year,
         sum(CASE WHEN m.tipo_movimento = 'entrata' AND m.pagato THEN {_VALUE_SQL}
                  WHEN m.tipo_movimento = 'uscita' THEN -({_VALUE_SQL}) ELSE 0 END) AS diff
  FROM acc a JOIN mv m ON m.id_conto_corrente = a.id
   AND m.metodo_pagamento = 'conto corrente'
   AND m.data_pagamento BETWEEN a.data_saldo_iniziale AND a.cutoff
  WHERE a.err IS NULL GROUP BY a.id, a.fiscal_year)
SELECT a.id, a.fiscal_year, a.err,
       CAST(CASE WHEN a.err IS NULL THEN coalesce(d.diff, 0) END AS DECIMAL(38,5)) AS diff,
       CAST(CASE WHEN a.err IS NULL THEN a.saldo_iniziale + coalesce(d.diff, 0) END AS DECIMAL(38,5)) AS saldo
FROM acc a LEFT JOIN d ON d.id = a.id AND d.fiscal_year = a.fiscal_year
"""

TENANT_BALANCE_TOTALS_SQL = f"""
WITH b AS ({ACCOUNT_BALANCES_SQL})
SELECT id_ass, count(*)::BIGINT AS n_conti, count(*) FILTER (WHERE _err IS NULL)::BIGINT AS n_validi,
       CAST(coalesce(sum(_saldo) FILTER (WHERE _err IS NULL), 0) AS DECIMAL(38,5)) AS saldo_totale
FROM b GROUP BY id_ass
"""

MONTHLY_ACCOUNT_FLOWS_SQL = f"""
WITH mv AS (SELECT DISTINCT * FROM movimenti
            WHERE metodo_pagamento = 'conto corrente' AND data_pagamento IS NOT NULL),
g AS (
  SELECT id_conto_corrente, year(data_pagamento)::INTEGER AS anno, month(data_pagamento)::INTEGER AS mese,
         coalesce(sum(CASE WHEN tipo_movimento = 'entrata' AND pagato
                           THEN coalesce(importo, 0) * coalesce(quantita, 0) END), 0) AS entrate,
         coalesce(sum(CASE WHEN tipo_movimento = 'uscita'
                           THEN coalesce(importo, 0) * coalesce(quantita, 0) END), 0) AS uscite,
         count(*)::BIGINT AS n_movimenti
  FROM mv m GROUP BY ALL)
SELECT id_conto_corrente, anno, mese, CAST(entrate AS DECIMAL(38,5)) AS entrate,
       CAST(uscite AS DECIMAL(38,5)) AS uscite, CAST(entrate - uscite AS DECIMAL(38,5)) AS netto, n_movimenti
FROM g
"""


# --- daily running balance ---------------------------------------------------

def account_daily_balance(accounts: DataFrame, movements: DataFrame, as_of: dt.date,
                          encoding: MovementEncoding = PLAIN) -> DataFrame:
    """Running balance per account and payment day, from the opening date to ``as_of``.

    Only accounts with an opening balance and an opening date on or before
    ``as_of`` are listed, one row per day with counted movements. The window
    runs over the per-day totals, so an account holds at most one row per day
    in its window partition however many movements it has.
    """
    opening = accounts.filter(
        F.col("saldo_iniziale").isNotNull() & F.col("data_saldo_iniziale").isNotNull()
        & (F.col("data_saldo_iniziale") <= F.lit(as_of))
    ).select(F.col("id").alias("id_conto_corrente"), "saldo_iniziale", F.col("data_saldo_iniziale").alias("_opening"))
    daily = (
        daily_net(movements, encoding, as_of)
        .join(opening, "id_conto_corrente")
        .filter(F.col("data_pagamento") >= F.col("_opening"))
    )
    running = Window.partitionBy("id_conto_corrente").orderBy("data_pagamento").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        F.col("id_conto_corrente").alias("id"),
        F.col("data_pagamento").alias("giorno"),
        F.col("valore").cast(DIFF).alias("movimento_netto"),
        (F.col("saldo_iniziale") + F.sum("valore").over(running)).cast(DIFF).alias("saldo"),
    )


def run_account_daily_balance(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return account_daily_balance(read_table(spark, base, "conti_correnti"), read_table(spark, base, "movimenti"), as_of)


ACCOUNT_DAILY_BALANCE_SQL = f"""
WITH acc AS (SELECT id, saldo_iniziale, data_saldo_iniziale FROM conti_correnti
             WHERE saldo_iniziale IS NOT NULL AND data_saldo_iniziale <= DATE '2024-06-15'),
mv AS (SELECT DISTINCT * FROM movimenti),
d AS (
  SELECT a.id, m.data_pagamento AS giorno, a.saldo_iniziale,
         sum(CASE WHEN m.tipo_movimento = 'entrata' AND m.pagato THEN {_VALUE_SQL}
                  WHEN m.tipo_movimento = 'uscita' THEN -({_VALUE_SQL}) ELSE 0 END) AS netto
  FROM acc a JOIN mv m ON m.id_conto_corrente = a.id AND m.metodo_pagamento = 'conto corrente'
   AND m.data_pagamento BETWEEN a.data_saldo_iniziale AND DATE '2024-06-15'
  GROUP BY 1, 2, 3)
SELECT id, giorno, CAST(netto AS DECIMAL(38,5)) AS movimento_netto,
       CAST(saldo_iniziale + sum(netto) OVER (PARTITION BY id ORDER BY giorno) AS DECIMAL(38,5)) AS saldo
FROM d
"""
