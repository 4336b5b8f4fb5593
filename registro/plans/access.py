"""Effective access of roles to menus and pages.

A page takes its own grant for the role when that grant is not NULL, else its
menu's grant, else false; a menu takes its grant, else false. Menu rows carry
the number of pages in the menu (denied ones included, 0 for an empty menu);
page rows carry a NULL count. Roles are a parameter of the report, expanded
with a generator over each menu and page row, not a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTPUT = ["nome_ruolo", "nome_menu", "nome_pagina", "url_path_pagina", "tipo_elemento", "puo_accedere", "n_pagine"]


def _with_roles(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    return df.select("*", F.explode(F.array(*[F.lit(r) for r in roles])).alias("nome_ruolo"))


def effective_access(
    pages: DataFrame, menus: DataFrame, page_grants: DataFrame, menu_grants: DataFrame, roles: Sequence[str],
) -> DataFrame:
    """One menu row and one row per page for each role, sorted by role, menu, page (NULLs first).

    ``pages``: nome, url_path, nome_menu. ``menus``: nome. ``page_grants``:
    nome_ruolo, nome_pagina, puo_accedere. ``menu_grants``: nome_ruolo,
    nome_menu, puo_accedere.
    """
    mg = menu_grants.select("nome_ruolo", "nome_menu", F.col("puo_accedere").alias("_menu_grant"))
    pg = page_grants.select("nome_ruolo", "nome_pagina", F.col("puo_accedere").alias("_page_grant"))
    page_rows = (
        _with_roles(pages.select(F.col("nome").alias("nome_pagina"), F.col("url_path").alias("url_path_pagina"),
                                 "nome_menu"), roles)
        .join(pg, ["nome_ruolo", "nome_pagina"], "left")
        .join(mg, ["nome_ruolo", "nome_menu"], "left")
        .select(
            "nome_ruolo", "nome_menu", "nome_pagina", "url_path_pagina", F.lit("pagina").alias("tipo_elemento"),
            F.coalesce(F.col("_page_grant"), F.col("_menu_grant"), F.lit(False)).alias("puo_accedere"),
            F.lit(None).cast("int").alias("n_pagine"),
        )
    )
    counts = pages.groupBy(F.col("nome_menu").alias("nome")).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    menu_rows = (
        _with_roles(menus.select("nome").join(counts, "nome", "left"), roles)
        .withColumnRenamed("nome", "nome_menu")
        .join(mg, ["nome_ruolo", "nome_menu"], "left")
        .select(
            "nome_ruolo", "nome_menu", F.lit(None).cast("string").alias("nome_pagina"),
            F.lit(None).cast("string").alias("url_path_pagina"), F.lit("menu").alias("tipo_elemento"),
            F.coalesce(F.col("_menu_grant"), F.lit(False)).alias("puo_accedere"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_pagine"),
        )
    )
    return menu_rows.unionByName(page_rows).select(*OUTPUT).orderBy(
        F.col("nome_ruolo").asc_nulls_first(), F.col("nome_menu").asc_nulls_first(),
        F.col("nome_pagina").asc_nulls_first(),
    )
