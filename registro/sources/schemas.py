"""Declared schemas of the raw tables, and the columns each promises to fill.

Money is decimal(18,2), quantities decimal(12,3), instants UTC timestamps.
Flags stored as 0/1 stay integers; true booleans stay booleans, so no
comparison ever mixes the two.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(12, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, B, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType(), T.TimestampType()

CONTI_CORRENTI = _schema(
    ("id", L), ("id_ass", L), ("nome_banca", S), ("numero_conto", S), ("iban", S),
    ("virtuale", B), ("saldo_iniziale", MONEY), ("data_saldo_iniziale", D), ("agenzia", S),
    ("created_at", TS),
)
MOVIMENTI = _schema(
    ("id", L), ("id_conto_corrente", L), ("tipo_movimento", S), ("metodo_pagamento", S),
    ("pagato", B), ("importo", MONEY), ("quantita", QUANTITY), ("data_pagamento", D),
    ("descrizione", S), ("created_at", TS),
)
CONTRACTS = _schema(
    ("id", L), ("ragione_sociale_appaltante", S), ("commerciale", S),
    ("provincia_sede_legale_appaltante", S), ("legale_rappresentante_appaltante", S),
    ("telefono_referente", S), ("email_referente", S), ("created_at", TS),
)
EMPLOYEE = _schema(
    ("id", L), ("id_committente", L), ("inizio_contratto", D), ("fine_contratto", D),
    ("nome_dipendente", S), ("cognome_dipendente", S), ("iban", S),
)
FATTURE_MENSILI = _schema(
    ("id_committente", L), ("anno", I), ("mese", I), ("totale_gestione", MONEY),
    ("totale_iva", MONEY), ("totale_stipendio", MONEY),
)
CONFERME_MENSILI = _schema(
    ("id_committente", L), ("anno", I), ("mese", I), ("fattura", I), ("pagamento", I),
)
CONFERME = _schema(
    ("id_committente", L), ("anno", I), ("mese", I), ("conferma", S),
    ("progressivo_nel_mese", I), ("created_at", TS),
)
RECUPERO_CREDITI = _schema(
    ("id_committente", L), ("anno", I), ("mese", I), ("esito", S), ("note", S),
)
PAGHE = _schema(
    ("id_dipendente", L), ("anno", I), ("mese", I), ("numero_in_cartella", I),
    ("stipendio_effettivo", MONEY), ("valore_malattia", MONEY), ("id_societa_fatturato", L),
)
APPUNTAMENTI = _schema(
    ("id", L), ("data_presa_appt", D), ("data_appt", TS), ("esito", S), ("commerciale", S),
)
LISTING_PAGES = _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))
PROVINCE = _schema(("sigla", S), ("regione", S), ("macroregione", S))

# Other tables the library reads with a declared schema.
REGION = _schema(("r_regionkey", I), ("r_name", S))
NATION = _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I))
ORDERS = _schema(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", T.DoubleType()),
    ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", S),
)
EVENTS = _schema(
    ("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L), ("event_type", S),
    ("value", T.DoubleType()), ("props", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "conti_correnti": CONTI_CORRENTI,
    "movimenti": MOVIMENTI,
    "contracts": CONTRACTS,
    "employee": EMPLOYEE,
    "fatture_mensili": FATTURE_MENSILI,
    "conferme_mensili": CONFERME_MENSILI,
    "conferme": CONFERME,
    "recupero_crediti": RECUPERO_CREDITI,
    "paghe": PAGHE,
    "appuntamenti": APPUNTAMENTI,
    "listing_pages": LISTING_PAGES,
    "province": PROVINCE,
    "region": REGION,
    "nation": NATION,
    "orders": ORDERS,
    "events": EVENTS,
}

# The back-office tables, in the order reports and checks list them.
RAW_TABLES = (
    "conti_correnti", "movimenti", "contracts", "employee", "fatture_mensili",
    "conferme_mensili", "conferme", "recupero_crediti", "paghe", "appuntamenti",
    "listing_pages", "province",
)

# Columns each table promises never to leave NULL.
FILLED: dict[str, tuple[str, ...]] = {
    "conti_correnti": ("id",),
    "movimenti": ("id",),
    "contracts": ("id",),
    "employee": ("id",),
    "fatture_mensili": ("anno", "id_committente", "mese"),
    "conferme_mensili": ("anno", "id_committente", "mese"),
    "conferme": ("anno", "id_committente", "mese"),
    "recupero_crediti": ("anno", "id_committente", "mese"),
    "paghe": ("anno", "id_dipendente", "mese"),
    "appuntamenti": ("id",),
    "listing_pages": ("page_id",),
    "province": ("macroregione", "regione"),
}
