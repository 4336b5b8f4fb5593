"""Streaming versions of the funnel, confirmation, reset and listing reports.

Aggregating jobs keep one row per day or client-month in state
(the state follows the size of those dimensions, not the number of records)
and publish the keys that each micro-batch changed. The report itself is then a
small batch computation over what has been published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from registro.functions import instant
from registro.plans.activity import MONTH_KEY
from registro.plans.appointments import COUNTERS, daily_counters, funnel_from_daily
from registro.plans.confirmations import ATTENDANCE, INVOICE, PAYMENT
from registro.plans.listings import extract_listings
from registro.sources.schemas import APPUNTAMENTI, CONFERME, LISTING_PAGES
from registro.sources.versions import Part, VersionedTable, combined, newest
from registro.streaming.common import file_stream, run_available, use_rocksdb_state, version_sink

DAILY_SCHEMA = T.StructType(
    [T.StructField("giorno", T.DateType())]
    + [T.StructField(n, T.LongType()) for n in [*COUNTERS, "_b", "_a"]]
)


def stream_appointment_funnel(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> DataFrame:
    """Consume the appointment files landed so far; return the funnel over everything seen.

    Records may arrive in any order: the daily counters are kept in state, and
    the calendar is re-derived from their bounds, so periods added as the
    range grows count every record seen.
    """
    daily = daily_counters(file_stream(spark, landing, APPUNTAMENTI, max_files))
    days = VersionedTable(spark, f"{root}/daily", {"giorni": Part(DAILY_SCHEMA, newest("giorno"))})
    run_available(daily.writeStream.outputMode("update").foreachBatch(version_sink(days, "giorni")),
                  f"{root}/checkpoint", "appointment_funnel")
    funnel = funnel_from_daily(days.read("giorni"))
    return funnel.select("data_inizio", "data_fine", "livello_dettaglio",
                         *[f"tot_appt_{n}" for n in COUNTERS], "etichetta")


FLAGS = {"pagamento": PAYMENT, "presenza": ATTENDANCE, "fattura": INVOICE}
FLAGS_SCHEMA = T.StructType(
    [T.StructField("id_committente", T.LongType()), T.StructField("anno", T.IntegerType()),
     T.StructField("mese", T.IntegerType())] + [T.StructField(n, T.BooleanType()) for n in FLAGS]
)


def stream_month_confirmations(spark: SparkSession, landing: str, root: str,
                               max_files: int | None = None) -> DataFrame:
    """Consume the confirmation files landed so far; return whole-month flags for every key seen.

    Flags are kept per client-month in state; each micro-batch publishes only
    the client-months it changed, so late rows update their own month.
    """
    rows = file_stream(spark, landing, CONFERME, max_files)
    whole = F.col("progressivo_nel_mese") == -1
    flags = rows.groupBy(*MONTH_KEY).agg(
        *[F.bool_or(whole & (F.col("conferma") == F.lit(kind))).alias(n) for n, kind in FLAGS.items()]
    )
    months = VersionedTable(spark, f"{root}/flags", {"mesi": Part(FLAGS_SCHEMA, newest(*MONTH_KEY))})
    run_available(flags.writeStream.outputMode("update").foreachBatch(version_sink(months, "mesi")),
                  f"{root}/checkpoint", "month_confirmations")
    return months.read("mesi").select(*MONTH_KEY, *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in FLAGS])


CODES_SCHEMA = T.StructType([T.StructField("email", T.StringType()), T.StructField("ultimo", T.LongType())])


def _newest_unused(window: dt.timedelta):
    """Per account and micro-batch: emit the time of its newest unused code, unless that is known already.

    State holds what was last emitted and when the account may be forgotten: once its newest code
    is older than ``window`` in event time. Codes come without a watermark time (``clock``), as
    Spark would drop late ones.
    """
    keep = int(window.total_seconds() * 1000)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        times = pd.concat([f.loc[f["clock"].isna(), "unused"] for f in frames])
        if times.empty:
            return
        known = state.get[0] if state.exists else None
        latest = int(times.max()) if times.notna().any() else None
        if not state.exists or (latest is not None and (known is None or latest > known)):
            yield pd.DataFrame({"email": [key[0]], "ultimo": pd.array([latest], dtype="Int64")})
            known = latest
        state.update((known,))
        state.setTimeoutTimestamp(max((known or 0) // 1000 + keep, state.getCurrentWatermarkMs() + 1))

    return update


def stream_reset_eligibility(spark: SparkSession, codes: DataFrame, root: str, now: dt.datetime,
                             window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Track a stream of reset codes (email, usato, created_at); return accounts eligible at ``now``.

    Of each account, only the time of its newest unused code matters. The stream remembers it
    for accounts with codes from the last ``window`` of event time and publishes it when it
    changes; the published table keeps the latest time of each account for good. So codes
    may arrive in any order and however late, and accounts whose codes are all used or have no
    time are eligible.
    """
    use_rocksdb_state(spark)
    table = VersionedTable(spark, f"{root}/codes", {"codici": Part(CODES_SCHEMA, combined("email", by=F.max))})
    unused = F.when(F.col("usato") == F.lit(False), F.unix_micros("created_at"))
    # Each code comes twice: once to be judged, and once to move the stream's clock.
    rows = codes.filter(F.col("email").isNotNull()).select("email", unused.alias("unused"), F.explode(
        F.array(F.lit(None).cast("timestamp"), F.col("created_at"))).alias("clock"))
    latest = rows.withWatermark("clock", "0 seconds").groupBy("email").applyInPandasWithState(
        _newest_unused(window), CODES_SCHEMA, "ultimo long", "update", GroupStateTimeout.EventTimeTimeout)
    run_available(latest.writeStream.outputMode("update").foreachBatch(version_sink(table, "codici")), f"{root}/checkpoint", "reset_eligibility")
    last = F.timestamp_micros("ultimo")
    return table.read("codici").filter(last.isNull() | (last < instant(now - window))).select("email")


def stream_listing_extraction(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> DataFrame:
    """Extract listings from the page files landed so far and append them to a table, once per page row."""
    pages = file_stream(spark, landing, LISTING_PAGES, max_files)
    records = extract_listings(pages)
    run_available(records.writeStream.format("parquet").outputMode("append").option("path", f"{root}/records"),
                  f"{root}/checkpoint", "listing_extraction")
    return spark.read.schema(records.schema).parquet(f"{root}/records")

