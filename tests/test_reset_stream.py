import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from registro.sources.versions import Part, VersionedTable, newest
from registro.streaming.common import file_stream
from registro.streaming.reports import DAILY_SCHEMA, stream_reset_eligibility

NOW = dt.datetime(2024, 5, 1, 12, 0)


class StateRows(StreamingQueryListener):
    """How many accounts the stream remembered after each micro-batch."""

    def __init__(self):
        self.counts = []

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.counts += [operator.numRowsTotal for operator in event.progress.stateOperators]

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def land(spark, folder, rows):
    """Write invented reset codes as one more file of the stream."""
    codes = spark.createDataFrame(rows, "email string, usato boolean, minutes int")
    at = F.timestamp_micros(F.lit(int(NOW.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**6) - F.col("minutes").cast("long") * 60 * 10**6)
    codes.select("email", "usato", at.alias("created_at")).coalesce(1).write.mode("append").parquet(folder)


def test_late_codes_block_and_every_account_is_judged(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [("late", True, 0), ("old", True, 9000), ("timeless", False, None), ("recent", False, 59), ("expired", False, 61), (None, False, 1)])

    def eligible():
        codes = file_stream(spark, landing, spark.read.parquet(landing).schema)
        return sorted(r.email for r in stream_reset_eligibility(spark, codes, f"{scratch}/job", NOW).collect())

    assert eligible() == ["expired", "late", "old", "timeless"]
    land(spark, landing, [("late", False, 10), ("old", False, 70000), ("expired", True, 5)])  # after newer codes, and after a restart
    assert eligible() == ["expired", "old", "timeless"]


def test_many_batches_keep_one_value_per_account(spark, scratch):
    """One file to a micro-batch: versions merge, state of past accounts goes, and a very late code still blocks."""
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    for n in range(10):
        land(spark, landing, [(f"user{k}", k == 3, 3000 - 300 * n - k) for k in range(4)])

    def eligible():
        codes = spark.readStream.schema(spark.read.parquet(landing).schema).option("maxFilesPerTrigger", 1).parquet(landing)
        return sorted(r.email for r in stream_reset_eligibility(spark, codes, root, NOW).collect())

    assert eligible() == ["user0", "user1", "user2", "user3"]
    first = VersionedTable(spark, f"{root}/codes").live()[0]
    assert first.last >= 9 and spark.read.parquet(f"{first.path}/codici").count() == 4
    remembered = StateRows()
    spark.streams.addListener(remembered)
    land(spark, landing, [("user9", False, -6000)])  # far ahead: the clock passes all others
    land(spark, landing, [("user1", False, 30)])
    assert eligible() == ["user0", "user2", "user3"]
    spark.streams.removeListener(remembered)
    assert remembered.counts and remembered.counts[-1] <= 2


def test_nothing_published_yet_is_an_empty_table(spark, scratch):
    days = VersionedTable(spark, f"{scratch}/none", {"giorni": Part(DAILY_SCHEMA, newest("giorno"))})
    assert days.read("giorni").count() == 0
