import datetime as dt

from registro.functions import instant, utc_date, utc_text
from registro.operators.filters import period_start
from registro.session import checkpoint_dir, cluster_conf, work_path


def test_cluster_conf_scales_with_input():
    small = cluster_conf(10 << 30, 64)
    large = cluster_conf(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 3 * 64
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.coalescePartitions.parallelismFirst"] == "false"


def test_period_starts():
    now = dt.datetime(2024, 12, 31, 12, 30)  # a Tuesday
    assert period_start(now, "day") == dt.datetime(2024, 12, 31)
    assert period_start(now, "week") == dt.datetime(2024, 12, 30)
    assert period_start(now, "month") == dt.datetime(2024, 12, 1)
    assert period_start(now, "year") == dt.datetime(2024, 1, 1)


def test_utc_helpers(spark):
    row = spark.range(1).select(
        utc_date(instant(dt.datetime(2024, 3, 31, 23, 30))).alias("d"),
        utc_text(instant(dt.datetime(2024, 3, 1, 10, 0, 0, 120000)), "UTC").alias("t"),
        utc_text(instant(dt.datetime(2024, 3, 1, 10, 0, 0)), "UTC").alias("u"),
        (instant(dt.datetime(2024, 1, 1, tzinfo=dt.timezone(dt.timedelta(hours=1))))
         == instant(dt.datetime(2023, 12, 31, 23))).alias("same"),
    ).first()
    assert row["d"] == dt.date(2024, 3, 31)
    assert row["t"] == "2024-03-01 10:00:00.12" and row["u"] == "2024-03-01 10:00:00"
    assert row["same"] is True


def test_work_paths_are_fresh_and_below_the_checkpoint_folder(spark):
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(checkpoint_dir(spark))
