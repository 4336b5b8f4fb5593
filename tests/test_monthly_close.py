import pytest
from pyspark.sql import functions as F

from registro.plans import monthly_close


def test_refused_data_is_recorded_and_other_errors_stop_the_close(spark, scratch, monkeypatch):
    good = spark.range(3)
    refusing = spark.range(1).select(F.raise_error(F.lit("client 7 has two invoice rows")).cast("long").alias("x"))
    monkeypatch.setattr(monthly_close, "month_end_reports", lambda *_: {"good": good, "refusing": refusing, "last": good})
    rows = {r.report: (r.righe, r.errore) for r in monthly_close.monthly_close(spark, {}, [], 2024, 5, scratch).collect()}
    assert rows == {"good": (3, None), "refusing": (None, "client 7 has two invoice rows"), "last": (3, None)}
    with pytest.raises(Exception, match="(?i)exist"):  # the folders are taken now
        monthly_close.monthly_close(spark, {}, [], 2024, 5, scratch)
