"""Reports state UTC times whatever the session's time zone is."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indicalake.operators.events import daily_volume_check
from indicalake.operators.quality import as_text


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_days_and_times_are_utc(spark, zone):
    times = spark.createDataFrame([("2025-03-01T00:30:00Z",), ("2025-03-01T23:30:00.000001Z",), ("2025-03-03T12:00:00Z",)],
                                  "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        arrivals = times.select(F.col("t").cast("timestamp").alias("chegada"))
        days = [(r.dia, r.eventos) for r in daily_volume_check(arrivals).orderBy("dia").collect()]
        texts = [r[0] for r in arrivals.select(as_text(F.col("chegada"), "timestamp").alias("x")).orderBy("x").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [(dt.date(2025, 3, 1), 2), (dt.date(2025, 3, 2), 0), (dt.date(2025, 3, 3), 1)]
    assert texts == ["2025-03-01T00:30:00.000000Z", "2025-03-01T23:30:00.000001Z", "2025-03-03T12:00:00.000000Z"]
