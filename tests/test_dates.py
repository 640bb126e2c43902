"""UTC month of epoch seconds, whatever the session time zone."""

import datetime as dt

import pytest

from reelstats.functions.dates import month_of_epoch, utc_date, with_month

# Edge times: zero, negative, the first second of a month, the last second of a month, and null.
CASES = [
    (0, dt.date(1970, 1, 1), dt.date(1970, 1, 1)),
    (-1, dt.date(1969, 12, 31), dt.date(1969, 12, 1)),
    (-86400, dt.date(1969, 12, 31), dt.date(1969, 12, 1)),
    (1517443200, dt.date(2018, 2, 1), dt.date(2018, 2, 1)),  # 2018-02-01 00:00:00 UTC
    (1517443199, dt.date(2018, 1, 31), dt.date(2018, 1, 1)),  # 2018-01-31 23:59:59 UTC
    (1735689599, dt.date(2024, 12, 31), dt.date(2024, 12, 1)),
    (None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_month_ignores_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "timestamp bigint")
        got = df.select("timestamp", utc_date("timestamp").alias("d"), month_of_epoch("timestamp").alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r["timestamp"], r["d"], r["m"]) for r in got] == CASES


def test_with_month_appends_last_and_keeps_columns(spark):
    df = spark.createDataFrame([(1, 2, 3.5, 0)], "userId bigint, movieId bigint, rating double, timestamp bigint")
    out = with_month(df)
    assert out.columns == ["userId", "movieId", "rating", "timestamp", "date_part"]
    assert dict(out.dtypes)["date_part"] == "date"
    assert out.first()["date_part"] == dt.date(1970, 1, 1)
