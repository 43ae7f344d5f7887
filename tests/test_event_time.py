import datetime as dt

from pyspark.sql import functions as F

from spendcast.functions.event_time import utc_date, utc_hour


def test_utc_buckets_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT TIMESTAMP '2026-03-01 23:45:10.5 UTC' AS ts")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        row = df.select(utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h")).first()
        assert row.d == dt.date(2026, 3, 1) and row.h == dt.datetime(2026, 3, 1, 23, 0)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        hour = df.select(F.unix_micros(utc_hour(F.col("ts"))).alias("u")).first().u
        day = df.select(utc_date(F.col("ts")).alias("d")).first().d
        assert hour == int(dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 10**6
        assert day == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
