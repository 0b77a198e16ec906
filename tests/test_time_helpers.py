"""Time helpers give the same instants under any session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from fraudlens.session import epoch_ms, truncate_ts, ts_lit, utc_day, utc_hour_ts


def test_epoch_ms_reads_text_as_utc():
    assert epoch_ms("2026-06-01 00:00:00") == 1_780_272_000_000
    assert epoch_ms(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)) == 1_780_272_000_000
    assert epoch_ms(5) == 5


def test_helpers_ignore_session_time_zone(spark):
    ms = 1_780_275_599_999  # 2026-06-01 00:59:59.999 UTC
    df = spark.range(1).select(F.lit(ms).alias("ms"))
    results = []
    for zone in ["UTC", "Asia/Kolkata", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = df.select(
            F.unix_millis(ts_lit("2026-06-01 00:00:00")).alias("lit"),
            utc_day(F.col("ms")).alias("day"),
            F.unix_millis(utc_hour_ts(F.col("ms"))).alias("hour"),
            F.unix_millis(truncate_ts(F.timestamp_millis(F.col("ms")), 60_000)).alias("minute")).collect()[0]
        results.append(tuple(row))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(set(results)) == 1
    lit, day, hour, minute = results[0]
    assert lit == 1_780_272_000_000 and day == dt.date(2026, 6, 1)
    assert hour == 1_780_272_000_000 and minute == 1_780_275_540_000
