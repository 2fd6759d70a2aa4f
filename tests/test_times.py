"""Event-time parsing, zone-aware hours and dates, and batch labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinepulse.functions import times

# Made-up time texts, including deliberately malformed ones.
CASES = [
    ("2025-05-20T03:16:07.123456", dt.datetime(2025, 5, 20, 3, 16, 7, 123456), 3, 12),
    ("2025-05-20T12:16:07.123456+09:00", dt.datetime(2025, 5, 20, 3, 16, 7, 123456), 3, 12),
    ("2025-05-20T03:16:07", dt.datetime(2025, 5, 20, 3, 16, 7), 3, 12),
    ("2025-05-20T03:16:07Z", dt.datetime(2025, 5, 20, 3, 16, 7), 3, 12),
    ("2025-05-20T03:16:07.5-05:30", dt.datetime(2025, 5, 20, 8, 46, 7, 500000), 8, 17),
    ("x", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    (" 2025-05-20T03:16:07", None, None, None),
    ("2025-05-20T03:16:07.1234567", None, None, None),
    ("2025-02-30T01:00:00", None, None, None),
    ("2025/05/20 03:16:07", None, None, None),
]


@pytest.mark.parametrize("text,instant,hour_utc,hour_seoul", CASES)
def test_parse_and_hours(spark, text, instant, hour_utc, hour_seoul):
    df = spark.createDataFrame([(text,)], "t string")
    ts = times.parse_event_time("t")
    row = df.select(F.date_format(times.wall_time(ts, "UTC"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("utc"),
                    times.event_hour(ts, "UTC").alias("h"), times.event_hour(ts, "Asia/Seoul").alias("hs")).first()
    want = instant.strftime("%Y-%m-%d %H:%M:%S.%f") if instant else None
    assert (row.utc, row.h, row.hs) == (want, hour_utc, hour_seoul)


def test_batch_label_and_snapshot_date(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 19, 16, 0, 0),)], "t timestamp_ntz")
    instant = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("t")).cast("timestamp")
    row = df.select(times.batch_label(instant).alias("label"), times.snapshot_date(instant).alias("date"),
                    times.label_instant(times.batch_label(instant)).alias("back")).first()
    assert (row.label, row.date) == ("2025-05-20_01-00-00", "2025-05-20")
    again = df.select(times.batch_label(times.label_instant(F.lit(row.label))).alias("l")).first().l
    assert again == row.label


def test_hour_start_truncates_to_the_utc_hour(spark):
    df = spark.createDataFrame([("2025-05-20T12:59:59.999999+09:00",)], "t string")
    row = df.select(F.date_format(times.wall_time(times.hour_start(times.parse_event_time("t")), "UTC"),
                                  "yyyy-MM-dd HH:mm:ss").alias("h")).first()
    assert row.h == "2025-05-20 03:00:00"


def test_fields_ignore_the_session_zone_at_a_clock_change(spark):
    # 08:30Z and 09:30Z on 2026-11-01 are both 01:30 in Los Angeles (the autumn clock change).
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-11-01T08:30:00Z",), ("2026-11-01T09:30:00Z",)], "t string")
        ts = times.parse_event_time("t")
        rows = df.select(times.event_hour(ts, "UTC").alias("h"), times.event_hour(ts, "Asia/Seoul").alias("hs"),
                         times.batch_label(ts).alias("label"), times.snapshot_date(ts).alias("d"),
                         times.batch_label(times.label_instant(times.batch_label(ts))).alias("again")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.h, r.hs, r.label, r.d) for r in rows] == [
        (8, 17, "2026-11-01_17-30-00", "2026-11-01"), (9, 18, "2026-11-01_18-30-00", "2026-11-01")]
    assert [r.again for r in rows] == [r.label for r in rows]
