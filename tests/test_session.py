"""Session helpers: the shared work folder and UTC calendar dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from homeledger.session import day_start_micros, fresh_path, shared_root, utc_date


def test_work_folders_live_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_utc_dates_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        # 23:30 UTC is already the next day in Tokyo.
        df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        row = df.select(utc_date(F.col("ts")).alias("utc"), F.to_date("ts").alias("local")).first()
        assert row.utc == dt.date(2026, 3, 2) and row.local == dt.date(2026, 3, 3)
        start = spark.createDataFrame([(dt.date(1970, 1, 2),)], "d date").select(day_start_micros(F.col("d"))).first()[0]
        assert start == 86_400_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
