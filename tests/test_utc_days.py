"""Calendar days are UTC days whatever the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from linkrank.functions.text import utc_date


def test_utc_date_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        stamps = ["2026-03-01 03:00:00-08:00", "2026-03-01 20:00:00-08:00"]
        df = spark.createDataFrame([(s,) for s in stamps], "s string").select(F.to_timestamp("s").alias("ts"))
        rows = df.select(utc_date("ts").alias("utc"), F.to_date("ts").alias("local")).orderBy("utc").collect()
        # 20:00 in Los Angeles is 04:00 UTC on the next day.
        assert [r.utc for r in rows] == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
        assert [r.local for r in rows] == [dt.date(2026, 3, 1), dt.date(2026, 3, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
