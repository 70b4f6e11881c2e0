"""Session helpers: the shared folder and time-zone independent rendering."""

from __future__ import annotations

import datetime as dt

from pitchcast.functions.coercion import iso_timestamp, utc_iso_text
from pitchcast.session import materialize, run_dir, shared_dir


def test_shared_folder_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))
    df = materialize(spark, spark.range(5), "job", "numbers")
    assert sorted(r.id for r in df.collect()) == [0, 1, 2, 3, 4]


def test_clock_text_and_parsing_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2026-10-04 18:00:03.123456",)], "t string").select(
            iso_timestamp("t").alias("ts"))
        row = df.select(utc_iso_text("ts").alias("text"),
                        df["ts"].cast("long").alias("epoch")).first()
        assert row.text == "2026-10-04T18:00:03.123Z"
        assert row.epoch == int(dt.datetime(2026, 10, 4, 18, 0, 3,
                                            tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
