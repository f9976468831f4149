import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.dates import matched_layout, parse_mixed_dates, zone_labels, zoned_wall_text, epoch_seconds_to_wall
from tidemark.operators.bars import in_market_hours


def test_date_cascade_hand_cases(spark):
    cases = [
        ("3/4/2025 9:05", dt.datetime(2025, 3, 4, 9, 5)),
        ("3/4/2025", dt.datetime(2025, 3, 4)),
        ("3/4/2025 09:05:00", dt.datetime(2025, 4, 3, 9, 5)),
        ("25/4/2025 16:00:00", dt.datetime(2025, 4, 25, 16)),
        ("03-04-2025", dt.datetime(2025, 4, 3)),
        ("25-04-2025 10:30:00", dt.datetime(2025, 4, 25, 10, 30)),
        ("25/4/2025 9:05", None),
        ("2/30/2025", None),
        (" 3/4/2025", None),
        ("2025-03-04", None),
        ("3/4/25", None),
        ("3/4/2025 24:00", None),
        ("3/4/2025 10:00:60", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_mixed_dates(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_layout_numbers(spark):
    df = spark.createDataFrame([("3/4/2025 9:05",), ("3/4/2025",), ("3/4/2025 09:05:00",), ("03-04-2025",), ("25-04-2025 10:30:00",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(matched_layout(F.col("t"))).collect()] == [1, 2, 3, 4, 5, 0, 0]


def test_market_hours_bounds(spark):
    times = [dt.datetime(2025, 1, 2, 9, 15), dt.datetime(2025, 1, 2, 9, 30), dt.datetime(2025, 1, 2, 16), dt.datetime(2025, 1, 2, 16, 0, 0, 500000), dt.datetime(2025, 1, 2, 16, 15)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    kept = [r[0] for r in df.where(in_market_hours(F.col("ts"))).orderBy("ts").collect()]
    assert kept == [dt.datetime(2025, 1, 2, 9, 30), dt.datetime(2025, 1, 2, 16)]


def test_clock_change_labels(spark):
    df = spark.createDataFrame([(1762061400,), (1762065000,)], "e bigint")
    got = [r[0] for r in df.select(zoned_wall_text(epoch_seconds_to_wall(F.col("e")), "America/New_York")).collect()]
    assert got == ["2025-11-02 01:30:00 EDT", "2025-11-02 01:30:00 EST"]


def test_zone_labels_cover_both_offsets():
    labels = zone_labels("America/New_York", 2024, 2025)
    assert labels == {-18000: "EST", -14400: "EDT"}


def test_wall_time_does_not_follow_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("3/9/2025 2:30",)], "t string")
        assert df.select(parse_mixed_dates(F.col("t"))).first()[0] == dt.datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
