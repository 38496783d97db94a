"""Column functions: time parsing, week ends, percents and rounding."""

import datetime as dt

from pyspark.sql import functions as F

from formcast.functions import (parse_game_time, round_probability, truncated_percent,
                                week_end, week_label, zone)


def test_week_end_runs_friday_to_thursday(spark):
    cases = [("2023-01-19 23:59:59", dt.date(2023, 1, 20)),   # Thursday
             ("2023-01-20 00:00:00", dt.date(2023, 1, 27)),   # Friday counts toward the next one
             ("2023-01-21 10:00:00", dt.date(2023, 1, 27)),   # Saturday
             ("2023-12-29 10:00:00", dt.date(2024, 1, 5))]    # across the year end
    df = spark.createDataFrame(cases, "d string, want date")
    got = df.select(week_end(parse_game_time("d")).alias("w"), "want").collect()
    assert all(r.w == r.want for r in got)


def test_parse_game_time_nulls_bad_text_and_ignores_time_zone(spark):
    df = spark.createDataFrame([("2023-03-12 02:30:00",), ("2023-13-01 00:00:00",), ("garbage",),
                                (None,), ("2023-1-05 10:00:00",)], "d string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.t for r in df.select(parse_game_time("d").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == dt.datetime(2023, 3, 12, 2, 30)
    assert got[1:] == [None, None, None, None]


def test_week_label_has_no_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),)], "w date")
    assert df.select(week_label("w")).first()[0] == "01-05"


def test_truncated_percent_and_complement(spark):
    df = spark.createDataFrame([(0.579,), (0.58,), (0.29,)], "p double")
    got = [r[0] for r in df.select(truncated_percent("p")).collect()]
    assert got == [57, 57, 28]
    assert [100 - g for g in got] == [43, 43, 72]
    forest = spark.createDataFrame([(0.334, 0.666)], "p0 double, p1 double")
    r = forest.select(truncated_percent("p1").alias("b"), truncated_percent("p0").alias("r")).first()
    assert (r.b, r.r) == (66, 33)          # the series floors each side
    assert (100 - r.r, r.r) == (67, 33)    # the headline derives blue from red


def test_round_probability_matches_half_even_on_the_product(spark):
    import numpy as np
    values = [i / 1000 for i in range(1001)] + [0.496, 0.495, 0.125]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(round_probability("p")).collect()]
    want = [float(np.rint(v * 100) / 100) for v in values]
    assert got == want


def test_zone_edges(spark):
    df = spark.createDataFrame([(70,), (69,), (31,), (30,)], "pct int")
    assert [r[0] for r in df.select(zone("pct")).collect()] == ["favoured", "close", "close", "underdog"]
