"""Snapshot archive: one partition per extract date, replaced one date at a time."""

import datetime as dt

from pyspark.sql import functions as F

from formcast.functions.time import parse_game_time
from formcast.operators.pairing import distinct_matchups
from formcast.plans import extracts
from formcast.plans.forecast import form_by_extract
from formcast.plans.weekly import requested_form
from formcast.sources import extracts as ext
from formcast.sources.extracts import read_extracts
from formcast.sources.match_log import read_match_log
from formcast.sources.tables import read_table
from tests.conftest import data_dir


def test_reingest_replaces_only_that_date(spark, tmp_path):
    folder = data_dir("sf0.01")
    archive = str(tmp_path / "snapshots")
    all_rows = read_extracts(spark, folder)
    extracts.archive_snapshots(all_rows, archive)
    dates = sorted(r[0] for r in all_rows.select("extract_date").distinct().collect())
    first, second = dates[0], dates[1]
    before = extracts.snapshot_report(spark.read.parquet(archive)).collect()

    # Re-deliver the first date with only its team rows: that snapshot shrinks, the rest stay.
    redelivered = all_rows.where((F.col("extract_date") == F.lit(first)) & (F.col("position") == "team"))
    extracts.archive_snapshots(redelivered, archive)
    after = {r.extract_date: r for r in extracts.snapshot_report(spark.read.parquet(archive)).collect()}
    for r in before:
        if r.extract_date == first:
            assert after[first].rows == after[first].team_rows == r.team_rows
        else:
            assert tuple(after[r.extract_date]) == tuple(r)
    snap = extracts.read_snapshot(spark, archive, second)
    expected = all_rows.where(F.col("extract_date") == F.lit(second))
    assert snap.count() == expected.count()
    assert snap.select(*expected.columns).subtract(expected).count() == 0


def test_one_read_gives_the_form_after_each_extract(spark):
    """The history's answer for each date equals that of a log updated up to it."""
    folder = data_dir("sf0.01")
    log_df, delivered = read_match_log(spark, folder), ext.read_extracts(spark, folder)
    pairs = distinct_matchups(read_table(spark, folder, "matchups"))
    days = ext.extract_dates(delivered)[::3]
    got = form_by_extract(log_df, delivered, days, pairs).cache()
    for day in days:
        known = ext.upsert(log_df, delivered.where(F.col("extract_date") <= F.lit(day)))
        expected = requested_form(known.where(parse_game_time(F.col("date")) < F.lit(day)), pairs)
        own = got.where(F.col("extract_date") == F.lit(day)).select(expected.columns)
        assert own.count() == expected.count() > 0
        near = own.join(expected.withColumnRenamed("last_gameid", "same").select("teamname", "week_end", "same", F.col("gspd_std").alias("near")),
                        ["teamname", "week_end"]).where("same = last_gameid AND abs(near - gspd_std) < 1e-9")
        assert near.count() == own.count()


def test_history_of_one_row(spark):
    """Made-up deliveries: the row is corrected twice, the second time delivered in two copies."""
    log_df = spark.createDataFrame([("g", 1, "a")], "gameid string, participantid int, v string")
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    delivered = spark.createDataFrame([("g", 1, "b", first), ("g", 1, "c", second), ("g", 1, "c", second)],
                                      "gameid string, participantid int, v string, extract_date date")
    days = [dt.date(2023, 12, 31), first, dt.date(2024, 1, 7), second, dt.date(2025, 1, 1)]
    rows = ext.history(log_df, delivered).select("v", F.explode(ext.dates_held(days)).alias("day")).collect()
    assert sorted((r.day, r.v) for r in rows) == list(zip(days, "abbcc"))
