"""Team records, names and whole-chain reports on small logs that are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from formcast.operators.ratings import team_ratings
from formcast.plans import forecast, studies, teams, training
from formcast.sources.extracts import read_extracts
from formcast.sources.match_log import read_match_log, read_match_log_csv
from tests.conftest import data_dir, make_log


def game(gameid, day, blue, red, blue_won, ids=(None, None)):
    sides = (("Blue", 100, blue, blue_won, ids[0]), ("Red", 200, red, not blue_won, ids[1]))
    return [{"gameid": gameid, "participantid": number, "side": side, "teamname": team, "teamid": team_id,
             "date": f"2023-01-{day:02d} 12:00:00", "result": int(won)} for side, number, team, won, team_id in sides]


def stored(spark, path, games):
    rows = [row for rows in games for row in rows]
    ids = spark.createDataFrame([(r["gameid"], r["participantid"], r["teamid"]) for r in rows],
                                "gameid string, participantid int, teamid string")
    make_log(spark, rows).join(ids, ["gameid", "participantid"]).write.parquet(f"{path}/match_log.parquet")


def test_record_counts_each_side_and_ignores_unnamed_teams(spark, tmp_path):
    stored(spark, tmp_path, [game("g1", 1, "A", "B", True), game("g2", 2, "B", "A", True),
                             game("g3", 3, "B", "A", False), game("g4", 4, "A", None, True), game("g5", 5, "A", "A", True)])
    spark.read.parquet(f"{tmp_path}/match_log.parquet").where("gameid = 'g1'") \
        .write.mode("append").parquet(f"{tmp_path}/match_log.parquet")
    rows = [tuple(r) for r in teams.head_to_head_record(spark, str(tmp_path)).collect()]
    assert rows == [("A", "B", 3, 1, 0, 1, 1, "g3", "2023-01-03 12:00:00", "B", "A")]


def test_names_are_found_loosely_and_followed_over_renames(spark, tmp_path):
    stored(spark, tmp_path, [game("g1", 1, "Old Name", "Rival", True, ("t1", None)),
                             game("g2", 2, "New Name", "Rival", True, ("t1", None))])
    asked = [(1, " old  NAME ", "Rival"), (2, "Nobody", None), (3, "Old Name", "rival")]
    spark.createDataFrame(asked, "request_id long, blue string, red string").write.parquet(f"{tmp_path}/matchups.parquet")
    found = {(r.request_id, r.side): (r.found, r.match, r.current)
             for r in teams.resolve_requested_teams(spark, str(tmp_path)).collect()}
    assert found == {
        (1, "Blue"): ("Old Name", "loose", "New Name"), (1, "Red"): ("Rival", "exact", "Rival"),
        (2, "Blue"): (None, "none", None), (2, "Red"): (None, "none", None),
        (3, "Blue"): ("Old Name", "exact", "New Name"), (3, "Red"): ("Rival", "loose", "Rival")}


def test_cleaning_counts_ignore_repeats(spark):
    rows = [r for g in (game("g1", 1, "A", "B", True), game("g1", 1, "A", "B", True), game("g2", 2, "A", None, True)) for r in g]
    rows.append({"gameid": "g1", "participantid": 1, "position": "mid", "side": "Blue", "teamname": "A", "date": "2023-01-01 12:00:00"})
    assert tuple(training.cleaning_counts(make_log(spark, rows)).first()) == (7, 5, 4, 3)


def test_accuracy_report(spark):
    scored = spark.createDataFrame([(1, 0.9, 0.4, 0.6), (1, 0.6, 0.7, 0.3), (1, 0.5, 0.8, 0.2), (0, 0.1, 0.1, 0.9)],
                                   "result int, seq_p double, rf_p1 double, rf_p0 double")
    rows = {r.model: tuple(r)[1:] for r in studies.accuracy_report(scored).collect()}
    assert rows == {"sequential": (4, 0.75, 0.75), "random_forest": (4, 0.75, 0.75)}
    assert {tuple(r)[1:] for r in studies.accuracy_report(scored.limit(0)).collect()} == {(0, None, None)}


def test_csv_log_keeps_every_value(spark, tmp_path):
    path = str(tmp_path / "log")
    log = make_log(spark, game("g1", 1, 'A, "the\nbest" ', "NA", True) + game("g2", 2, "Ünï 队", None, False)) \
        .withColumn("gspd", F.when(F.col("gameid") == "g1", F.lit(0.1) + F.lit(0.2)))
    shuffled = log.select(*reversed(log.columns)).withColumnRenamed("team_kpm", "team kpm")
    shuffled.write.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_match_log_csv(spark, path, exact=True).select(log.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, log.collect()))


def test_one_pair_from_one_extract_gets_its_row_of_all_pairs(spark):
    folder = data_dir("sf0.01")
    last = read_extracts(spark, folder).agg(F.max("extract_date")).first()[0]
    everyone = {(r.blue, r.red): r for r in forecast.forecast_by_extract(spark, folder, last).collect()}
    (blue, red), row = sorted(everyone.items())[0]
    assert forecast.forecast_by_extract(spark, folder, last, (blue, red)).collect() == [row]
    # A week ends on the Friday after its last game, and that game is older than the extract.
    assert all((r.week_end - last).days <= 6 and r.extract_date == last for r in everyone.values())


def test_ratings_solve_their_equations(spark):
    """Made-up results. Each team's wins less those expected give its rating, and the same holds for playing Blue."""
    rows = [("A", "B", True)] * 5 + [("B", "A", True)] * 3 + [("C", "A", False), ("B", "C", True), ("É", "A", True), ("A", "C", False)]
    got = {r.teamname: r for r in team_ratings(spark.createDataFrame(rows, "blue string, red string, blue_won boolean")).collect()}
    advantage = got["A"].blue_advantage
    expected = {team: 0.0 for team in got}
    for blue, red, _ in rows:
        p = 1 / (1 + math.exp(-(got[blue].rating - got[red].rating + advantage)))
        expected[blue], expected[red] = expected[blue] + p, expected[red] + 1 - p
    for team, r in got.items():
        wins = sum((blue if won else red) == team for blue, red, won in rows)
        assert (r.games, r.wins) == (sum(team in row[:2] for row in rows), wins)
        assert r.expected_wins == pytest.approx(expected[team]) and r.rating == pytest.approx(wins - expected[team], abs=1e-7)
    chances = [1 / (1 + math.exp(-(got[b].rating - got[r].rating + advantage))) for b, r, _ in rows]
    assert advantage == pytest.approx(sum(won - p for (_, _, won), p in zip(rows, chances)), abs=1e-7)
    assert team_ratings(spark.createDataFrame([], "blue string, red string, blue_won boolean")).count() == 0
