"""Log validation and matchup-request checks on small made-up logs."""

import os

from formcast.plans import lookup, weekly
from tests.conftest import make_log, team_series


def test_each_validation_rule(spark):
    good = [{"gameid": "G1", "participantid": 100, "side": "Blue", "teamname": "A",
             "date": "2023-01-01 10:00:00"},
            {"gameid": "G1", "participantid": 200, "side": "Red", "teamname": "B",
             "date": "2023-01-01 10:00:00"}]
    # Made-up faults: a repeated row, a game with one team row, a team row without a name,
    # a player row with a date that does not parse.
    rows = good + [good[0],
                   {"gameid": "G2", "participantid": 100, "side": "Blue", "teamname": "A",
                    "date": "2023-01-02 10:00:00"},
                   {"gameid": "G3", "participantid": 100, "side": "Blue", "teamname": None,
                    "date": "2023-01-03 10:00:00"},
                   {"gameid": "G3", "participantid": 200, "side": "Red", "teamname": "B",
                    "date": "2023-01-03 10:00:00", "gspd": None},
                   {"gameid": "G3", "participantid": 1, "side": "Blue", "position": "top",
                    "teamname": "A", "date": "03/01/2023"}]
    got = {(r.gameid, r.participantid, r.rule): r.copies
           for r in lookup.validation_findings(make_log(spark, rows)).collect()}
    assert got == {("G1", 100, "repeated_row"): 2,
                   ("G2", 100, "one_sided_game"): 1,
                   ("G3", 100, "incomplete_team_row"): 1,
                   ("G3", 200, "incomplete_team_row"): 1,
                   ("G3", 1, "bad_date"): 1}


def test_each_request_status(spark, tmp_path):
    # Two made-up teams with form in the same weeks, and a third that never shares one.
    rows = team_series("A", range(12), side="Blue") + team_series("B", range(12), side="Red")
    rows += [dict(r, date=r["date"].replace("2023-01", "2023-06"))
             for r in team_series("C", range(12), side="Blue")]
    folder = tmp_path / "tables"
    os.makedirs(folder)
    make_log(spark, rows).write.parquet(str(folder / "match_log.parquet"))
    requests = [(1, "A", "B"), (2, "A", None), (3, "A", "A"), (4, "A", "Z"), (5, "A", "C"),
                (6, " A", "B")]
    spark.createDataFrame(requests, "request_id long, blue string, red string") \
        .write.parquet(str(folder / "matchups.parquet"))
    got = {r.request_id: (r.status, r.shared_weeks)
           for r in weekly.matchup_request_check(spark, str(folder)).collect()}
    assert got[1][0] == "ok" and got[1][1] > 0
    assert got[2] == ("missing_team", 0)
    assert got[3][0] == "same_team" and got[3][1] > 0
    assert got[4] == ("unknown_team", 0)
    assert got[5] == ("no_shared_week", 0)
    assert got[6] == ("unknown_team", 0)       # names are compared exactly as stored


def test_latest_score_rules(spark):
    import datetime as dt
    from formcast.plans.scores import latest_game_scores_of
    log = make_log(spark, [
        {"gameid": "G1", "participantid": 100, "side": "Blue", "teamname": "A", "result": 1,
         "date": "2023-01-01 10:00:00"},
        {"gameid": "G1", "participantid": 200, "side": "Red", "teamname": "B", "result": 0,
         "date": "2023-01-01 10:00:00"},
        {"gameid": "G2", "participantid": 200, "side": "Red", "teamname": "B", "result": 1,
         "date": "2023-01-02 10:00:00"}])
    t = dt.datetime(2023, 1, 1, 8, 0)
    # Made-up scores: a re-score, a later null, a tie broken by id, a game without a Blue row,
    # and a game that is in no log.
    scores = spark.createDataFrame([
        (1, "G1", "sequential", 0.40, t),
        (2, "G1", "sequential", 0.70, t + dt.timedelta(hours=1)),
        (3, "G1", "sequential", None, t + dt.timedelta(hours=2)),
        (4, "G1", "random_forest", 0.20, t),
        (5, "G1", "random_forest", 0.60, t),
        (6, "G2", "sequential", 0.90, t),
        (7, "G9", "sequential", 0.90, t)],
        "score_id long, gameid string, model string, p_blue double, scored_at timestamp_ntz")
    got = {(r.gameid, r.model): (r.score_id, r.result, r.prediction)
           for r in latest_game_scores_of(scores, log).collect()}
    assert got == {("G1", "sequential"): (2, 1, 1), ("G1", "random_forest"): (5, 1, 1)}
