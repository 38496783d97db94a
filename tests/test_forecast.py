"""Matchup forecasts: keys fixed by the form tables, percents by the saved models."""

import os

import pytest

from formcast.plans import forecast, weekly
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def series(spark):
    folder = data_dir("sf0.01")
    return folder, forecast.win_probability_series(spark, folder).collect()


def test_series_keys_and_percent_laws(spark, series):
    folder, rows = series
    keys = sorted({(r.blue, r.red, r.week_end) for r in rows})
    expected = sorted(tuple(r) for r in duck(folder).execute(
        f"SELECT blue, red, week_end FROM ({weekly.MATCHUP_FEATURES_SQL})").fetchall())
    assert keys == expected
    by = {}
    for r in rows:
        by.setdefault((r.blue, r.red, r.week_end, r.model), {})[r.side] = r
        assert r.week_label == r.week_end.strftime("%m-%d")
        assert r.zone == ("favoured" if r.win_pct >= 70 else "underdog" if r.win_pct <= 30 else "close")
    for (blue, red, _, model), sides in by.items():
        assert sides["Blue"].team == blue and sides["Red"].team == red
        total = sides["Blue"].win_pct + sides["Red"].win_pct
        assert total == 100 if model == "sequential" else total in (99, 100)


def test_report_uses_red_rows_and_writes_one_file_per_matchup(spark, series, tmp_path):
    folder, rows = series
    out = str(tmp_path / "reports")
    reports = forecast.matchup_report(spark, folder, out=out).collect()
    latest = {}
    for r in rows:
        key = (r.blue, r.red)
        latest[key] = max(latest.get(key, r.week_end), r.week_end)
    assert {(r.blue, r.red): r.week_end for r in reports} == latest
    for r in reports:
        red_rows = {x.model: x.win_pct for x in rows
                    if (x.blue, x.red, x.week_end) == (r.blue, r.red, r.week_end) and x.side == "Red"}
        assert (r.seq_red_pct, r.rf_red_pct) == (red_rows["sequential"], red_rows["random_forest"])
        assert r.seq_blue_pct == 100 - r.seq_red_pct and r.rf_blue_pct == 100 - r.rf_red_pct
        label = r.week_end.strftime("%m-%d")
        lines = r.report.split("\n")
        assert lines[0] == f"Last Week of Full Data: {label}"
        assert lines[1] == (f"Sequential model predictions for win: {r.blue} ({r.seq_blue_pct}%), "
                            f"{r.red} ({r.seq_red_pct}%)")
        with open(os.path.join(out, f"week_end={r.week_end}", f"{label}_{r.blue}_{r.red}.txt")) as file:
            assert file.read() == r.report + "\n"
    assert sum(len(files) for _, _, files in os.walk(out)) == len(reports)


def test_rematch_keys(spark):
    folder = data_dir("sf0.01")
    got = forecast.rematch_forecast(spark, folder).select("blue", "red", "last_gameid", "week_end")
    sql = f"""
    WITH m AS ({forecast.LATEST_MEETINGS_SQL}), wk AS ({weekly.WEEKLY_TEAM_FORM_SQL})
    SELECT m.blue, m.red, m.last_gameid, max(b.week_end) AS week_end
    FROM m JOIN wk b ON b.teamname = m.blue JOIN wk r ON r.teamname = m.red AND r.week_end = b.week_end
    GROUP BY 1, 2, 3
    """
    assert_same_rows(got, sql, folder)
