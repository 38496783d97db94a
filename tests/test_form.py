"""Rolling form semantics on small exact cases."""

import math

import pytest
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators import form as form_ops
from formcast.operators.pairing import training_rows
from tests.conftest import make_log, team_series

ONE_TO_TWELVE = list(range(1, 13))


def _by_game(df, col):
    return {r.gameid: r[col] for r in df.collect()}


@pytest.mark.parametrize("block", [10, 11, 50_000])
def test_pregame_and_current_frames(spark, block):
    log = make_log(spark, team_series("A", ONE_TO_TWELVE))
    pre = _by_game(form_ops.pregame_form(log, ["inhibitors"], block=block), "inhibitors_mean")
    pre_sd = _by_game(form_ops.pregame_form(log, ["inhibitors"], block=block), "inhibitors_std")
    cur = form_ops.current_form(log, ["inhibitors"], block=block).collect()
    assert sorted(pre) == ["A-009", "A-010", "A-011"]          # games 10, 11, 12
    assert [pre[g] for g in sorted(pre)] == [5.0, 6.0, 7.0]
    assert all(abs(pre_sd[g] - 2.738613) < 1e-6 for g in pre_sd)
    cur_mean = {r.gameid: r.inhibitors_mean for r in cur}
    cur_sd = {r.gameid: r.inhibitors_std for r in cur}
    assert sorted(cur_mean) == ["A-008", "A-009", "A-010", "A-011"]  # from game 9
    assert [cur_mean[g] for g in sorted(cur_mean)] == [5.0, 5.5, 6.5, 7.5]
    assert abs(cur_sd["A-008"] - 2.738613) < 1e-6 and abs(cur_sd["A-011"] - 3.027650) < 1e-6


def test_incomplete_rows_leave_before_the_window(spark):
    # Game 3 lacks turretplates: training drops it, current form (12 metrics) keeps it.
    rows = team_series("A", ONE_TO_TWELVE, extra={2: {"turretplates": None}})
    log = make_log(spark, rows)
    pre = _by_game(form_ops.pregame_form(log, ["inhibitors"]), "inhibitors_mean")
    assert sorted(pre) == ["A-010", "A-011"]
    assert abs(pre["A-010"] - 5.777778) < 1e-6
    cur = _by_game(form_ops.current_form(log, ["inhibitors"]), "inhibitors_mean")
    assert cur["A-008"] == 5.0


def test_one_sided_game_gives_no_training_row(spark):
    # Blue's 10th game is red's 9th: red has no pre-game form there.
    blue = team_series("A", ONE_TO_TWELVE[:10], side="Blue")
    red = team_series("B", ONE_TO_TWELVE[:9], side="Red", start_day=2)
    red[-1]["gameid"] = blue[-1]["gameid"]
    red[-1]["date"] = blue[-1]["date"]
    log = make_log(spark, blue + red)
    pre = form_ops.pregame_form(log, spec.MODEL_METRICS)
    assert pre.where(F.col("teamname") == "A").count() == 1
    assert training_rows(pre).count() == 0


def test_tied_start_times_order_by_game_id(spark):
    rows = team_series("A", ONE_TO_TWELVE)
    rows[5]["date"] = rows[4]["date"]   # two games at the same time
    log = make_log(spark, rows)
    seq = {r.gameid: r.seq for r in form_ops.sequenced_games(log, spec.METRICS, ()).collect()}
    assert seq["A-004"] == 5 and seq["A-005"] == 6


def test_exact_repeats_count_once(spark):
    rows = team_series("A", ONE_TO_TWELVE)
    log = make_log(spark, rows + rows[:3])
    pre = form_ops.pregame_form(log, ["inhibitors"])
    assert [r.inhibitors_mean for r in pre.orderBy("seq").collect()] == [5.0, 6.0, 7.0]


def test_hot_team_blocks_match_one_window(spark):
    # 230 games for one team (a made-up hot team) and a few for others, several blocks.
    rows = team_series("HOT", [(i * 7) % 13 for i in range(28)])
    for day in range(2, 10):
        rows += [dict(r, gameid=f"{r['gameid']}-{day}", date=r["date"].replace("2023-01", f"2023-{day:02d}"))
                 for r in team_series("HOT", [(i * 5 + day) % 11 for i in range(28)])]
    log = make_log(spark, rows)
    small = form_ops.pregame_form(log, ["inhibitors"], block=17).orderBy("seq").collect()
    big = form_ops.pregame_form(log, ["inhibitors"]).orderBy("seq").collect()
    assert len(small) == len(big) == len(rows) - 9
    for a, b in zip(small, big):
        assert a.gameid == b.gameid and a.seq == b.seq
        assert math.isclose(a.inhibitors_mean, b.inhibitors_mean, abs_tol=1e-12)
        assert math.isclose(a.inhibitors_std, b.inhibitors_std, abs_tol=1e-12)


def test_block_size_from_the_session(spark):
    log = make_log(spark, team_series("A", ONE_TO_TWELVE))
    spark.conf.set("formcast.form.blockRows", "10")
    try:
        small = form_ops.pregame_form(log, ["inhibitors"]).orderBy("seq").collect()
    finally:
        spark.conf.unset("formcast.form.blockRows")
    assert [r.inhibitors_mean for r in small] == [5.0, 6.0, 7.0]
