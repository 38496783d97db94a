"""Revising the training state with corrections equals rebuilding it from scratch."""

from pyspark.sql import functions as F

from formcast.operators.incremental import initial_state, initial_weekly, revise, revise_weekly
from formcast.operators.pairing import training_rows
from formcast.operators import form as form_ops
from tests.conftest import make_log


def _season(teams, days):
    """Made-up round robin: each day every team plays, alternating sides."""
    rows = []
    for d in range(days):
        order = teams[d % len(teams):] + teams[:d % len(teams)]
        for g in range(0, len(order) - 1, 2):
            gid = f"G{d:03d}{g:02d}"
            for side, team, pid in (("Blue", order[g], 100), ("Red", order[g + 1], 200)):
                value = float((d * 7 + g * 3 + pid) % 11)
                rows.append({"gameid": gid, "participantid": pid, "side": side, "teamname": team,
                             "date": f"2023-{1 + d // 28:02d}-{1 + d % 28:02d} 1{g % 10}:00:00",
                             "result": int(side == "Blue") ^ (d % 2),
                             "inhibitors": value, "gspd": value / 10})
    return rows


def _rows(df, key):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                  for r in df.select(*sorted(df.columns)).orderBy(key).collect())


def test_corrections_match_a_rebuild(spark):
    teams = ["A", "B", "C", "D"]
    base_rows = _season(teams, 40)
    late = [r for r in base_rows if r["gameid"].startswith("G020")]
    log_rows = [r for r in base_rows if not r["gameid"].startswith("G020")]
    log = make_log(spark, log_rows)
    state = initial_state(log)

    corrected = dict(log_rows[10], inhibitors=99.0)                 # an old game changes
    renamed = dict(log_rows[60], teamname="A2")                    # a team row is renamed
    moved = dict(log_rows[121], date="2023-01-02 09:00:00")         # a game moves in time
    delivered = make_log(spark, late + [corrected, renamed, moved])
    revised, affected = revise(state, delivered)

    merged = {(r["gameid"], r["participantid"]): r for r in log_rows}
    for r in late + [corrected, renamed, moved]:
        merged[(r["gameid"], r["participantid"])] = r
    rebuilt = initial_state(make_log(spark, list(merged.values())))

    assert _rows(revised.training, "gameid") == _rows(rebuilt.training, "gameid")
    assert _rows(revised.form.drop("date"), "gameid") == _rows(rebuilt.form.drop("date"), "gameid")
    assert _rows(revised.games, "gameid") == _rows(rebuilt.games, "gameid")
    assert {r.teamname for r in affected.collect()} >= {"A2"}

    # Applying the same delivery again changes nothing.
    again, none = revise(revised, delivered)
    assert none.count() == 0
    assert _rows(again.training, "gameid") == _rows(revised.training, "gameid")


def test_an_incomplete_row_becoming_complete(spark):
    rows = _season(["A", "B"], 30)
    broken = dict(rows[6], turretplates=None)
    log = make_log(spark, rows[:6] + [broken] + rows[7:])
    state = initial_state(log)
    revised, _ = revise(state, make_log(spark, [rows[6]]))
    rebuilt = initial_state(make_log(spark, rows))
    assert _rows(revised.training, "gameid") == _rows(rebuilt.training, "gameid")
    direct = training_rows(form_ops.pregame_form(make_log(spark, rows), ("inhibitors",) + tuple(
        m for m in form_ops.spec.MODEL_METRICS if m != "inhibitors")))
    assert revised.training.count() == direct.count()


def test_weekly_corrections_match_a_rebuild(spark):
    rows = _season(["A", "B", "C", "D"], 40)
    late = [r for r in rows if r["gameid"].startswith("G030")]
    log_rows = [r for r in rows if not r["gameid"].startswith("G030")]
    state = initial_weekly(make_log(spark, log_rows))
    moved = dict(log_rows[100], date="2023-02-20 23:00:00")        # leaves its week for a later one
    fixed = dict(log_rows[20], gspd=-5.0)
    delivered = make_log(spark, late + [moved, fixed])
    revised, _ = revise_weekly(state, delivered)
    merged = {(r["gameid"], r["participantid"]): r for r in log_rows}
    for r in late + [moved, fixed]:
        merged[(r["gameid"], r["participantid"])] = r
    rebuilt = initial_weekly(make_log(spark, list(merged.values())))
    assert _rows(revised.weekly, "teamname") == _rows(rebuilt.weekly, "teamname")
    assert _rows(revised.cform, "gameid") == _rows(rebuilt.cform, "gameid")


def test_only_team_rows_are_kept(spark):
    rows = _season(["A", "B"], 30)
    players = [dict(r, participantid=r["participantid"] // 100, position="top") for r in rows]
    state = initial_state(make_log(spark, rows + players + rows[:3]))
    assert state.log.count() == len(rows) and "league" not in state.log.columns

    # A player row changes nothing; a team row that is delivered as a player's leaves the state.
    same, none = revise(state, make_log(spark, [dict(players[5], inhibitors=50.0)]))
    assert none.count() == 0 and same.log.count() == len(rows)
    revised, affected = revise(state, make_log(spark, [dict(rows[8], position="top")]))
    rebuilt = initial_state(make_log(spark, rows[:8] + rows[9:]))
    assert {r.teamname for r in affected.collect()} == {rows[8]["teamname"]}
    for name in ("log", "games", "form", "training"):
        assert _rows(getattr(revised, name), "gameid") == _rows(getattr(rebuilt, name), "gameid")


def test_a_first_delivery_is_built_at_once(spark):
    """Equal to a build from the whole log, and without the dates of changes, which only a comparison needs."""
    log = make_log(spark, _season(["A", "B", "C", "D"], 30))
    nothing = log.limit(0)
    for build, change, table in ((initial_state, revise, "training"), (initial_weekly, revise_weekly, "weekly")):
        state, teams = change(build(nothing), log)
        assert state.touched == {}
        assert sorted(r.teamname for r in teams.collect()) == ["A", "B", "C", "D"]
        built = getattr(build(log), table)
        assert built.count() > 0 and _rows(getattr(state, table), built.columns[:2]) == _rows(built, built.columns[:2])
