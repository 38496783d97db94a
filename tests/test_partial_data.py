"""Forecasts from the statistics that games with partial data have too."""

from formcast import spec
from formcast.plans import forecast, model_store, training, weekly
from tests.conftest import make_log, team_series


def test_features_are_those_of_the_eight_metrics():
    features = spec.features_of(spec.PARTIAL_METRICS)
    assert len(spec.PARTIAL_METRICS) == 8 and len(features) == 32
    assert features == [f for f in spec.FEATURES if "at10" not in f and "at15" not in f]
    assert spec.features_of(spec.MODEL_METRICS) == list(spec.FEATURES)


def test_games_without_early_state_count(spark):
    """Made-up games: ten per team, all without the state at 10 minutes."""
    early = {m: None for m in spec.METRICS if m.endswith("at10")}
    rows = [row | early | {"gameid": f"g{day}"} for team, side in (("A", "Blue"), ("B", "Red"))
            for day, row in enumerate(team_series(team, range(10), side))]
    log = make_log(spark, rows)
    assert training.training_table(log).count() == 0
    row, = training.partial_training_table(log).collect()
    assert row.gameid == "g9" and row.inhibitors_mean_blue == row.inhibitors_mean_red == 4.0
    incomplete = make_log(spark, [r | ({"gspd": None} if r["gameid"] == "g3" else {}) for r in rows])
    assert training.partial_training_table(incomplete).count() == 0


def test_every_usual_forecast_has_one_from_partial_data(spark, sf01):
    usual = model_store.saved_linear(spark, sf01).path, model_store.saved_forest(spark, sf01).path
    rows = forecast.partial_data_forecast(spark, sf01).collect()
    keys = {tuple(r[:3]): r.full_data for r in rows}
    full = {tuple(r) for r in weekly.matchup_features(spark, sf01).select("blue", "red", "week_end").collect()}
    assert len(keys) == len(rows) > len(full) > 0
    assert {key for key, known in keys.items() if known} == full
    assert all(r.seq_blue_pct + r.seq_red_pct == 100 == r.rf_blue_pct + r.rf_red_pct for r in rows)
    assert usual == (model_store.saved_linear(spark, sf01).path, model_store.saved_forest(spark, sf01).path)


def test_weeks_of_requested_teams_are_those_with_form(spark):
    # Made-up games: one team with form in several weeks, one with a game too few, one that nobody asks for.
    gaps = {3: {"earned_gpm": None}, 12: {"date": "unknown"}}
    log = make_log(spark, team_series("A", range(22), extra=gaps) + team_series("B", range(8)) + team_series("C", range(12)))
    pairs = spark.createDataFrame([("A", "B")], "blue string, red string")
    form = weekly.requested_form(log, pairs).select("teamname", "week_end")
    weeks = weekly.requested_weeks(log, pairs)
    assert sorted(weeks.collect()) == sorted(form.collect()) and {r.teamname for r in weeks.collect()} == {"A"}
