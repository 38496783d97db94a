"""Splits, standardizer, early stopping and model invariants."""

import math

import pytest
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators import standardizer as std_ops
from formcast.operators.linear import early_stop
from formcast.operators.split import with_folds, with_split
from formcast.plans import model_store, models
from tests.conftest import data_dir


def test_scaler_uses_population_deviation(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, c double")
    stats = std_ops.fit_standardizer(train, ["a", "c"])
    values = std_ops.standardizer_values(stats)
    scaled = std_ops.apply_standardizer(train, values).collect()
    assert [round(r.a, 6) for r in scaled] == [-1.224745, 0.0, 1.224745]
    other = spark.createDataFrame([(4.0, 7.0)], "a double, c double")
    row = std_ops.apply_standardizer(other, values).first()
    assert round(row.a, 6) == 2.44949
    assert row.c == 2.0    # constant in training: x - mean, scale 1


def test_saved_scaler_is_the_fitted_one(spark, tmp_path):
    rows = spark.createDataFrame([(k / 7, 1e9 + k / 3) for k in range(50)], "a double, b double").repartition(5)
    fitted = std_ops.Standardizer(["a", "b"]).fit(rows)
    fitted.write().save(str(tmp_path / "scaler"))
    loaded = std_ops.StandardizerModel.load(str(tmp_path / "scaler"))
    assert loaded.values() == fitted.values()
    assert loaded.transform(rows).collect() == fitted.transform(rows).collect()


def test_early_stop_example():
    losses = [.70, .65, .60, .61, .60, .62, .63, .64, .50]
    assert early_stop(losses) == (3, 8)


def test_early_stop_job_on_a_curve(spark):
    curve = spark.createDataFrame(list(enumerate([.70, .65, .60, .61, .60, .62, .63, .64, .50], 1)),
                                  "step int, val_loss double")
    row = models.early_stop_of(curve).first()
    assert (row.best_step, row.best_val_loss, row.stop_step) == (3, .60, 8)
    never = spark.createDataFrame([(1, .5), (2, .4), (3, .3)], "step int, val_loss double")
    assert tuple(models.early_stop_of(never).first()) == (3, .3, 3)


def test_split_is_a_function_of_the_game_only(spark):
    folder = data_dir("sf0.01")
    table = models._split_table(spark, folder)
    a = {r.gameid: r.split for r in table.select("gameid", "split").collect()}
    b = {r.gameid: r.split for r in with_split(table.drop("split").repartition(7)).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.7 < share < 0.9


def test_folds_are_disjoint_covering_and_balanced(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("gameid"),
                                  (F.col("id") % 3 == 0).cast("int").alias("result"))
    folds = with_folds(df, k=5).collect()
    assert len(folds) == 1000 and len({r.gameid for r in folds}) == 1000
    for k in range(5):
        rows = [r for r in folds if r.fold == k]
        assert abs(len(rows) - 200) <= 2     # dealt round-robin within each of two labels
        assert abs(sum(r.result for r in rows) / len(rows) - 1 / 3) < 0.01


@pytest.fixture(scope="module")
def sf01_models(spark):
    folder = data_dir("sf0.01")
    return folder, models.train_linear_model(spark, folder).collect(), \
        models.train_random_forest(spark, folder).collect()


def test_holdout_scores_are_valid_and_beat_the_majority(spark, sf01_models):
    folder, linear, forest = sf01_models
    holdout = {r.gameid for r in models.train_holdout_split(spark, folder).collect() if r.split == "holdout"}
    baseline = {r.split: r.majority_share for r in models.majority_class_baseline(spark, folder).collect()}
    for rows in (linear, forest):
        assert {r.gameid for r in rows} == holdout
        assert all(0.0 <= r.p_blue <= 1.0 for r in rows)
        assert all(r.prediction == int(r.p_blue > (0.5 if not hasattr(r, "p_red") else r.p_red))
                   for r in rows)
        accuracy = sum(r.prediction == r.result for r in rows) / len(rows)
        assert accuracy >= baseline["holdout"]
    assert all(abs(r.p_blue + r.p_red - 1.0) < 1e-9 for r in forest)


def test_saved_models_score_the_same_after_reload(spark, sf01_models):
    folder = sf01_models[0]
    rows = models.model_roundtrip(spark, folder).collect()
    assert rows and all(r.p_before == r.p_after for r in rows)
    assert {r.model for r in rows} == {"sequential", "random_forest"}


def test_loss_curve_ends_at_the_saved_model(spark, sf01_models):
    folder = sf01_models[0]
    curve = models.loss_curve(spark, folder).orderBy("step").collect()
    assert [r.step for r in curve] == list(range(1, len(curve) + 1))
    assert all(math.isfinite(r.train_loss) and r.train_loss > 0 and r.val_loss > 0 for r in curve)
    stop = models.early_stop_step(spark, folder).first()
    assert stop.stop_step == len(curve)


def test_scores_of_saved_models_cover_every_game(spark, sf01_models):
    folder = sf01_models[0]
    table = model_store.split_training_table(spark, folder)
    n = table.count()
    lin = models.linear_model_scores(spark, folder)
    rf = models.forest_scores(spark, folder)
    assert lin.count() == n and rf.count() == n
    held = {r.gameid: r.p_blue for r in sf01_models[1]}
    assert all(abs(held[r.gameid] - r.p_blue) < 1e-12 for r in lin.collect() if r.gameid in held)


def test_band_reports_have_every_band(spark, sf01_models):
    folder = sf01_models[0]
    lin = models.evaluate_linear_model(spark, folder).collect()
    assert len(lin) == 10
    by = {(r.direction, r.threshold): r for r in lin}
    wins = [by[("win", t)].games for t in spec.WIN_THRESHOLDS]
    assert wins == sorted(wins)
    total = by[("win", 0.5)].games + by[("loss", 0.5)].games
    assert total == model_store.split_training_table(spark, folder).count()
    rf = models.evaluate_random_forest(spark, folder).collect()
    assert len(rf) == 9 and [r for r in rf if r.band == "overall"][0].threshold is None


def test_tuning_reports_one_best_size(spark):
    folder = data_dir("sf0.01")
    rows = models.tune_forest_size(spark, folder, sizes=(5, 10), folds=3).collect()
    assert [r.num_trees for r in rows] == [5, 10]
    assert all(0.0 <= r.mean_accuracy <= 1.0 for r in rows)
    assert sum(r.best for r in rows) == 1
    best = max(rows, key=lambda r: (r.mean_accuracy, -r.num_trees))
    assert best.best


def test_refitting_gives_the_same_scores(spark, sf01_models):
    folder = sf01_models[0]
    again = {r.gameid: r.p_blue for r in models.train_linear_model(spark, folder).collect()}
    first = {r.gameid: r.p_blue for r in sf01_models[1]}
    assert again == first
    forest = {r.gameid: r.p_blue for r in models.train_random_forest(spark, folder).collect()}
    assert forest == {r.gameid: r.p_blue for r in sf01_models[2]}
