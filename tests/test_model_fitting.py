"""Models are fitted by all cores, and each step of the logistic one sums over all rows."""

import math

import pytest
from pyspark.sql import functions as F

from formcast.operators.forest import CACHED_COUNTS_MB
from formcast.operators.linear import fit_logistic
from formcast.plans import model_store
from formcast.plans.model_store import ROWS_OF_A_TASK, spread


def test_rows_of_one_file_are_spread_over_tasks(spark):
    one = spark.range(2 * ROWS_OF_A_TASK, numPartitions=1).select(F.concat(F.lit("g"), "id").alias("gameid"))
    sizes = [r["count"] for r in spread(one).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 2 and sum(sizes) == 2 * ROWS_OF_A_TASK


def test_losses_of_the_first_step(spark):
    # Made-up games: one feature, three training rows and one holdout row.
    games = [(1.0, 1, "train"), (-1.0, 0, "train"), (2.0, 1, "train"), (1.0, 0, "holdout")]
    table = spark.createDataFrame(games, "x double, result int, split string").repartition(3)
    step, train_loss, val_loss = fit_logistic(table, ["x"], max_steps=1).history[0]

    # The first update moves weight and intercept by the learning rate, against their gradients.
    def loss(x, y):
        return math.log(1 + math.exp(-(0.01 * x + 0.01) * (1 if y else -1)))

    assert step == 1
    assert train_loss == pytest.approx(sum(loss(x, y) for x, y, s in games if s == "train") / 3, abs=1e-8)
    assert val_loss == pytest.approx(loss(1.0, 0), abs=1e-8)


def test_missing_models_share_one_training_table(spark, monkeypatch):
    built, fitted_on = [], []
    monkeypatch.setattr(model_store, "_committed", lambda *_: None)
    monkeypatch.setattr(model_store, "split_training_table", lambda *_: built.append("table") or built[-1])
    for name in ("train_linear", "train_forest"):
        monkeypatch.setattr(model_store, name, lambda spark, folder, table: fitted_on.append(table))
    model_store.saved_models(spark, "folder")
    assert built == ["table"] and fitted_on == ["table", "table"]


def test_a_forest_of_many_rows_splits_few_nodes_at_a_time(spark, monkeypatch):
    games = spark.range(40).selectExpr("concat('g', id) AS gameid", "cast(id % 2 AS int) AS result",
                                       "cast(id AS double) AS x", "'train' AS split")
    for rows_of_a_task, megabytes in ((10, CACHED_COUNTS_MB), (40, 256)):
        monkeypatch.setattr(model_store, "ROWS_OF_A_TASK", rows_of_a_task)
        forest = model_store.fit_forest_on(games, ["x"], num_trees=3).model.stages[-1]
        assert forest.getNumTrees == 3 and forest.getOrDefault("maxMemoryInMB") == megabytes


def test_models_fitted_together_equal_those_fitted_apart_and_share_their_rows(spark, monkeypatch):
    games = spark.range(60).selectExpr("concat('g', id) AS gameid", "cast(id % 3 = 0 AS int) AS result",
                                       "cast(id * 7 % 11 AS double) AS x", "if(id % 5 = 0, 'holdout', 'train') AS split")
    monkeypatch.setattr(model_store, "ROWS_OF_A_TASK", 20)
    apart = model_store.fit_linear_on(games, ["x"]), model_store.fit_forest_on(games, ["x"])
    dealt = []
    monkeypatch.setattr(model_store, "spread", lambda *args: dealt.append(args) or spread(*args))
    together = model_store.fit_both_on(games, ["x"])
    assert len(dealt) == 1 and together[0].scaler is together[1].model.stages[0]
    scores = [sorted(model_store.scores_of_both(*models, games, ["gameid"]).collect()) for models in (apart, together)]
    assert len(scores[0]) == 60 and scores[0] == scores[1]
