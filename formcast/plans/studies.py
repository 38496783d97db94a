"""Runs of the whole chain from log to scored games: on another form window, season or delivery."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators.bands import clipped_log_loss_term
from formcast.operators.sequence import number_all
from formcast.operators.split import among_first, hash_order, with_exact_split, with_split
from formcast.plans import model_store as store
from formcast.plans.extracts import log_extract_upsert
from formcast.plans.forecast import matchup_report, written
from formcast.plans.training import build_training_table, training_table
from formcast.session import run_folder
from formcast.sources.match_log import read_match_log, read_match_log_csv
from formcast.sources.tables import read_table, table_path

KEYS = ["gameid", spec.LABEL]


def scored_by_new_models(table: DataFrame, games: DataFrame) -> DataFrame:
    """``games`` with the probabilities of both models, fitted on the training rows of ``table``.

    The models are not saved. Without training rows every probability is null.
    """
    if table.where("split = 'train'").isEmpty():
        return games.select(*KEYS, *[F.lit(None).cast("double").alias(p) for p in ("seq_p", "rf_p1", "rf_p0")])
    return store.scores_of_both(*store.fit_both_on(table), games, KEYS)


def accuracy_report(scored: DataFrame) -> DataFrame:
    """One row per model: model, games, accuracy and majority_share; both shares are null without games."""
    blue = F.col(spec.LABEL) == 1
    totals = scored.agg(
        F.count(F.lit(1)).alias("games"), F.avg(blue.cast("double")).alias("wins"),
        F.avg(((F.col("seq_p") > 0.5) == blue).cast("double")).alias("sequential"),
        F.avg(((F.col("rf_p1") > F.col("rf_p0")) == blue).cast("double")).alias("random_forest"))
    return totals.withColumn("majority_share", F.greatest("wins", 1 - F.col("wins"))) \
        .unpivot(["games", "majority_share"], list(spec.MODEL_NAMES), "model", "accuracy") \
        .select("model", "games", "accuracy", "majority_share")


def both_losses(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and model: model, games, accuracy and log_loss."""
    blue = F.col(spec.LABEL).cast("double")
    right = {"sequential": F.col("seq_p") > 0.5, "random_forest": F.col("rf_p1") > F.col("rf_p0")}
    chance = {"sequential": F.col("seq_p"), "random_forest": F.col("rf_p1")}
    totals = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("games"), *[
        F.struct(F.lit(model).alias("model"), F.avg((right[model] == (blue == 1)).cast("double")).alias("accuracy"),
                 F.avg(clipped_log_loss_term(chance[model], blue)).alias("log_loss")).alias(model)
        for model in spec.MODEL_NAMES])
    return totals.select(*by, "games", F.inline(F.array(*spec.MODEL_NAMES)))


def learning_curve(spark: SparkSession, folder: str, shares: Sequence[float] = (0.125, 0.25, 0.5, 1.0)) -> DataFrame:
    """Both models' accuracy on the same holdout games after training on growing shares of the others.

    A fifth of all games, rounded up, is held out, and a smaller training set is part of every larger one. The models
    are not saved. Scores are null where the training games all ended alike.
    """
    table = written(with_exact_split(training_table(read_match_log(spark, folder))), "learning_curve")
    holdout, others = (table.where(F.col("split") == split) for split in ("holdout", "train"))
    games, wins = holdout.agg(F.count(F.lit(1)), F.avg(F.col(spec.LABEL).cast("double"))).first()
    known = others.count()
    sizes = [math.ceil(share * known) for share in shares]
    rows = []
    for share, size, first in zip(shares, sizes, among_first(others, sizes)):
        train = written(others.where(first).union(holdout), "learning_curve")
        scores = {}
        if games and train.where("split = 'train'").select(spec.LABEL).distinct().count() > 1:
            scored = scored_by_new_models(train, holdout)
            scores = {r.model: (r.accuracy, r.log_loss) for r in both_losses(scored).collect()}
        rows += [(float(share), model, size, games, *scores.get(model, (None, None)), None if wins is None else max(wins, 1 - wins))
                 for model in spec.MODEL_NAMES]
    return spark.createDataFrame(rows, "share double, model string, train_games long, holdout_games long, "
                                       "accuracy double, log_loss double, majority_share double")


def metric_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much worse the saved models forecast the holdout games when a metric is taken from another game.

    The games form a ring in hash order, and each takes the metric's four inputs from the next one. All scrambled
    copies are scored in one pass.
    """
    linear, forest = store.saved_models(spark, folder)
    holdout = store.split_training_table(spark, folder).where("split = 'holdout'").withColumn("h", hash_order(F.col("gameid")))
    ring = written(number_all(holdout, ["h", "gameid"], run_folder(spark, "ring"), "place"), "ring")
    n = ring.count()
    following = ring.select(F.when(F.col("place") == 1, n).otherwise(F.col("place") - 1).alias("place"),
                            *[F.col(f).alias(f"next_{f}") for f in spec.FEATURES])
    copies = F.explode(F.array(F.lit(""), *map(F.lit, spec.MODEL_METRICS))).alias("metric")
    pairs = ring.join(following, "place").select("*", copies)
    mixed = pairs.select(*KEYS, "metric", *[
        F.when(F.col("metric") == re.sub("_(mean|std)_(blue|red)$", "", f), F.col(f"next_{f}")).otherwise(F.col(f)).alias(f)
        for f in spec.FEATURES])
    losses = both_losses(store.scores_of_both(linear, forest, mixed, [*KEYS, "metric"]), ["metric"])
    whole = losses.where("metric = ''").drop("metric")
    scrambled = losses.where("metric <> ''").select("metric", "model", F.col("accuracy").alias("scrambled_accuracy"),
                                                    F.col("log_loss").alias("scrambled_log_loss"))
    importance = F.col("scrambled_log_loss") - F.col("log_loss")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "metric"))
    return scrambled.join(whole, "model").withColumn("importance", importance).select(
        "model", "metric", "games", "accuracy", "log_loss", "scrambled_accuracy", "scrambled_log_loss", "importance",
        rank.alias("importance_rank"))


def form_window_sensitivity(spark: SparkSession, folder: str,
                            windows: tuple[int, ...] = spec.WINDOWS_COMPARED) -> DataFrame:
    """Both models' holdout accuracy for form over different numbers of games.

    Every window is tested on the same games: the holdout games that all training tables have.
    """
    log_df = read_match_log(spark, folder)
    tables = {w: written(with_split(training_table(log_df, window=w)), "form_windows") for w in windows}
    shared = tables[windows[0]].where("split = 'holdout'").select("gameid")
    for w in windows[1:]:
        shared = shared.join(tables[w], "gameid", "left_semi")
    rows = None
    for w, table in tables.items():
        report = accuracy_report(scored_by_new_models(table, table.join(shared, "gameid", "left_semi")))
        row = report.select(F.lit(w).alias("window"), "model",
                            F.lit(table.where("split = 'train'").count()).cast("long").alias("train_games"),
                            F.col("games").alias("test_games"), "accuracy", "majority_share")
        rows = row if rows is None else rows.union(row)
    return rows


def next_season_forecast(spark: SparkSession, logs: Mapping[int, str]) -> DataFrame:
    """Every game of a year, scored by models that know only the year before.

    ``logs`` names the CSV log of each year. Form starts anew with each log. A year without a log
    for the year before, or whose year before has too few games for any form, gives no rows.
    """
    tables = {year: written(with_split(training_table(read_match_log_csv(spark, path, exact=True))), "season_tables")
              for year, path in logs.items()}
    rows = spark.createDataFrame([], "year int, gameid string, result int, seq_p_blue double, rf_p_blue double")
    for year in sorted(tables):
        if year - 1 in tables:
            scored = scored_by_new_models(tables[year - 1], tables[year]).where("seq_p IS NOT NULL")
            rows = rows.union(scored.select(F.lit(year).alias("year"), *KEYS, "seq_p", "rf_p1"))
    return rows


def refresh_after_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Log, training table, models and reports after every delivered extract, and how good the models are.

    All of it is written to a new data folder, on which every other job runs too; the given one stays
    as it is. One row per model.
    """
    current = run_folder(spark, "refreshed")
    log_extract_upsert(spark, folder).write.parquet(table_path(current, "match_log"))
    read_table(spark, folder, "matchups").write.parquet(table_path(current, "matchups"))
    table = with_split(build_training_table(spark, current, table_path(current, "training_table")))
    linear, forest = store.train_both(spark, current, table)
    reports = matchup_report(spark, current, f"{current}/reports")
    scored = store.scores_of_both(linear, forest, table.where("split = 'holdout'"), KEYS)

    def rows(df: DataFrame):
        return F.lit(df.count()).cast("long")

    return accuracy_report(scored).select(
        "model", rows(read_match_log(spark, current)).alias("log_rows"), rows(table).alias("training_games"),
        F.col("games").alias("holdout_games"), "accuracy", "majority_share", rows(reports).alias("reports"))
