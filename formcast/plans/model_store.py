"""Where fitted models live, and how a job gets them.

Fitted artifacts are kept per input folder under the shared storage folder:

    models/v<format>/<key>/linear/<version>/   standardizer, coefficients, loss history
    models/v<format>/<key>/forest/<version>/   MLlib pipeline, whose first stage is the standardizer
    models/v<format>/<key>/<kind>/LATEST       the committed version of each kind

Models for games with partial data are kinds of their own, partial_linear and partial_forest.

A version is written whole before LATEST names it, so a reader never sees a
half-written model.  Training jobs always fit and commit a new version; scoring
jobs load the committed version and fit one only when none exists yet.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators import forest as forest_ops
from formcast.operators import linear as linear_ops
from formcast.operators import standardizer as std_ops
from formcast.operators.split import with_split
from formcast.plans.training import training_table
from formcast.session import data_key, read_marker, run_folder, workspace, write_marker
from formcast.sources.match_log import read_match_log


# Bumped whenever stored artifacts change meaning, so older stores are never read.
STORE_FORMAT = "3"
#: Fewer rows than these are not worth a task of their own when a model is fitted.
ROWS_OF_A_TASK = 10_000


def store_home(spark: SparkSession, folder: str) -> str:
    return workspace(spark, "models", f"v{STORE_FORMAT}", data_key(folder))


def split_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training table of the log as it is now, with its split column; written once per call."""
    path = run_folder(spark, "split_training_table")
    with_split(training_table(read_match_log(spark, folder))).write.parquet(path)
    return spark.read.parquet(path)


@dataclass
class FittedLinear:
    model: linear_ops.LinearModel
    scaler: std_ops.StandardizerModel
    path: str = ""


@dataclass
class FittedForest:
    model: PipelineModel
    path: str = ""


def _new_version(spark: SparkSession, folder: str, kind: str) -> str:
    return f"{store_home(spark, folder)}/{kind}/{uuid.uuid4().hex}"


def _commit(spark: SparkSession, folder: str, kind: str, version_path: str) -> None:
    write_marker(spark, f"{store_home(spark, folder)}/{kind}/LATEST", version_path)


def _committed(spark: SparkSession, folder: str, kind: str) -> str | None:
    return read_marker(spark, f"{store_home(spark, folder)}/{kind}/LATEST")


def _keep(spark: SparkSession, folder: str, kind: str, fitted, save):
    """Save a fitted model as a new version and commit it."""
    fitted.path = _new_version(spark, folder, kind)
    save(spark, fitted, fitted.path)
    _commit(spark, folder, kind, fitted.path)
    return fitted


def tasks_for(table: DataFrame) -> int:
    """How many tasks the rows of a table are worth when a model is fitted, up to two for each core."""
    return min(2 * table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / ROWS_OF_A_TASK))


def spread(table: DataFrame, tasks: int | None = None) -> DataFrame:
    """The same rows, dealt out evenly over all cores, however few or uneven the files are that they come from.

    Tables with too few rows for a second task stay as they are.
    """
    tasks = tasks_for(table) if tasks is None else tasks
    return table.repartition(tasks, "gameid").sortWithinPartitions("gameid") if tasks > 1 else table


def fit_scaler_on(table: DataFrame, features: Sequence[str] = spec.FEATURES) -> std_ops.StandardizerModel:
    """The standardizer of a split table's training rows."""
    return std_ops.Standardizer(features).fit(table.where(F.col("split") == "train"))


@dataclass
class FittingRows:
    table: DataFrame                 # the split training table, dealt out over all cores
    scaler: std_ops.StandardizerModel
    many: bool                       # whether they are worth more than one task


def fitting_rows(table: DataFrame, features: Sequence[str] = spec.FEATURES) -> FittingRows:
    """What both models are fitted on. Many rows are dealt out and stored once, as every fit passes over them often."""
    tasks = tasks_for(table)
    table = spread(table, tasks).checkpoint(eager=True) if tasks > 1 else table
    return FittingRows(table, fit_scaler_on(table, features), tasks > 1)


def _linear_of(rows: FittingRows, features: Sequence[str], **fit_args) -> FittedLinear:
    return FittedLinear(linear_ops.fit_logistic(rows.scaler.transform(rows.table), features, **fit_args), rows.scaler)


def _forest_of(rows: FittingRows, features: Sequence[str], **fit_args) -> FittedForest:
    return FittedForest(forest_ops.fit_forest(rows.table.where(F.col("split") == "train"), rows.scaler,
                                              features=features, many_rows=rows.many, **fit_args))


def fit_linear_on(table: DataFrame, features: Sequence[str] = spec.FEATURES, **fit_args) -> FittedLinear:
    """The logistic model of a split training table, not saved."""
    return _linear_of(fitting_rows(table, features), features, **fit_args)


def fit_both_on(table: DataFrame, features: Sequence[str] = spec.FEATURES) -> tuple[FittedLinear, FittedForest]:
    """Both models of a split training table, not saved.

    They share the stored rows and the standardizer. Either fit is a row of short jobs, so both run at the same time
    and one uses the cores that the other leaves idle between its jobs.
    """
    rows = fitting_rows(table, features)
    with ThreadPoolExecutor(2) as pool:
        linear, forest = (pool.submit(fit, rows, features) for fit in (_linear_of, _forest_of))
    return linear.result(), forest.result()


def save_linear_to(spark: SparkSession, fitted: FittedLinear, path: str) -> None:
    """Save a logistic model with the standardizer that it was fitted with."""
    fitted.scaler.write().session(spark).save(f"{path}/standardizer")
    linear_ops.save_linear(fitted.model, spark, path)


def train_linear(spark: SparkSession, folder: str, table: DataFrame | None = None, kind: str = "linear",
                 **fit_args) -> FittedLinear:
    """Fit the standardizer and the logistic model, save both and commit them as the current ones of their kind."""
    fitted = fit_linear_on(split_training_table(spark, folder) if table is None else table, **fit_args)
    return _keep(spark, folder, kind, fitted, save_linear_to)


def load_linear_from(spark: SparkSession, path: str) -> FittedLinear:
    scaler = std_ops.StandardizerModel.read().session(spark).load(f"{path}/standardizer")
    return FittedLinear(linear_ops.load_linear(spark, path), scaler, path)


def saved_linear(spark: SparkSession, folder: str, table: DataFrame | None = None) -> FittedLinear:
    path = _committed(spark, folder, "linear")
    if path is None:
        return train_linear(spark, folder, table)
    return load_linear_from(spark, path)


def fit_forest_on(table: DataFrame, features: Sequence[str] = spec.FEATURES, **fit_args) -> FittedForest:
    """The forest of a split training table, not saved."""
    return _forest_of(fitting_rows(table, features), features, **fit_args)


def save_forest_to(spark: SparkSession, fitted: FittedForest, path: str) -> None:
    """Save a forest; its standardizer is part of it."""
    fitted.model.write().session(spark).save(f"{path}/model")


def train_forest(spark: SparkSession, folder: str, table: DataFrame | None = None, kind: str = "forest",
                 **fit_args) -> FittedForest:
    """Fit the standardizer and the forest, save both and commit them as the current ones of their kind."""
    fitted = fit_forest_on(split_training_table(spark, folder) if table is None else table, **fit_args)
    return _keep(spark, folder, kind, fitted, save_forest_to)


def train_both(spark: SparkSession, folder: str, table: DataFrame, kinds: tuple[str, str] = ("linear", "forest"),
               features: Sequence[str] = spec.FEATURES) -> tuple[FittedLinear, FittedForest]:
    """Fit both models together, save them and commit them as the current ones of their kinds."""
    linear, forest = fit_both_on(table, features)
    return _keep(spark, folder, kinds[0], linear, save_linear_to), _keep(spark, folder, kinds[1], forest, save_forest_to)


def load_forest_from(spark: SparkSession, path: str) -> FittedForest:
    return FittedForest(PipelineModel.read().session(spark).load(f"{path}/model"), path)


def saved_forest(spark: SparkSession, folder: str, table: DataFrame | None = None) -> FittedForest:
    path = _committed(spark, folder, "forest")
    if path is None:
        return train_forest(spark, folder, table)
    return load_forest_from(spark, path)


def saved_models(spark: SparkSession, folder: str) -> tuple[FittedLinear, FittedForest]:
    """Both committed models. If any is missing, the training table is built once for all that are fitted."""
    missing = any(_committed(spark, folder, kind) is None for kind in ("linear", "forest"))
    table = split_training_table(spark, folder) if missing else None
    return saved_linear(spark, folder, table), saved_forest(spark, folder, table)


def linear_scores(fitted: FittedLinear, table: DataFrame, keep: list[str]) -> DataFrame:
    """keep columns plus p_blue under the linear model."""
    return fitted.scaler.transform(table).select(*keep, fitted.model.probability().alias("p_blue"))


def forest_scores(fitted: FittedForest, table: DataFrame, keep: list[str]) -> DataFrame:
    """keep columns plus p_red and p_blue under the forest."""
    return forest_ops.forest_probabilities(fitted.model, table).select(*keep, "p_red", "p_blue")


def scores_of_both(linear: FittedLinear, forest: FittedForest, table: DataFrame, keep: list[str]) -> DataFrame:
    """keep columns plus seq_p (logistic Blue win probability), rf_p1 and rf_p0 (forest), on one row.

    Each model scales the stored inputs with its own statistics, so these travel along unscaled.
    """
    inputs = F.struct(*linear.model.features).alias("inputs")
    seq = linear_scores(linear, table.select("*", inputs), [*keep, "inputs"]) \
        .select(*keep, F.col("p_blue").alias("seq_p"), "inputs.*")
    return forest_scores(forest, seq, [*keep, "seq_p"]).select(
        *keep, "seq_p", F.col("p_blue").alias("rf_p1"), F.col("p_red").alias("rf_p0"))
