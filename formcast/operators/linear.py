"""Logistic win model trained step by step, one distributed aggregate per step.

The model is p = sigmoid(w . x + b) over standardized features, fitted by
lowering mean cross-entropy plus an L2 penalty on w with full-batch Adam
updates.  Each step runs a single pass over the training and holdout rows, stored
as matrices, that returns the gradient and both losses of the current weights, so
the loss curve costs nothing extra and training stops five steps after the last new
lowest holdout loss (keeping the weights of that last step).  Only the 49
coefficients travel to the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import spec

INTERCEPT = "(intercept)"


@dataclass
class LinearModel:
    features: list[str]
    weights: list[float]
    intercept: float
    history: list[tuple[int, float, float]] = field(default_factory=list)

    def margin(self) -> Column:
        return F.expr(_margin_sql(self))

    def probability(self) -> Column:
        return F.expr(f"1.0 / (1.0 + exp(-({_margin_sql(self)})))")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [(INTERCEPT, 0, float(self.intercept))]
        rows += [(f, i + 1, float(w)) for i, (f, w) in enumerate(zip(self.features, self.weights))]
        return spark.createDataFrame(rows, "feature string, position int, weight double")

    def loss_history(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(int(s), float(a), float(b)) for s, a, b in self.history],
                                     "step int, train_loss double, val_loss double")


def early_stop(val_losses: Sequence[float], patience: int = spec.EARLY_STOP_PATIENCE) -> tuple[int, int]:
    """(best_step, stop_step) for a validation-loss curve indexed from step 1.

    A step improves when its loss is strictly below every earlier one; training
    stops at the first step exactly ``patience`` steps after the last improving
    step, else at the last step.
    """
    best_step, best = 0, math.inf
    for i, loss in enumerate(val_losses, start=1):
        if loss < best:
            best, best_step = loss, i
        if i - best_step == patience:
            return best_step, i
    return best_step, len(val_losses)


def _margin_sql(model: LinearModel) -> str:
    terms = [repr(float(model.intercept))]
    terms += [f"`{f}` * {float(w)!r}" for f, w in zip(model.features, model.weights)]
    return " + ".join(terms)


def _blocks(table: DataFrame, features: Sequence[str], label: str, split: str) -> DataFrame:
    """The rows as matrices of some thousand rows each: features, label, and 1 for a training row."""
    columns = [*[F.col(f).cast("double") for f in features], F.col(label).cast("double"),
               (F.col(split) == "train").cast("double")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["block"])

    return table.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)]).mapInArrow(pack, "block binary")


def _step_sums(blocks: DataFrame, model: LinearModel) -> np.ndarray:
    """Training rows, holdout rows, both loss sums and the gradient sums (weights, then intercept) of a model."""
    weights, intercept, k = np.array(model.weights), model.intercept, len(model.weights)
    eps = spec.PROBABILITY_CLIP

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k + 5)
        for block in (block for batch in batches for block in batch.column("block")):
            rows = np.frombuffer(block.as_buffer()).reshape(-1, k + 2)
            x, y, train = rows[:, :k], rows[:, k], rows[:, k + 1] == 1
            with np.errstate(over="ignore"):
                p = 1.0 / (1.0 + np.exp(-(x @ weights + intercept)))
            held = np.clip(p, eps, 1 - eps)
            loss = -(y * np.log(held) + (1.0 - y) * np.log(1.0 - held))
            error = np.where(train, p - y, 0.0)
            total += [train.sum(), (~train).sum(), loss[train].sum(), loss[~train].sum(), *(error @ x), error.sum()]
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    # One short row per task.
    return np.sum([row["sums"] for row in blocks.mapInArrow(sums, "sums array<double>").collect()], axis=0)


def fit_logistic(table: DataFrame, features: Sequence[str] = spec.FEATURES,
                 label: str = spec.LABEL, split: str = "split", max_steps: int = spec.MAX_STEPS,
                 patience: int = spec.EARLY_STOP_PATIENCE, learning_rate: float = 0.01,
                 l2: float = 1e-2) -> LinearModel:
    """Fit on rows with split 'train'; 'holdout' rows drive early stopping.

    Every step reads all rows once, from matrices that are stored at the start.
    """
    features = list(features)
    blocks = _blocks(table, features, label, split).checkpoint(eager=True)
    k = len(features)
    model = LinearModel(features, [0.0] * k, 0.0)
    beta1, beta2, eps = 0.9, 0.999, 1e-8
    m = [0.0] * (k + 1)
    v = [0.0] * (k + 1)
    best, best_step = math.inf, 0
    for step in range(0, max_steps + 1):
        n_train, n_val, train_sum, val_sum, *gradient = _step_sums(blocks, model).tolist()
        if n_train == 0:
            raise ValueError("no training rows")
        if step >= 1:
            train_loss = train_sum / n_train
            val_loss = val_sum / n_val if n_val else train_loss
            model.history.append((step, train_loss, val_loss))
            if val_loss < best:
                best, best_step = val_loss, step
            if step - best_step == patience or step == max_steps:
                break
        grads = [g / n_train + 2.0 * l2 * w for g, w in zip(gradient, model.weights)]
        grads.append(gradient[k] / n_train)
        t = step + 1
        params = model.weights + [model.intercept]
        for i, g in enumerate(grads):
            m[i] = beta1 * m[i] + (1 - beta1) * g
            v[i] = beta2 * v[i] + (1 - beta2) * g * g
            m_hat = m[i] / (1 - beta1 ** t)
            v_hat = v[i] / (1 - beta2 ** t)
            params[i] -= learning_rate * m_hat / (math.sqrt(v_hat) + eps)
        model = LinearModel(features, params[:k], params[k], model.history)
    return model


def save_linear(model: LinearModel, spark: SparkSession, path: str) -> None:
    model.coefficients(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/coefficients")
    model.loss_history(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/loss_history")


def load_linear(spark: SparkSession, path: str) -> LinearModel:
    coef = sorted(spark.read.parquet(f"{path}/coefficients").collect(), key=lambda r: r["position"])
    history = [(r["step"], r["train_loss"], r["val_loss"])
               for r in spark.read.parquet(f"{path}/loss_history").orderBy("step").collect()]
    intercept = coef[0]["weight"]
    return LinearModel([r["feature"] for r in coef[1:]], [r["weight"] for r in coef[1:]],
                       intercept, history)
