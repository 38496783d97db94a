"""Centre and scale features with statistics fitted on training rows.

The scale is the population standard deviation (divisor n), or 1 for a feature
that is constant in training, so such a feature becomes x - mean.  Fitting is
one aggregate, and applying is plain column arithmetic. The statistics are kept as a
small table or inside a fitted MLlib stage, which is saved with the model it feeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import spec


def fit_standardizer(train: DataFrame, features: Sequence[str] = spec.FEATURES) -> DataFrame:
    """One row per feature: feature, position (1-based), mean, std, scale."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}")]
    wide = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"),
                              F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"))
                     for i, f in enumerate(features)])
    stats = wide.select(F.inline(rows))
    return stats.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def save_standardizer(stats: DataFrame, path: str) -> None:
    stats.coalesce(1).write.mode("overwrite").parquet(path)


def load_standardizer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def standardizer_values(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """feature -> (mean, scale), brought to the Spark driver (one row per feature)."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in stats.collect()}


def apply_standardizer(table: DataFrame, values: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each fitted feature by (x - mean) / scale, keeping its name and position."""
    cols = []
    for c in table.columns:
        if c in values:
            mean, scale = values[c]
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(scale)).alias(c))
        else:
            cols.append(F.col(c))
    return table.select(*cols)


class StandardizerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each input column by (x - mean) / scale. Saved and loaded values are equal to the last bit."""

    means = Param(Params._dummy(), "means", "mean of each input column", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "scale of each input column", TypeConverters.toListFloat)

    def values(self) -> dict[str, tuple[float, float]]:
        """column -> (mean, scale)"""
        return dict(zip(self.getInputCols(), zip(self.getOrDefault(self.means), self.getOrDefault(self.scales))))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_standardizer(dataset, self.values())


class Standardizer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns mean and scale of the input columns. Without rows, columns stay as they are."""

    def __init__(self, inputCols: Sequence[str] = spec.FEATURES) -> None:
        super().__init__()
        self._set(inputCols=list(inputCols))

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        values = standardizer_values(fit_standardizer(dataset, self.getInputCols()))
        known = [values[c] if None not in values[c] else (0.0, 1.0) for c in self.getInputCols()]
        return StandardizerModel()._set(inputCols=self.getInputCols(), means=[m for m, _ in known],
                                        scales=[s for _, s in known])
