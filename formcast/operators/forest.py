"""Random-forest win model on MLlib; its first stage is the standardizer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators.standardizer import StandardizerModel

DEFAULT_DEPTH = 5
#: Memory for the counts of the nodes that are split in one pass. With many rows, counts that fit a core's cache save
#: far more time than the added passes cost, as each pass reads only the trees it splits.
CACHED_COUNTS_MB = 1


def forest_stages(features: Sequence[str] = spec.FEATURES, num_trees: int = spec.FOREST_TREES,
                    seed: int = spec.FOREST_SEED, max_depth: int = DEFAULT_DEPTH,
                    label: str = spec.LABEL, many_rows: bool = False) -> list:
    """Stages that assemble the (already standardized) features and grow the forest.

    Each split considers about the square root of the feature count. ``many_rows`` splits few nodes at a time.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=num_trees,
                                    featureSubsetStrategy="sqrt", maxDepth=max_depth, seed=seed,
                                    probabilityCol="probability", rawPredictionCol="raw",
                                    predictionCol="forest_prediction")
    if many_rows:
        forest.setMaxMemoryInMB(CACHED_COUNTS_MB)
    return [assembler, forest]


def fit_forest(train: DataFrame, scaler: StandardizerModel, **kwargs) -> PipelineModel:
    """A pipeline that scales with the fitted standardizer and then scores with the forest."""
    label = kwargs.get("label", spec.LABEL)
    return Pipeline(stages=[scaler, *forest_stages(**kwargs)]).fit(train.withColumn(label, F.col(label).cast("double")))


def forest_probabilities(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Adds p_red and p_blue (class probabilities of a Blue loss and win)."""
    scored = model.transform(table)
    probs = vector_to_array(F.col("probability"))
    keep = [c for c in table.columns]
    return scored.select(*keep, probs[0].alias("p_red"), probs[1].alias("p_blue"))
