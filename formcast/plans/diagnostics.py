"""Feature diagnostics on team-level pre-game form: correlation, label screen, VIF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators import collinearity as col_ops
from formcast.operators import form as form_ops
from formcast.plans.sql_text import not_null, rolling
from formcast.sources.match_log import read_match_log

FORM_COLUMNS = spec.form_columns(spec.METRICS)


def _pregame(spark: SparkSession, folder: str) -> DataFrame:
    return form_ops.pregame_form(read_match_log(spark, folder), spec.METRICS)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair among the 84 form columns and the label."""
    columns = FORM_COLUMNS + [spec.LABEL]
    matrix = col_ops.correlation_matrix(_pregame(spark, folder), columns)
    rows = col_ops.lower_triangle(matrix, columns)
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def label_correlations(form: DataFrame, columns=FORM_COLUMNS) -> DataFrame:
    """(feature, corr) with the label for each column, in one aggregate.

    covar / (sd * sd) with try_divide gives null, not an error, for a constant column.
    """
    y = F.col(spec.LABEL).cast("double")
    aggs = [F.try_divide(F.covar_samp(F.col(c), y), F.stddev_samp(F.col(c)) * F.stddev_samp(y))
            .alias(f"c{i}") for i, c in enumerate(columns)]
    wide = form.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"c{i}").alias("corr"))
                      for i, c in enumerate(columns)])
    return wide.select(F.inline(pairs))


def label_correlation_screen(spark: SparkSession, folder: str, cutoff: float = 0.1) -> DataFrame:
    """Form columns whose |correlation| with the win label reaches the cutoff, ranked."""
    corr = label_correlations(_pregame(spark, folder))
    kept = corr.where(F.abs(F.col("corr")) >= F.lit(cutoff))
    # At most 84 rows remain, so one ordered window is enough.
    rank = F.row_number().over(Window.orderBy(F.abs(F.col("corr")).desc(), F.col("feature")))
    return kept.withColumn("abs_rank", rank.cast("int"))


def _round_matrix(spark: SparkSession, folder: str):
    names = [f"{m}_mean" for m in spec.VIF_ROUND_1]
    return names, col_ops.correlation_matrix(_pregame(spark, folder), names)


def variance_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """VIF of each candidate mean feature in the two rounds (15 features, then 11)."""
    names, matrix = _round_matrix(spark, folder)
    rows = []
    for rnd, metrics in ((1, spec.VIF_ROUND_1), (2, spec.VIF_ROUND_2)):
        idx = [names.index(f"{m}_mean") for m in metrics]
        sub = matrix[[[i] for i in idx], idx]
        for feature, vif in col_ops.vif_from_correlation(sub, [names[i] for i in idx]).items():
            rows.append((rnd, feature, vif))
    return spark.createDataFrame(rows, "round int, feature string, vif double")


def vif_prune(spark: SparkSession, folder: str, limit: float = spec.VIF_LIMIT) -> DataFrame:
    """Remove the most inflated feature, one at a time, until every VIF is below 5."""
    names, matrix = _round_matrix(spark, folder)
    rows = col_ops.prune_by_vif(matrix, names, limit)
    return spark.createDataFrame(rows, "feature string, status string, step int, vif double")


def rank_vif(vif: DataFrame) -> DataFrame:
    """Rank within each round: largest VIF first, ties by name, null VIF last."""
    w = Window.partitionBy("round").orderBy(F.col("vif").desc_nulls_last(), F.col("feature"))
    return vif.withColumn("rank", F.row_number().over(w).cast("int"))


def rank_by_vif(spark: SparkSession, folder: str) -> DataFrame:
    """Features of each variance-inflation round ranked from most to least inflated."""
    return rank_vif(variance_inflation(spark, folder))


# Reference SQL (DuckDB).
_PREGAME_WINDOW = "(PARTITION BY teamname ORDER BY seq ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)"
_REQUIRED = ("teamname", "side", "date", spec.LABEL, *spec.METRICS)

PREGAME_ROLLING_FORM_SQL = f"""
WITH kept AS (
  SELECT DISTINCT * FROM match_log WHERE position = 'team' AND {not_null(_REQUIRED)}
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY teamname ORDER BY date, gameid, participantid) AS seq
  FROM kept
), form AS (
  SELECT gameid, participantid, side, teamname, result, seq, {rolling(spec.METRICS, _PREGAME_WINDOW)}
  FROM numbered
)
SELECT * FROM form WHERE seq >= 10
"""

_LABEL_CORR = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN stddev_samp({c}) > 0 AND stddev_samp(result) > 0 "
    f"THEN covar_samp({c}, result) / (stddev_samp({c}) * stddev_samp(result)) END AS corr FROM f"
    for c in FORM_COLUMNS)

LABEL_CORRELATION_SCREEN_SQL = f"""
WITH f AS ({PREGAME_ROLLING_FORM_SQL}), c AS ({_LABEL_CORR})
SELECT feature, corr, row_number() OVER (ORDER BY abs(corr) DESC, feature) AS abs_rank
FROM c WHERE abs(corr) >= 0.1
"""
