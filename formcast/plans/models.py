"""Jobs that split, standardize, fit, save, load and evaluate the two win models.

'sequential' is the logistic model (the network it stands for has linear hidden
layers, so it is the same family of functions); 'random_forest' is a 500-tree
MLlib forest.  Both read standardized features fitted on training rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators import bands as band_ops
from formcast.operators import forest as forest_ops
from formcast.operators import standardizer as std_ops
from formcast.operators.split import with_folds, with_split
from formcast.plans import model_store as store
from formcast.plans.training import BUILD_TRAINING_TABLE_SQL, training_table
from formcast.session import run_folder
from formcast.sources.match_log import read_match_log

SCORE_KEYS = ["gameid", spec.LABEL]
#: Forests that tuning fits at the same time.
FITS_AT_A_TIME = 4


def _split_table(spark: SparkSession, folder: str) -> DataFrame:
    return with_split(training_table(read_match_log(spark, folder)))


def train_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every training-table game in the 'train' or 'holdout' split, 80 to 20."""
    return _split_table(spark, folder).select("gameid", "split")


def majority_class_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Blue win share and majority-class accuracy of all, training and holdout games."""
    table = _split_table(spark, folder)
    win = F.col(spec.LABEL) == 1
    train = F.col("split") == "train"
    counts = table.agg(
        F.count(F.lit(1)).alias("all_g"), F.count_if(win).alias("all_w"),
        F.count_if(train).alias("train_g"), F.count_if(train & win).alias("train_w"),
        F.count_if(~train).alias("holdout_g"), F.count_if(~train & win).alias("holdout_w"))
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("split"), F.col(f"{s}_g").cast("long").alias("games"),
                 F.col(f"{s}_w").cast("long").alias("blue_wins"))
        for s in ("all", "train", "holdout")])))
    share = F.when(F.col("games") > 0, F.col("blue_wins") / F.col("games"))
    return rows.withColumn("blue_win_share", share) \
        .withColumn("majority_share", F.greatest(F.col("blue_win_share"), 1 - F.col("blue_win_share")))


def standardizer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and population scale of each model feature, from training rows only."""
    return std_ops.fit_standardizer(_split_table(spark, folder).where("split = 'train'"))


def _scaled_holdout(table: DataFrame, scaler: std_ops.StandardizerModel) -> DataFrame:
    return scaler.transform(table.where("split = 'holdout'").select("gameid", spec.LABEL, *spec.FEATURES))


def apply_standardizer(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout games with every feature scaled by statistics fitted on training rows."""
    table = _split_table(spark, folder)
    return _scaled_holdout(table, store.fit_scaler_on(table))


def scaler_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted standardizer, load it in a fresh session and scale the holdout."""
    table = _split_table(spark, folder)
    path = run_folder(spark, "standardizer")
    store.fit_scaler_on(table).write().session(spark).save(path)
    return _scaled_holdout(table, std_ops.StandardizerModel.read().session(spark.newSession()).load(path))


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    return store.split_training_table(spark, folder).where(F.col("split") == "holdout")


def _with_prediction(df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", (F.col("p_blue") > 0.5).cast("int"))


def train_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and commit the logistic model; return its holdout scores."""
    table = store.split_training_table(spark, folder)
    fitted = store.train_linear(spark, folder, table)
    return _with_prediction(store.linear_scores(fitted, table.where("split = 'holdout'"), SCORE_KEYS))


def loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Training and holdout loss of the saved logistic model after each step."""
    fitted = store.saved_linear(spark, folder)
    return spark.read.parquet(f"{fitted.path}/loss_history")


def early_stop_of(curve: DataFrame, patience: int = spec.EARLY_STOP_PATIENCE) -> DataFrame:
    """best_step, best_val_loss and stop_step of a (step, val_loss) curve.

    A step improves when its loss is below every earlier one.  Up to any step, the
    running minimum is the best loss and the running last improving step is the
    best step, so the row at the stop step carries both.  The curve has at most
    one row per optimization step (100 at most), so it is ordered in one window.
    """
    ordered = Window.orderBy("step")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(F.lit(1))
    marked = curve.select("step", "val_loss").withColumn(
        "improves", F.coalesce(F.col("val_loss") < F.min("val_loss").over(earlier), F.lit(True)))
    marked = marked.withColumn("best_step",
                               F.max(F.when(F.col("improves"), F.col("step"))).over(upto)) \
        .withColumn("best_val_loss", F.min("val_loss").over(upto))
    waited = F.col("step") - F.col("best_step") == patience
    marked = marked.withColumn("stop_step", F.coalesce(
        F.min(F.when(waited, F.col("step"))).over(whole), F.max("step").over(whole)))
    return marked.where(F.col("step") == F.col("stop_step")).select(
        F.col("best_step").cast("int").alias("best_step"), "best_val_loss",
        F.col("stop_step").cast("int").alias("stop_step"))


def early_stop_step(spark: SparkSession, folder: str) -> DataFrame:
    """The step at which logistic training stops and its best step."""
    return early_stop_of(loss_curve(spark, folder))


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and commit the 500-tree forest; return its holdout scores."""
    table = store.split_training_table(spark, folder)
    fitted = store.train_forest(spark, folder, table)
    scored = store.forest_scores(fitted, table.where("split = 'holdout'"), SCORE_KEYS)
    return scored.select(*SCORE_KEYS, "p_blue", "p_red",
                         (F.col("p_blue") > F.col("p_red")).cast("int").alias("prediction"))


def linear_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Blue win probability of every training-table game under the saved logistic model."""
    fitted = store.saved_linear(spark, folder)
    table = store.split_training_table(spark, folder)
    return _with_prediction(store.linear_scores(fitted, table, SCORE_KEYS))


def forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class and class probabilities of every game under the saved forest."""
    fitted = store.saved_forest(spark, folder)
    scored = store.forest_scores(fitted, store.spread(store.split_training_table(spark, folder)), SCORE_KEYS)
    return scored.select(*SCORE_KEYS, "p_red", "p_blue",
                         (F.col("p_blue") > F.col("p_red")).cast("int").alias("prediction"))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both models, save them, load them in a fresh session and score the holdout before and after.

    The models that other jobs use stay as they are.
    """
    table = store.split_training_table(spark, folder)
    linear, forest = store.fit_linear_on(table), store.fit_forest_on(table)
    out = run_folder(spark, "model_roundtrip")
    store.save_linear_to(spark, linear, f"{out}/linear")
    store.save_forest_to(spark, forest, f"{out}/forest")
    fresh = spark.newSession()
    reloaded = {"sequential": (linear, store.load_linear_from(fresh, f"{out}/linear")),
                "random_forest": (forest, store.load_forest_from(fresh, f"{out}/forest"))}
    holdout = table.where(F.col("split") == "holdout")
    parts = []
    for name, (before, after) in reloaded.items():
        score = store.linear_scores if name == "sequential" else store.forest_scores
        p_before = score(before, holdout, ["gameid"]).select("gameid", F.col("p_blue").alias("p_before"))
        p_after = score(after, holdout, ["gameid"]).select("gameid", F.col("p_blue").alias("p_after"))
        parts.append(p_before.join(p_after, "gameid").select(
            "gameid", F.lit(name).alias("model"), "p_before", "p_after"))
    return parts[0].unionByName(parts[1])


def evaluate_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """Ten cumulative confidence bands of the saved logistic model over every game."""
    scored = linear_model_scores(spark, folder)
    return band_ops.confidence_bands(scored, p="p_blue")


def evaluate_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's holdout accuracy and its eight bands on rounded probability."""
    fitted = store.saved_forest(spark, folder)
    scored = store.forest_scores(fitted, _holdout(spark, folder), SCORE_KEYS) \
        .withColumn("prediction", (F.col("p_blue") > F.col("p_red")).cast("int"))
    bands = band_ops.rounded_bands(scored, p="p_blue", overall=True)
    return bands.select(F.col("direction").alias("band"), "threshold", "confidence_pct", "games",
                        "correct", "accuracy_pct")


def tune_forest_size(spark: SparkSession, folder: str, sizes=spec.FOREST_SIZES,
                     folds: int = 5) -> DataFrame:
    """Five-fold cross-validated accuracy of forests of each size, and the best size."""
    table = store.split_training_table(spark, folder)
    train = store.fit_scaler_on(table).transform(table.where("split = 'train'"))
    train = with_folds(train, k=folds).withColumn(spec.LABEL, F.col(spec.LABEL).cast("double"))
    train = store.spread(train).checkpoint(eager=True)

    def accuracy(run: tuple[int, int]) -> float:
        size, fold = run
        fitted = Pipeline(stages=forest_ops.forest_stages(num_trees=size)).fit(train.where(F.col("fold") != fold))
        right = (F.col("forest_prediction") == F.col(spec.LABEL)).cast("double")
        return fitted.transform(train.where(F.col("fold") == fold)).agg(F.avg(right)).first()[0] or 0.0

    runs = [(size, fold) for size in sizes for fold in range(folds)]
    with ThreadPoolExecutor(FITS_AT_A_TIME) as pool:
        scores = dict(zip(runs, pool.map(accuracy, runs)))
    rows = [(size, sum(scores[size, fold] for fold in range(folds)) / folds) for size in sizes]
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    return spark.createDataFrame([(n, a, n == best) for n, a in rows],
                                 "num_trees int, mean_accuracy double, best boolean")


# Reference SQL (DuckDB).
_SPLIT = ("CASE WHEN (('0x' || substr(md5('42:' || gameid), 1, 8))::BIGINT % 100) < 80 "
          "THEN 'train' ELSE 'holdout' END")

TRAIN_HOLDOUT_SPLIT_SQL = f"""
WITH t AS ({BUILD_TRAINING_TABLE_SQL})
SELECT gameid, {_SPLIT} AS split FROM t
"""

MAJORITY_CLASS_BASELINE_SQL = f"""
WITH t AS (SELECT *, {_SPLIT} AS split FROM ({BUILD_TRAINING_TABLE_SQL})),
s AS (
  SELECT 'all' AS split, count(*) AS games, count_if(result = 1) AS blue_wins FROM t
  UNION ALL SELECT 'train', count(*), count_if(result = 1) FROM t WHERE split = 'train'
  UNION ALL SELECT 'holdout', count(*), count_if(result = 1) FROM t WHERE split = 'holdout'
)
SELECT split, games, blue_wins,
  CASE WHEN games > 0 THEN blue_wins / games END AS blue_win_share,
  CASE WHEN games > 0 THEN greatest(blue_wins / games, 1 - blue_wins / games) END AS majority_share
FROM s
"""

STANDARDIZER_STATS_SQL = f"""
WITH t AS (SELECT * FROM ({BUILD_TRAINING_TABLE_SQL}) WHERE {_SPLIT} = 'train'),
u AS (UNPIVOT t ON {", ".join(spec.FEATURES)} INTO NAME feature VALUE x),
p AS (SELECT * FROM (VALUES {", ".join(f"('{f}', {i + 1})" for i, f in enumerate(spec.FEATURES))})
      AS v(feature, position))
SELECT u.feature, p.position, avg(x) AS mean, stddev_pop(x) AS std,
  CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM u JOIN p USING (feature) GROUP BY u.feature, p.position
"""

APPLY_STANDARDIZER_SQL = f"""
WITH t AS (SELECT *, {_SPLIT} AS split FROM ({BUILD_TRAINING_TABLE_SQL})),
s AS (SELECT {", ".join(f"avg({f}) AS m_{f}, CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS s_{f}" for f in spec.FEATURES)}
      FROM t WHERE split = 'train')
SELECT t.gameid, t.result, {", ".join(f"(t.{f} - s.m_{f}) / s.s_{f} AS {f}" for f in spec.FEATURES)}
FROM t, s WHERE t.split = 'holdout'
"""
