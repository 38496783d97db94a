"""Jobs over the logged model scores: latest score per game, accuracy, loss and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import spec
from formcast.functions.percent import truncated_percent, zone
from formcast.operators import bands as band_ops
from formcast.operators.form import team_rows
from formcast.sources.match_log import read_match_log
from formcast.sources.tables import read_table


def blue_results(log_df: DataFrame) -> DataFrame:
    """The Blue team row's result of each game that has exactly one such row."""
    blue = team_rows(log_df).where(F.col("side") == "Blue")
    per_game = blue.groupBy("gameid").agg(
        F.count_distinct("participantid").alias("_rows"),
        F.max(spec.LABEL).alias(spec.LABEL),
        F.min(spec.LABEL).alias("_min_result"))
    return per_game.where((F.col("_rows") == 1) & F.col(spec.LABEL).isNotNull()
                          & (F.col("_min_result") == F.col(spec.LABEL))) \
        .select("gameid", F.col(spec.LABEL).cast("int").alias(spec.LABEL))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each (gameid, model)'s non-null score with the latest time, ties to the larger id."""
    present = scores.where(F.col("p_blue").isNotNull())
    picked = present.groupBy("gameid", "model").agg(
        F.max_by(F.struct("score_id", "p_blue", "scored_at"),
                 F.struct("scored_at", "score_id")).alias("_s"))
    return picked.select("gameid", "model", "_s.*")


def latest_game_scores_of(scores: DataFrame, log_df: DataFrame) -> DataFrame:
    joined = latest_scores(scores).join(blue_results(log_df), "gameid", "inner")
    return joined.select("gameid", "model", "score_id", "p_blue",
                         F.col("scored_at").cast("timestamp_ntz").alias("scored_at"), spec.LABEL,
                         (F.col("p_blue") > 0.5).cast("int").alias("prediction"))


def latest_game_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score each model last gave each game, with the game's outcome."""
    return latest_game_scores_of(read_table(spark, folder, "game_scores"),
                                 read_match_log(spark, folder))


def score_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of games each model classified correctly."""
    return band_ops.accuracy(latest_game_scores(spark, folder), group_cols=["model"])


def score_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean clipped binary cross-entropy of each model's latest scores."""
    scored = latest_game_scores(spark, folder)
    term = band_ops.clipped_log_loss_term(F.col("p_blue"), F.col(spec.LABEL).cast("double"))
    return scored.groupBy("model").agg(F.count(F.lit(1)).alias("games"), F.avg(term).alias("log_loss"))


def confidence_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Ten cumulative confidence bands per model on the raw probability."""
    scored = latest_game_scores(spark, folder)
    return band_ops.confidence_bands(scored, p="p_blue", group_cols=["model"])


def confidence_bands_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Eight cumulative bands per model on the probability rounded to two places."""
    scored = latest_game_scores(spark, folder)
    return band_ops.rounded_bands(scored, p="p_blue", group_cols=["model"])


def band_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The printed accuracy report per model: overall line and eight band lines."""
    scored = latest_game_scores(spark, folder)
    acc = band_ops.accuracy(scored, group_cols=["model"])
    bands = band_ops.rounded_bands(scored, p="p_blue", group_cols=["model"])
    return band_ops.report_lines(acc, bands, ["model"])


def score_percent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged score as a Blue row and a Red row of whole win percents."""
    scores = read_table(spark, folder, "game_scores").where(F.col("p_blue").isNotNull())
    blue_pct = truncated_percent(F.col("p_blue"))
    red_pct = F.when(F.col("model") == "sequential", F.lit(100) - blue_pct) \
        .otherwise(truncated_percent(F.lit(1.0) - F.col("p_blue")))
    sides = F.array(F.struct(F.lit("Blue").alias("side"), blue_pct.alias("win_pct")),
                    F.struct(F.lit("Red").alias("side"), red_pct.alias("win_pct")))
    rows = scores.select("score_id", "gameid", "model", F.inline(sides))
    return rows.withColumn("zone", zone(F.col("win_pct")))


# Reference SQL (DuckDB).
LATEST_GAME_SCORES_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY gameid, model ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM game_scores WHERE p_blue IS NOT NULL
), b AS (
  SELECT gameid, max(result) AS result FROM (SELECT DISTINCT * FROM match_log
    WHERE position = 'team' AND side = 'Blue') GROUP BY gameid
  HAVING count(DISTINCT participantid) = 1 AND count(*) = 1 AND max(result) IS NOT NULL
)
SELECT s.gameid, s.model, s.score_id, s.p_blue, s.scored_at, b.result,
  CASE WHEN s.p_blue > 0.5 THEN 1 ELSE 0 END AS prediction
FROM s JOIN b ON b.gameid = s.gameid WHERE s.rn = 1
"""

SCORE_ACCURACY_SQL = f"""
WITH l AS ({LATEST_GAME_SCORES_SQL})
SELECT model, count(*) AS games, count_if(prediction = result) AS correct,
  count_if(prediction = result) / count(*) AS accuracy,
  cast(floor(100.0 * (count_if(prediction = result) / count(*))) AS integer) AS accuracy_pct
FROM l GROUP BY model
"""

SCORE_LOG_LOSS_SQL = f"""
WITH l AS ({LATEST_GAME_SCORES_SQL}),
q AS (SELECT model, result, least(greatest(p_blue, 1e-7), 1 - 1e-7) AS q FROM l)
SELECT model, count(*) AS games, avg(-(result * ln(q) + (1 - result) * ln(1 - q))) AS log_loss
FROM q GROUP BY model
"""

_BANDS_VALUES = ", ".join(
    [f"('win', {t}::DOUBLE, 'p >= {t}', 1)" for t in spec.WIN_THRESHOLDS]
    + [f"('loss', {t}::DOUBLE, '{'p < 0.5' if t == 0.5 else f'p <= {t}'}', 0)"
       for t in spec.LOSS_THRESHOLDS])

CONFIDENCE_BANDS_SQL = f"""
WITH l AS ({LATEST_GAME_SCORES_SQL}),
m AS (SELECT DISTINCT model FROM l),
b(direction, threshold, rule, want) AS (VALUES {_BANDS_VALUES}),
c AS (
  SELECT m.model, b.direction, b.threshold,
    count(l.gameid) AS games, count_if(l.result = b.want) AS correct
  FROM m CROSS JOIN b LEFT JOIN l ON l.model = m.model AND (
    (b.rule = 'p < 0.5' AND l.p_blue < 0.5) OR
    (b.direction = 'win' AND l.p_blue >= b.threshold) OR
    (b.direction = 'loss' AND b.rule <> 'p < 0.5' AND l.p_blue <= b.threshold))
  GROUP BY 1, 2, 3
)
SELECT model, direction, threshold, games, correct,
  CASE WHEN games > 0 THEN cast(floor(100.0 * correct / games) AS integer) END AS accuracy_pct
FROM c
"""

_ROUNDED_VALUES = ", ".join(
    [f"('win', {t}::DOUBLE, {c})" for t, c in spec.ROUNDED_WIN_BANDS]
    + [f"('loss', {t}::DOUBLE, {c})" for t, c in spec.ROUNDED_LOSS_BANDS])

CONFIDENCE_BANDS_ROUNDED_SQL = f"""
WITH l AS (SELECT *, round_even(p_blue * 100, 0) / 100 AS q FROM ({LATEST_GAME_SCORES_SQL})),
m AS (SELECT DISTINCT model FROM l),
b(direction, threshold, confidence_pct) AS (VALUES {_ROUNDED_VALUES}),
c AS (
  SELECT m.model, b.direction, b.threshold, b.confidence_pct,
    count(l.gameid) AS games, count_if(l.prediction = l.result) AS correct
  FROM m CROSS JOIN b LEFT JOIN l ON l.model = m.model AND (
    (b.direction = 'win' AND l.q >= b.threshold) OR (b.direction = 'loss' AND l.q <= b.threshold))
  GROUP BY 1, 2, 3, 4
)
SELECT model, direction, threshold, confidence_pct, games, correct,
  CASE WHEN games > 0 THEN cast(floor(100.0 * correct / games) AS integer) END AS accuracy_pct
FROM c
"""

BAND_REPORT_LINES_SQL = f"""
WITH a AS ({SCORE_ACCURACY_SQL}), r AS ({CONFIDENCE_BANDS_ROUNDED_SQL})
SELECT model, 0 AS line_no, 'Score of the overall model: ' || accuracy_pct || '%' AS line FROM a
UNION ALL
SELECT model,
  CASE direction WHEN 'win' THEN CASE threshold WHEN 0.9 THEN 1 WHEN 0.8 THEN 2 WHEN 0.7 THEN 3 ELSE 4 END
                 ELSE CASE threshold WHEN 0.1 THEN 5 WHEN 0.2 THEN 6 WHEN 0.3 THEN 7 ELSE 8 END END,
  games || ' games at or above ' || confidence_pct || '% likelihood ' ||
  CASE WHEN games > 0 THEN '(Accuracy: ' || accuracy_pct || '%)' ELSE '(Accuracy: n/a)' END
FROM r
"""

SCORE_PERCENT_ROWS_SQL = """
WITH s AS (
  SELECT score_id, gameid, model, cast(floor(p_blue * 100.0) AS integer) AS blue_pct,
    CASE WHEN model = 'sequential' THEN 100 - cast(floor(p_blue * 100.0) AS integer)
         ELSE cast(floor((1.0 - p_blue) * 100.0) AS integer) END AS red_pct
  FROM game_scores WHERE p_blue IS NOT NULL
), r AS (
  SELECT score_id, gameid, model, 'Blue' AS side, blue_pct AS win_pct FROM s
  UNION ALL SELECT score_id, gameid, model, 'Red', red_pct FROM s
)
SELECT *, CASE WHEN win_pct >= 70 THEN 'favoured' WHEN win_pct <= 30 THEN 'underdog'
               ELSE 'close' END AS zone
FROM r
"""
