"""Jobs that build the labelled training table from the match log.

Pipeline: scan by name -> team-total rows -> drop incomplete rows -> number each
team's games -> pre-game form over the nine previous games -> pair the two sides
of each game -> write the table.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators import form as form_ops
from formcast.operators.pairing import training_rows
from formcast.plans.sql_text import listing, not_null, rolling
from formcast.session import kept_folder, run_folder, write_marker
from formcast.sources.match_log import read_match_log, scan_match_log as typed_scan
from formcast.sources.training_table import read_training_table, write_training_table

log = logging.getLogger(__name__)

TRAINING_REQUIRED = ("teamname", "side", "date", spec.LABEL, *spec.METRICS)


def scan_match_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every match-log row with the fixed typed schema, columns chosen by name."""
    return typed_scan(read_match_log(spark, folder))


def team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Clean team-total rows: one per game side, typed and complete."""
    return form_ops.team_games(read_match_log(spark, folder))


def game_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's complete games numbered 1..n in time order, with n as games."""
    log_df = read_match_log(spark, folder)
    games = form_ops.sequenced_games(log_df, spec.METRICS, required=("game_time", "side", spec.LABEL),
                                     keep=("side", spec.LABEL), parsed_time=True)
    return games.select("gameid", F.col("participantid").cast("int").alias("participantid"),
                        "teamname", "seq", "games")


def pregame_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Team-level form over the nine previous complete games, all 42 metrics."""
    return form_ops.pregame_form(read_match_log(spark, folder), spec.METRICS)


def candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-game form on the metrics correlated with winning, with each team's own result."""
    form = form_ops.pregame_form(read_match_log(spark, folder), spec.CANDIDATE_METRICS)
    return form.select("gameid", "participantid", spec.LABEL,
                       *[f"{m}_{stat}" for m in spec.CANDIDATE_METRICS for stat in ("mean", "std")])


def training_table(log_df: DataFrame, block: int | None = None,
                   window: int = spec.PREGAME_GAMES) -> DataFrame:
    """The training table of a log, as a lazy plan."""
    pregame = form_ops.pregame_form(log_df, spec.MODEL_METRICS, block, window)
    return training_rows(pregame)


def partial_training_table(log_df: DataFrame) -> DataFrame:
    """The training table from what games with partial data have: only those metrics are asked for and needed."""
    metrics = spec.PARTIAL_METRICS
    return training_rows(form_ops.pregame_form(log_df, metrics, complete=metrics), metrics)


def cleaning_counts(log_df: DataFrame) -> DataFrame:
    """One row with the log's ``raw``, ``distinct``, ``team`` and ``complete`` rows, from one pass."""
    team = F.col("position") == "team"
    rows = log_df.groupBy("gameid", "participantid").agg(
        F.count(F.lit(1)).alias("copies"), F.bool_or(team).alias("team"),
        F.bool_or(team & form_ops.all_present(TRAINING_REQUIRED)).alias("complete"))
    return rows.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("raw"), F.count(F.lit(1)).alias("distinct"),
                    F.count_if("team").alias("team"), F.count_if("complete").alias("complete"))


def build_training_table(spark: SparkSession, folder: str, out: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Build, check and write the training table; return it as read back.

    The table goes to ``out``, by default a folder kept for this data folder, and replaces the one there. It is
    written aside first, and a null cell fails the job before anything is replaced. Row counts after each stage are
    saved beside the table: those of cleaning from a narrow pass of their own, the others collected while writing.
    """
    out = out or kept_folder(spark, folder, "training_table")
    aside = run_folder(spark, "training_table")
    # Observations are registered on a session of their own, which keeps the
    # caller's session free of observation state (MLlib closures capture it).
    observed = spark.newSession()
    log_df = read_match_log(observed, folder)
    stages = {name: Observation(name) for name in ("with_form", "training")}
    pregame = form_ops.pregame_form(log_df, spec.MODEL_METRICS) \
        .observe(stages["with_form"], F.count(F.lit(1)).alias("rows"))
    table = training_rows(pregame)
    any_null = F.lit(False)
    for c in table.columns:
        any_null = any_null | F.col(c).isNull()
    table = table.observe(stages["training"], F.count(F.lit(1)).alias("rows"),
                          F.count_if(any_null).alias("null_rows"))
    write_training_table(table, aside)
    counts = cleaning_counts(log_df).first().asDict()
    counts |= {name: obs.get["rows"] for name, obs in stages.items()}
    counts["columns"] = len(table.columns)
    log.info("training table stages: %s", counts)
    null_rows = stages["training"].get["null_rows"]
    if null_rows:
        raise ValueError(f"training table has {null_rows} rows with a null cell")
    write_training_table(read_training_table(spark, aside), out, fmt)
    write_marker(spark, f"{out}/_stage_counts.json", json.dumps(counts))
    return read_training_table(spark, out, fmt)


def training_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training table, replacing any earlier one, and read it back by name."""
    return build_training_table(spark, folder, kept_folder(spark, folder, "training_table_roundtrip"))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each stage of the training-table build, and its column count."""
    log_df = read_match_log(spark, folder)
    sides = form_ops.pregame_form(log_df, spec.MODEL_METRICS).groupBy("gameid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("side") == "Blue").alias("blue"),
        F.count_if(F.col("side") == "Red").alias("red"))
    formed = sides.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("with_form"),
                       F.count_if((F.col("blue") == 1) & (F.col("red") == 1)).alias("training"),
                       F.lit(2 + len(spec.FEATURES)).cast("long").alias("columns"))
    return cleaning_counts(log_df).unpivot([], ["raw", "distinct", "team", "complete"], "stage", "rows") \
        .union(formed.unpivot([], ["with_form", "training", "columns"], "stage", "rows"))


def missing_cell_count(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per stored column of the match log, and their total."""
    log_df = read_match_log(spark, folder)
    counts = log_df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}")
                          for i, c in enumerate(log_df.columns)])
    pairs = []
    for i, c in enumerate(log_df.columns):
        pairs.append(F.struct(F.lit(c).alias("column"), F.col(f"c{i}").cast("long").alias("nulls")))
    total = sum((F.col(f"c{i}").cast("long") for i in range(len(log_df.columns))), F.lit(0).cast("long"))
    pairs.append(F.struct(F.lit("total").alias("column"), total.alias("nulls")))
    return counts.select(F.inline(F.array(*pairs)))


# Reference SQL (DuckDB) for the training table over the view match_log.
_PREGAME_WINDOW = ("(PARTITION BY teamname ORDER BY seq "
                   "ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)")
BUILD_TRAINING_TABLE_SQL = f"""
WITH kept AS (
  SELECT DISTINCT * FROM match_log
  WHERE position = 'team' AND {not_null(TRAINING_REQUIRED)}
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY teamname ORDER BY date, gameid, participantid) AS seq
  FROM kept
), form AS (
  SELECT gameid, side, result, seq, {rolling(spec.MODEL_METRICS, _PREGAME_WINDOW)}
  FROM numbered
), with_form AS (
  SELECT * FROM form WHERE seq >= 10
), paired_games AS (
  SELECT gameid FROM with_form GROUP BY gameid
  HAVING count_if(side = 'Blue') = 1 AND count_if(side = 'Red') = 1
), blue AS (
  SELECT * FROM with_form WHERE side = 'Blue'
), red AS (
  SELECT * FROM with_form WHERE side = 'Red'
)
SELECT b.gameid, b.result,
  {", ".join(f"{'b' if f.endswith('_blue') else 'r'}.{f.rsplit('_', 1)[0]} AS {f}" for f in spec.FEATURES)}
FROM blue b JOIN red r ON b.gameid = r.gameid
WHERE b.gameid IN (SELECT gameid FROM paired_games)
"""

TEAM_GAMES_SQL = f"""
SELECT DISTINCT gameid, participantid, side, teamname, league,
  strptime(date, '%Y-%m-%d %H:%M:%S') AS game_time, result, {listing(spec.METRICS)}
FROM match_log
WHERE position = 'team' AND teamname IS NOT NULL AND side IS NOT NULL AND result IS NOT NULL
  AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND {not_null(spec.METRICS)}
"""

GAME_SEQUENCE_SQL = f"""
WITH kept AS ({TEAM_GAMES_SQL})
SELECT gameid, participantid, teamname,
  row_number() OVER (PARTITION BY teamname ORDER BY game_time, gameid, participantid) AS seq,
  count(*) OVER (PARTITION BY teamname) AS games
FROM kept
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM match_log),
c AS (SELECT * FROM d WHERE position = 'team' AND {not_null(TRAINING_REQUIRED)}),
n AS (SELECT *, row_number() OVER (PARTITION BY teamname ORDER BY date, gameid, participantid) AS seq FROM c),
t AS ({BUILD_TRAINING_TABLE_SQL})
SELECT 'raw' AS stage, (SELECT count(*) FROM match_log) AS rows
UNION ALL SELECT 'distinct', (SELECT count(*) FROM d)
UNION ALL SELECT 'team', (SELECT count(*) FROM d WHERE position = 'team')
UNION ALL SELECT 'complete', (SELECT count(*) FROM c)
UNION ALL SELECT 'with_form', (SELECT count(*) FROM n WHERE seq >= 10)
UNION ALL SELECT 'training', (SELECT count(*) FROM t)
UNION ALL SELECT 'columns', {2 + len(spec.FEATURES)}
"""

CANDIDATE_FEATURES_SQL = f"""
WITH kept AS (
  SELECT DISTINCT * FROM match_log WHERE position = 'team' AND {not_null(TRAINING_REQUIRED)}
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY teamname ORDER BY date, gameid, participantid) AS seq FROM kept
), form AS (
  SELECT gameid, participantid, result, seq, {rolling(spec.CANDIDATE_METRICS, _PREGAME_WINDOW)} FROM numbered
)
SELECT gameid, participantid, result, {", ".join(f"{m}_mean, {m}_std" for m in spec.CANDIDATE_METRICS)}
FROM form WHERE seq >= 10
"""
