"""Jobs on current team form: weekly snapshots, shared weeks and matchup inputs.

Current form covers a game and up to nine before it, from a team's ninth game.
A team's weekly form is the form of its last game in each Friday-to-Thursday
week; nothing carries over into a week without games.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import spec
from formcast.functions.time import parse_game_time, week_end, week_label
from formcast.operators import form as form_ops
from formcast.operators.pairing import distinct_matchups, pair_weekly_form
from formcast.plans.sql_text import listing, not_null, rolling
from formcast.sources.match_log import read_match_log
from formcast.sources.tables import read_table


def current_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Current form of every team game on the 12 model metrics."""
    return form_ops.current_form(read_match_log(spark, folder), spec.MODEL_METRICS)


def weekly_form_of(log_df: DataFrame, metrics: Sequence[str] = spec.MODEL_METRICS) -> DataFrame:
    return form_ops.weekly_form(form_ops.current_form(log_df, metrics), metrics)


def weekly_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's current form as of the end of each week in which it played."""
    return weekly_form_of(read_match_log(spark, folder))


def latest_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's most recent weekly form, ready to score an upcoming matchup."""
    return form_ops.latest_form(weekly_team_form(spark, folder))


def game_week_end(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (gameid, date) with its parsed time, week end and week label."""
    games = read_match_log(spark, folder).select("gameid", "date").distinct()
    timed = games.withColumn("game_time", parse_game_time(F.col("date")))
    ends = timed.withColumn("week_end", week_end(F.col("game_time")))
    return ends.withColumn("week_label", week_label(F.col("week_end")))


def team_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The weeks in which each team played, with its number of distinct games."""
    rows = form_ops.team_rows(read_match_log(spark, folder)) \
        .select("teamname", "gameid", parse_game_time(F.col("date")).alias("game_time")) \
        .where(F.col("teamname").isNotNull() & F.col("game_time").isNotNull())
    weeks = rows.select("teamname", week_end(F.col("game_time")).alias("week_end"), "gameid")
    return weeks.groupBy("teamname", "week_end").agg(F.count_distinct("gameid").alias("games"))


def shared_weeks_of(pairs: DataFrame, weekly: DataFrame) -> DataFrame:
    """Latest common week and number of common weeks for each (blue, red) pair (and extract)."""
    by = [c for c in ("extract_date",) if c in weekly.columns]
    keys = weekly.select("teamname", "week_end", *by)
    blue = keys.withColumnRenamed("teamname", "blue")
    red = keys.withColumnRenamed("teamname", "red")
    common = pairs.join(blue, "blue").join(red, ["red", "week_end", *by])
    return common.groupBy(*by, "blue", "red").agg(F.max("week_end").alias("week_end"),
                                             F.count(F.lit(1)).alias("shared_weeks"))


def latest_shared_week(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested matchup, the latest week in which both teams have form."""
    pairs = distinct_matchups(read_table(spark, folder, "matchups"))
    weekly = requested_form(read_match_log(spark, folder), pairs)
    return shared_weeks_of(pairs, weekly).select("blue", "red", "week_end", "shared_weeks")


def requested_form(log_df: DataFrame, pairs: DataFrame, metrics: Sequence[str] = spec.MODEL_METRICS) -> DataFrame:
    """Weekly form of the teams named in ``pairs``; all others are dropped before the windows."""
    asked = pairs.select(F.explode(F.array("blue", "red")).alias("teamname")).distinct()
    return weekly_form_of(log_df.join(asked, "teamname", "left_semi"), metrics)


def requested_weeks(log_df: DataFrame, pairs: DataFrame) -> DataFrame:
    """The teams and weeks of ``requested_form``, from the numbers of the games alone: no form is computed."""
    asked = pairs.select(F.explode(F.array("blue", "red")).alias("teamname")).distinct()
    games = form_ops.current_games(log_df.join(asked, "teamname", "left_semi"))
    return games.where((F.col("seq") >= spec.CURRENT_MIN_ROWS) & F.col("week_end").isNotNull()) \
        .select("teamname", "week_end").distinct()


def matchup_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 48 model inputs for every requested matchup and every shared week."""
    pairs = distinct_matchups(read_table(spark, folder, "matchups"))
    return pair_weekly_form(pairs, requested_form(read_match_log(spark, folder), pairs))


def matchup_request_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether, and why not, each matchup request yields a forecast."""
    log_df = read_match_log(spark, folder)
    requests = read_table(spark, folder, "matchups").select("request_id", "blue", "red")
    known = form_ops.team_rows(log_df).select("teamname").where(F.col("teamname").isNotNull()) \
        .distinct()
    known_blue = known.select(F.col("teamname").alias("blue"), F.lit(True).alias("_blue_known"))
    known_red = known.select(F.col("teamname").alias("red"), F.lit(True).alias("_red_known"))
    weekly = weekly_form_of(log_df)
    shared = shared_weeks_of(distinct_matchups(requests), weekly).select("blue", "red", "shared_weeks")
    checked = (requests.join(known_blue, "blue", "left").join(known_red, "red", "left")
               .join(shared, ["blue", "red"], "left"))
    status = (F.when(F.col("blue").isNull() | F.col("red").isNull(), "missing_team")
              .when(F.col("blue") == F.col("red"), "same_team")
              .when(F.col("_blue_known").isNull() | F.col("_red_known").isNull(), "unknown_team")
              .when(F.col("shared_weeks").isNull(), "no_shared_week")
              .otherwise("ok"))
    return checked.select("request_id", "blue", "red", status.alias("status"),
                          F.coalesce(F.col("shared_weeks"), F.lit(0).cast("long")).alias("shared_weeks"))


# Reference SQL (DuckDB).
_FMT = "'%Y-%m-%d %H:%M:%S'"
_CURRENT_WINDOW = "(PARTITION BY teamname ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
_WEEK_END = "(cast({t} AS date) + cast(7 - (isodow({t}) + 2) % 7 AS integer))"

CURRENT_ROLLING_FORM_SQL = f"""
WITH kept AS (
  SELECT DISTINCT gameid, participantid, teamname, date, {listing(spec.MODEL_METRICS)}
  FROM match_log
  WHERE position = 'team' AND teamname IS NOT NULL AND date IS NOT NULL AND {not_null(spec.MODEL_METRICS)}
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY teamname ORDER BY date, gameid, participantid) AS seq
  FROM kept
), form AS (
  SELECT gameid, participantid, teamname, try_strptime(date, {_FMT}) AS game_time, seq,
    {rolling(spec.MODEL_METRICS, _CURRENT_WINDOW)}
  FROM numbered
)
SELECT gameid, participantid, teamname, game_time, {_WEEK_END.format(t="game_time")} AS week_end,
  {listing(spec.form_columns())}
FROM form WHERE seq >= 9
"""

WEEKLY_TEAM_FORM_SQL = f"""
WITH cur AS ({CURRENT_ROLLING_FORM_SQL}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY teamname, week_end
                               ORDER BY game_time DESC, gameid DESC, participantid DESC) AS rn
  FROM cur WHERE week_end IS NOT NULL
)
SELECT teamname, week_end, gameid AS last_gameid, {listing(spec.form_columns())}
FROM ranked WHERE rn = 1
"""

LATEST_TEAM_FORM_SQL = f"""
WITH wk AS ({WEEKLY_TEAM_FORM_SQL}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY teamname ORDER BY week_end DESC) AS rn FROM wk
)
SELECT teamname, week_end, last_gameid, {listing(spec.form_columns())} FROM ranked WHERE rn = 1
"""

GAME_WEEK_END_SQL = f"""
WITH g AS (SELECT DISTINCT gameid, date FROM match_log),
t AS (SELECT gameid, date, try_strptime(date, {_FMT}) AS game_time FROM g)
SELECT gameid, date, game_time, {_WEEK_END.format(t="game_time")} AS week_end,
  strftime({_WEEK_END.format(t="game_time")}, '%m-%d') AS week_label
FROM t
"""

TEAM_WEEKS_SQL = f"""
WITH t AS (
  SELECT DISTINCT gameid, participantid, teamname, try_strptime(date, {_FMT}) AS game_time
  FROM match_log WHERE position = 'team' AND teamname IS NOT NULL
)
SELECT teamname, {_WEEK_END.format(t="game_time")} AS week_end, count(DISTINCT gameid) AS games
FROM t WHERE game_time IS NOT NULL GROUP BY 1, 2
"""

_PAIRS = "SELECT DISTINCT blue, red FROM matchups WHERE blue IS NOT NULL AND red IS NOT NULL"

LATEST_SHARED_WEEK_SQL = f"""
WITH wk AS ({WEEKLY_TEAM_FORM_SQL}), p AS ({_PAIRS})
SELECT p.blue, p.red, max(b.week_end) AS week_end, count(*) AS shared_weeks
FROM p JOIN wk b ON b.teamname = p.blue JOIN wk r ON r.teamname = p.red AND r.week_end = b.week_end
GROUP BY 1, 2
"""

MATCHUP_FEATURES_SQL = f"""
WITH wk AS ({WEEKLY_TEAM_FORM_SQL}), p AS ({_PAIRS})
SELECT p.blue, p.red, b.week_end,
  {", ".join(f"{'b' if f.endswith('_blue') else 'r'}.{f.rsplit('_', 1)[0]} AS {f}" for f in spec.FEATURES)}
FROM p JOIN wk b ON b.teamname = p.blue JOIN wk r ON r.teamname = p.red AND r.week_end = b.week_end
"""

MATCHUP_REQUEST_CHECK_SQL = f"""
WITH known AS (SELECT DISTINCT teamname FROM match_log WHERE position = 'team' AND teamname IS NOT NULL),
shared AS ({LATEST_SHARED_WEEK_SQL})
SELECT m.request_id, m.blue, m.red,
  CASE WHEN m.blue IS NULL OR m.red IS NULL THEN 'missing_team'
       WHEN m.blue = m.red THEN 'same_team'
       WHEN m.blue NOT IN (SELECT teamname FROM known) OR m.red NOT IN (SELECT teamname FROM known)
         THEN 'unknown_team'
       WHEN s.shared_weeks IS NULL THEN 'no_shared_week'
       ELSE 'ok' END AS status,
  coalesce(s.shared_weeks, 0) AS shared_weeks
FROM matchups m LEFT JOIN shared s ON s.blue = m.blue AND s.red = m.red
"""
