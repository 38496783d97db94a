"""Jobs on who the teams are: their records against each other, names and home leagues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators import form as form_ops
from formcast.operators.ratings import team_ratings
from formcast.plans.sql_text import listing
from formcast.plans.weekly import WEEKLY_TEAM_FORM_SQL, weekly_team_form
from formcast.sources.match_log import read_match_log
from formcast.sources.tables import read_table


def meetings(log_df: DataFrame) -> DataFrame:
    """One row per game between two differently named teams: gameid, date, blue, red, blue_won."""
    def of(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    games = form_ops.team_rows(log_df).groupBy("gameid").agg(
        F.max("date").alias("date"), of("Blue", "teamname").alias("blue"),
        of("Red", "teamname").alias("red"), (of("Blue", spec.LABEL) == 1).alias("blue_won"))
    return games.where("blue != red")


def head_to_head_record(spark: SparkSession, folder: str) -> DataFrame:
    """Wins and losses of every pair of teams that met, by side, with their latest meeting."""
    a_blue, blue_won = F.col("blue") < F.col("red"), F.col("blue_won")
    games = meetings(read_match_log(spark, folder))
    records = games.groupBy(F.least("blue", "red").alias("team_a"), F.greatest("blue", "red").alias("team_b")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(a_blue & blue_won).alias("a_blue_wins"), F.count_if(a_blue & ~blue_won).alias("a_blue_losses"),
        F.count_if(~a_blue & ~blue_won).alias("a_red_wins"), F.count_if(~a_blue & blue_won).alias("a_red_losses"),
        F.max_by(F.struct(F.col("gameid").alias("last_gameid"), F.col("date").alias("last_date"),
                          F.col("blue").alias("last_blue"),
                          F.when(blue_won, F.col("blue")).otherwise(F.col("red")).alias("last_winner")),
                 F.struct("date", "gameid")).alias("last"))
    return records.select(*[c for c in records.columns if c != "last"], "last.*")


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team rated by its results and the strength of its opponents, across all leagues."""
    return team_ratings(meetings(read_match_log(spark, folder)))


def loosely(name: Column) -> Column:
    """A name without differences in case or spacing."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def known_teams(log_df: DataFrame) -> DataFrame:
    """Every team name of the log with its latest row and ``current``, the same team's newest name.

    A team is followed over renames by the team id of the latest row that has one.
    """
    rows = form_ops.team_rows(log_df).where(F.col("teamname").isNotNull()) \
        .select("teamname", "teamid", F.struct(*form_ops.GAME_ORDER).alias("latest"))
    names = rows.groupBy("teamname").agg(
        F.max("latest").alias("latest"),
        F.max_by("teamid", F.when(F.col("teamid").isNotNull(), F.col("latest"))).alias("teamid"))
    newest = rows.where(F.col("teamid").isNotNull()).groupBy("teamid") \
        .agg(F.max_by("teamname", "latest").alias("newest"))
    return names.join(newest, "teamid", "left") \
        .select("teamname", "latest", F.coalesce("newest", "teamname").alias("current"))


def resolve_requested_teams(spark: SparkSession, folder: str) -> DataFrame:
    """The team meant by each requested name, despite case, extra spaces or a former name."""
    teams = known_teams(read_match_log(spark, folder))
    exact = teams.select(F.col("teamname").alias("typed"), F.struct("teamname", "current").alias("exact"))
    loose = teams.groupBy(loosely(F.col("teamname")).alias("key")) \
        .agg(F.max_by(F.struct("teamname", "current"), "latest").alias("loose"))
    asked = read_table(spark, folder, "matchups").select("request_id", F.inline(F.array(
        F.struct(F.lit("Blue").alias("side"), F.col("blue").alias("typed")),
        F.struct(F.lit("Red").alias("side"), F.col("red").alias("typed")))))
    found = asked.join(exact, "typed", "left").withColumn("key", loosely(F.col("typed"))).join(loose, "key", "left")
    match = F.when(F.col("exact").isNotNull(), "exact").when(F.col("loose").isNotNull(), "loose").otherwise("none")
    team = F.coalesce("exact", "loose")
    return found.select("request_id", "side", "typed", team["teamname"].alias("found"), match.alias("match"),
                        team["current"].alias("current"))


def home_leagues(log_df: DataFrame, leagues: DataFrame) -> DataFrame:
    """Each team's home league: where it played most games, international events left out."""
    international = leagues.where("region = 'Global'").select("league")
    played = (form_ops.team_rows(log_df).where(F.col("teamname").isNotNull())
              .join(international, "league", "left_anti")
              .groupBy("teamname", "league").agg(F.count_distinct("gameid").alias("games")))
    return played.groupBy("teamname").agg(F.min_by("league", F.struct(-F.col("games"), "league")).alias("league"))


def weekly_form_by_league(spark: SparkSession, folder: str) -> DataFrame:
    """Each league's average current form per week, every home team counting once."""
    homes = home_leagues(read_match_log(spark, folder), read_table(spark, folder, "leagues"))
    return weekly_team_form(spark, folder).join(homes, "teamname").groupBy("league", "week_end").agg(
        F.count(F.lit(1)).alias("teams"), *[F.avg(c).alias(c) for c in spec.form_columns()])


# Reference SQL (DuckDB).
HEAD_TO_HEAD_RECORD_SQL = """
WITH t AS (SELECT DISTINCT gameid, date, side, teamname, result FROM match_log WHERE position = 'team'),
g AS (
  SELECT b.gameid, b.date, b.teamname AS blue, r.teamname AS red, b.result = 1 AS blue_won,
    CASE WHEN b.result = 1 THEN b.teamname ELSE r.teamname END AS winner
  FROM t b JOIN t r ON b.gameid = r.gameid AND b.side = 'Blue' AND r.side = 'Red' AND b.teamname <> r.teamname
), p AS (SELECT *, least(blue, red) AS team_a, greatest(blue, red) AS team_b FROM g),
n AS (SELECT *, row_number() OVER (PARTITION BY team_a, team_b ORDER BY date DESC, gameid DESC) AS back FROM p)
SELECT team_a, team_b, count(*) AS games,
  count_if(blue = team_a AND winner = team_a), count_if(blue = team_a AND winner = team_b),
  count_if(red = team_a AND winner = team_a), count_if(red = team_a AND winner = team_b),
  max(gameid) FILTER (back = 1), max(date) FILTER (back = 1), max(blue) FILTER (back = 1),
  max(winner) FILTER (back = 1)
FROM n GROUP BY team_a, team_b
"""

_LOOSE = "trim(regexp_replace(lower({0}), ' +', ' ', 'g'), ' ')"
RESOLVE_REQUESTED_TEAMS_SQL = f"""
WITH t AS (SELECT DISTINCT teamname, teamid, date, gameid, participantid FROM match_log
           WHERE position = 'team' AND teamname IS NOT NULL),
names AS (SELECT * FROM t QUALIFY row_number() OVER (
  PARTITION BY teamname ORDER BY date DESC, gameid DESC, participantid DESC) = 1),
ids AS (SELECT teamname, teamid FROM t WHERE teamid IS NOT NULL QUALIFY row_number() OVER (
  PARTITION BY teamname ORDER BY date DESC, gameid DESC, participantid DESC) = 1),
newest AS (SELECT teamid, teamname FROM t WHERE teamid IS NOT NULL QUALIFY row_number() OVER (
  PARTITION BY teamid ORDER BY date DESC, gameid DESC, participantid DESC) = 1),
loose AS (SELECT {_LOOSE.format("teamname")} AS key, teamname FROM names QUALIFY row_number() OVER (
  PARTITION BY {_LOOSE.format("teamname")} ORDER BY date DESC, gameid DESC, participantid DESC) = 1),
asked AS (SELECT request_id, 'Blue' AS side, blue AS typed FROM matchups
          UNION ALL SELECT request_id, 'Red', red FROM matchups),
found AS (SELECT a.*, coalesce(n.teamname, l.teamname) AS found,
    CASE WHEN n.teamname IS NOT NULL THEN 'exact' WHEN l.teamname IS NOT NULL THEN 'loose' ELSE 'none' END AS match
  FROM asked a LEFT JOIN names n ON n.teamname = a.typed LEFT JOIN loose l ON l.key = {_LOOSE.format("a.typed")})
SELECT f.*, coalesce(w.teamname, f.found) AS current
FROM found f LEFT JOIN ids i ON i.teamname = f.found LEFT JOIN newest w ON w.teamid = i.teamid
"""

WEEKLY_FORM_BY_LEAGUE_SQL = f"""
WITH played AS (
  SELECT teamname, league, count(DISTINCT gameid) AS games FROM match_log
  WHERE position = 'team' AND teamname IS NOT NULL
    AND league NOT IN (SELECT league FROM leagues WHERE region = 'Global')
  GROUP BY teamname, league
), homes AS (SELECT teamname, league FROM played
             QUALIFY row_number() OVER (PARTITION BY teamname ORDER BY games DESC, league) = 1)
SELECT league, week_end, count(*) AS teams, {listing([f"avg({c})" for c in spec.form_columns()])}
FROM ({WEEKLY_TEAM_FORM_SQL}) JOIN homes USING (teamname) GROUP BY league, week_end
"""
