"""Team lookups by league and match-log validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import spec
from formcast.functions.time import parse_game_time
from formcast.operators import form as form_ops
from formcast.session import run_folder
from formcast.sources.match_log import read_match_log
from formcast.sources.tables import read_table


def teams_in(log_df: DataFrame, league) -> DataFrame:
    """Distinct team names among all rows of a league code, matched exactly.

    ``league`` is a code or a one-column DataFrame of codes; a null team name
    present in the league gives one row with null.
    """
    if isinstance(league, DataFrame):
        rows = log_df.join(league.select("league").distinct(), "league", "left_semi")
    else:
        rows = log_df.where(F.col("league") == F.lit(league))
    return rows.select("teamname").distinct()


def first_listed_league(spark: SparkSession, folder: str) -> DataFrame:
    """The alphabetically first code of the league list, as a one-row DataFrame."""
    leagues = read_table(spark, folder, "leagues")
    return leagues.agg(F.min("league").alias("league"))


def teams_in_league(spark: SparkSession, folder: str, league: str | None = None) -> DataFrame:
    """Distinct team names that appear in a league (default: the first listed code)."""
    code = league if league is not None else first_listed_league(spark, folder)
    return teams_in(read_match_log(spark, folder), code)


def teams_by_league(spark: SparkSession, folder: str) -> DataFrame:
    """Every league's distinct team names with the league's name and game count."""
    log_df = read_match_log(spark, folder).select("league", "teamname", "gameid")
    names = read_table(spark, folder, "leagues").select("league", "league_name")
    per_team = log_df.groupBy("league", "teamname").agg(F.count_distinct("gameid").alias("games"))
    # The league list has one row per code and a fixed size, so it is broadcast.
    return per_team.join(F.broadcast(names), "league", "left") \
        .select("league", "teamname", "league_name", "games")


def validation_findings(log_df: DataFrame) -> DataFrame:
    """Rows the form jobs would drop or count twice: one finding per row and rule."""
    incomplete = ~form_ops.all_present(("teamname", "side", "date", spec.LABEL, *spec.METRICS))
    bad_date = parse_game_time(F.col("date")).isNull()
    per_key = log_df.groupBy("gameid", "participantid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("position").alias("position"),
        F.max(incomplete).alias("incomplete"),
        F.max(bad_date).alias("bad_date"))
    team = per_key.where(F.col("position") == "team")
    one_sided = team.groupBy("gameid").agg(F.count(F.lit(1)).alias("_n"),
                                           F.max("participantid").alias("participantid")) \
        .where(F.col("_n") == 1)
    one = F.lit(1).cast("long")
    findings = [
        per_key.where(F.col("copies") > 1)
        .select("gameid", "participantid", F.lit("repeated_row").alias("rule"), "copies"),
        one_sided.select("gameid", "participantid", F.lit("one_sided_game").alias("rule"),
                         one.alias("copies")),
        team.where("incomplete").select("gameid", "participantid",
                                        F.lit("incomplete_team_row").alias("rule"),
                                        one.alias("copies")),
        per_key.where("bad_date").select("gameid", "participantid", F.lit("bad_date").alias("rule"),
                                         one.alias("copies")),
    ]
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f)
    return out.select("gameid", F.col("participantid").cast("int").alias("participantid"),
                      "rule", F.col("copies").cast("long").alias("copies"))


def validate_match_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the findings as a quarantine table beside the unchanged log; return it."""
    out = out or run_folder(spark, "quarantine")
    validation_findings(read_match_log(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB).
_FIRST_LEAGUE = "(SELECT min(league) FROM leagues)"

TEAMS_IN_LEAGUE_SQL = f"SELECT DISTINCT teamname FROM match_log WHERE league = {_FIRST_LEAGUE}"

TEAMS_BY_LEAGUE_SQL = """
SELECT m.league, m.teamname, l.league_name, count(DISTINCT m.gameid) AS games
FROM match_log m LEFT JOIN leagues l ON l.league = m.league
GROUP BY m.league, m.teamname, l.league_name
"""

_INCOMPLETE = " OR ".join(f"{c} IS NULL" for c in ("teamname", "side", "date", "result", *spec.METRICS))

VALIDATE_MATCH_LOG_SQL = f"""
WITH k AS (
  SELECT gameid, participantid, count(*) AS copies, any_value(position) AS position,
    bool_or({_INCOMPLETE}) AS incomplete,
    bool_or(try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL
            OR NOT regexp_matches(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')) AS bad_date
  FROM match_log GROUP BY 1, 2
)
SELECT gameid, participantid, 'repeated_row' AS rule, copies FROM k WHERE copies > 1
UNION ALL
SELECT gameid, max(participantid), 'one_sided_game', 1 FROM k WHERE position = 'team'
  GROUP BY gameid HAVING count(*) = 1
UNION ALL
SELECT gameid, participantid, 'incomplete_team_row', 1 FROM k WHERE position = 'team' AND incomplete
UNION ALL
SELECT gameid, participantid, 'bad_date', 1 FROM k WHERE coalesce(bad_date, true)
"""
