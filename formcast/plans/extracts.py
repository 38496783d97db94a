"""Jobs over the dated extracts: merged log, change log, snapshot archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.session import kept_folder
from formcast.sources import extracts as ext
from formcast.sources.match_log import read_match_log


def log_extract_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The match log updated by every extract in date order, latest delivery winning."""
    return ext.upsert(read_match_log(spark, folder), ext.read_extracts(spark, folder))


def extract_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered extract row classified as new, changed or unchanged."""
    return ext.change_log(read_match_log(spark, folder), ext.read_extracts(spark, folder))


def archive_snapshots(extracts: DataFrame, archive: str) -> None:
    """Store each extract date as its own partition, replacing only the dates written.

    Rows are gathered by date, and adaptive execution splits a large extract over several tasks.
    """
    extracts.hint("rebalance", "extract_date").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic") \
        .partitionBy("extract_date").parquet(archive)


def read_snapshot(spark: SparkSession, archive: str, extract_date) -> DataFrame:
    """One archived extract (partition pruning reads only that date's folder)."""
    return spark.read.parquet(archive).where(F.col("extract_date") == F.lit(extract_date))


def snapshot_report(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("gameid").alias("games"),
        F.count_if(F.col("position") == "team").alias("team_rows"))


def snapshot_ingest(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive each extract whole as a dated snapshot; report what each one holds.

    By default the archive is a folder kept for this data folder. Only the dates delivered are replaced there.
    """
    archive = archive or kept_folder(spark, folder, "snapshots")
    archive_snapshots(ext.read_extracts(spark, folder), archive)
    return snapshot_report(spark.read.parquet(archive))


_ID = "gameid, participantid"

LOG_EXTRACT_UPSERT_SQL = """
WITH v AS (
  SELECT *, DATE '0001-01-01' AS extract_date FROM match_log
  UNION ALL BY NAME SELECT * FROM log_extracts
), r AS (
  SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY extract_date DESC) AS rn FROM v
)
SELECT * EXCLUDE (rn, extract_date) FROM r WHERE rn = 1
"""

SNAPSHOT_INGEST_SQL = """
SELECT extract_date, count(*) AS rows, count(DISTINCT gameid) AS games,
  count_if(position = 'team') AS team_rows
FROM log_extracts GROUP BY extract_date
"""

# Stored match-log columns after the identity, in stored order (used by the reference SQL).
_LOG_COLUMNS = (
    "datacompleteness", "url", "league", "year", "split", "playoffs", "date", "game", "patch",
    "side", "position", "playername", "playerid", "teamname", "teamid", "champion",
    "gamelength", "result", "firstblood", "team_kpm", "ckpm", "firstdragon", "elementaldrakes",
    "opp_elementaldrakes", "elders", "opp_elders", "firstherald", "heralds", "firstbaron",
    "firsttower", "towers", "opp_towers", "firstmidtower", "firsttothreetowers", "turretplates",
    "opp_turretplates", "inhibitors", "opp_inhibitors", "dpm", "damagetakenperminute", "wpm",
    "wcpm", "vspm", "earned_gpm", "gspd", "cspm", "golddiffat10", "xpdiffat10", "csdiffat10",
    "killsat10", "assistsat10", "deathsat10", "opp_assistsat10", "golddiffat15", "xpdiffat15",
    "csdiffat15", "killsat15", "assistsat15", "deathsat15", "opp_assistsat15",
)

EXTRACT_CHANGE_LOG_SQL = f"""
WITH v AS (
  SELECT DISTINCT * FROM (
    SELECT *, DATE '0001-01-01' AS extract_date FROM match_log
    UNION ALL BY NAME SELECT * FROM log_extracts)
), p AS (
  SELECT extract_date, gameid, participantid,
    lag(gameid) OVER w IS NULL AS is_new,
    list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _LOG_COLUMNS)}],
                lambda x: x IS NOT NULL) AS diffs
  FROM v WINDOW w AS (PARTITION BY gameid, participantid ORDER BY extract_date)
)
SELECT extract_date, gameid, participantid,
  CASE WHEN is_new THEN 'new' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
  CASE WHEN is_new THEN []::VARCHAR[] ELSE diffs END AS changed_columns
FROM p WHERE extract_date <> DATE '0001-01-01'
"""
