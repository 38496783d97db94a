"""Dated re-deliveries of recent games (extracts) and the log they update.

Identity is (gameid, participantid).  Applying extracts in date order, the
latest delivered row of an identity replaces the earlier one; identities never
delivered keep their match-log row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.sources.tables import read_table

IDENTITY = ("gameid", "participantid")
# Sorts before every real extract date: the match log is the oldest version.
LOG_VERSION_TEXT = "0001-01-01"


def log_version():
    return F.lit(LOG_VERSION_TEXT).cast("date")


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_extracts")


def versions(log_df: DataFrame, extracts: DataFrame) -> DataFrame:
    """Every delivered version of every identity; the log's rows carry 0001-01-01.

    Repeats within one delivery are exact copies and are not removed here; the
    consumers below handle them inside their own grouping.
    """
    cols = log_df.columns
    base = log_df.withColumn("extract_date", log_version())
    return base.unionByName(extracts.select(*cols, "extract_date"))


def upsert(log_df: DataFrame, extracts: DataFrame) -> DataFrame:
    """The log updated by every extract, latest delivery winning; log columns only.

    A grouped max_by keeps each identity's newest version (exact copies agree);
    identities are small groups and partial aggregation runs before the shuffle.
    """
    cols = log_df.columns
    every = versions(log_df, extracts)
    latest = every.groupBy(*IDENTITY).agg(
        F.max_by(F.struct(*[c for c in cols if c not in IDENTITY]), F.col("extract_date")).alias("_v"))
    return latest.select(*IDENTITY, "_v.*").select(*cols)


def history(log_df: DataFrame, extracts: DataFrame) -> DataFrame:
    """Every version of every identity with the time it held: from ``valid_from`` until before ``valid_until``.

    A version starts with its delivery and ends with the next one, if any, so the log as of a date is one filter. The
    log's own rows hold from the start. Of exact copies in one delivery only one holds for any time.
    """
    by_date = Window.partitionBy(*IDENTITY).orderBy("extract_date")
    return versions(log_df, extracts).withColumn("valid_until", F.lead("extract_date").over(by_date)) \
        .withColumnRenamed("extract_date", "valid_from")


def dates_held(days: Sequence[dt.date]) -> Column:
    """Those of the given dates on which a row of the history held, as an array."""
    until = F.col("valid_until")
    return F.filter(F.array(*map(F.lit, days)).cast("array<date>"),
                    lambda day: (day >= F.col("valid_from")) & (until.isNull() | (day < until)))


def change_log(log_df: DataFrame, extracts: DataFrame) -> DataFrame:
    """Classify each delivered row as new, changed or unchanged against the state before it.

    One shuffle clusters each identity's versions (a handful of rows); inside it,
    copies within a delivery are dropped and ``lag`` finds the previous version.
    """
    cols = log_df.columns
    values = [c for c in cols if c not in IDENTITY]
    every = versions(log_df, extracts).repartition(*IDENTITY)
    once = every.withColumn("_copy", F.row_number().over(
        Window.partitionBy(*IDENTITY, "extract_date").orderBy("extract_date"))).where("_copy = 1")
    w = Window.partitionBy(*IDENTITY).orderBy("extract_date")
    prev = once.select(*IDENTITY, "extract_date", *values,
                       F.lag(F.struct(*values)).over(w).alias("_prev"))
    delivered = prev.where(F.col("extract_date") != log_version())
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in values]
    changed_cols = F.when(F.col("_prev").isNull(), F.array().cast("array<string>")) \
        .otherwise(F.array_compact(F.array(*differs)))
    change = F.when(F.col("_prev").isNull(), "new") \
        .when(F.size("_changed") > 0, "changed").otherwise("unchanged")
    return delivered.withColumn("_changed", changed_cols).select(
        "extract_date", "gameid", F.col("participantid").cast("int").alias("participantid"),
        change.alias("change"), F.col("_changed").alias("changed_columns"))


def extract_dates(extracts: DataFrame) -> list[dt.date]:
    """The distinct delivery dates, in order (one value per extract)."""
    return [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]
