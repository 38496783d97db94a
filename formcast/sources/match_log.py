"""The match log: one row per game x participant, typed by column name.

Stored logs may be wider than what the jobs use and may list columns in any
order, so every scan selects and casts by name.  Text columns are kept exactly as
stored; the game start time is parsed from its text without a time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast import spec
from formcast.functions.time import parse_game_time
from formcast.session import path_exists
from formcast.sources.tables import table_path

# Text tokens that a delimited log uses for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "n/a")

# Columns that hold whole numbers, besides the metrics.
WHOLE_NUMBERS = ("participantid", "year", "playoffs", "game", "gamelength", spec.LABEL)

# The typed schema of a scanned log, declared by column name.
SCAN_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("gameid", "teamname", "league", "side", "position")]
    + [T.StructField("date", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in spec.METRICS]
    + [T.StructField(spec.LABEL, T.IntegerType())]
)

# Columns the team-level jobs carry besides the metrics.
TEAM_KEYS = ("gameid", "participantid", "side", "teamname", "league", "date", "position", spec.LABEL)


def match_log_path(spark: SparkSession, folder: str) -> str:
    """Where a data folder has its log: ``match_log.csv`` as delivered, if there is one, else the Parquet table."""
    csv = f"{folder.rstrip('/')}/match_log.csv"
    return csv if path_exists(spark, csv) else table_path(folder, "match_log")


def read_match_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log, every column and row. A CSV log gets its types by column name."""
    path = match_log_path(spark, folder)
    return read_match_log_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def scan_match_log(log: DataFrame) -> DataFrame:
    """Every row of the log with the fixed typed schema, columns chosen by name.

    Strings stay as stored, the start time becomes a timestamp without zone (null
    when the text does not parse), metrics become doubles and the label an int.
    Other stored columns are ignored.
    """
    cols = []
    for field in SCAN_SCHEMA.fields:
        if field.name == "date":
            cols.append(parse_game_time(F.col("date").cast("string")).alias("date"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return log.select(*cols)


def read_match_log_csv(spark: SparkSession, paths: str | list[str], exact: bool = False) -> DataFrame:
    """A delimited log with a header row, typed by column name.

    Every field is read as text first (a CSV schema would otherwise be applied by
    position), spaces in header names become underscores, the usual missing-value
    tokens become null, and then columns are picked and cast by name.

    With ``exact``, text is kept as it is: only a field without quotes and signs is null, and
    quoted text may have line breaks (then a file is read by one task, so logs should have several).
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"') \
        .option("multiLine", exact).csv(paths)
    renamed = raw.toDF(*[c.strip().replace(" ", "_") for c in raw.columns])
    nulled = renamed.select(*[
        F.col(c) if exact else F.when(F.col(c).isin(*NULL_TOKENS), F.lit(None)).otherwise(F.col(c)).alias(c)
        for c in renamed.columns
    ])
    for metric in spec.METRICS:
        nulled = nulled.withColumn(metric, F.col(metric).try_cast("double"))
    return nulled.withColumns({c: F.col(c).try_cast("int") for c in WHOLE_NUMBERS if c in nulled.columns})
