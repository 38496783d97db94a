"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("match_log", "log_extracts", "game_scores", "matchups", "leagues")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("formcast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="formcast-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_of(records, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 6):
    """The Spark result equals the DuckDB result, ignoring row order."""
    expected = duck(folder).execute(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    def same(a, b):
        if isinstance(a, float) and isinstance(b, float) and not math.isnan(a):
            return abs(a - b) <= 0.5 * 10 ** -digits
        return _norm(a, digits) == _norm(b, digits)

    # Ordered by their rounded values, compared by the distance between the full ones.
    def order(row):
        return repr(tuple(_norm(v, digits) for v in row))

    diffs = [(a, b) for a, b in zip(sorted(got, key=order), sorted(expected, key=order))
             if len(a) != len(b) or not all(map(same, a, b))]
    assert not diffs, diffs[:3]



def make_log(spark, rows):
    """A small match log from dicts; unspecified metrics are 1.0 and text columns null.

    The rows are made up for the test; they only need the columns the jobs read.
    """
    from formcast import spec
    from pyspark.sql import types as T
    fields = [T.StructField("gameid", T.StringType()), T.StructField("participantid", T.IntegerType()),
              T.StructField("league", T.StringType()), T.StructField("side", T.StringType()),
              T.StructField("position", T.StringType()), T.StructField("teamname", T.StringType()),
              T.StructField("date", T.StringType()), T.StructField("result", T.IntegerType())]
    fields += [T.StructField(m, T.DoubleType()) for m in spec.METRICS]
    schema = T.StructType(fields)
    full = []
    for r in rows:
        row = {"league": "L1", "position": "team", "result": 0}
        row.update({m: 1.0 for m in spec.METRICS})
        row.update(r)
        full.append(tuple(row.get(f.name) for f in fields))
    return spark.createDataFrame(full, schema)


def team_series(team, values, side="Blue", start_day=1, metric="inhibitors", extra=None):
    """One team's games on consecutive days with one metric set to the given values."""
    rows = []
    for i, v in enumerate(values):
        row = {"gameid": f"{team}-{i:03d}", "participantid": 100 if side == "Blue" else 200,
               "side": side, "teamname": team,
               "date": f"2023-01-{start_day + i:02d} 12:00:00", metric: float(v)}
        if extra and i in extra:
            row.update(extra[i])
        rows.append(row)
    return rows
