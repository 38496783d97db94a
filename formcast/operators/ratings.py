"""Team ratings from results alone: who beat whom, and how strong they were."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The fit ends when wins and expected wins of all teams differ by their ratings but for this.
PRECISION = 1e-8
MAX_ROUNDS = 100


def summed_by_team(results: DataFrame, value: Callable[..., np.ndarray], teams: int) -> np.ndarray:
    """Per team the ``value`` of its results as Blue less that of its results as Red; at the end the sum of all.

    ``value`` gets the numbers of both teams, the count and whether Blue won, as arrays.
    """
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(teams + 1)
        for batch in batches:
            b, r, n, won = (column.to_numpy() for column in batch.columns)
            v = value(b, r, n, won)
            found[:teams] += np.bincount(b, v, teams) - np.bincount(r, v, teams)
            found[teams] += v.sum()
        place = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(found[place])], ["place", "total"])

    out = np.zeros(teams + 1)
    for row in results.mapInArrow(added, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        out[row.place] = row.total
    return out


def fitted(results: DataFrame, teams: int) -> np.ndarray:
    """All ratings, then the advantage of Blue: Newton's method, each step solved by conjugate gradients.

    Every product with the matrix of second derivatives is one pass over the results, so it is never built.
    """
    def chance(x: np.ndarray, b: np.ndarray, r: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(x[b] - x[r] + x[teams])))

    def gradient(x: np.ndarray) -> np.ndarray:
        return x - summed_by_team(results, lambda b, r, n, won: n * (won - chance(x, b, r)), teams)

    def bent(x: np.ndarray, d: np.ndarray) -> np.ndarray:
        def value(b: np.ndarray, r: np.ndarray, n: np.ndarray, won: np.ndarray) -> np.ndarray:
            p = chance(x, b, r)
            return n * p * (1 - p) * (d[b] - d[r] + d[teams])
        return d + summed_by_team(results, value, teams)

    x = np.zeros(teams + 1)
    slope = gradient(x)
    for _ in range(MAX_ROUNDS):
        size = np.linalg.norm(slope)
        if size <= PRECISION:
            break
        step, rest = np.zeros(teams + 1), -slope
        towards = rest
        for _ in range(MAX_ROUNDS):
            product = bent(x, towards)
            along = (rest @ rest) / (towards @ product)
            step, later = step + along * towards, rest - along * product
            if np.linalg.norm(later) <= min(0.1, size) * size:
                break
            towards, rest = later + (later @ later) / (rest @ rest) * towards, later
        following = gradient(x + step)
        while np.linalg.norm(following) > size and np.linalg.norm(step) > PRECISION:
            step = step / 2
            following = gradient(x + step)
        x, slope = x + step, following
    return x


def team_ratings(meetings: DataFrame) -> DataFrame:
    """A rating per team from ``blue``, ``red`` and ``blue_won`` of each meeting.

    Blue wins with the chance 1 / (1 + exp(-(rating of Blue - rating of Red + advantage))). Ratings and the advantage of
    playing Blue make the results most likely, less half the sum of their squares: a team with few games stays near
    zero, and ratings add up to zero. Returns ``teamname``, ``rating``, ``blue_advantage``, ``games``, ``wins`` and
    ``expected_wins``.

    Meetings of the same teams with the same result are counted first, so the fit reads one row for each. Only the
    ratings themselves reach the Spark driver.
    """
    results = meetings.groupBy("blue", "red", "blue_won").agg(F.count(F.lit(1)).cast("double").alias("n"))
    names = sorted(r[0] for r in results.select(F.explode(F.array("blue", "red"))).distinct().collect())
    spark = meetings.sparkSession
    known = spark.createDataFrame(list(enumerate(names)), "place int, team string")
    rows = results.join(known.toDF("b", "blue"), "blue").join(known.toDF("r", "red"), "red") \
        .select("b", "r", "n", F.col("blue_won").cast("double").alias("won")).checkpoint()
    x, teams = fitted(rows, len(names)), len(names)
    of_blue = [summed_by_team(rows, value, teams) for value in (
        lambda b, r, n, won: n * won, lambda b, r, n, won: n / (1 + np.exp(-(x[b] - x[r] + x[teams]))))]
    games = rows.select(F.explode(F.array("b", "r")).alias("place"), "n").groupBy("place").agg(F.sum("n").alias("n"))
    as_red = rows.groupBy(F.col("r").alias("place")).agg(F.sum("n").alias("n_red"))
    # A team's wins as Red are its games there less Blue's wins in them.
    wins, expected = (found[:teams].tolist() for found in of_blue)
    rated = spark.createDataFrame(list(zip(range(teams), names, x[:teams].tolist(), wins, expected)),
                                  "place int, teamname string, rating double, wins double, expected double")
    lost = F.coalesce("n_red", F.lit(0.0))
    return rated.join(games, "place").join(as_red, "place", "left").select(
        "teamname", "rating", F.lit(float(x[teams])).alias("blue_advantage"), F.col("n").cast("long").alias("games"),
        F.round(F.col("wins") + lost).cast("long").alias("wins"), (F.col("expected") + lost).alias("expected_wins"))
