"""Putting the two sides of a game, or of a requested matchup, on one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast import spec


def pair_sides_by_game(form: DataFrame, values: Sequence[str], label: str = spec.LABEL) -> DataFrame:
    """One row per game with each side's values, suffixed ``_blue`` and ``_red``.

    The label is the Blue row's.  A game needs exactly one Blue and one Red row;
    games missing a side (or with an ambiguous side) give no row.  One grouping
    by game id replaces a self-join, so the form is planned once and shuffled once.
    """
    blue = F.col("side") == "Blue"
    red = F.col("side") == "Red"
    aggs = [F.count_if(blue).alias("_n_blue"), F.count_if(red).alias("_n_red"),
            F.max(F.when(blue, F.col(label))).alias(label)]
    for v in values:
        aggs.append(F.max(F.when(blue, F.col(v))).alias(f"{v}_blue"))
        aggs.append(F.max(F.when(red, F.col(v))).alias(f"{v}_red"))
    paired = form.groupBy("gameid").agg(*aggs)
    return paired.where((F.col("_n_blue") == 1) & (F.col("_n_red") == 1)).drop("_n_blue", "_n_red")


def training_rows(pregame: DataFrame, metrics: Sequence[str] = spec.MODEL_METRICS, keep: Sequence[str] = ()) -> DataFrame:
    """The labelled training table: gameid, result and the model inputs (48 for all metrics) in order.

    Columns in ``keep`` follow, with the Blue row's values.
    """
    paired = pair_sides_by_game(pregame, [*spec.form_columns(metrics), *keep])
    return paired.select("gameid", F.col(spec.LABEL).cast("int").alias(spec.LABEL), *spec.features_of(metrics),
                         *[F.col(f"{c}_blue").alias(c) for c in keep])


def distinct_matchups(matchups: DataFrame) -> DataFrame:
    """Distinct (blue, red) requests with both names present, compared as stored."""
    return (matchups.select("blue", "red")
            .where(F.col("blue").isNotNull() & F.col("red").isNotNull())
            .distinct())


def pair_weekly_form(pairs: DataFrame, weekly: DataFrame,
                     metrics: Sequence[str] = spec.MODEL_METRICS) -> DataFrame:
    """The model inputs (48 for all metrics) for each pair and each week both teams have form.

    Weeks in which only one team played give no row; a team named twice pairs
    with itself. Where ``pairs`` names a week, only that week is returned. An
    ``extract_date`` in ``weekly`` keeps the forms of different extracts apart.
    """
    by = [c for c in ("extract_date",) if c in weekly.columns]
    values = spec.form_columns(metrics)
    blue = weekly.select(F.col("teamname").alias("blue"), "week_end", *by,
                         *[F.col(v).alias(f"{v}_blue") for v in values])
    red = weekly.select(F.col("teamname").alias("red"), "week_end", *by,
                        *[F.col(v).alias(f"{v}_red") for v in values])
    named = [c for c in ("blue", "week_end", *by) if c in pairs.columns]
    joined = pairs.join(blue, named, "inner").join(red, ["red", "week_end", *by], "inner")
    return joined.select(*by, "blue", "red", "week_end", *spec.features_of(metrics))
