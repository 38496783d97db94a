"""Accuracy in cumulative confidence bands.

Each band's count and correct count is one conditional count inside a single
grouped aggregate (partial aggregation on the map side, one small shuffle), and
the per-band columns are then unpivoted into rows.  Every band appears, with 0
games and a null accuracy when it is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast import spec
from formcast.functions.percent import floor_share_percent, round_probability


def _unpivot(grouped: DataFrame, group_cols: Sequence[str], bands: list[tuple]) -> DataFrame:
    """bands: (label, threshold, confidence_pct or None, games_col, correct_col)."""
    structs = [F.struct(F.lit(label).alias("direction"),
                        F.lit(threshold).cast("double").alias("threshold"),
                        F.lit(conf).cast("int").alias("confidence_pct"),
                        F.col(games).cast("long").alias("games"),
                        F.col(correct).cast("long").alias("correct"))
               for label, threshold, conf, games, correct in bands]
    rows = grouped.select(*group_cols, F.inline(F.array(*structs)))
    return rows.withColumn("accuracy_pct", floor_share_percent("correct", "games"))


def confidence_bands(scored: DataFrame, p: str = "p", label: str = spec.LABEL,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Ten cumulative bands on the raw probability.

    'win' t holds p >= t and is correct when the label is 1; 'loss' 0.5 holds
    p < 0.5 and 'loss' t < 0.5 holds p <= t, correct when the label is 0.
    """
    pc, y = F.col(p), F.col(label)
    aggs, bands = [], []
    for i, t in enumerate(spec.WIN_THRESHOLDS):
        inside = pc >= t
        aggs += [F.count_if(inside).alias(f"w{i}_g"), F.count_if(inside & (y == 1)).alias(f"w{i}_c")]
        bands.append(("win", t, None, f"w{i}_g", f"w{i}_c"))
    for i, t in enumerate(spec.LOSS_THRESHOLDS):
        inside = (pc < t) if t == 0.5 else (pc <= t)
        aggs += [F.count_if(inside).alias(f"l{i}_g"), F.count_if(inside & (y == 0)).alias(f"l{i}_c")]
        bands.append(("loss", t, None, f"l{i}_g", f"l{i}_c"))
    grouped = scored.groupBy(*group_cols).agg(*aggs)
    return _unpivot(grouped, group_cols, bands).drop("confidence_pct")


def rounded_bands(scored: DataFrame, p: str = "p", prediction: str = "prediction",
                  label: str = spec.LABEL, group_cols: Sequence[str] = (),
                  overall: bool = False) -> DataFrame:
    """Eight cumulative bands on p rounded to two places (half to even).

    'win' t holds q >= t and 'loss' t holds q <= t; a row is correct when its
    predicted class equals the label.  With ``overall`` an extra row, direction
    'overall' and threshold null, counts every row.
    """
    q = round_probability(F.col(p))
    right = F.col(prediction) == F.col(label)
    aggs, bands = [], []
    if overall:
        aggs += [F.count(F.lit(1)).alias("o_g"), F.count_if(right).alias("o_c")]
        bands.append(("overall", None, None, "o_g", "o_c"))
    for i, (t, conf) in enumerate(spec.ROUNDED_WIN_BANDS):
        aggs += [F.count_if(q >= t).alias(f"w{i}_g"), F.count_if((q >= t) & right).alias(f"w{i}_c")]
        bands.append(("win", t, conf, f"w{i}_g", f"w{i}_c"))
    for i, (t, conf) in enumerate(spec.ROUNDED_LOSS_BANDS):
        aggs += [F.count_if(q <= t).alias(f"l{i}_g"), F.count_if((q <= t) & right).alias(f"l{i}_c")]
        bands.append(("loss", t, conf, f"l{i}_g", f"l{i}_c"))
    grouped = scored.groupBy(*group_cols).agg(*aggs)
    return _unpivot(grouped, group_cols, bands)


def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = spec.LABEL,
             group_cols: Sequence[str] = ()) -> DataFrame:
    """games, correct, accuracy and its floor percent per group."""
    out = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col(prediction) == F.col(label)).alias("correct"))
    acc = F.col("correct") / F.col("games")
    return out.withColumn("accuracy", acc).withColumn(
        "accuracy_pct", F.floor(F.lit(100.0) * F.col("accuracy")).cast("int"))


def clipped_log_loss_term(p: Column, y: Column) -> Column:
    """Binary cross-entropy of one row, p clipped to [1e-7, 1 - 1e-7], natural log."""
    eps = spec.PROBABILITY_CLIP
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def report_lines(acc: DataFrame, bands: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The printed report: an overall line (0) and one line per rounded band (1-8)."""
    overall = acc.select(*group_cols, F.lit(0).alias("line_no"),
                         F.format_string("Score of the overall model: %d%%",
                                         F.col("accuracy_pct")).alias("line"))
    order = F.when(F.col("direction") == "win",
                   F.array_position(F.array(*[F.lit(t) for t, _ in spec.ROUNDED_WIN_BANDS]),
                                    F.col("threshold")))
    order = order.otherwise(len(spec.ROUNDED_WIN_BANDS) + F.array_position(
        F.array(*[F.lit(t) for t, _ in spec.ROUNDED_LOSS_BANDS]), F.col("threshold")))
    accuracy_text = F.when(F.col("games") > 0,
                           F.format_string("(Accuracy: %d%%)", F.col("accuracy_pct"))) \
        .otherwise(F.lit("(Accuracy: n/a)"))
    band_lines = bands.where(F.col("direction").isin("win", "loss")).select(
        *group_cols, order.cast("int").alias("line_no"),
        F.format_string("%d games at or above %d%% likelihood %s", F.col("games"),
                        F.col("confidence_pct"), accuracy_text).alias("line"))
    return overall.unionByName(band_lines)
