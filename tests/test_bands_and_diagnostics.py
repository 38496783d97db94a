"""Confidence bands and variance inflation on small exact cases."""

import math

from formcast.operators import bands as band_ops
from formcast.operators import collinearity as col_ops

# Made-up scores: (p, result), with prediction = 1 when p > 0.5.
ROWS = [(.95, 1), (.85, 0), (.70, 1), (.50, 1), (.496, 0), (.40, 1), (.10, 0)]


def _scored(spark, rows):
    return spark.createDataFrame([(p, y, int(p > 0.5)) for p, y in rows],
                                 "p double, result int, prediction int")


def test_raw_bands(spark):
    got = {(r.direction, r.threshold): (r.correct, r.games)
           for r in band_ops.confidence_bands(_scored(spark, ROWS)).collect()}
    assert got == {("win", .9): (1, 1), ("win", .8): (1, 2), ("win", .7): (2, 3), ("win", .6): (2, 3),
                   ("win", .5): (3, 4), ("loss", .5): (2, 3), ("loss", .4): (1, 2),
                   ("loss", .3): (1, 1), ("loss", .2): (1, 1), ("loss", .1): (1, 1)}


def test_rounded_bands(spark):
    got = {(r.direction, r.threshold): (r.correct, r.games)
           for r in band_ops.rounded_bands(_scored(spark, ROWS)).collect()}
    assert got == {("win", .9): (1, 1), ("win", .8): (1, 2), ("win", .7): (2, 3), ("win", .5): (3, 5),
                   ("loss", .49): (1, 2), ("loss", .3): (1, 1), ("loss", .2): (1, 1),
                   ("loss", .1): (1, 1)}


def test_empty_band_has_null_accuracy(spark):
    rows = band_ops.confidence_bands(_scored(spark, ROWS[1:])).collect()
    top = [r for r in rows if r.direction == "win" and r.threshold == .9][0]
    assert (top.games, top.correct, top.accuracy_pct) == (0, 0, None)


def test_vif_two_features(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0), (5.0, 5.0)],
                               "a double, b double")
    m = col_ops.correlation_matrix(df, ["a", "b"])
    assert abs(m[0, 1] - 0.8) < 1e-12
    vif = col_ops.vif_from_correlation(m, ["a", "b"])
    assert all(abs(v - 2.777778) < 1e-6 for v in vif.values())


def test_vif_constant_and_collinear(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i + 1, 3.0, float(i * i % 7)) for i in range(20)],
                               "a double, b double, c double, d double")
    m = col_ops.correlation_matrix(df, ["a", "b", "c", "d"])
    vif = col_ops.vif_from_correlation(m, ["a", "b", "c", "d"])
    assert vif["c"] is None
    assert math.isinf(vif["a"]) and math.isinf(vif["b"])
    assert vif["d"] >= 1.0
    pruned = col_ops.prune_by_vif(m, ["a", "b", "c", "d"], 5.0)
    removed = [r for r in pruned if r[1] == "removed"]
    assert [r[0] for r in removed] == ["a"]          # tie goes to the earlier feature
    assert all(r[3] is None or r[3] < 5 for r in pruned if r[1] == "kept")
