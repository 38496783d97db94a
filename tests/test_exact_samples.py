"""Samples of exact size in hash order, and numbering all rows."""

import hashlib
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from formcast.operators import split
from formcast.operators.sequence import number_all


def in_hash_order(n):
    return sorted(map(str, range(n)), key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], k))


@pytest.mark.parametrize("bits", [16, 31])
def test_first_rows_in_hash_order(spark, monkeypatch, bits):
    """Also where the histogram has two ranges only, so that nearly all rows are ranked."""
    monkeypatch.setattr(split, "RANGE_BITS", bits)
    table, order = spark.range(1003).select(F.col("id").cast("string").alias("gameid")).repartition(5), in_hash_order(1003)
    sizes = [0, 1, 2, 500, 501, 1002, 1003, 2000]
    for size, first in zip(sizes, split.among_first(table, sizes)):
        assert {r.gameid for r in table.where(first).collect()} == set(order[:size])


@pytest.mark.parametrize("n", [0, 1, 4, 5, 6, 12, 101])
def test_sizes_are_exact(spark, n):
    table = spark.range(n).select(F.col("id").cast("string").alias("gameid"))
    assert split.sampled(table).count() == round(0.8 * n)
    held = {r.gameid for r in split.with_exact_split(table, Fraction(1, 5)).where("split = 'holdout'").collect()}
    assert held == set(in_hash_order(n)[n - math.ceil(n / 5):])


def test_all_rows_are_numbered_in_order(spark, tmp_path):
    """Made-up games, most of one team."""
    rows = [("hot" if k % 5 else f"t{k % 7}", f"2024-{k % 12:02d}", k) for k in range(3000)]
    df = spark.createDataFrame(rows, "teamname string, date string, game int").repartition(6)
    got = number_all(df, ["teamname", "date", "game"], str(tmp_path / "ranges")).orderBy("row_id").collect()
    assert [r.row_id for r in got] == list(range(1, 3001))
    assert [(r.teamname, r.date, r.game) for r in got] == sorted(rows)
    assert number_all(df.limit(0), ["game"], str(tmp_path / "none")).count() == 0
