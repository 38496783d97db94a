"""Reproducible train / holdout assignment, samples of exact size and stratified folds.

All follow a seeded MD5 of the game id, so they do not depend on row order or partitioning.
A split by percent depends on nothing but the id. A sample of exact size is the first rows in
hash order: a histogram of the hashes shows in which narrow range the last of them lies, and
only the rows of that range are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators.sequence import number_within


#: Bits of a hash that the histogram does not tell apart: it has up to 65,536 ranges.
RANGE_BITS = 16


def hash_order(key: Column, seed: int = spec.SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:' || key) as an unsigned integer."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8), 16, 10).cast("long")


def hash_percent(key: Column, seed: int = spec.SPLIT_SEED) -> Column:
    """The hash order modulo 100."""
    return (hash_order(key, seed) % 100).cast("int")


def among_first(table: DataFrame, sizes: Sequence[int], key: str = "gameid", seed: int = spec.SPLIT_SEED) -> list[Column]:
    """For each size, whether a row is among that many first ones in hash order, ties by key.

    Exact for keys without repeats. No rows are first for a size of 0, all for one beyond the table's.
    """
    order = hash_order(F.col(key), seed)
    rows = table.select(order.alias("h"), F.col(key).alias("k")).withColumn("range", F.shiftright("h", RANGE_BITS))
    counts = sorted(rows.groupBy("range").count().collect())
    starts = dict(zip((r["range"] for r in counts), accumulate((r["count"] for r in counts), initial=0)))
    total = sum(r["count"] for r in counts)
    last = {size: max(r for r, start in starts.items() if start < size) for size in sizes if 0 < size < total}
    ranked = rows.where(F.col("range").isin([*last.values()])).withColumn(
        "rank", F.row_number().over(Window.partitionBy("range").orderBy("h", "k")))
    wanted = F.lit(False)
    for size, at in last.items():
        wanted = wanted | ((F.col("range") == at) & (F.col("rank") == size - starts[at]))
    ends = {starts[r["range"]] + r["rank"]: (r["h"], r["k"]) for r in ranked.where(wanted).collect()} if last else {}
    return [(order < ends[size][0]) | ((order == ends[size][0]) & (F.col(key) <= ends[size][1])) if size in ends
            else F.lit(size > 0) for size in sizes]


def sampled(table: DataFrame, share: float = 0.8, key: str = "gameid", seed: int = spec.SPLIT_SEED) -> DataFrame:
    """``share`` of the rows, to the nearest whole number."""
    return table.where(among_first(table, [round(share * table.count())], key, seed)[0])


def with_exact_split(table: DataFrame, holdout: Fraction = Fraction(1, 5), key: str = "gameid",
                     seed: int = spec.SPLIT_SEED) -> DataFrame:
    """Add ``split`` with ``holdout`` of the rows, rounded up, in 'holdout': the last ones in hash order."""
    n = table.count()
    first = among_first(table, [n - math.ceil(holdout * n)], key, seed)[0]
    return table.withColumn("split", F.when(first, "train").otherwise("holdout"))


def with_split(table: DataFrame, key: str = "gameid", seed: int = spec.SPLIT_SEED,
               train_percent: int = spec.TRAIN_PERCENT) -> DataFrame:
    """Add ``split``: 'train' when the hash percent is below ``train_percent``, else 'holdout'."""
    return table.withColumn(
        "split", F.when(hash_percent(F.col(key), seed) < train_percent, "train").otherwise("holdout"))


def with_folds(table: DataFrame, k: int = 5, key: str = "gameid", label: str = spec.LABEL,
               seed: int = spec.FOREST_SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1, dealt round-robin within each label in hash order.

    Folds are disjoint, cover every row, hold about a fifth each and have similar
    label shares.  The round-robin position is ``row_number`` within the label,
    computed as a chunked count so that one label never sits in one task whole.
    """
    # Chunks are ranges of the hash value, so they order consistently with it.
    keyed = table.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))) \
        .withColumn("_chunk", F.floor((F.col("_h") / F.lit(2.0 ** 64) + 0.5) * 1024))
    numbered = number_within(keyed, label, [F.col("_h"), F.col(key)], "_chunk", seq="_pos")
    return numbered.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_h", "_chunk", "_pos")
