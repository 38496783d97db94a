"""Bounded samples of labelled rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_GROUPS = 1000


def bounded_sample(rows: DataFrame, group: str, key: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each group, all rows of smaller groups.

    A row is chosen by a hash of its key, so the choice is the same on every run and no group
    is gathered in one task. Groups are classes such as languages; over 1,000 are an error.
    """
    sizes = rows.groupBy(group).count().limit(MAX_GROUPS + 1).collect()
    if len(sizes) > MAX_GROUPS:
        raise ValueError(f"{group} has over {MAX_GROUPS} values")
    share: Column = F.lit(0.0)
    for size in sizes:
        share = F.when(F.col(group) == size[group], per_group / size["count"]).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(place < share)
