"""Keeping the columns that an operator does not use out of its way, whatever their names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USED = ("doc_id", "text")


def set_apart(docs: DataFrame, used: Sequence[str] = USED) -> DataFrame:
    """The ``used`` columns, and all others inside one column ``others``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, *([F.struct(*others).alias("others")] if others else []))


def put_back(docs: DataFrame, columns: Sequence[str], used: Sequence[str] = USED) -> DataFrame:
    """The original ``columns`` in their order, from rows that were set apart; what was added since is dropped."""
    return docs.select(*[F.col(c) if c in used else F.col(f"others.`{c}`").alias(c) for c in columns])
