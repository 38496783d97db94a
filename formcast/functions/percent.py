"""Probabilities to whole percents, chart zones and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formcast import spec


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def truncated_percent(p: Column | str) -> Column:
    """floor(100 * p) as an int, the product in double precision (0.58 gives 57)."""
    return F.floor(_c(p) * F.lit(100.0)).cast("int")


def zone(pct: Column | str) -> Column:
    """'favoured' at 70 or above, 'underdog' at 30 or below, otherwise 'close'."""
    c = _c(pct)
    return (F.when(c >= spec.FAVOURED_PCT, "favoured")
            .when(c <= spec.UNDERDOG_PCT, "underdog")
            .otherwise("close"))


def round_probability(p: Column | str) -> Column:
    """p rounded to two places, half to even on the double p * 100."""
    return F.rint(_c(p) * F.lit(100.0)) / F.lit(100.0)


def floor_share_percent(correct: Column | str, games: Column | str) -> Column:
    """floor(100 * correct / games) as an int; null when there are no games."""
    g = _c(games)
    return F.when(g > 0, F.floor(F.lit(100.0) * _c(correct) / g).cast("int"))
