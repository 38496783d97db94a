"""Helpers that spell column lists for the reference SQL kept beside each job."""

from __future__ import annotations

from collections.abc import Sequence


def not_null(columns: Sequence[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in columns)


def listing(columns: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in columns)


def rolling(metrics: Sequence[str], window: str) -> str:
    means = [f"avg({m}) OVER {window} AS {m}_mean" for m in metrics]
    stds = [f"stddev_samp({m}) OVER {window} AS {m}_std" for m in metrics]
    return ", ".join(means + stds)
