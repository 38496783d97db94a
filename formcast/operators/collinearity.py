"""Correlation and variance inflation of form features.

One distributed pass (MLlib ``Correlation.corr``) yields the k x k Pearson
matrix; everything else (variance inflation of any subset, pruning rounds) is
linear algebra on that small matrix.  A feature's VIF is 1 / (1 - R^2) of its
least-squares fit on the others with an intercept, and R^2 = r' R_oo^+ r from
the correlation matrix; constant features get a null VIF and exact collinearity
gives +infinity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Pearson correlations of the columns over all rows; NaN where a column is constant.

    A null or NaN is an error: leaving such rows out would change every correlation.
    """
    cols = list(columns)
    # The statistics take several passes (column stats, covariance, spread), so the
    # input is materialized once instead of recomputing its lineage each time.
    numeric = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).checkpoint(eager=True)
    vectors = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="error").transform(numeric)
    matrix = Correlation.corr(vectors, "_v", "pearson").first()[0]
    out = matrix.toArray()
    stds = numeric.agg(*[F.stddev_pop(c).alias(c) for c in cols]).first()
    for i, c in enumerate(cols):
        if not stds[c]:
            out[i, :] = np.nan
            out[:, i] = np.nan
    return out


def lower_triangle(matrix: np.ndarray, columns: Sequence[str]) -> list[tuple[str, str, float | None]]:
    """(later column, earlier column, corr) for every unordered pair; null for NaN."""
    rows = []
    for a in range(len(columns)):
        for b in range(a):
            v = float(matrix[a, b])
            rows.append((columns[a], columns[b], None if math.isnan(v) else max(-1.0, min(1.0, v))))
    return rows


def vif_from_correlation(matrix: np.ndarray, names: Sequence[str]) -> dict[str, float | None]:
    """Variance inflation of each named feature against all the others."""
    k = len(names)
    out: dict[str, float | None] = {}
    constant = [bool(np.isnan(matrix[i, i])) for i in range(k)]
    for i, name in enumerate(names):
        if constant[i]:
            out[name] = None
            continue
        others = [j for j in range(k) if j != i and not constant[j]]
        if not others:
            out[name] = 1.0
            continue
        r = matrix[np.ix_(others, [i])][:, 0]
        r_oo = matrix[np.ix_(others, others)]
        r2 = float(r @ np.linalg.pinv(r_oo, rcond=1e-12, hermitian=True) @ r)
        out[name] = math.inf if r2 >= 1.0 - 1e-12 else 1.0 / (1.0 - r2)
    return out


def prune_by_vif(matrix: np.ndarray, names: Sequence[str], limit: float):
    """Drop the most inflated feature until every VIF is below ``limit``.

    Returns (feature, status, step, vif) per starting feature; a null VIF counts
    as below the limit and ties go to the earlier feature.
    """
    remaining = list(range(len(names)))
    result = {}
    step = 0
    while remaining:
        sub = matrix[np.ix_(remaining, remaining)]
        vifs = vif_from_correlation(sub, [names[i] for i in remaining])
        worst, worst_vif = None, None
        for i in remaining:
            v = vifs[names[i]]
            if v is not None and v >= limit and (worst_vif is None or v > worst_vif):
                worst, worst_vif = i, v
        if worst is None:
            for i in remaining:
                result[names[i]] = (names[i], "kept", None, vifs[names[i]])
            break
        step += 1
        result[names[worst]] = (names[worst], "removed", step, worst_vif)
        remaining.remove(worst)
    return [result[n] for n in names]
