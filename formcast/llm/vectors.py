"""Reading stored vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def complete(vector: Column, dims: int | None = None) -> Column:
    """Whether a vector is there, has ``dims`` components if given, and none of them is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) == dims if dims else F.lit(True)), F.lit(False))


def as_integers(vectors: pa.Array, dims: int, scale: float) -> np.ndarray:
    """One row per vector: each component times ``scale``, rounded down."""
    return np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64).reshape(-1, dims)
