"""Whitening embeddings: projecting them on their principal components, each scaled to unit variance.

The centred vectors are never multiplied with each other, which would square their errors. Each task reduces its
vectors block by block to a triangular matrix with the same singular values, and the triangles are reduced in turn to
one, which is all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from formcast.llm.singular import leading
from formcast.llm.storage import stored
from formcast.llm.vectors import as_integers, complete

#: Tasks that reduce the triangles of all others before the last one does.
REDUCERS = 32
BLOCK_ROWS = 4096


def reduced(triangle: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The triangle of all rows so far and these, block by block."""
    for at in range(0, len(rows), BLOCK_ROWS):
        triangle = np.linalg.qr(np.concatenate([triangle, rows[at:at + BLOCK_ROWS]]), mode="r")
    return triangle


def triangle_of(vectors: DataFrame, dims: int, scale: float, offset: int, n: int, total: np.ndarray) -> np.ndarray:
    """A triangular matrix R with R'R = X'X for the centred vectors X."""

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.empty((0, dims))
        for batch in batches:
            triangle = reduced(triangle, (n * (as_integers(batch.column(0), dims, scale) + offset) - total) / n)
        yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["triangle"])

    def of_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.empty((0, dims))
        for batch in batches:
            for one in batch.column(0):
                triangle = reduced(triangle, np.frombuffer(one.as_py()).reshape(-1, dims))
        yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["triangle"])

    triangles = vectors.mapInArrow(of_vectors, "triangle binary")
    for tasks in (REDUCERS, 1):
        triangles = triangles.repartition(tasks).mapInArrow(of_triangles, "triangle binary")
    found = np.frombuffer(triangles.first()[0]).reshape(-1, dims)
    return np.concatenate([found, np.zeros((dims - len(found), dims))])


def totals(vectors: DataFrame, dims: int, scale: float, offset: int) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of their integer components."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(dims + 1, np.int64)
        for batch in batches:
            rows = as_integers(batch.column(0), dims, scale) + offset
            found += [len(rows), *rows.sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims + 1, dtype=np.int32)), pa.array(found)], ["place", "total"])

    rows = vectors.mapInArrow(added, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(dims + 1, np.int64)
    for row in rows:
        found[row.place] = row.total
    return int(found[0]), found[1:]


def squares(rows: np.ndarray) -> pa.Array:
    """The sum of the squares of each row of integers; null if it doesn't fit 64 bits."""
    if not rows.size or rows.shape[1] * int(np.abs(rows).max()) ** 2 < 2 ** 63:
        return pa.array((rows * rows).sum(1), pa.int64())
    return pa.array([s if (s := sum(x * x for x in row)) < 2 ** 63 else None for row in rows.tolist()], pa.int64())


def whitened(rows: DataFrame, id_col: str, vector_col: str, dims: int, components: int = 8, scale: float = 1.0,
             offset: int = 0) -> DataFrame:
    """Each vector projected on the leading principal components of all, with variance one along each of them.

    Components of a vector count as integers: ``scale`` times their value, rounded down, plus ``offset``. Vectors that
    are null, have a null or non-finite component, or have not ``dims`` of them are left out. Repeated rows count each.

    Returns per vector its ``id``, ``n`` (the number of vectors), ``deviation`` (the squared distance of ``n`` times the
    vector from the sum of all; null if it doesn't fit 64 bits), ``whitened`` (one number per component, largest
    variance first), ``explained`` (each component's share of the whole variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity). Directions without variance are left out, so equal vectors, or
    fewer than two, give empty lists and a null error.
    """
    kept = rows.where(complete(F.col(vector_col), dims)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    vectors = kept.select("vector")
    n, total = totals(vectors, dims, scale, offset)
    triangle = triangle_of(vectors, dims, scale, offset, n, total) if n else np.zeros((dims, dims))
    values, directions = leading(triangle, components)
    found = len(directions)
    onto = (directions / np.sqrt(values[:found, None] / max(n, 1))).T
    kind = kept.schema["id"].dataType
    id_type = to_arrow_type(kind)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * (as_integers(batch.column("vector"), dims, scale) + offset) - total
            stops = pa.array(np.arange(len(apart) + 1) * found, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(id_type), squares(apart), pa.ListArray.from_arrays(stops, pa.array((apart / n @ onto).ravel()))],
                ["id", "deviation", "whitened"])

    result = stored(kept.mapInArrow(projected, f"id {kind.simpleString()}, deviation long, whitened array<double>"), "whitened")
    pairs = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))
             for i in range(found) for j in range(i + 1)]
    error = max(result.agg(*pairs).first()) if found else None
    return result.select("id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         F.array(*map(F.lit, (values[:found] / max(values.sum(), 1e-300)).tolist())).cast("array<double>").alias("explained"),
                         F.lit(error).cast("double").alias("identity_error"))
