"""Clustering vectors of integers around centroids, exactly, through dictionaries of subvectors.

Each vector is cut into blocks of a few dimensions. A chunk of vectors stores every distinct subvector of a
block once, as a column store does with repeated values, and per vector only its code. In each round the
distances from the centroids are worked out for the distinct subvectors; a vector's distance is the sum of those
of its codes. All arithmetic is on integers, so results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from formcast.llm.storage import stored
from formcast.llm.vectors import as_integers, complete

#: Dimensions in a block: two have few distinct subvectors, whatever the number of vectors.
BLOCK = 2


def encoded(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a block, and for each row the number of its equal among them."""
    codes = np.zeros(len(block), np.int64)
    for column in block.T:
        values, at = np.unique(column, return_inverse=True)
        codes = np.unique(codes * len(values) + at, return_inverse=True)[1]
    return block[np.unique(codes, return_index=True)[1]], codes


class Chunk:
    """Vectors of one batch as codes into the distinct subvectors of each block."""

    def __init__(self, row: dict) -> None:
        codes = np.frombuffer(row["codes"], "<i4").reshape(len(row["sizes"]), -1)
        distinct, at = np.frombuffer(row["subvectors"], "<i8"), 0
        self.blocks = []
        for size, width, own in zip(row["sizes"], row["widths"], codes):
            self.blocks.append((distinct[at:at + size * width].reshape(size, width), own))
            at += size * width

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, of equally near ones the first, and the squared distance."""
        total, at = 0, 0
        for distinct, codes in self.blocks:
            part = centroids[:, at:at + distinct.shape[1]]
            total = total + ((distinct[:, None] - part) ** 2).sum(2)[codes]
            at += distinct.shape[1]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """The sum of the vectors of each cluster: how often it has each subvector, times the subvector."""
        parts = []
        for distinct, codes in self.blocks:
            times = np.bincount(cluster * len(distinct) + codes, minlength=clusters * len(distinct))
            parts.append(times.reshape(clusters, -1) @ distinct)
        return np.concatenate(parts, 1)


def packed(vectors: DataFrame, dims: int, scale: float) -> DataFrame:
    """One row per chunk of ``id`` and ``vector``: the ids, the codes and the distinct subvectors."""
    kind = vectors.schema["id"].dataType
    id_type = to_arrow_type(kind)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = as_integers(batch.column("vector"), dims, scale)
            pairs = [encoded(rows[:, at:at + BLOCK]) for at in range(0, dims, BLOCK)]
            yield pa.RecordBatch.from_pylist([{
                "ids": batch.column("id").to_pylist(), "codes": b"".join(codes.astype("<i4").tobytes() for _, codes in pairs),
                "sizes": [len(distinct) for distinct, _ in pairs], "widths": [distinct.shape[1] for distinct, _ in pairs],
                "subvectors": b"".join(distinct.astype("<i8").tobytes() for distinct, _ in pairs)}], schema)

    schema = pa.schema({"ids": pa.list_(id_type), "codes": pa.binary(), "sizes": pa.list_(pa.int32()),
                        "widths": pa.list_(pa.int32()), "subvectors": pa.binary()})
    return vectors.mapInArrow(chunks, f"ids array<{kind.simpleString()}>, codes binary, sizes array<int>, "
                                      "widths array<int>, subvectors binary")


def cluster_totals(chunks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, np.ndarray]]:
    """For each cluster that has vectors: their number, the sum of their distances and their sum."""
    clusters, dims = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((clusters, 2 + dims), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                cluster, distance = chunk.nearest(centroids)
                found[:, 0] += np.bincount(cluster, minlength=clusters)
                np.add.at(found[:, 1], cluster, distance)
                found[:, 2:] += chunk.sums(cluster, clusters)
        place = np.arange(found.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(found.ravel())], ["place", "total"])

    summed = np.zeros(clusters * (2 + dims), object)
    for row in chunks.mapInArrow(totals, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        summed[row.place] = row.total
    return {at: (row[0], row[1], row[2:]) for at, row in enumerate(summed.reshape(clusters, -1)) if row[0]}


def clustered(rows: DataFrame, id_col: str, vector_col: str, order: Column, dims: int, clusters: int = 16,
              rounds: int = 3, scale: float = 1.0) -> tuple[DataFrame, np.ndarray, dict[int, tuple[int, int]]]:
    """Vectors by nearest centroid, after ``rounds`` rounds of assigning and averaging.

    Components count as integers, ``scale`` times their value rounded down. Centroids start as the vectors that come
    first by ``order`` (of equal ones the smaller vector), and move to the mean of their vectors, rounded down; one
    without vectors stays. Vectors that are null, have a null or non-finite component, or have not ``dims`` of them are
    left out. Repeated rows count each. With fewer vectors than ``clusters`` there are fewer centroids.

    Returns ``id``, ``cluster`` and squared ``distance`` of each vector; the centroids; and for each cluster with
    vectors their number and the sum of their distances. Only the centroids and their sums reach the driver. Sums
    must fit 64 bits, as they do for components below a million and a billion vectors.
    """
    kept = rows.where(complete(F.col(vector_col), dims)).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), order.alias("order"))
    first = kept.orderBy(F.asc_nulls_last("order"), "vector").limit(clusters).collect()
    centroids = np.floor(scale * np.array([r.vector for r in first], float).reshape(-1, dims)).astype(np.int64)
    kind = kept.schema["id"].dataType
    if not first:
        return kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids, {}
    chunks = stored(packed(kept.select("id", "vector"), dims, scale), "subvectors")
    for _ in range(rounds):
        centroids = centroids.copy()
        for at, (n, _, total) in cluster_totals(chunks, centroids).items():
            centroids[at] = total // n
    final = cluster_totals(chunks, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids in zip(batch.drop_columns(["ids"]).to_pylist(), batch.column("ids")):
                cluster, distance = Chunk(row).nearest(centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    found = chunks.mapInArrow(assigned, f"id {kind.simpleString()}, cluster int, distance long")
    return found, centroids, {at: (n, inertia) for at, (n, inertia, _) in final.items()}
