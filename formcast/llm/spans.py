"""Cutting byte spans out of documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def referred(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``ref``, which tells apart rows that share an id but not a text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.xxhash64(F.col(id_col), text).alias("ref"))


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same bytes as maximal runs, in order; spans that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]]) if len(starts) else np.empty(0, int)
    return starts[first], reach[np.r_[first[1:] - 1, len(reach) - 1]] if len(first) else reach


def without_spans(docs: DataFrame, spans: DataFrame, least: int = 1) -> DataFrame:
    """Removes from each text the bytes that its spans cover.

    ``docs`` is the result of :func:`referred`; ``spans`` has ``ref``, ``doc_id``, ``start`` and ``stop``
    in bytes. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (binary). Runs of under ``least`` bytes stay.
    """
    kind = "struct<n_removed:long,n_spans:long,kept:binary>"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            raw = text.as_py().encode()
            if own.is_valid:
                found = own.values.flatten()
                starts, stops = merged(found[0].to_numpy(), found[1].to_numpy())
                long = stops - starts >= least
                starts, stops = starts[long], stops[long]
                kept = b"".join(raw[a:b] for a, b in zip([0, *stops], [*starts, len(raw)]))
                rows.append((len(raw) - len(kept), len(starts), kept))
            else:
                rows.append((0, 0, raw))
        names = [("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
        return pa.array([dict(zip(("n_removed", "n_spans", "kept"), row)) for row in rows], pa.struct(names))

    listed = (spans.groupBy("ref", "doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
              .withColumnRenamed("doc_id", "of").withColumnRenamed("ref", "own"))
    same = (F.col("ref") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("of"))
    return (docs.join(listed, same, "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                                   cut("text", "spans").alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))
