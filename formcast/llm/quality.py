"""A text-quality classifier: logistic regression on hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates (per-coordinate steps, L1 and L2
penalties), so most n-grams end with weight zero. A score is a sparse dot product.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.sampling import bounded_sample
from formcast.llm.shared import Shared
from formcast.llm.text_blocks import text_blocks

BITS = 18
SAMPLE_PER_CLASS = 3000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
SCALE = 20.0
THRESHOLD = 0.7
#: All pairs of a word with itself are one n-gram.
REPEATED = 1 << 40
#: Words (ASCII letters, digits, any other script) and runs of other signs.
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed word unigrams and bigrams of a text, block by block."""
    last = np.empty(0, np.uint64)
    for block in text_blocks(text):
        words = TOKEN.findall(block)
        one = np.fromiter(map(crc32, words), np.uint64, len(words))
        run = np.concatenate([last, one])
        two = run[:-1] * np.uint64(0x9E3779B1) + run[1:] * np.uint64(0x85EBCA77)
        two[run[:-1] == run[1:]] = REPEATED
        yield (np.concatenate([one * np.uint64(0xC2B2AE3D), two]) >> np.uint64(7)) & np.uint64((1 << BITS) - 1)
        last = run[-1:]


def learned(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> tuple[np.ndarray, float]:
    """Weights and intercept from (n-gram numbers, shares, label) examples, in the given order."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias = bias_n = 0.0
    for _ in range(EPOCHS):
        for at, share, label in examples:
            w = weights(z[at], n[at])
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + w @ share)))) - label
            g = error * share
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA
            z[at] += g - step * w
            n[at] += g * g
            bias_n += error * error
            bias -= 0.1 * error / math.sqrt(1 + bias_n)
    return weights(z, n), bias


def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that follow from the sums of gradients and of their squares."""
    return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> tuple[np.ndarray, float]:
    """The classifier for a 0/1 label, from about ``SAMPLE_PER_CLASS`` labelled texts of each class.

    ``labels`` has ``id_col`` and ``label_col``; rows with neither 0 nor 1 are passed over. Without any
    labelled text, every weight is zero and every score one half.
    """
    chosen = bounded_sample(labels.where(F.col(label_col).isin(0, 1)), label_col, id_col, SAMPLE_PER_CLASS)
    chosen = chosen.select(F.col(id_col).alias("labelled"), F.col(label_col).alias("label"))

    # Packed, since the driver holds the examples of all passes: as lists, each number would be an object.
    @F.arrow_udf("struct<at:binary,share:binary>")
    def features(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            at, count = np.unique(np.concatenate([np.empty(0, np.uint64), *ngrams(text.as_py())]), return_counts=True)
            share = SCALE * count / max(1, count.sum())
            rows.append({"at": at.astype("<i4").tobytes(), "share": share.astype("<f4").tobytes()})
        return pa.array(rows, pa.struct([("at", pa.binary()), ("share", pa.binary())]))

    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
            .select(F.xxhash64("doc_id").alias("order"), "doc_id", "label", features("text").alias("x")).collect())
    rows.sort(key=lambda r: (r.order, r.doc_id, r.label))
    return learned([(np.frombuffer(r.x["at"], "<i4"), np.frombuffer(r.x["share"], "<f4").astype(float), r.label)
                    for r in rows])


def scored(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability that a text has label 1; an existing column ``into`` is replaced.

    Texts count whole. Null, empty and blank texts have no n-grams and get the intercept's score.
    """
    w, bias = model
    shared = Shared(docs.sparkSession, w.astype(np.float32))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = shared.value
        out = []
        for text in texts:
            total, count = 0.0, 0
            for block in ngrams(text.as_py()):
                total, count = total + float(known[block].sum(dtype=np.float64)), count + len(block)
            out.append(1 / (1 + math.exp(-max(-30.0, min(30.0, bias + SCALE * total / max(1, count))))))
        return pa.array(out, pa.float64())

    return docs.withColumn(into, score(F.col(text_col)))
