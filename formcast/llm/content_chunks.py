"""Repeated passages, found as content-defined chunks that occurred before.

Chunks end where a rolling hash of the last bytes says so. An insertion changes the chunks around it and
no others, so passages are recognised wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.spans import referred, without_spans
from formcast.llm.storage import stored
from formcast.llm.text_blocks import text_blocks

#: Chunks have 16 to 512 bytes, about 46 on average. Several lie whole within most passages of fifty words. What a
#: passage has before its first and after its last shared cut stays, and a few passages that short are missed.
LEAST_BYTES, MOST_BYTES, CUT_BITS = 16, 512, 5
#: Shorter repeats, such as a licence line, stay.
LEAST_RUN = 64
#: A random number for each byte.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def chunk_ends(raw: bytes) -> Iterator[int]:
    """Where the chunks of a text end. No UTF-8 character is cut."""
    signs = np.frombuffer(raw, np.uint8)
    rolled = GEAR[signs]
    for step in (1, 2, 4):  # after these, each place sums up the 8 bytes up to it
        rolled[step:] += rolled[:-step].copy() << np.uint32(step)
    head = np.r_[signs[1:] & 0xC0 != 0x80, True]
    start = 0
    for end in [*(np.flatnonzero((rolled >> np.uint32(32 - CUT_BITS) == 0) & head) + 1).tolist(), len(raw)]:
        while end - start > MOST_BYTES:
            start += MOST_BYTES
            while not head[start - 1]:
                start -= 1
            yield start
        if end - start >= LEAST_BYTES or end == len(raw) > start:
            yield end
            start = end


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages that a document of smaller id, or its own earlier text, has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``text`` for every row. Chunks are equal
    when their 128-bit digests are; runs of repeated chunks of under ``LEAST_RUN`` bytes stay. Null texts count as
    empty. Rows without an id lose what any row with an id has. A row given twice keeps its text twice.
    Other columns are ignored.
    """
    rows = referred(docs, id_col, text_col)
    names = [("high", pa.int64()), ("low", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("again", pa.bool_())]

    @F.arrow_udf("array<struct<high:long,low:long,start:int,stop:int,again:boolean>>")
    def chunks(texts: pa.Array) -> pa.Array:
        offsets, digests, starts, stops, again = [0], [], [], [], []
        for text in texts:
            seen, base = set(), 0
            for block in text_blocks(text.as_py()):
                start = 0
                for stop in chunk_ends(block):
                    digest = xxhash.xxh3_128_digest(block[start:stop])
                    again.append(digest in seen)
                    seen.add(digest)
                    digests.append(digest)
                    starts.append(base + start)
                    stops.append(base + stop)
                    start = stop
                base += len(block)
            offsets.append(len(digests))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        columns = [halves[:, 0].copy(), halves[:, 1].copy(), starts, stops, again]
        fields = [pa.array(column, kind) for column, (_, kind) in zip(columns, names)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.StructArray.from_arrays(fields, fields=[pa.field(*n) for n in names]))

    found = stored(rows.select("doc_id", "ref", chunks("text").alias("chunks")), "chunks")
    found = found.select("doc_id", "ref", F.inline("chunks"))
    first = stored(found.where("NOT again").groupBy("high", "low")
                   .agg(F.min("doc_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1 AND keeper IS NOT NULL").drop("n"), "repeated-chunks")
    elsewhere = found.where("NOT again").join(first, ["high", "low"]).where("NOT doc_id <=> keeper")
    spans = elsewhere.select("ref", "doc_id", "start", "stop").union(
        found.where("again").select("ref", "doc_id", "start", "stop"))
    return (without_spans(rows, spans, LEAST_RUN)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.decode("kept", "UTF-8").alias("text")))
