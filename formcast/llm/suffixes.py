"""Every byte of a corpus that lies in a string of given length which occurs more than once.

Two equal strings of that length have the same smallest hash of their shorter substrings, at the same
place. So each document is divided into stretches by that hash, its anchor, and only stretches that
share an anchor can share a string. Stretches that are equal as a whole are settled by counting. Those
that share an anchor but differ are compared by the Burrows-Wheeler transform of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.spans import merged, referred, without_spans
from formcast.llm.storage import stored

ANCHOR_BYTES = 64
BATCH_BYTES = 1 << 18
#: Documents are read in blocks of so many strings; a place within a block takes the lower bits of a hash.
BLOCK_STRINGS, PLACE_BITS = 1 << 16, 20
#: More different stretches than this with one anchor are compared string by string over all tasks.
CROWDED = 5_000
#: Ends a stretch in the text to be transformed; no UTF-8 text has this byte.
END = b"\xff"
MIXERS = [np.uint64(xxhash.xxh64_intdigest(b"mix", seed) | 1) for seed in range(16)]
BYTE_HASH = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def window_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each substring of ``length`` bytes, from hashes of halves of doubling length."""
    parts, size, level = BYTE_HASH[raw], 1, 0
    total, done = None, 0
    while done < length:
        if length & size:
            own = parts[done:done + len(raw) - length + 1]
            total = own.copy() if total is None else total * MIXERS[level] + own
            done += size
        if done < length:
            parts = parts[:-size] * MIXERS[level + 1] + parts[size:]
            size, level = 2 * size, level + 1
    return (total ^ total >> np.uint64(32)) * MIXERS[0]


def stretches(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and stop of each maximal stretch whose strings of ``length`` bytes have one anchor.

    An anchor is a place, so two equal strings never lie in one stretch. Its number is the upper part of
    the smallest hash, whose lower bits hold the place; of equal hashes the first counts.
    """
    width = length - ANCHOR_BYTES + 1
    parts = [(np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int))]
    for base in range(0, len(raw) - length + 1, BLOCK_STRINGS):
        block = np.frombuffer(raw, np.uint8)[base:base + BLOCK_STRINGS + length - 1]
        hashes = window_hashes(block, ANCHOR_BYTES) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
        reach, low = 1, hashes | np.arange(len(hashes), dtype=np.uint64)
        while reach < width:
            step = min(reach, width - reach)
            low = np.minimum(low[:-step], low[step:])
            reach += step
        starts = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        parts.append((low[starts] >> np.uint64(PLACE_BITS), base + starts,
                      base + np.r_[starts[1:], len(low)] + length - 1))
    return tuple(map(np.concatenate, zip(*parts)))


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes or more, by doubling."""
    n = len(text)
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + n]
    order = np.argsort(key, kind="stable")
    place, sorted_key, known = np.arange(n), key[order], 8
    rank = np.zeros(n + 1, np.int64)
    while True:
        new = np.r_[True, sorted_key[1:] != sorted_key[:-1]]
        rank[order[place]] = np.maximum.accumulate(np.where(new, place, 0)) + 1
        tied = ~(new & np.r_[new[1:], True])
        place = place[tied]
        if known >= depth or not len(place):
            return order
        at = order[place]
        key = rank[at] << 32 | rank[np.minimum(at + known, n)]
        by_key = np.argsort(key, kind="stable")
        order[place], sorted_key, known = at[by_key], key[by_key], 2 * known


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of strings of ``length`` bytes that occur twice or more in the text, none across an end sign.

    Works on the Burrows-Wheeler transform: the sorted suffixes form intervals that share a prefix. Breadth
    first, by common prefix of 0, 1, 2... bytes, intervals are extended backwards by one byte: two rows that
    the same byte precedes become neighbours, and are parted if a boundary lies between them. Each boundary
    is looked at once, in the step after it was found. What is still together after ``length`` steps shares
    that many bytes.
    """
    order = sorted_suffixes(text, length)
    row = np.argsort(text[order - 1], kind="stable").astype(np.int32)
    first = text[order]
    parted = np.r_[True, (first[1:] != first[:-1]) | (first[1:] == END[0])]
    together = np.flatnonzero(~parted).astype(np.int32)
    upper, lower = row[together - 1], row[together]

    # Most pairs come from two adjacent rows, so that one boundary alone can part them.
    adjacent = lower == upper + 1
    parts = np.zeros(len(text), np.int32)
    parts[lower[adjacent]] = together[adjacent]
    together, upper, lower = together[~adjacent], upper[~adjacent], lower[~adjacent]
    boundaries = np.flatnonzero(parted)
    for _ in range(1, length):
        apart = np.searchsorted(boundaries, upper, "right") != np.searchsorted(boundaries, lower, "right")
        found = np.r_[parts[boundaries], together[apart]]
        together, upper, lower = together[~apart], upper[~apart], lower[~apart]
        boundaries = np.sort(found[~parted[found]])
        if not len(boundaries):
            break
        parted[boundaries] = True
    same = np.flatnonzero(~parted)
    return np.unique(np.r_[order[same - 1], order[same]])


def shared_strings(pieces: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``digest``, ``start``, ``stop``: bytes of each piece that another piece of its anchor has too.

    ``pieces`` has different stretches: ``anchor``, ``digest`` and ``piece`` (binary).
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(rows: pa.Table) -> pa.RecordBatch:
            texts = rows["piece"].to_pylist()
            begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
            starts = repeated_starts(np.frombuffer(END.join([*texts, b""]), np.uint8), length)
            starts, stops = merged(starts, starts + length)
            of = np.searchsorted(begins, starts, side="right") - 1
            return pa.record_batch({"anchor": rows["anchor"].combine_chunks().take(of), "digest": rows["digest"].combine_chunks().take(of),
                                    "start": (starts - begins[of]).astype(np.int32),
                                    "stop": (stops - begins[of]).astype(np.int32)})

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            rows = pa.Table.from_batches(waiting)
            while rows["piece"].nbytes >= BATCH_BYTES:  # up to the last change of anchor within reach
                anchors = rows["anchor"].to_numpy()
                changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
                if not len(changes):
                    break
                near = int(BATCH_BYTES / rows["piece"].nbytes * len(rows))
                cut = int(changes[min(np.searchsorted(changes, near), len(changes) - 1)])
                yield settle(rows.slice(0, cut))
                rows = pa.table(rows.slice(cut).to_pydict(), rows.schema)
            waiting = rows.to_batches()
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    return (pieces.select("anchor", "digest", "piece").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compared, "anchor long, digest long, start int, stop int"))


def shared_by_counting(pieces: DataFrame, length: int) -> DataFrame:
    """The same as :func:`shared_strings` for anchors with very many pieces: each string is hashed and counted."""

    @F.arrow_udf("array<long>")
    def strings(texts: pa.Array) -> pa.Array:
        return pa.array([window_hashes(np.frombuffer(text.as_py(), np.uint8), length).view(np.int64)
                         for text in texts], pa.list_(pa.int64()))

    rows = pieces.select("anchor", "digest", F.posexplode(strings("piece")).alias("start", "string"))
    common = stored(rows.groupBy("anchor", "string").count().where("count > 1").drop("count"), "common-strings")
    return rows.join(common, ["anchor", "string"]).select("anchor", "digest", "start", (F.col("start") + length).alias("stop"))


def without_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Each document without the bytes that lie in a string of ``length`` bytes which starts elsewhere too.

    Elsewhere means in any document, the same one included; all occurrences go. ``length`` must be over
    ``ANCHOR_BYTES``. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) for every row.
    Null texts count as empty. A row given twice is two documents. Other columns are ignored.
    """
    rows = referred(docs, id_col, text_col)
    names = [("anchor", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())]

    @F.arrow_udf("array<struct<anchor:long,digest:long,start:int,stop:int>>")
    def found(texts: pa.Array) -> pa.Array:
        offsets, parts = [0], []
        for text in texts:
            raw = text.as_py().encode()
            anchors, starts, stops = stretches(raw, length)
            digests = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), stops.tolist())),
                                  np.uint64, len(starts))
            parts.append((anchors, digests, starts, stops))
            offsets.append(offsets[-1] + len(starts))
        columns = [np.concatenate([part[k] for part in parts]) for k in range(4)] if parts else [[]] * 4
        columns = [columns[0].view(np.int64), columns[1].view(np.int64), *columns[2:]] if parts else columns
        fields = [pa.array(column).cast(kind) for column, (_, kind) in zip(columns, names)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.StructArray.from_arrays(fields, fields=[pa.field(*n) for n in names]))

    all_rows = stored(rows.select("doc_id", "ref", found("text").alias("s")), "stretches").select(
        "doc_id", "ref", F.inline("s"))
    again = stored(all_rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
                   "repeated-anchors")
    held = stored(all_rows.join(again, "anchor"), "repeated-stretches")
    kinds = stored(held.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("ref", "doc_id", "start", "stop")).alias("at")), "stretch-kinds")
    mixed = stored(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "mixed-anchors")

    # One document stands for all that have the same stretch.
    chosen = kinds.join(mixed, "anchor").select("anchor", "digest", "kinds", "at.*")
    wanted = (chosen.groupBy(F.col("ref").alias("own"), F.col("doc_id").alias("of"))
              .agg(F.collect_list(F.struct("anchor", "digest", "kinds", "start", "stop")).alias("w")))
    same = (F.col("ref") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("of"))
    pieces = stored(rows.join(wanted, same).select(F.col("text").cast("binary").alias("raw"), F.inline("w"))
                    .select("anchor", "digest", "kinds", F.expr("substring(raw, start + 1, stop - start)").alias("piece"))
                    .dropDuplicates(["anchor", "digest"]), "stretch-texts")
    shared = shared_strings(pieces.where(F.col("kinds") <= CROWDED), length).union(
        shared_by_counting(pieces.where(F.col("kinds") > CROWDED), length))

    parts = shared.groupBy("anchor", "digest").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))
    whole = F.expr("array(named_struct('start', 0, 'stop', 1 << 30))")
    marks = stored(kinds.join(parts, ["anchor", "digest"], "left").where("n > 1 OR parts IS NOT NULL")
                   .select("anchor", "digest", F.when(F.col("n") > 1, whole).otherwise(F.col("parts")).alias("parts")),
                   "repeated-parts")
    spans = (held.join(marks, ["anchor", "digest"])
             .select("ref", "doc_id", F.col("start").alias("base"), F.col("stop").alias("end"), F.inline("parts"))
             .select("ref", "doc_id", (F.col("base") + F.col("start")).alias("start"),
                     F.least("end", F.col("base") + F.col("stop")).alias("stop")))
    return without_spans(rows, spans)
