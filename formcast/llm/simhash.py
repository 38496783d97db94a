"""Near duplicates by SimHash fingerprints, with pigeonring filtering of candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.components import connected_components
from formcast.llm.storage import stored
from formcast.llm.text_blocks import text_blocks

SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer words
    has one shingle of all of them; a text without words has fingerprint 0.
    """
    ones, total, last = np.zeros(64, np.int64), 0, []
    for block in text_blocks(text):
        run = last + block.lower().split()
        if len(run) >= words:
            shingles = map(b" ".join, zip(*(run[k:] for k in range(words))))
            hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += len(hashes)
            run = run[len(run) - words + 1:]
        last = run
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(last), SEED) if last else 0
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprinted(docs: DataFrame, words: int, text_col: str = "text") -> DataFrame:
    """``docs`` with each text's fingerprint as a long (two's complement) in ``fingerprint``."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(text.as_py(), words) for text in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn("fingerprint", prints(F.col(text_col)))


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in 1 to ``max_bits`` (at most 3) bits.

    ``prints`` has distinct longs in ``fingerprint``. A fingerprint is a ring of four 16-bit segments.
    Where two differ in few bits overall, a chain of segments starts somewhere on the ring whose first
    ``k`` segments together differ in at most ``k * max_bits / 4`` bits, for every ``k``. So the first
    segment is equal and the second differs in one bit at most: both make up the key that candidates
    meet on, once as they are and once with one bit turned. Candidates whose third segment breaks the
    budget are dropped, and the rest are compared in full.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    two, three = 2 * max_bits // 4, 3 * max_bits // 4
    ring = prints.select(F.explode(F.array(*(
        F.struct(F.lit(k).alias("start"), F.expr(
            f"shiftrightunsigned(fingerprint, {16 * k}) | shiftleft(fingerprint, {64 - 16 * k})" if k else
            "fingerprint").alias("turned")) for k in range(4)))).alias("r")).select("r.*")
    key = "shiftleft(cast(start AS bigint), 32) | (turned & 4294967295)"
    homes = ring.select(F.expr(key).alias("key"), F.col("turned").alias("other"))
    # Of two keys one bit apart, exactly one has an even number of bits in its second segment.
    guests = ring.select("start", "turned", F.expr(f"""explode(concat(array(0L),
        IF({two} > 0 AND bit_count(turned & 4294901760) % 2 = 0,
           transform(sequence(16, 31), j -> shiftleft(1L, j)), array()))) AS flip"""))
    guests = guests.select(F.expr(f"({key}) ^ flip").alias("key"), "start", "turned", "flip")
    near = (guests.join(homes, "key")
            .where("flip != 0 OR turned < other")
            .where(f"bit_count((turned ^ other) & 281474976710655) <= {three}")
            .where(f"bit_count(turned ^ other) <= {max_bits}"))

    def back(column: str) -> str:
        turns = " ".join(f"WHEN {k} THEN shiftleft({column}, {16 * k}) | shiftrightunsigned({column}, {64 - 16 * k})"
                         for k in (1, 2, 3))
        return f"CASE start {turns} ELSE {column} END"

    return near.select(F.expr(back("turned")).alias("a"), F.expr(back("other")).alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link where their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest id that a document reaches over links, itself included. Equal fingerprints are one node,
    however many documents have them. Null and empty texts have fingerprint zero and link like others.
    A document without id reaches the ids of others but lends none. Other columns are ignored.
    """
    return _grouped(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` (long) and ``component_id`` of each row of ``docs``."""
    rows = stored(fingerprinted(docs.select("doc_id", "text"), words)
                  .select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")),
                   "distinct-fingerprints")
    linked = stored(connected_components(near_links(nodes.select("fingerprint"), max_bits)), "near-groups")
    placed = stored(nodes.join(linked, nodes["fingerprint"] == linked["node"], "left")
                    .where("n > 1 OR root IS NOT NULL")
                    .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "near-groups")
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(placed.join(lowest, "root").select("fingerprint", "component_id"), "near-groups")
    return (rows.join(groups, "fingerprint", "left")
            .select("doc_id", "text_hash", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group, all columns unchanged.

    Rows are told apart by id and text, so a text of its own stays although its id is also that of a near copy.
    Of a group without any id, all rows stay.
    """
    dropped = (_grouped(docs, words, max_bits).where("NOT doc_id <=> component_id")
               .select(F.col("doc_id").alias("of"), "text_hash").distinct())
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("text_hash"))
    return docs.join(dropped, same, "left_anti").select(docs.columns)
