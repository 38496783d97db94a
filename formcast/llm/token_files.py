"""Token ids of a corpus in ORC files, laid out by document id for parallel and selective reading.

Rows are in ascending order of document id over all files. The ids are integer lists, which ORC packs by
run-length encoding. Readers share the work by stripes. A filter on document ids skips stripes and groups
of rows by the smallest and largest id of each, then by Bloom filters.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer, normalizers

from formcast.llm.shared import Shared
from formcast.llm.text_blocks import text_blocks

#: Stripes are small enough that a reader's batch, which never spans two, stays in the tens of MB.
ORC_LAYOUT = {
    "orc.stripe.size": 16 << 20,
    "orc.rows.between.memory.checks": 500,
    "orc.create.index": True,
    "orc.row.index.stride": 1000,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
}
#: ASCII punctuation. At the end of a word it is encoded apart from a letter or digit before it.
MARKS = string.punctuation.encode()
#: Words of the older and of the newer half of a worker's cache.
CACHED_WORDS = 300_000


def packed_ids(tokenizer: Tokenizer, text: bytes) -> bytes:
    return array("i", tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()


class EncodedWords(dict):
    """Token ids of words as packed integers, worked out when first asked for.

    Words asked for lately are kept: once this dictionary is full it becomes the older half of the cache.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.older = tokenizer, {}
        #: For ASCII words in lower case, which normalising leaves as they are.
        self.plain = Tokenizer.from_str(tokenizer.to_str())
        self.plain.normalizer = normalizers.Sequence([])
        self.added = [token.content.lower().encode() for token in tokenizer.get_added_tokens_decoder().values()]

    def __reduce__(self) -> tuple:
        return EncodedWords, (self.tokenizer,)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        packed = self.older.get(word)
        if packed is None:
            stem = word.rstrip(MARKS)
            if stem[-1:].isalnum() and len(stem) < len(word):
                packed = self[stem] + self[word[len(stem):]]
            else:
                packed = packed_ids(self.plain if word.isascii() else self.tokenizer, word)
        self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text.

        The vocabulary drops white space and ignores case, so words can be encoded one by one in lower case. Only where
        an added token may occur, a block of the text is encoded as it is.
        """
        out = []
        for block in text_blocks(text):
            lower = block.lower()
            if any(token in lower for token in self.added):
                out.append(packed_ids(self.tokenizer, block))
            else:
                out.extend(map(self.__getitem__, lower.split()))
        return b"".join(out)


def load_words(spark: SparkSession, file: str | None = None) -> Shared:
    """The vocabulary of a tokenizer file that ignores white space and case, sent once to each executor.

    By default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Shared(spark, EncodedWords(Tokenizer.from_file(path)))


def write_token_files(docs: DataFrame, path: str, words: Shared, end: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the token ids of every whole text, each followed by the id ``end``, to a new folder.

    Null and empty texts have only ``end``. Rows without an id come first; rows with the same id are ordered by
    a hash of their text. Other columns are left out, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    id_type = to_arrow_type(rows.schema["doc_id"].dataType)
    last = np.array([end], np.int32).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            packed = [words.value.encode(text.as_py()) + last for text in batch.column("text")]
            stops = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
            ids = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(id_type), pa.array(np.full(len(packed), part, np.int32)),
                 pa.array(before + stops[:-1]), pa.array(np.diff(stops)), ids],
                ["doc_id", "part", "before", "n_tokens", "token_ids"])
            before += int(stops[-1])

    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encoded, f"doc_id {kind}, part int, before long, n_tokens long, token_ids array<int>")
     .write.options(**ORC_LAYOUT).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of each document, with its place ``part`` and ``before`` in the files.

    ``before`` counts the ids that precede a document in its part. Filters on ``doc_id`` reach the files.
    """
    return spark.read.orc(path)


def with_start(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` of token files with ``start``, the number of ids in all documents before it in ``files``.

    Totals are needed per part only, and come from one narrow column.
    """
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(offsets, "part").withColumn("start", F.col("offset") + F.col("before")).drop("offset")


def ids_checksum(token_ids: str = "token_ids") -> Column:
    """CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        ids, stops = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        return pa.array((crc32(ids[a:b]) for a, b in zip(stops, stops[1:])), pa.int64())

    return checksum(F.col(token_ids))
