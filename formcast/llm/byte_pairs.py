"""Byte-pair encoding of texts with a given public vocabulary, and decoding."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.shared import Shared
from formcast.llm.text_blocks import text_blocks

#: The split into words that byte-level vocabularies of this kind are made for, by letters L, numbers N
#: and white space S.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"
WORDS = regex.compile(SPLIT.replace("L", r"\p{L}").replace("N", r"\p{N}").replace("S", r"\s"))


def latin_words() -> re.Pattern:
    """The same split for texts of Latin-1 signs only, which takes a fraction of the time."""
    signs = [chr(b) for b in range(256)]
    kinds = {kind: "".join(re.escape(c) for c in signs if category(c)[0] == kind) for kind in "LN"}
    kinds["S"] = "".join(re.escape(c) for c in signs if regex.match(r"\s", c))
    return re.compile(re.sub("[LNS]", lambda kind: kinds[kind[0]], SPLIT))


LATIN_WORDS = latin_words()
CACHED_WORDS = 200_000
#: Longer words are encoded each time.
LONG_WORD = 40
#: In place of a symbol that was merged into the one before it.
GONE = -1


def words(text: str) -> list[str]:
    """The words of a text, which joined are the text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return LATIN_WORDS.findall(text)


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a vocabulary file.

    Visible Latin-1 signs stand for themselves; the other bytes take the signs from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = count(256)
    return {chr(b if b in visible else next(spare)): b for b in range(256)}


class KnownWords(dict):
    """Packed token ids by word, worked out when first asked for; at most ``CACHED_WORDS`` are kept."""

    def __init__(self, single: dict[int, int], merges: dict[tuple[int, int], tuple[int, int]]) -> None:
        """From the ids of single bytes, and the rank and resulting id of each pair of ids that merges."""
        super().__init__()
        self.single, self.merges = single, merges

    def __reduce__(self) -> tuple:
        return KnownWords, (self.single, self.merges)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self.merged(word.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONG_WORD:
            self[word] = packed
        return packed

    def merged(self, word: bytes) -> list[int]:
        """Token ids of a word: the pair of lowest rank merges first, of equal ranks the leftmost.

        Symbols form a doubly linked list. The queue may hold pairs that a merge has since changed;
        they are skipped when they come up.
        """
        merge_of, ids = self.merges.get, [self.single[b] for b in word]
        end = len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(*merge, left, pair) for left, pair in enumerate(zip(ids, ids[1:])) if (merge := merge_of(pair))]
        heapify(queue)
        while queue:
            _, both, left, pair = heappop(queue)
            right = after[left]
            if right == end or (ids[left], ids[right]) != pair:
                continue
            ids[left], ids[right] = both, GONE
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                if merge := merge_of(pair := (both, ids[right])):
                    heappush(queue, (*merge, left, pair))
            left = before[left]
            if left >= 0 and (merge := merge_of(pair := (ids[left], both))):
                heappush(queue, (*merge, left, pair))
        return [token for token in ids if token != GONE]


class BytePairs:
    """A vocabulary with its merges."""

    def __init__(self, text: str) -> None:
        """From the JSON text of a tokenizer file with byte-level splitting."""
        spec, signs = json.loads(text), byte_signs()
        vocab = spec["model"]["vocab"]
        self.words = {token: bytes(signs[c] for c in word) for word, token in vocab.items()}
        single = {word[0]: token for token, word in self.words.items() if len(word) == 1}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.words |= {token: word.encode() for word, token in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        self.known = KnownWords(single, merges)

    def encode(self, text: str | None) -> bytes:
        """The token ids of a whole text as little-endian unsigned 32-bit integers.

        Added tokens are recognised in the text. Null counts as empty.
        """
        out: list[bytes] = []
        for block in text_blocks(text):
            block = block.decode()
            marked = any(mark in block for mark in self.added)
            for part in self.marks.split(block) if marked else [block]:
                if part in self.added:
                    out.append(struct.pack("<I", self.added[part]))
                else:
                    out.extend(map(self.known.__getitem__, words(part)))
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become replacement signs."""
        numbers = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(self.words.__getitem__, numbers)).decode("utf-8", "replace")


def load_byte_pairs(spark: SparkSession, file: str | None = None) -> Shared:
    """The vocabulary of a tokenizer file, sent once to each executor (a few MB, whatever the corpus).

    By default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as source:
        return Shared(spark, BytePairs(source.read()))


def encoded(docs: DataFrame, pairs: Shared, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: little-endian unsigned 32-bit integers; empty for null texts."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((pairs.value.encode(text.as_py()) for text in texts), pa.binary())

    return docs.withColumn("token_ids", encode(F.col(text_col)))


def decoded(rows: DataFrame, pairs: Shared, into: str = "decoded") -> DataFrame:
    """``rows`` with the text of ``token_ids``."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array((pairs.value.decode(one.as_py()) for one in ids), pa.string())

    return rows.withColumn(into, decode(F.col("token_ids")))
