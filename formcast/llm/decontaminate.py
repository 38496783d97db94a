"""Benchmark items that a training corpus contains, found by ranked search and then verified.

The benchmark is the indexed side and every passage of the corpus is a query, because benchmarks are
small and corpora are not. Scores are BM25, given as a share of what the item scores against itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.shared import Shared
from formcast.llm.text_blocks import text_blocks

K1, B = 1.2, 0.75
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.8
SHINGLE_WORDS = 5
ITEMS_PER_BLOCK = 16
SHARD_BYTES = 16 << 20
TOKEN = re.compile(r"[^\W_]+")
#: An item's last sentence is taken as its answer, what stands before it as the question.
ANSWER = re.compile(r"(?s)(.*[.?!:]\s+)(\S.*)")


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; all words as one run if there are fewer, nothing if there are none."""
    runs = range(max(1, len(words) - SHINGLE_WORDS + 1))
    return {tuple(words[k:k + SHINGLE_WORDS]) for k in runs} if words else set()


class ItemIndex:
    """An inverted index of benchmark items with the largest weights of each block of postings."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        parts = [found.groups() if (found := ANSWER.fullmatch(text)) else (text, "") for _, text in items]
        words = [[TOKEN.findall(part.lower()) for part in pair] for pair in parts]
        kept = [k for k, pair in enumerate(words) if pair[0] or pair[1]]
        self.ids = [items[k][0] for k in kept]
        self.parts = [[s for s in map(shingles, words[k]) if s] for k in kept]
        counts = [Counter(words[k][0] + words[k][1]) for k in kept]
        self.longest = max((c.total() for c in counts), default=1)
        mean = sum(c.total() for c in counts) / max(1, len(counts))
        spread = Counter(word for c in counts for word in c)
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        telling: set[str] = set()
        rest = [1.0] * len(counts)
        shares: list[dict[str, float]] = []
        for item, c in enumerate(counts):
            norm = K1 * (1 - B + B * c.total() / mean)
            weight = {w: math.log(1 + (len(counts) - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                      for w, n in c.items()}
            total = sum(weight.values())
            shares.append({word: value / total for word, value in weight.items()})
            for word, value in shares[-1].items():
                self.postings[word].append((item, value))
            for word in sorted(weight, key=lambda w: (spread[w], w)):
                if rest[item] < LEAST_SCORE / 2:
                    break
                telling.add(word)
                rest[item] -= weight[word] / total
        self.telling = {word: self.postings[word] for word in telling}
        # What an item can still score from words that are not telling.
        self.rest = [sum(v for w, v in values.items() if w not in telling) for values in shares]
        self.most = {word: max(v for _, v in found) for word, found in self.postings.items()}
        self.block_most: dict[str, dict[int, float]] = {}
        for word, found in self.postings.items():
            blocks = self.block_most[word] = {}
            for item, value in found:
                blocks[item // ITEMS_PER_BLOCK] = max(value, blocks.get(item // ITEMS_PER_BLOCK, 0.0))

    def search(self, passage: set[str]) -> Iterator[tuple[int, float]]:
        """Every item whose score against the passage is at least ``LEAST_SCORE``.

        Words stand in the order of their next item. The pivot is the first item at which the largest
        weights of the words so far add up to the least score; no item before it can qualify. If the
        weights of the pivot's own block add up to less, the whole block is passed over.
        """
        lists = [(self.postings[word], word) for word in passage]
        at = [0] * len(lists)
        slack = LEAST_SCORE - 1e-9
        while True:
            ahead = sorted((found[k][0], n) for n, ((found, _), k) in enumerate(zip(lists, at)) if k < len(found))
            reach, pivot = 0.0, None
            for item, n in ahead:
                reach += self.most[lists[n][1]]
                if reach >= slack:
                    pivot = item
                    break
            if pivot is None:
                return
            block = pivot // ITEMS_PER_BLOCK
            if sum(self.block_most[lists[n][1]].get(block, 0.0) for _, n in ahead) < slack:
                pivot = (block + 1) * ITEMS_PER_BLOCK
            else:
                score = 0.0
                for _, n in ahead:
                    found, k = lists[n][0], at[n]
                    while k < len(found) and found[k][0] < pivot:
                        k += 1
                    if k < len(found) and found[k][0] == pivot:
                        score += found[k][1]
                if score >= slack:
                    yield pivot, score
                pivot += 1
            for _, n in ahead:
                found = lists[n][0]
                while at[n] < len(found) and found[at[n]][0] < pivot:
                    at[n] += 1

    def found_in(self, text: str | None) -> list[dict]:
        """The items that a text contains, with their best score and smaller overlap.

        Passages are twice as long as the longest item and overlap by half, so that each possible
        place of an item lies whole in one of them.
        """
        best: dict[int, tuple[float, float]] = {}
        carried: list[str] = []
        for block in text_blocks(text):
            words = carried + TOKEN.findall(block.decode().lower())
            steps = [self.told(words[k:k + self.longest]) for k in range(0, len(words), self.longest)]
            for step, (one, two) in enumerate(zip(steps, [*steps[1:], {}])):
                if not any(one.get(item, 0.0) + two.get(item, 0.0) + self.rest[item] >= LEAST_SCORE - 1e-9
                           for item in one.keys() | two.keys()):
                    continue
                passage = words[step * self.longest:(step + 2) * self.longest]
                for item, score in self.search({word for word in passage if word in self.postings}):
                    runs = shingles(passage) | self.short_runs(item, passage)
                    overlap = min(len(part & runs) / len(part) for part in self.parts[item])
                    if overlap >= LEAST_OVERLAP:
                        best[item] = max(best.get(item, (0.0, 0.0)), (score, overlap))
            carried = words[-self.longest:]
        return [{"item_id": self.ids[item], "score": score, "overlap": overlap}
                for item, (score, overlap) in sorted(best.items())]

    def told(self, words: list[str]) -> dict[int, float]:
        """What each item scores from the telling words among these, if from any."""
        scores: dict[int, float] = {}
        for word in self.telling.keys() & set(words):
            for item, value in self.telling[word]:
                scores[item] = scores.get(item, 0.0) + value
        return scores

    def short_runs(self, item: int, passage: list[str]) -> set[tuple[str, ...]]:
        """Runs of the passage as long as a question or answer of under five words."""
        lengths = {len(run) for part in self.parts[item] for run in part} - {SHINGLE_WORDS}
        return {tuple(passage[k:k + n]) for n in lengths for k in range(len(passage) - n + 1)}


def searcher(index: Shared) -> Callable[[pa.Array], pa.Array]:
    """A function that finds an index's items in a batch of texts."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64())]))

    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.found_in(text.as_py()) for text in texts], kind)

    return leaks


def with_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: an array of (``item_id``, ``score``, ``overlap``), empty for clean texts.

    An item leaks where a passage reaches ``LEAST_SCORE`` and holds at least ``LEAST_OVERLAP`` of the
    five-word runs of the question and of the answer. Case, punctuation and white space do not matter.
    Items without a word, and null or empty texts, match nothing. A repeated item is found each time.

    Benchmarks of over ``SHARD_BYTES`` are indexed in several parts, each searched by every document.
    """
    items = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where(
        "text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    kind = "array<struct<item_id:long,score:double,overlap:double>>"
    found = []
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        index = Shared(docs.sparkSession, ItemIndex(sorted(map(tuple, rows), key=repr)))

        # Not deterministic, as far as the optimizer knows: else a later filter searches each text twice.
        found.append(F.arrow_udf(searcher(index), kind).asNondeterministic()(F.col(text_col)))
    return docs.withColumn("leaks", F.concat(*found))
