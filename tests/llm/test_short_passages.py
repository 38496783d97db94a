"""How much of short repeated passages the chunks cover."""

import random
from string import ascii_lowercase

from formcast.llm import content_chunks


def chunks(text):
    raw, start = text.encode(), 0
    for stop in content_chunks.chunk_ends(raw):
        yield raw[start:stop]
        start = stop


def test_most_of_a_short_passage_is_recognised():
    """Made-up passages of 51 to 60 words, each within two different texts."""
    chance = random.Random(8)

    def words(n):
        return " ".join("".join(chance.choices(ascii_lowercase, k=chance.randint(2, 8))) for _ in range(n))

    found, total, missed = 0, 0, 0
    for _ in range(1000):
        passage = words(chance.randint(51, 60))
        first, second = (set(chunks(f"{words(60)} {passage} {words(60)}")) for _ in range(2))
        shared = sum(map(len, first & second))
        found, total, missed = found + shared, total + len(passage), missed + (shared < content_chunks.LEAST_RUN)
    assert found / total > 0.74 and missed < 15, (found / total, missed)
