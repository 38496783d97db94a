"""Language of a text, by how well each language's own text helps to compress it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.sampling import bounded_sample

DICTIONARY_BYTES = 30_000
SAMPLE_TEXTS = 200
PIECE = 600
BLOCK_BYTES = 32_768
LEVEL = 6
NARROW = 0.02


def language_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          lang_col: str = "lang") -> dict[str, bytes]:
    """Lower-case text of each language, at most ``DICTIONARY_BYTES``, best-sampled language first.

    About ``SAMPLE_TEXTS`` texts of each language are looked at, and ``PIECE`` characters from the
    middle of each are taken until the dictionary is full. Rows without text or language are passed
    over.
    """
    rows = labelled.where(f"`{lang_col}` IS NOT NULL AND length(`{text_col}`) > 0")
    start = F.greatest(F.lit(1), F.floor((F.length(text_col) - PIECE) / 2)).cast("int")
    sample = (bounded_sample(rows, lang_col, id_col, SAMPLE_TEXTS)
              .select(F.xxhash64(id_col, text_col).alias("order"), F.col(lang_col).alias("lang"),
                      F.lower(F.substring(text_col, start, F.lit(PIECE))).alias("piece")))
    pieces: dict[str, list[str]] = {}
    for row in sorted(sample.collect()):
        pieces.setdefault(row.lang, []).append(row.piece)
    by_size = sorted(pieces, key=lambda lang: (-len(pieces[lang]), lang))
    return {lang: "\n".join(pieces[lang]).encode()[:DICTIONARY_BYTES] for lang in by_size}


def identified(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: struct of ``lang``, ``score`` and ``sure``.

    Each text is compressed whole, in lower case and in blocks, once per language with that
    language's dictionary. The smallest total wins; of equal totals, the first in the order of
    ``dictionaries``. ``score`` is the share of bytes saved against the runner-up (1 if only one
    language is known). Where it is under ``NARROW``, ``sure`` is false and the answer is rejected as
    a basis for filtering. Null texts and texts without a letter are ``und`` with score 0. An
    existing column ``language`` is replaced.
    """
    kind = "struct<lang:string,score:double,sure:boolean>"

    @F.arrow_udf(kind)
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coders = {}
        for lang, raw in dictionaries.items():
            known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            coders[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)
        for batch in batches:
            found = [closest(text.as_py(), coders) for text in batch]
            yield pa.array([{"lang": lang, "score": score, "sure": score >= NARROW} for lang, score in found],
                           pa.struct([("lang", pa.string()), ("score", pa.float64()), ("sure", pa.bool_())]))

    return docs.withColumn("language", language(F.col(text_col)))


def closest(text: str | None, coders: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language whose coder gives the fewest bytes, and its lead over the next."""
    if not coders or not any(map(str.isalpha, text or "")):
        return "und", 0.0
    raw = text.lower().encode()
    blocks = [raw[at:at + BLOCK_BYTES] for at in range(0, len(raw), BLOCK_BYTES)]
    sizes = {lang: sum(len(coder.compress(block)) for block in blocks) for lang, coder in coders.items()}
    best, *others = sorted(sizes, key=sizes.get)
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0
