"""The corpus pipeline: from raw documents to token ids, each stage working on what the one before kept.

Stages take the documents and the data folder, whose other tables they may read. All but the last return the rows they
keep with all columns as they were, whatever the columns' names. Null texts count as empty. Rows may lack an id, share one
or be given twice: copies are told apart by id and text. A table without rows stays one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm import byte_pairs, chunk_recipes, decontaminate, quality, simhash
from formcast.llm.columns import put_back, set_apart
from formcast.llm.storage import stored
from formcast.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, does not reject."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality.scored(set_apart(docs), model, into="quality_score")
    return put_back(scored.where(F.col("quality_score") >= quality.THRESHOLD), docs.columns)


def no_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return put_back(chunk_recipes.without_copies(set_apart(docs)), docs.columns)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return put_back(simhash.one_of_each(set_apart(docs), words=3, max_bits=3), docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    found = decontaminate.with_leaks(set_apart(docs), read_table(spark, folder, "benchmark"))
    return put_back(found.where(F.size("leaks") == 0), docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers, and their number.

    The ids are decoded again; ``restored`` says whether that gives the text, where null counts as empty.
    """
    pairs = byte_pairs.load_byte_pairs(spark)
    rows = byte_pairs.decoded(byte_pairs.encoded(docs.select("doc_id", "text"), pairs), pairs)
    return rows.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("quality", good_quality),
    ("exact copies", no_copies),
    ("near copies", no_near_copies),
    ("benchmark items", no_benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
