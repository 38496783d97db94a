"""Exact duplicates of long documents, found through lists of chunk identifiers.

A document is cut where its own content says so, each chunk gets an identifier that is checked
against the chunk's bytes, and documents are then equal when their ordered identifier lists are.
Chunks that many documents share are combined before they are shuffled; documents themselves
never are. Built from DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.storage import stored

#: A chunk ends after 1,024 characters at the next word that starts with one of these letters.
CHUNK_PATTERN = r"(?s).{1024,8192}?(?= [aeiouAEIOU])|.{1,8192}"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are after :func:`normalized`. Of equal texts the smallest id
    stays. ``digest`` proposes a chunk's identifier; chunks that share a digest but not their
    bytes are told apart, so the result is exact for any digest.

    Null and blank-free empty texts form one group. Rows without an id are never the one to stay
    unless the whole group has none; then all of it stays. A row given twice (same id, same text)
    gets the same answer twice. Other columns are ignored.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), normalized(F.col(text_col)).alias("text"))
    chunked = text.withColumn("chunks", F.regexp_extract_all("text", F.lit(CHUNK_PATTERN), F.lit(0)))
    recipes = stored(chunked.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform("chunks", lambda c: digest(c)).alias("recipe")), "chunk-recipes")

    chunks = chunked.select(F.explode("chunks").alias("chunk")).withColumn("digest", digest(F.col("chunk")))
    clashes = stored(chunks.groupBy("digest").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
                     .where("low != high").select("digest"), "chunk-clashes")
    if clashes.isEmpty():
        recipes = recipes.withColumn("variants", F.lit(""))
    else:
        recipes = _told_apart(chunked, chunks, clashes, recipes, digest)

    groups = stored(recipes.groupBy("recipe", "variants")
                    .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                    .where("group_size > 1"), "copy-groups")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (recipes.join(groups, ["recipe", "variants"], "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def _told_apart(chunked: DataFrame, chunks: DataFrame, clashes: DataFrame, recipes: DataFrame,
                digest: Callable[[Column], Column]) -> DataFrame:
    """Recipes with a list of the bytes behind those identifiers that stand for several chunks."""
    placed = (chunked.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                             F.posexplode("chunks").alias("place", "chunk"))
              .withColumn("digest", digest(F.col("chunk"))).join(clashes, "digest", "left_semi"))
    variants = (placed.groupBy("doc_id", "text_sha256")
                .agg(F.to_json(F.sort_array(F.collect_set(F.struct("place", "chunk")))).alias("variants")))
    same = (recipes["doc_id"].eqNullSafe(variants["doc_id"])
            & (recipes["text_sha256"] == variants["text_sha256"]))
    return stored(recipes.join(variants, same, "left")
                  .select(recipes["*"], F.coalesce(variants["variants"], F.lit("")).alias("variants")),
                  "chunk-variants")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`exact_duplicates` drops, all columns unchanged.

    Rows are told apart by id and text, so a text of its own stays although its id is also that of a copy.
    """
    dropped = exact_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("of"), "text_sha256").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.sha2(normalized(F.col("text")), 256) == F.col("text_sha256"))
    return docs.join(dropped, same, "left_anti").select(docs.columns)
