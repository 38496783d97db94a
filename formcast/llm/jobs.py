"""Corpus jobs over the stored tables of a data folder, one function of (spark, folder) each."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm import (byte_pairs, centroids, chunk_recipes, content_chunks, decontaminate, language_id,
                          perspectives, quality, sharding, simhash, suffixes, token_files, whitening)
from formcast.session import run_folder
from formcast.sources.tables import read_table


def fold(n: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return chunk_recipes.exact_duplicates(read_table(spark, folder, "documents"))


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return perspectives.rotated_dialogues(read_table(spark, folder, "conversations"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; every fifth fold is held out from learning."""
    docs = read_table(spark, folder, "documents")
    known = language_id.language_dictionaries(docs.where(fold(5) != 0))
    return (language_id.identified(docs.select("doc_id", "text"), known)
            .select("doc_id", (F.coalesce(fold(5), F.lit(0)) == 0).alias("held_out"),
                    F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
                    F.col("language.sure").alias("sure")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; one fold of four is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").where(fold(4) != 2))
    return quality.scored(docs.select("doc_id", "text"), model).select(
        "doc_id", (F.coalesce(fold(4), F.lit(2)) == 2).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, max_bits=3)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    pairs = byte_pairs.load_byte_pairs(spark)
    rows = byte_pairs.encoded(read_table(spark, folder, "documents").select("doc_id", "text"), pairs)
    return byte_pairs.decoded(rows.select("doc_id", "token_ids"), pairs).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.with_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


#: Shards that the corpus is taken to lie in: each source whole in one of them.
OLD_SHARDS, NEW_SHARDS = 16, 24


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as stored after growing from 16 shards by source to 24 of near-equal size."""
    old = F.crc32(F.coalesce(F.col("source"), F.lit("")).cast("binary")) % OLD_SHARDS
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(text) + 8).cast("long")
    return sharding.rewrite_shards(read_table(spark, folder, "documents"), NEW_SHARDS, old, size).select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), old.alias("old_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return content_chunks.without_repeats(read_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of 200-byte strings that occur more than once in the corpus."""
    return suffixes.without_repeated_strings(read_table(spark, folder, "documents"), 200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: The id that ends each document in the token files.
END_OF_DOCUMENT = 2


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among all token ids, and their checksum, from the files written."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, token_files.load_words(spark),
                                  END_OF_DOCUMENT)
    files = token_files.read_token_files(spark, path)
    rows = files.select("doc_id", "part", "before", "n_tokens", token_files.ids_checksum().alias("ids_crc32"))
    return token_files.with_start(rows, files).select("doc_id", "start", "n_tokens", "ids_crc32")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every 64-dimensional vector with its nearest of 16 centroids after three rounds, and how tight clusters are."""
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found, centres, totals = centroids.clustered(read_table(spark, folder, "embeddings"), "vec_id", "embedding", first,
                                                 dims=64, clusters=16, rounds=3, scale=64.0)
    inertia = sum(tightness for _, tightness in totals.values())
    rows = [(at, tightness, inertia, hashlib.sha256(",".join(map(str, centres[at])).encode()).hexdigest())
            for at, (_, tightness) in totals.items()]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the eight directions in which the vectors vary most, one row for each."""
    found = whitening.whitened(read_table(spark, folder, "embeddings"), "vec_id", "embedding", dims=64, components=8,
                               scale=1024.0, offset=100_000)
    return found.select("id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened",
        "col.explained", "identity_error")
