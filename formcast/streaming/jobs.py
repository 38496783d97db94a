"""Streaming jobs: the training table, weekly form, score bands and win probabilities.

Rows arrive as files in a folder and are read with ``readStream``.  Each
micro-batch is applied with ``foreachBatch`` to versioned state in the shared
storage folder: only the teams (or games) a batch touches are recomputed, and
the months that changed are committed after they are written.  The stream's own checkpoint
records which files were consumed; the commit markers record which batches were
applied, so a batch replayed after a failure is skipped and a restart resumes
where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formcast.operators import bands as band_ops
from formcast.operators.incremental import (TrainingState, WeeklyState, initial_state,
                                            initial_weekly, revise, revise_weekly)
from formcast.operators.pairing import distinct_matchups, pair_weekly_form
from formcast.plans.forecast import KEYS, score_both, series_of
from formcast.plans.scores import blue_results
from formcast.session import run_folder
from formcast.sources.match_log import read_match_log
from formcast.sources.tables import read_table, table_path
from formcast.sources.versions import VersionedTables


def table_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files under ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def stored_table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A streaming read of one stored table, be it a single file or a folder of part files."""
    # A stream takes a folder or a pattern, not a file; this pattern matches the table's path only.
    return table_stream(spark, table_path(folder, name)[:-1] + "[t]", schema)


def _run(stream: DataFrame, job: str, apply: Callable[[DataFrame, int], None],
         available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{job}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch_guard(versions: VersionedTables, batch_id: int) -> int | None:
    """The next version number, or None when this batch was already committed."""
    last = versions.last()
    if last is None:
        return 0
    n, tag = last
    if tag.startswith("batch:") and int(tag.split(":")[1]) >= batch_id:
        return None
    return n + 1


def _commit_empty_first(versions: VersionedTables, first: dict[str, DataFrame]) -> None:
    if versions.last() is None:
        versions.commit(0, first, "initial")


# -- training table ---------------------------------------------------------

def start_training_rows(spark: SparkSession, stream: DataFrame, job: str,
                        empty_log: DataFrame) -> StreamingQuery:
    """Maintain the training table under ``job`` from a stream of log rows."""
    versions = VersionedTables(spark, f"{job}/state")
    init = initial_state(empty_log)
    _commit_empty_first(versions, {name: getattr(init, name) for name in init.TABLES})

    def apply(batch: DataFrame, batch_id: int) -> None:
        n = _batch_guard(versions, batch_id + 1)
        if n is None:
            return
        state, _ = revise(TrainingState(**versions.read(TrainingState.TABLES)), batch)
        versions.commit(n, {name: getattr(state, name) for name in state.TABLES},
                        f"batch:{batch_id + 1}", state.touched)

    return _run(stream, job, apply)


def streaming_training_rows(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The training table maintained by a stream over the match log's files."""
    job = job or run_folder(spark, "streaming_training_rows")
    log_schema = read_match_log(spark, folder).schema
    stream = stored_table_stream(spark, folder, "match_log", log_schema)
    empty = spark.createDataFrame([], log_schema)
    start_training_rows(spark, stream, job, empty).awaitTermination()
    return VersionedTables(spark, f"{job}/state").latest("training").drop("date")


# -- weekly form ------------------------------------------------------------

def start_weekly_form(spark: SparkSession, stream: DataFrame, job: str, empty_log: DataFrame,
                      on_revised: Callable[[WeeklyState, DataFrame, int], dict] | None = None
                      ) -> StreamingQuery:
    """Maintain weekly team form under ``job``; ``on_revised`` may add derived tables."""
    versions = VersionedTables(spark, f"{job}/state")
    init = initial_weekly(empty_log)
    first = {name: getattr(init, name) for name in init.TABLES}
    if on_revised:
        first.update(on_revised(init, None, 0))
    _commit_empty_first(versions, first)

    def apply(batch: DataFrame, batch_id: int) -> None:
        n = _batch_guard(versions, batch_id + 1)
        if n is None:
            return
        t = versions.read(first)
        state, affected = revise_weekly(WeeklyState(*[t[name] for name in WeeklyState.TABLES]), batch)
        tables = {name: getattr(state, name) for name in state.TABLES}
        if on_revised:
            tables.update(on_revised(state, affected, n, previous=t))
        versions.commit(n, tables, f"batch:{batch_id + 1}", state.touched)

    return _run(stream, job, apply)


def streaming_weekly_form(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Weekly team form maintained by a stream over the match log's files."""
    job = job or run_folder(spark, "streaming_weekly_form")
    log_schema = read_match_log(spark, folder).schema
    stream = stored_table_stream(spark, folder, "match_log", log_schema)
    start_weekly_form(spark, stream, job, spark.createDataFrame([], log_schema)).awaitTermination()
    return VersionedTables(spark, f"{job}/state").latest("weekly")


# -- win probabilities --------------------------------------------------------

def series_updater(spark: SparkSession, folder: str, pairs: DataFrame):
    """Refresh the series rows of requested pairs that involve an affected team."""
    def update(state: WeeklyState, affected, n, previous=None) -> dict:
        if affected is None:
            empty_features = pair_weekly_form(pairs.where(F.lit(False)), state.weekly)
            return {"series": series_of(score_both(spark, folder, empty_features, KEYS))}
        touched = pairs.join(affected.withColumnRenamed("teamname", "blue"), "blue", "left_semi") \
            .unionByName(pairs.join(affected.withColumnRenamed("teamname", "red"), "red", "left_semi")) \
            .distinct()
        fresh = series_of(score_both(spark, folder, pair_weekly_form(touched, state.weekly), KEYS))
        kept = previous["series"].join(touched, ["blue", "red"], "left_anti")
        return {"series": kept.unionByName(fresh)}
    return update


def streaming_win_probability(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Weekly win percents of every request, refreshed as log rows stream in."""
    job = job or run_folder(spark, "streaming_win_probability")
    log_schema = read_match_log(spark, folder).schema
    pairs = distinct_matchups(read_table(spark, folder, "matchups")).checkpoint(eager=True)
    stream = stored_table_stream(spark, folder, "match_log", log_schema)
    query = start_weekly_form(spark, stream, job, spark.createDataFrame([], log_schema),
                              on_revised=series_updater(spark, folder, pairs))
    query.awaitTermination()
    return VersionedTables(spark, f"{job}/state").latest("series")


# -- score bands --------------------------------------------------------------

SCORE_COLUMNS = ["score_id", "gameid", "model", "p_blue", "scored_at"]


def latest_of(rows: DataFrame) -> DataFrame:
    """Latest non-null score per (gameid, model): later scored_at wins, ties to larger id."""
    picked = rows.where(F.col("p_blue").isNotNull()).groupBy("gameid", "model").agg(
        F.max_by(F.struct("score_id", "p_blue", "scored_at"), F.struct("scored_at", "score_id"))
        .alias("_s"))
    return picked.select("_s.score_id", "gameid", "model", "_s.p_blue", "_s.scored_at")


def band_counts(held: DataFrame, results: DataFrame) -> DataFrame:
    """(model, direction, threshold, games, correct) of held scores with a known result."""
    scored = held.join(results, "gameid")
    return band_ops.confidence_bands(scored, p="p_blue", group_cols=["model"]).drop("accuracy_pct")


def start_score_bands(spark: SparkSession, stream: DataFrame, job: str, log_df: DataFrame,
                      empty_scores: DataFrame) -> StreamingQuery:
    """Maintain band counts: each batch subtracts the scores it replaces and adds the new ones.

    Band counts are sums, so a batch costs work in proportion to the keys it
    touches; the held latest scores are kept to know what a new score replaces.
    """
    versions = VersionedTables(spark, f"{job}/state")
    results = blue_results(log_df).checkpoint(eager=True)
    held0 = empty_scores.select(*SCORE_COLUMNS)
    keys = ["model", "direction", "threshold"]
    _commit_empty_first(versions, {"held": held0, "counts": band_counts(held0, results)})

    def apply(batch: DataFrame, batch_id: int) -> None:
        n = _batch_guard(versions, batch_id + 1)
        if n is None:
            return
        prior = versions.read(["held", "counts"])
        held, counts = prior["held"], prior["counts"]
        incoming = latest_of(batch.select(*SCORE_COLUMNS))
        touched = incoming.select("gameid", "model")
        old = held.join(touched, ["gameid", "model"], "left_semi").checkpoint(eager=True)
        new = latest_of(old.unionByName(incoming)).checkpoint(eager=True)
        removed = band_counts(old, results).select(
            *keys, (-F.col("games")).alias("games"), (-F.col("correct")).alias("correct"))
        added = band_counts(new, results)
        merged = counts.unionByName(removed).unionByName(added).groupBy(*keys).agg(
            F.sum("games").cast("long").alias("games"), F.sum("correct").cast("long").alias("correct"))
        held_next = held.join(touched, ["gameid", "model"], "left_anti").unionByName(new)
        versions.commit(n, {"held": held_next, "counts": merged}, f"batch:{batch_id + 1}",
                        {"held": old.unionByName(new)})

    return _run(stream, job, apply)


def bands_from_counts(counts: DataFrame) -> DataFrame:
    from formcast.functions.percent import floor_share_percent
    return counts.withColumn("accuracy_pct", floor_share_percent("correct", "games"))


def streaming_score_bands(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Each model's confidence bands, maintained as scores stream in."""
    job = job or run_folder(spark, "streaming_score_bands")
    scores_schema = read_table(spark, folder, "game_scores").schema
    stream = stored_table_stream(spark, folder, "game_scores", scores_schema)
    query = start_score_bands(spark, stream, job, read_match_log(spark, folder),
                              spark.createDataFrame([], scores_schema))
    query.awaitTermination()
    return bands_from_counts(VersionedTables(spark, f"{job}/state").latest("counts"))
