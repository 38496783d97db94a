"""Streaming and resumable jobs end equal to the batch jobs, across stops and restarts."""

import os
import shutil

from pyspark.sql import functions as F

from formcast.plans import resume, scores, training, weekly
from formcast.sources.versions import VersionedTables
from formcast.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, make_log, team_series


def _split_files(spark, folder, table, target, buckets, key="gameid"):
    """Write a table as several files so that a stream reads it in batches."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    staged = df.withColumn("_b", F.abs(F.xxhash64(key)) % buckets)
    for b in range(buckets):
        part = os.path.join(target, f"_part{b}")
        staged.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                shutil.move(os.path.join(part, name), os.path.join(target, f"b{b}-{name}"))
    return df.schema


def test_training_stream_with_restart(spark, tmp_path):
    folder = data_dir("sf0.001")
    source, staging = tmp_path / "src", tmp_path / "staging"
    source.mkdir()
    staging.mkdir()
    schema = _split_files(spark, folder, "match_log", str(staging), 3)
    files = sorted(os.listdir(staging))
    job = str(tmp_path / "job")
    empty = spark.createDataFrame([], schema)
    shutil.move(str(staging / files[0]), str(source / files[0]))
    stream = jobs.table_stream(spark, str(source), schema, files_per_batch=1)
    jobs.start_training_rows(spark, stream, job, empty).awaitTermination()
    for name in files[1:]:
        shutil.move(str(staging / name), str(source / name))
    stream = jobs.table_stream(spark, str(source), schema, files_per_batch=1)
    jobs.start_training_rows(spark, stream, job, empty).awaitTermination()
    state = VersionedTables(spark, f"{job}/state")
    assert state.last() == (3, "batch:3")
    assert_same_rows(state.latest("training").drop("date"), training.BUILD_TRAINING_TABLE_SQL, folder)


def test_weekly_stream(spark, tmp_path):
    folder = data_dir("sf0.001")
    _split_files(spark, folder, "match_log", str(tmp_path / "src"), 2)
    schema = spark.read.parquet(f"{folder}/match_log.parquet").schema
    job = str(tmp_path / "job")
    stream = jobs.table_stream(spark, str(tmp_path / "src"), schema, files_per_batch=1)
    jobs.start_weekly_form(spark, stream, job, spark.createDataFrame([], schema)).awaitTermination()
    assert_same_rows(VersionedTables(spark, f"{job}/state").latest("weekly"),
                     weekly.WEEKLY_TEAM_FORM_SQL, folder)


def test_score_band_stream(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(jobs.streaming_score_bands(spark, folder), scores.CONFIDENCE_BANDS_SQL, folder)


def test_score_bands_over_many_batches_with_rescoring(spark, tmp_path):
    folder = data_dir("odd")
    # Split by score, so re-scores of a game arrive in different batches, in any order.
    schema = _split_files(spark, folder, "game_scores", str(tmp_path / "src"), 4, key="score_id")
    job = str(tmp_path / "job")
    stream = jobs.table_stream(spark, str(tmp_path / "src"), schema, files_per_batch=1)
    jobs.start_score_bands(spark, stream, job, spark.read.parquet(f"{folder}/match_log.parquet"),
                           spark.createDataFrame([], schema)).awaitTermination()
    got = jobs.bands_from_counts(VersionedTables(spark, f"{job}/state").latest("counts"))
    assert_same_rows(got.select("model", "direction", "threshold", "games", "correct", "accuracy_pct"),
                     scores.CONFIDENCE_BANDS_SQL, folder)


def test_resume_after_a_stop(spark, tmp_path):
    folder = data_dir("sf0.01")
    job = str(tmp_path / "resume")
    resume.run(spark, folder, job, max_extracts=2)
    assert VersionedTables(spark, job).last()[0] == 2
    final = resume.run(spark, folder, job)
    assert_same_rows(final, resume.TRAINING_TABLE_RESUME_SQL, folder)


def _log_kept_by(spark, start, folder):
    """The log that a stream keeps of twelve made-up team rows and as many player rows."""
    games = team_series("A", range(12))
    log = make_log(spark, games + [dict(g, participantid=1, position="top") for g in games])
    log.write.parquet(f"{folder}/src")
    stream = jobs.table_stream(spark, f"{folder}/src", log.schema)
    start(spark, stream, f"{folder}/job", spark.createDataFrame([], log.schema)).awaitTermination()
    return [r.position for r in VersionedTables(spark, f"{folder}/job/state").latest("log").collect()]


def test_weekly_stream_keeps_only_team_rows(spark, tmp_path):
    assert _log_kept_by(spark, jobs.start_weekly_form, tmp_path) == ["team"] * 12


def test_training_stream_keeps_only_team_rows(spark, tmp_path):
    assert _log_kept_by(spark, jobs.start_training_rows, tmp_path) == ["team"] * 12
