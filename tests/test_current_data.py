"""Jobs follow the data as it is now, however the tables are stored."""

import pytest
from pyspark.sql import functions as F

from formcast.functions.time import parse_game_time
from formcast.operators.collinearity import correlation_matrix
from formcast.plans import model_store, scores
from formcast.streaming import jobs
from tests.conftest import assert_same_rows


def test_models_use_games_added_since_the_last_run(spark, sf001, tmp_path):
    folder = str(tmp_path)
    log = spark.read.parquet(f"{sf001}/match_log.parquet")
    early = log.where("date < '2024-01-01'")
    early.write.parquet(f"{folder}/match_log.parquet")
    before = model_store.split_training_table(spark, folder).count()
    log.where("date >= '2024-01-01'").write.mode("append").parquet(f"{folder}/match_log.parquet")
    after = model_store.split_training_table(spark, folder)
    assert before < after.count() == model_store.split_training_table(spark, sf001).count()


def test_streams_read_tables_of_many_files(spark, sf01, tmp_path):
    folder = str(tmp_path)
    for name in ("match_log", "game_scores"):
        spark.read.parquet(f"{sf01}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert_same_rows(jobs.streaming_score_bands(spark, folder), scores.CONFIDENCE_BANDS_SQL, sf01)


@pytest.mark.parametrize("text", ["2024-01-01 10:00:60", "2024-01-01 10:00:00\n", " 2024-01-01 10:00:00"])
def test_text_that_is_no_time_is_null(spark, text):
    assert spark.range(1).select(parse_game_time(F.lit(text))).first()[0] is None


def test_correlations_refuse_missing_values(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 1.0)], "a double, b double")
    with pytest.raises(Exception):
        correlation_matrix(rows, ["a", "b"])
