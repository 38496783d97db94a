"""Jobs whose result SQL can state exactly, compared with DuckDB over the same tables."""

import pytest

from formcast.plans import diagnostics, extracts, lookup, models, resume, scores, teams, training, weekly
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (training.team_games, training.TEAM_GAMES_SQL),
    (training.game_sequence, training.GAME_SEQUENCE_SQL),
    (training.build_training_table, training.BUILD_TRAINING_TABLE_SQL),
    (training.candidate_features, training.CANDIDATE_FEATURES_SQL),
    (teams.head_to_head_record, teams.HEAD_TO_HEAD_RECORD_SQL),
    (teams.resolve_requested_teams, teams.RESOLVE_REQUESTED_TEAMS_SQL),
    (teams.weekly_form_by_league, teams.WEEKLY_FORM_BY_LEAGUE_SQL),
    (training.stage_row_counts, training.STAGE_ROW_COUNTS_SQL),
    (training.pregame_rolling_form, diagnostics.PREGAME_ROLLING_FORM_SQL),
    (weekly.current_rolling_form, weekly.CURRENT_ROLLING_FORM_SQL),
    (weekly.weekly_team_form, weekly.WEEKLY_TEAM_FORM_SQL),
    (weekly.latest_team_form, weekly.LATEST_TEAM_FORM_SQL),
    (weekly.game_week_end, weekly.GAME_WEEK_END_SQL),
    (weekly.team_weeks, weekly.TEAM_WEEKS_SQL),
    (weekly.latest_shared_week, weekly.LATEST_SHARED_WEEK_SQL),
    (weekly.matchup_features, weekly.MATCHUP_FEATURES_SQL),
    (weekly.matchup_request_check, weekly.MATCHUP_REQUEST_CHECK_SQL),
    (lookup.teams_in_league, lookup.TEAMS_IN_LEAGUE_SQL),
    (lookup.teams_by_league, lookup.TEAMS_BY_LEAGUE_SQL),
    (lookup.validate_match_log, lookup.VALIDATE_MATCH_LOG_SQL),
    (scores.latest_game_scores, scores.LATEST_GAME_SCORES_SQL),
    (scores.score_accuracy, scores.SCORE_ACCURACY_SQL),
    (scores.score_log_loss, scores.SCORE_LOG_LOSS_SQL),
    (scores.confidence_bands, scores.CONFIDENCE_BANDS_SQL),
    (scores.confidence_bands_rounded, scores.CONFIDENCE_BANDS_ROUNDED_SQL),
    (scores.band_report_lines, scores.BAND_REPORT_LINES_SQL),
    (scores.score_percent_rows, scores.SCORE_PERCENT_ROWS_SQL),
    (models.train_holdout_split, models.TRAIN_HOLDOUT_SPLIT_SQL),
    (models.majority_class_baseline, models.MAJORITY_CLASS_BASELINE_SQL),
    (models.standardizer_stats, models.STANDARDIZER_STATS_SQL),
    (models.apply_standardizer, models.APPLY_STANDARDIZER_SQL),
    (models.scaler_roundtrip, models.APPLY_STANDARDIZER_SQL),
    (extracts.log_extract_upsert, extracts.LOG_EXTRACT_UPSERT_SQL),
    (extracts.extract_change_log, extracts.EXTRACT_CHANGE_LOG_SQL),
    (extracts.snapshot_ingest, extracts.SNAPSHOT_INGEST_SQL),
    (diagnostics.label_correlation_screen, diagnostics.LABEL_CORRELATION_SCREEN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_resume_matches_merged_log(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(resume.training_table_resume(spark, folder), resume.TRAINING_TABLE_RESUME_SQL,
                     folder)


def test_training_roundtrip_is_bit_identical(spark, tmp_path):
    folder = data_dir("sf0.01")
    from formcast.sources.training_table import read_training_table, write_training_table
    table = training.training_table(training.read_match_log(spark, folder))
    expected = sorted(tuple(r) for r in table.collect())
    for fmt in ("parquet", "csv"):
        path = str(tmp_path / fmt)
        # Stored with reversed columns and an extra one: reading goes by name.
        reordered = table.select(*reversed(table.columns)).withColumn("extra", table["gameid"])
        write_training_table(reordered, path, fmt)
        back = read_training_table(spark, path, fmt)
        assert back.columns == table.columns
        assert sorted(tuple(r) for r in back.collect()) == expected
