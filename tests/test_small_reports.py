"""Reports that count, rank and correlate columns, on small made-up tables; and outputs that stay in place."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators import collinearity
from formcast.plans import diagnostics, extracts, resume, training
from formcast.sources.tables import table_path
from tests.conftest import data_dir, make_log


def test_missing_cells_by_column(spark, tmp_path):
    rows = [{"gameid": "G1", "participantid": 100, "gspd": None}, {"gameid": "G2", "participantid": None, "gspd": None}]
    make_log(spark, rows).write.parquet(table_path(str(tmp_path), "match_log"))
    got = {r.column: r.nulls for r in training.missing_cell_count(spark, str(tmp_path)).collect()}
    assert (got["gspd"], got["participantid"], got["gameid"], got["teamname"]) == (2, 1, 0, 2)
    assert got["total"] == sum(n for column, n in got.items() if column != "total") == 9


def test_rank_of_inflation(spark):
    vif = spark.createDataFrame([(1, "b", 3.0), (1, "a", 3.0), (1, "c", None), (1, "d", 9.0), (2, "a", 1.0)],
                                "round int, feature string, vif double")
    got = {(r.round, r.feature): r.rank for r in diagnostics.rank_vif(vif).collect()}
    assert got == {(1, "d"): 1, (1, "a"): 2, (1, "b"): 3, (1, "c"): 4, (2, "a"): 1}


def test_correlation_pairs_name_the_later_column_first(spark):
    form = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    matrix = collinearity.correlation_matrix(form, ["a", "b", "c"])
    got = {(x, y): v for x, y, v in collinearity.lower_triangle(matrix, ["a", "b", "c"])}
    assert got.pop(("b", "a")) == pytest.approx(1.0) and got == {("c", "a"): None, ("c", "b"): None}


def test_current_form_keeps_games_whose_time_does_not_parse(spark):
    """Made-up games, the last with another date format: it has form, but belongs to no week."""
    from formcast.operators import form
    rows = [{"gameid": f"G{k}", "participantid": 100, "side": "Blue", "teamname": "A", "date": f"2023-01-{k + 1:02d} 10:00:00"}
            for k in range(9)] + [{"gameid": "G9", "participantid": 100, "side": "Blue", "teamname": "A", "date": "9 May"}]
    current = form.current_form(make_log(spark, rows))
    assert {r.gameid: r.week_end for r in current.collect()} == {"G8": dt.date(2023, 1, 13), "G9": None}
    assert [r.last_gameid for r in form.weekly_form(current).collect()] == ["G8"]


def test_a_bad_training_table_leaves_the_good_one(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "table")
    good = training.build_training_table(spark, sf001, out).collect()
    whole = training.training_rows
    monkeypatch.setattr(training, "training_rows", lambda form: whole(form).withColumn(
        spec.FEATURES[0], F.when(F.col("gameid") > min(r.gameid for r in good), F.col(spec.FEATURES[0]))))
    with pytest.raises(ValueError, match="null cell"):
        training.build_training_table(spark, sf001, out)
    assert sorted(spark.read.parquet(out).collect()) == sorted(good)


def test_kept_outputs_are_found_again(spark):
    folder = data_dir("sf0.001")
    first = sorted(resume.training_table_resume(spark, folder).collect())
    again = resume.training_table_resume(spark, folder)
    assert sorted(again.collect()) == first and "/kept/training_table_resume/" in again.inputFiles()[0]
    assert extracts.snapshot_ingest(spark, folder).inputFiles()[0].split("/extract_date=")[0] == \
        extracts.snapshot_ingest(spark, folder).inputFiles()[0].split("/extract_date=")[0]
