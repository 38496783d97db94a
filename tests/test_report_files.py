"""Text files with names of their own."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from formcast.plans.forecast import write_reports
from formcast.sources.report_files import ReportFiles

WEEK = dt.date(2024, 3, 8)


def files(path):
    return {os.path.relpath(os.path.join(top, name), path): open(os.path.join(top, name), encoding="utf-8").read()
            for top, _, names in os.walk(path) for name in names}


def reports(spark, rows):
    """Made-up reports of (blue, red, text)."""
    return spark.createDataFrame([(WEEK, b, r, f"03-08_{b}_{r}.txt", text) for b, r, text in rows],
                                 "week_end date, blue string, red string, report_name string, report string").repartition(3)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_each_report_has_its_own_file(spark, tmp_path, scheme):
    path = f"{scheme}{tmp_path}/new"
    write_reports(reports(spark, [("A", "B", "one"), ("Ürsa Ω", "x/y", "two"), ("A_B", "C", "three"), ("A", "B_C", "four")]), path)
    write_reports(reports(spark, [("A", "B", "later")]), path)
    assert files(tmp_path / "new") == {
        "week_end=2024-03-08/03-08_A_B.txt": "later\n", "week_end=2024-03-08/03-08_Ürsa Ω_x%2Fy.txt": "two\n",
        "week_end=2024-03-08/03-08_A_B_C.txt": "four\n", "week_end=2024-03-08/03-08_A_B_C (2).txt": "three\n"}


def test_a_failed_job_leaves_no_report(spark, tmp_path):
    spark.dataSource.register(ReportFiles)
    rows = spark.range(40).repartition(4).select(
        F.lit("week").alias("folder"), F.concat("id", F.lit(".txt")).alias("name"),
        F.when(F.col("id") == 33, F.raise_error(F.lit("made up"))).otherwise("text").cast("string").alias("text"))
    with pytest.raises(Exception, match="made up"):
        rows.write.format("report_files").mode("append").save(str(tmp_path))
    assert [name for name in files(tmp_path) if not name.startswith(".writing-")] == []


def test_no_reports(spark, tmp_path):
    write_reports(reports(spark, []), str(tmp_path))
    assert files(tmp_path) == {}
