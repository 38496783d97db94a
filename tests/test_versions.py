"""Versioned tables write only the months that changed."""

from formcast.sources.versions import VersionedTables


def test_other_months_stay_in_place(spark, tmp_path):
    tables, kind = VersionedTables(spark, str(tmp_path)), "date string, n int"
    rows = [("2023-01-05 12:00:00", 1), ("2023-02-05 12:00:00", 2), ("2023-03-01 12:00:00", 3), ("soon", 4), (None, 5)]
    tables.commit(0, {"games": spark.createDataFrame(rows, kind), "empty": spark.createDataFrame([], kind)}, "first")
    before = {f.split("part=")[1]: f for f in tables.latest("games").inputFiles()}

    # February loses its only row, and March gets another one.
    later = [rows[0], ("2023-03-02 12:00:00", 6), *rows[2:]]
    touched = {"games": spark.createDataFrame([rows[1], later[1]], kind), "empty": spark.createDataFrame([], kind)}
    tables.commit(1, {"games": spark.createDataFrame(later, kind), "empty": tables.latest("empty")}, "second", touched)
    games = tables.latest("games")
    assert sorted(map(repr, map(tuple, games.collect()))) == sorted(map(repr, later))
    kept = {f for f in games.inputFiles() if "part=2023-03" not in f}
    assert kept and kept <= set(before.values()) and not any("part=2023-02" in f for f in games.inputFiles())
    assert tables.last() == (1, "second") and tables.latest("empty").count() == 0


def test_unfinished_commit_is_not_read(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    tables.commit(0, {"t": spark.createDataFrame([("2023-01-01", 1)], "date string, n int")}, "first")
    spark.createDataFrame([(9,)], "n int").write.parquet(f"{tmp_path}/t/version=000001-lost/part=2023-01")
    assert [tuple(r) for r in tables.latest("t").collect()] == [("2023-01-01", 1)]
