"""Reading logs by column name."""

from formcast import spec
from formcast.operators import form
from formcast.plans import training
from formcast.sources import match_log
from formcast.sources.match_log import read_match_log_csv, scan_match_log


def test_csv_is_read_by_name_with_missing_tokens(spark, tmp_path):
    # A made-up delimited log: columns out of order, an extra column, a space in a
    # metric's header and the usual missing-value tokens.
    metrics = [m for m in spec.METRICS if m != "earned_gpm"]
    header = ["extra", "result", "date", "gameid", "earned gpm", "side", "teamname", "league",
              "position", *metrics]
    rows = [["x", "1", "2023-01-20 00:00:00", "G1", "1500.5", "Blue", "Team A", "L", "team",
             *["NA"] + ["1"] * (len(metrics) - 1)],
            ["y", "0", "not a date", "G1", "", "Red", "N/A", "L", "team", *["2"] * len(metrics)]]
    path = tmp_path / "log.csv"
    path.write_text("\n".join(",".join(r) for r in [header, *rows]) + "\n")
    scanned = scan_match_log(read_match_log_csv(spark, str(path))).orderBy("result").collect()
    red, blue = scanned
    assert blue.earned_gpm == 1500.5 and blue[metrics[0]] is None and blue.result == 1
    assert blue.date.isoformat() == "2023-01-20T00:00:00"
    assert red.teamname is None and red.earned_gpm is None and red.date is None


def test_every_job_takes_a_csv_log(spark, sf001, tmp_path):
    """The log as delivered: columns in another order, some names with a space."""
    log = match_log.read_match_log(spark, sf001)
    log.select(*reversed(log.columns)).withColumnsRenamed({"team_kpm": "team kpm", "earned_gpm": "earned gpm"}) \
        .write.option("header", True).option("escape", '"').csv(str(tmp_path / "match_log.csv"))
    again = match_log.read_match_log(spark, str(tmp_path))
    assert dict(again.dtypes) == dict(log.dtypes)
    for job in (training.training_table, form.current_form):
        assert sorted(job(again).collect()) == sorted(job(log).collect()) != []
