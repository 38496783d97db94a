"""Weekly win probabilities of requested matchups under both saved models, and reports.

Every matchup is scored in one job: the requests are joined to each team's weekly
form, the 48 inputs are scored by both models, and each scored week becomes a
Blue row and a Red row of whole percents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast import spec
from formcast.functions.percent import truncated_percent, zone
from formcast.functions.time import parse_game_time, week_label
from formcast.operators import form as form_ops
from formcast.operators.pairing import distinct_matchups, pair_weekly_form
from formcast.operators.split import with_split
from formcast.plans import model_store as store
from formcast.plans.teams import meetings
from formcast.plans.training import partial_training_table, training_table
from formcast.plans.weekly import matchup_features, requested_form, requested_weeks, shared_weeks_of, weekly_form_of
from formcast.session import kept_folder, run_folder
from formcast.sources import extracts as ext
from formcast.sources.match_log import read_match_log, read_match_log_csv
from formcast.sources.report_files import ReportFiles
from formcast.sources.tables import read_table

KEYS = ["blue", "red", "week_end"]


def score_both(spark: SparkSession, folder: str, features: DataFrame, keys: list[str]) -> DataFrame:
    """keys plus each saved model's probabilities: seq_p, rf_p1 and rf_p0."""
    return store.scores_of_both(*store.saved_models(spark, folder), features, keys)


def percent_rows(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Blue and Red whole percents per model: logistic Red is 100 - Blue; forest floors each."""
    seq_blue = truncated_percent(F.col("seq_p"))
    rows = F.array(
        F.struct(F.lit("sequential").alias("model"), F.lit("Blue").alias("side"),
                 F.col("blue").alias("team"), seq_blue.alias("win_pct")),
        F.struct(F.lit("sequential").alias("model"), F.lit("Red").alias("side"),
                 F.col("red").alias("team"), (F.lit(100) - seq_blue).alias("win_pct")),
        F.struct(F.lit("random_forest").alias("model"), F.lit("Blue").alias("side"),
                 F.col("blue").alias("team"), truncated_percent(F.col("rf_p1")).alias("win_pct")),
        F.struct(F.lit("random_forest").alias("model"), F.lit("Red").alias("side"),
                 F.col("red").alias("team"), truncated_percent(F.col("rf_p0")).alias("win_pct")))
    return scored.select(*keys, F.inline(rows)).withColumn("zone", zone(F.col("win_pct")))


def series_of(scored: DataFrame) -> DataFrame:
    """The weekly series of scored pairs, as charts show it."""
    return percent_rows(scored, KEYS).select("blue", "red", "week_end", week_label(F.col("week_end")).alias("week_label"),
                       "model", "side", "team", "win_pct", "zone")


def win_probability_series(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly win percent of each side under both saved models for every request."""
    return series_of(score_both(spark, folder, matchup_features(spark, folder), KEYS))


def csv_forecast(spark: SparkSession, earlier_log: str, log: str, pairs: DataFrame | None = None,
                 pair: tuple[str, str] | None = None, reports: str | None = None) -> DataFrame:
    """Win percents of pairs of teams, week by week over one CSV log, by models trained on an earlier one.

    The whole way from two delivered logs: both models are fitted on the earlier log and saved under its path, and
    form comes from the later log alone. Asks for all ``pairs`` (columns ``blue`` and ``red``) or for one named pair.
    Each gets a text report of its latest week in the folder ``reports``. An earlier log with too few games for any
    form gives no rows.
    """
    table = written(with_split(training_table(read_match_log_csv(spark, earlier_log, exact=True))), "csv_training")
    asked = spark.createDataFrame([pair], "blue string, red string") if pair else distinct_matchups(pairs)
    form = written(requested_form(read_match_log_csv(spark, log, exact=True), asked), "weekly_form")
    features = pair_weekly_form(asked, form)
    if table.where("split = 'train'").isEmpty():
        return series_of(features.limit(0).select(*KEYS, *[F.lit(0.0).alias(p) for p in ("seq_p", "rf_p1", "rf_p0")]))
    linear, forest = store.train_both(spark, earlier_log, table)
    scored = written(store.scores_of_both(linear, forest, features, KEYS), "csv_scores")
    latest = scored.groupBy("blue", "red").agg(F.max("week_end").alias("week_end"))
    write_reports(report_text(percents_of(scored.join(latest, KEYS), KEYS)),
                  reports or kept_folder(spark, log, "matchup_reports"))
    return series_of(scored)


def written(df: DataFrame, job: str) -> DataFrame:
    """The same rows, stored in the shared folder and read back."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def percents_of(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Whole percents of both models for both teams. Red's is the forest's own, and Blue's is what is left of 100."""
    seq_blue, rf_red = truncated_percent(F.col("seq_p")), truncated_percent(F.col("rf_p0"))
    return scored.select(*keys, seq_blue.alias("seq_blue_pct"), (100 - seq_blue).alias("seq_red_pct"),
                         (100 - rf_red).alias("rf_blue_pct"), rf_red.alias("rf_red_pct"))


def latest_forecast(spark: SparkSession, folder: str, pairs: DataFrame, weekly: DataFrame) -> DataFrame:
    """Both saved models' percents for each pair at its latest shared week.

    The week is found from keys alone, so only one row of a pair is built and scored.
    """
    latest = shared_weeks_of(pairs, weekly).drop("shared_weeks")
    return percents_of(score_both(spark, folder, pair_weekly_form(latest, weekly), latest.columns), latest.columns)


def report_text(df: DataFrame) -> DataFrame:
    """Adds the three-line report and its file name MM-dd_BLUE_RED.txt."""
    label = week_label(F.col("week_end"))
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Last Week of Full Data: "), label),
        F.format_string("Sequential model predictions for win: %s (%d%%), %s (%d%%)",
                        "blue", "seq_blue_pct", "red", "seq_red_pct"),
        F.format_string("Random forest model predictions for win: %s (%d%%), %s (%d%%)",
                        "blue", "rf_blue_pct", "red", "rf_red_pct"))
    name = F.concat(label, F.lit("_"), F.col("blue"), F.lit("_"), F.col("red"), F.lit(".txt"))
    return df.withColumn("report", text).withColumn("report_name", name)


def write_reports(reports: DataFrame, path: str) -> None:
    """One text file per matchup, ``week_end=<date>/<MM-dd_BLUE_RED.txt>``, in place of any earlier one of that name.

    A slash in a team's name is written as %2F. If names with underscores give two matchups of a week the same file
    name, the second one has (2) before its ending.
    """
    same = Window.partitionBy("week_end", "report_name").orderBy("blue", "red")
    number = F.row_number().over(same)
    stem = F.replace(F.regexp_replace("report_name", r"\.txt$", ""), F.lit("/"), F.lit("%2F"))
    name = F.concat(stem, F.when(number > 1, F.format_string(" (%d)", number)).otherwise(""), F.lit(".txt"))
    reports.sparkSession.dataSource.register(ReportFiles)
    reports.select(F.concat(F.lit("week_end="), F.col("week_end").cast("string")).alias("folder"), name.alias("name"),
                   F.concat("report", F.lit("\n")).alias("text")) \
        .write.format("report_files").mode("append").save(path)


def matchup_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Both models' percents for each request's latest shared week, written as text.

    Reports go to ``out``, by default a folder kept for this data folder.
    """
    pairs = distinct_matchups(read_table(spark, folder, "matchups"))
    weekly = written(requested_form(read_match_log(spark, folder), pairs), "weekly_form")
    reports = written(report_text(latest_forecast(spark, folder, pairs, weekly)), "matchup_forecasts")
    write_reports(reports, out or kept_folder(spark, folder, "matchup_reports"))
    return reports.select("blue", "red", "week_end", "seq_blue_pct", "seq_red_pct",
                          "rf_blue_pct", "rf_red_pct", "report")


def latest_meetings(log_df: DataFrame) -> DataFrame:
    """Each pair of teams that met, with their sides in their latest meeting."""
    teams = form_ops.team_rows(log_df).select("gameid", "participantid", "side", "teamname", "date") \
        .dropDuplicates(["gameid", "participantid"])
    blue = F.col("side") == "Blue"
    red = F.col("side") == "Red"
    games = teams.groupBy("gameid").agg(
        F.count_if(blue).alias("_nb"), F.count_if(red).alias("_nr"),
        F.max(F.when(blue, F.col("teamname"))).alias("blue"),
        F.max(F.when(red, F.col("teamname"))).alias("red"),
        F.max("date").alias("date"))
    games = games.where((F.col("_nb") == 1) & (F.col("_nr") == 1)
                        & F.col("blue").isNotNull() & F.col("red").isNotNull())
    pair = [F.least("blue", "red").alias("_a"), F.greatest("blue", "red").alias("_b")]
    latest = games.groupBy(*pair).agg(
        F.max_by(F.struct("blue", "red", F.col("gameid").alias("last_gameid")),
                 F.struct("date", "gameid")).alias("_m"))
    return latest.select("_m.*")


def rematch_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """A rematch forecast of every pair that has met, at their latest shared week."""
    log_df = read_match_log(spark, folder)
    meetings = latest_meetings(log_df)
    forecasts = latest_forecast(spark, folder, meetings.select("blue", "red"),
                                written(weekly_form_of(log_df), "weekly_form"))
    return forecasts.join(meetings, ["blue", "red"]).select(
        "blue", "red", "last_gameid", "week_end", "seq_blue_pct", "seq_red_pct",
        "rf_blue_pct", "rf_red_pct")


def form_by_extract(log_df: DataFrame, delivered: DataFrame, days: list[dt.date], pairs: DataFrame) -> DataFrame:
    """Weekly form of the teams in ``pairs``, from the log as each of the given extract dates left it.

    The log's history is read once. A row counts for every date on which it held and that is after its game, and a
    team counts once for each date: the date is part of the team while games are numbered and averaged.
    """
    columns = [*ext.IDENTITY, "position", "teamname", "date", *spec.MODEL_METRICS]
    asked = pairs.select(F.explode(F.array("blue", "red")).alias("teamname")).distinct()
    game_day = F.to_date(parse_game_time(F.col("date")))
    rows = ext.history(log_df.select(*columns), delivered.select(*columns, "extract_date")) \
        .join(asked, "teamname", "left_semi") \
        .select(*columns, F.explode(F.filter(ext.dates_held(days), lambda day: day > game_day)).alias("extract_date"))
    form = weekly_form_of(rows.withColumn("teamname", F.struct("extract_date", "teamname")))
    return form.select("teamname.*", *[c for c in form.columns if c != "teamname"])


def forecast_by_extract(spark: SparkSession, folder: str, extract_date: dt.date | None = None,
                        pair: tuple[str, str] | None = None) -> DataFrame:
    """Forecasts of requested matchups from the log as each dated extract left it.

    Games dated on or after an extract are left out of its log. ``extract_date`` asks for one extract
    and ``pair`` for one (blue, red), requested or not.
    """
    delivered = ext.read_extracts(spark, folder)
    if pair:
        pairs = spark.createDataFrame([pair], "blue string, red string")
    else:
        pairs = distinct_matchups(read_table(spark, folder, "matchups"))
    days = [extract_date] if extract_date else ext.extract_dates(delivered)
    form = form_by_extract(read_match_log(spark, folder), delivered, days, pairs)
    return latest_forecast(spark, folder, pairs, written(form, "form_by_extract"))


def forecast_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """What the saved models would have said before each meeting of two teams, and how it ended.

    A forecast uses the latest week in which both teams have form and that ended by the day of the game, so it knows
    no game of that day or later. Teams have at most one row a week, so their weeks travel as one list each.
    """
    log_df = read_match_log(spark, folder)
    weekly = written(weekly_form_of(log_df), "weekly_form")
    weeks = weekly.groupBy("teamname").agg(F.collect_set("week_end").alias("weeks"))
    blue, red = (weeks.select(F.col("teamname").alias(side), F.col("weeks").alias(f"{side}_weeks")) for side in ("blue", "red"))
    day = F.to_date(parse_game_time(F.col("date")))
    known = F.filter(F.array_intersect("blue_weeks", "red_weeks"), lambda week: week <= day)
    games = written(meetings(log_df).join(blue, "blue").join(red, "red").select(
        "gameid", "blue", "red", F.array_max(known).alias("week_end"), F.col("blue_won").cast("int").alias(spec.LABEL))
        .where("week_end IS NOT NULL"), "meetings")
    features = pair_weekly_form(games.select(*KEYS).distinct(), weekly)
    forecasts = percents_of(score_both(spark, folder, features, KEYS), KEYS)
    seen = store.split_training_table(spark, folder).where("split = 'train'").select("gameid", F.lit(True).alias("seen"))
    return games.join(forecasts, KEYS).join(seen, "gameid", "left").select(
        "gameid", *KEYS, "seq_blue_pct", "rf_blue_pct", spec.LABEL, F.coalesce("seen", F.lit(False)).alias("in_training"))


def partial_data_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly percents of requested matchups from the statistics that games with partial data have too.

    Covers teams of leagues whose games lack the state at 10 and 15 minutes. Both models are trained on those
    statistics and saved apart from the usual ones. ``full_data`` says whether the usual models can forecast that
    week as well.
    """
    log_df, metrics = read_match_log(spark, folder), spec.PARTIAL_METRICS
    table = written(with_split(partial_training_table(log_df)), "partial_training")
    linear, forest = store.train_both(spark, folder, table, ("partial_linear", "partial_forest"), spec.features_of(metrics))
    pairs = distinct_matchups(read_table(spark, folder, "matchups"))
    features = pair_weekly_form(pairs, requested_form(log_df, pairs, metrics), metrics)
    full = pair_weekly_form(pairs, requested_weeks(log_df, pairs), ()).withColumn("full_data", F.lit(True))
    return percents_of(store.scores_of_both(linear, forest, features, KEYS), KEYS).join(full, KEYS, "left") \
        .withColumn("full_data", F.coalesce("full_data", F.lit(False)))


# Reference SQL (DuckDB): each pair's latest meeting.
LATEST_MEETINGS_SQL = """
WITH t AS (SELECT DISTINCT gameid, participantid, side, teamname, date FROM match_log WHERE position = 'team'),
g AS (
  SELECT gameid, max(CASE WHEN side = 'Blue' THEN teamname END) AS blue,
    max(CASE WHEN side = 'Red' THEN teamname END) AS red, max(date) AS date
  FROM t GROUP BY gameid
  HAVING count_if(side = 'Blue') = 1 AND count_if(side = 'Red') = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY least(blue, red), greatest(blue, red)
                               ORDER BY date DESC, gameid DESC) AS rn
  FROM g WHERE blue IS NOT NULL AND red IS NOT NULL
)
SELECT blue, red, gameid AS last_gameid FROM r WHERE rn = 1
"""
