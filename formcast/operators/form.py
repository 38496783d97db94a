"""Team games and rolling team form.

Form is computed per team name over that team's games in time order (start time
text, then game id).  Windows count games, not days, and never reset for a
season, league or side.  Incomplete rows are dropped before the window, so a
window spans the last complete games.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast import spec
from formcast.functions.time import parse_game_time, week_end
from formcast.operators.sequence import distinct_within, number_within, rolling_stats

ENTITY = "teamname"
GAME_ORDER = ("date", "gameid", "participantid")


def team_rows(log: DataFrame) -> DataFrame:
    """Team-total rows of the log."""
    return log.where(F.col("position") == "team")


def all_present(columns: Sequence[str]):
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def team_games(log: DataFrame) -> DataFrame:
    """Clean team-total rows: one per game side, typed and complete.

    Exact repeats count once; rows need a team name, side, result, a start time
    that parses and all 42 metrics.
    """
    typed = team_rows(log).select(
        "gameid", F.col("participantid").cast("int").alias("participantid"), "side", "teamname",
        "league", parse_game_time(F.col("date")).alias("game_time"),
        F.col(spec.LABEL).cast("int").alias(spec.LABEL),
        *[F.col(m).cast("double").alias(m) for m in spec.METRICS])
    complete = typed.where(all_present(("teamname", "side", "game_time", spec.LABEL, *spec.METRICS)))
    return complete.dropDuplicates(["gameid", "participantid"])


def sequenced_games(log: DataFrame, metrics: Sequence[str], required: Sequence[str],
                    keep: Sequence[str] = (), parsed_time: bool = False) -> DataFrame:
    """Complete, de-duplicated team rows numbered 1..n per team in game order.

    ``required`` lists the columns that must be non-null (besides team name and
    start time); ``keep`` lists extra columns to carry.  With ``parsed_time``,
    ``game_time`` and ``week_end`` are added, null where the start time does not parse;
    ``required`` may list ``game_time``.
    Adds ``seq`` and ``games`` (the team's number of rows).
    """
    carried = list(dict.fromkeys(["gameid", "participantid", "teamname", "date", *keep]))
    cols = [F.col(c) for c in carried] + [F.col(m).cast("double").alias(m) for m in metrics
                                          if m not in carried]
    rows = team_rows(log).select(*cols)
    if parsed_time:
        rows = rows.withColumn("game_time", parse_game_time(F.col("date")))
    rows = rows.where(all_present(("teamname", "date", *required, *metrics)))
    rows = rows.withColumn("_day", F.substring("date", 1, 10))
    rows = distinct_within(rows, [ENTITY, "_day"], ["gameid", "participantid"])
    numbered = number_within(rows, ENTITY, [F.col(c) for c in GAME_ORDER], "_day",
                             seq="seq", total="games")
    if parsed_time:
        numbered = numbered.withColumn("week_end", week_end(F.col("game_time")))
    return numbered.drop("_day")


TRAINING_REQUIRED = ("side", spec.LABEL)


def training_games(log: DataFrame) -> DataFrame:
    """Complete team games numbered per team: the rows pre-game form is built on.

    Rows need a team name, side, start time text, result and all 42 metrics.  Keeps
    gameid, participantid, side, teamname, date, result, seq, games and the 12
    model metrics.
    """
    games = sequenced_games(log, spec.METRICS, required=TRAINING_REQUIRED,
                            keep=("side", spec.LABEL))
    return games.select("gameid", F.col("participantid").cast("int").alias("participantid"), "side",
                        "teamname", "date", F.col(spec.LABEL).cast("int").alias(spec.LABEL),
                        "seq", "games", *spec.MODEL_METRICS)


def pregame_from_games(games: DataFrame, metrics: Sequence[str] = spec.MODEL_METRICS,
                       block: int | None = None, window: int = spec.PREGAME_GAMES) -> DataFrame:
    """Pre-game form rows of numbered team games that have ``window`` games before them."""
    form = rolling_stats(games, ENTITY, "seq", metrics, (-window, -1), window, block)
    return form.select("gameid", "participantid", "side", "teamname", "date",
                       F.col(spec.LABEL).cast("int").alias(spec.LABEL), "seq",
                       *spec.form_columns(metrics))


def pregame_form(log: DataFrame, metrics: Sequence[str] = spec.METRICS,
                 block: int | None = None, window: int = spec.PREGAME_GAMES,
                 complete: Sequence[str] = spec.METRICS) -> DataFrame:
    """Form over the ``window`` (nine) games before each game, where a team has that many.

    Rows must hold a team name, side, start time text, result and all metrics in
    ``complete``, which include those asked for.  One row per kept team game:
    gameid, participantid, side, teamname, result, seq and ``m_mean``/``m_std``.
    """
    games = sequenced_games(log, complete, required=TRAINING_REQUIRED,
                            keep=("side", spec.LABEL))
    return pregame_from_games(games, metrics, block, window).drop("date")


def current_games(log: DataFrame, metrics: Sequence[str] = spec.MODEL_METRICS) -> DataFrame:
    """Team games numbered per team for current form: only the listed metrics must be present.

    Keeps gameid, participantid, teamname, date, game_time, week_end, seq and the metrics.
    """
    games = sequenced_games(log, metrics, required=(), parsed_time=True)
    return games.select("gameid", F.col("participantid").cast("int").alias("participantid"),
                        "teamname", "date", "game_time", "week_end", "seq", *metrics)


def current_from_games(games: DataFrame, metrics: Sequence[str] = spec.MODEL_METRICS,
                       block: int | None = None) -> DataFrame:
    """Current form rows (from a team's ninth game) of numbered team games."""
    form = rolling_stats(games, ENTITY, "seq", metrics, spec.CURRENT_FRAME,
                         spec.CURRENT_MIN_ROWS, block)
    return form.select("gameid", "participantid", "teamname", "date", "game_time", "week_end",
                       *spec.form_columns(metrics))


def current_form(log: DataFrame, metrics: Sequence[str] = spec.MODEL_METRICS,
                 block: int | None = None) -> DataFrame:
    """Form over each game and up to nine before it, from a team's ninth game.

    Only the listed metrics must be present.  One row per kept game: gameid,
    participantid, teamname, game_time, week_end and ``m_mean``/``m_std``.
    """
    return current_from_games(current_games(log, metrics), metrics, block).drop("date")


def weekly_form(current: DataFrame, metrics: Sequence[str] = spec.MODEL_METRICS) -> DataFrame:
    """Each team's form as of its last game in each week it played.

    The last game is the latest start time, ties to the largest game id.  An
    aggregate (with map-side partial aggregation) picks it, so a team with many
    games per week never lands whole in one task.
    """
    values = spec.form_columns(metrics)
    picked = current.where(F.col("week_end").isNotNull()).groupBy(ENTITY, "week_end").agg(
        F.max_by(F.struct(F.col("gameid").alias("last_gameid"), *values),
                 F.struct("game_time", "gameid", "participantid")).alias("_last"))
    return picked.select(ENTITY, "week_end", "_last.*")


def latest_form(weekly: DataFrame) -> DataFrame:
    """Each team's row with its latest week."""
    cols = [c for c in weekly.columns if c != ENTITY]
    picked = weekly.groupBy(ENTITY).agg(
        F.max_by(F.struct(*cols), F.col("week_end")).alias("_last"))
    return picked.select(ENTITY, "_last.*")
