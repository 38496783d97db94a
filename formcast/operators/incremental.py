"""Revising derived tables when new or corrected rows arrive.

Pre-game form depends only on a team's own earlier games, so a delivered row
changes the form of its team (under the old and the new name) and nothing else.
``revise`` recomputes form for those teams only, re-pairs only the games whose
form changed, and keeps every other stored row as it was.

Of the log a state keeps the team rows with the columns that form is built on, since
nothing else can change it.  Whole rows are read only from the earliest date that a
delivery reaches; finding that date takes keys alone.

A revised state also names in ``touched``, per table, rows with the dates of all
rows that were added or removed, so that a store need not write the others again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast import spec
from formcast.operators import form as form_ops
from formcast.operators.pairing import training_rows
from formcast.sources.extracts import IDENTITY


#: What a state keeps of a team row.
LOG_COLUMNS = (*IDENTITY, "position", "side", "teamname", "date", spec.LABEL, *spec.METRICS)
#: What places a row in time, and with which team.
PLACE = (*IDENTITY, "position", "teamname", "date")


@dataclass
class TrainingState:
    log: DataFrame        # the team rows of the current log, one per identity
    games: DataFrame      # complete team games numbered per team (seq)
    form: DataFrame       # team-level pre-game form of those games
    training: DataFrame   # the training table of the current log, with each game's date
    touched: dict[str, DataFrame] = field(default_factory=dict)

    TABLES = ("log", "games", "form", "training")


def team_log(log_df: DataFrame) -> DataFrame:
    """The team rows of a log, one per identity."""
    return form_ops.team_rows(log_df).select(*LOG_COLUMNS).dropDuplicates(list(IDENTITY))


def initial_state(log_df: DataFrame) -> TrainingState:
    return state_of(team_log(log_df))


def state_of(log: DataFrame) -> TrainingState:
    """The state of the team rows of a log."""
    games = form_ops.training_games(log).drop("games").checkpoint(eager=True)
    form = form_ops.pregame_from_games(games).checkpoint(eager=True)
    return TrainingState(log, games, form, training_rows(form, keep=["date"]))


def first_log(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The team rows of a first delivery, stored so that all tables see the same ones, and the names of their teams."""
    log = team_log(delivered).checkpoint(eager=True)
    return log, log.select("teamname").where("teamname IS NOT NULL").distinct()


def apply_changes(log: DataFrame, changed: DataFrame) -> DataFrame:
    """The team rows with changed identities replaced by their delivered rows."""
    return log.join(changed.select(*IDENTITY), list(IDENTITY), "left_anti").unionByName(form_ops.team_rows(changed))


def from_first(rows: DataFrame, dated: DataFrame) -> DataFrame:
    """The rows from the earliest date in ``dated`` on; all rows if a date is missing there."""
    first = dated.agg(F.min(F.struct("date"))).first()[0]
    return rows if first is None or first["date"] is None else rows.where(F.col("date") >= first["date"])


def changed_rows(log: DataFrame, delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Delivered rows that change the team rows: new ones, and those that differ in any column from the stored row.

    ``stored`` has the places of the log's rows that were delivered again. Of a row that is no team row any more only
    the identity and position are filled.
    """
    cols = log.columns
    team = F.col("position").eqNullSafe("team")
    incoming = delivered.where(team).select(*cols).dropDuplicates(list(IDENTITY))
    matched = from_first(log, stored).join(incoming.select(*IDENTITY), list(IDENTITY), "left_semi")
    old = matched.select(*IDENTITY, F.struct(*[F.col(c) for c in cols]).alias("_old"))
    joined = incoming.join(old, list(IDENTITY), "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_old.{c}"))
    left = delivered.where(~team).select(*IDENTITY, "position").distinct() \
        .join(stored.select(*IDENTITY), list(IDENTITY), "left_semi")
    return joined.where(F.col("_old").isNull() | ~same).select(*cols).unionByName(left, allowMissingColumns=True)


def _game_key(prefix: str = "") -> "F.Column":
    """A team's game order as one comparable value: start text, game id, participant."""
    return F.struct(F.col(f"{prefix}date").alias("date"), F.col(f"{prefix}gameid").alias("gameid"),
                    F.col(f"{prefix}participantid").cast("int").alias("participantid"))


def changes(log: DataFrame, delivered: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Changed rows, the places of their old and new versions, and the change point of each affected team.

    The delta is small; materializing it once keeps later steps from recomputing it
    (checkpoint files go to the shared checkpoint folder).
    """
    stored = log.select(*PLACE).join(delivered.select(*IDENTITY), list(IDENTITY), "left_semi").checkpoint(eager=True)
    changed = changed_rows(log, delivered, stored).checkpoint(eager=True)
    versions = stored.join(changed.select(*IDENTITY), list(IDENTITY), "left_semi") \
        .unionByName(form_ops.team_rows(changed).select(*PLACE)).checkpoint(eager=True)
    return changed, versions, change_points(versions).checkpoint(eager=True)


def change_points(versions: DataFrame) -> DataFrame:
    """Per affected team, the earliest game key among old and new versions of changed rows."""
    teams = versions.where((F.col("position") == "team") & F.col("teamname").isNotNull())
    return teams.groupBy("teamname").agg(F.min(_game_key()).alias("_point"))


def revise(state: TrainingState, delivered: DataFrame) -> tuple[TrainingState, DataFrame]:
    """Apply delivered rows (latest wins per identity) and revise numbering, form and pairs.

    A team's games before its earliest changed game keep their numbers and form.
    Only the tail from that game on is renumbered (continuing from the count of
    earlier games) and its form recomputed, with the nine games before the tail
    as context.  Work is proportional to the tails, not to team histories.
    A first delivery has nothing to be compared with, so its state is built at once.
    Returns the new state and the affected team names.
    """
    if state.log.isEmpty():
        log, teams = first_log(delivered)
        return state_of(log), teams
    changed, versions, points = changes(state.log, delivered)
    log = apply_changes(state.log, changed)

    kept_games, context, tail, moved = _tail_update(
        state.games, points, log, lambda rows: form_ops.training_games(rows).drop("games"),
        spec.PREGAME_GAMES)

    games = kept_games.unionByName(tail)
    window_rows = context.unionByName(tail)
    tail_form = form_ops.pregame_from_games(window_rows) \
        .join(tail.select(*IDENTITY), list(IDENTITY), "left_semi").checkpoint(eager=True)
    form_point = state.form.join(points, "teamname", "left")
    stale_form = F.col("_point").isNotNull() & (_game_key() >= F.col("_point"))
    form = form_point.where(~stale_form).drop("_point").unionByName(tail_form)

    affected_games = form_point.where(stale_form).select("gameid") \
        .unionByName(tail_form.select("gameid")).distinct().checkpoint(eager=True)
    paired = state.form.join(affected_games, "gameid", "left_semi").select("date") \
        .union(tail_form.select("date")).distinct().checkpoint(eager=True)
    repaired = training_rows(from_first(form, paired).join(affected_games, "gameid", "left_semi"), keep=["date"])
    training = state.training.join(affected_games, "gameid", "left_anti").unionByName(repaired)
    touched = {"log": versions, "games": moved, "form": paired, "training": paired}
    return TrainingState(log, games, form, training, touched), points.select("teamname")


@dataclass
class WeeklyState:
    log: DataFrame        # the team rows of the current log, one per identity
    games: DataFrame      # team games numbered for current form
    cform: DataFrame      # current form of those games
    weekly: DataFrame     # each team's form as of its last game of each week
    touched: dict[str, DataFrame] = field(default_factory=dict)

    TABLES = ("log", "games", "cform", "weekly")


def initial_weekly(log_df: DataFrame) -> WeeklyState:
    return weekly_state_of(team_log(log_df))


def weekly_state_of(log: DataFrame) -> WeeklyState:
    """The weekly state of the team rows of a log."""
    games = form_ops.current_games(log).checkpoint(eager=True)
    cform = form_ops.current_from_games(games).checkpoint(eager=True)
    return WeeklyState(log, games, cform, form_ops.weekly_form(cform))


def _tail_update(stored_games: DataFrame, points: DataFrame, log: DataFrame, number,
                 reach: int):
    """Split numbered games at each affected team's change point.

    Returns (kept games, context rows, renumbered tail, dates) where the context is the
    ``reach`` games just before the point, the tail is the new log's games from the
    point on, numbered after the kept ones, and the dates are those of all games that
    were replaced or are new.
    """
    with_point = stored_games.join(points, "teamname", "left")
    affected = F.col("_point").isNotNull()
    stale = affected & (_game_key() >= F.col("_point"))
    kept = with_point.where(~stale).drop("_point")
    before = with_point.where(affected & ~stale)
    base = before.groupBy("teamname").agg(F.max("seq").alias("_base"))
    context = before.join(base, "teamname").where(F.col("seq") > F.col("_base") - reach) \
        .drop("_point", "_base")
    later = from_first(log, points.select("_point.date")).join(points, "teamname", "inner") \
        .where(_game_key() >= F.col("_point"))
    tail = number(later.drop("_point")).join(base, "teamname", "left") \
        .withColumn("seq", F.col("seq") + F.coalesce(F.col("_base"), F.lit(0))).drop("_base")
    tail = tail.checkpoint(eager=True)
    return kept, context, tail, with_point.where(stale).select("date").union(tail.select("date"))


def revise_weekly(state: WeeklyState, delivered: DataFrame) -> tuple[WeeklyState, DataFrame]:
    """Apply delivered rows; recompute current form from each change point and the weeks it touches.

    The state of a first delivery is built at once.
    """
    if state.log.isEmpty():
        log, teams = first_log(delivered)
        return weekly_state_of(log), teams
    changed, versions, points = changes(state.log, delivered)
    log = apply_changes(state.log, changed)
    kept, context, tail, moved = _tail_update(state.games, points, log, form_ops.current_games,
                                              -spec.CURRENT_FRAME[0])
    games = kept.unionByName(tail)
    tail_form = form_ops.current_from_games(context.unionByName(tail)) \
        .join(tail.select(*IDENTITY), list(IDENTITY), "left_semi").checkpoint(eager=True)
    with_point = state.cform.join(points, "teamname", "left")
    stale = F.col("_point").isNotNull() & (_game_key() >= F.col("_point"))
    cform = with_point.where(~stale).drop("_point").unionByName(tail_form)
    weeks = with_point.where(stale).select("teamname", "week_end") \
        .unionByName(tail_form.select("teamname", "week_end")).distinct().checkpoint(eager=True)
    redone = form_ops.weekly_form(cform.join(weeks, ["teamname", "week_end"], "left_semi"))
    weekly = state.weekly.join(weeks, ["teamname", "week_end"], "left_anti").unionByName(redone)
    touched = {"log": versions, "games": moved, "cform": moved, "weekly": weeks}
    return WeeklyState(log, games, cform, weekly, touched), points.select("teamname")
