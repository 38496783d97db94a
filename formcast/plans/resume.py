"""Keep the training table current as extracts arrive, resumable after a stop.

State lives in a job folder under the shared storage folder, as versioned tables
(log, games, form, training) whose commits are tagged with the extract's date.

Commit 0 is the state of the match log itself.  Each extract is applied in date order: its
rows replace stored rows of the same identity, form is recomputed for affected
teams only, affected games are re-paired, the months that changed are written and
only then committed.  A restart reads the last commit and resumes with the
first extract after it, so no extract is lost or applied twice, and readers
always see a complete table (the committed version).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.incremental import TrainingState, initial_state, revise
from formcast.session import files_key, workspace
from formcast.sources import extracts as ext
from formcast.sources.match_log import match_log_path, read_match_log
from formcast.sources.versions import VersionedTables

INITIAL = "initial"


def run(spark: SparkSession, folder: str, job: str, max_extracts: int | None = None) -> DataFrame:
    """Process extracts not yet committed (at most ``max_extracts``); return the table."""
    tables = VersionedTables(spark, job)
    if tables.last() is None:
        state = initial_state(read_match_log(spark, folder))
        tables.commit(0, {name: getattr(state, name) for name in state.TABLES}, INITIAL)
    n, done_date = tables.last()
    extracts = ext.read_extracts(spark, folder)
    pending = [d for d in ext.extract_dates(extracts) if done_date == INITIAL or str(d) > done_date]
    for n, day in enumerate(pending[:max_extracts], start=n + 1):
        delivered = extracts.where(F.col("extract_date") == F.lit(str(day)).cast("date")) \
            .drop("extract_date")
        revised, _ = revise(TrainingState(**tables.read(TrainingState.TABLES)), delivered)
        tables.commit(n, {name: getattr(revised, name) for name in revised.TABLES}, str(day), revised.touched)
    return tables.latest("training").drop("date")


def training_table_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The training table after every extract, built incrementally with commits.

    A later call goes on where the last one ended. If the match log itself is written anew, work starts over.
    """
    job = files_key(spark, match_log_path(spark, folder))
    return run(spark, folder, workspace(spark, "kept", "training_table_resume", "team_rows", job))


# Reference SQL (DuckDB): the training table of the fully merged log.
def _merged_training_sql() -> str:
    from formcast.plans.extracts import LOG_EXTRACT_UPSERT_SQL
    from formcast.plans.training import BUILD_TRAINING_TABLE_SQL
    body = BUILD_TRAINING_TABLE_SQL.replace("WITH kept AS", ", kept AS", 1)
    return f"WITH match_log AS ({LOG_EXTRACT_UPSERT_SQL}) {body}"


TRAINING_TABLE_RESUME_SQL = _merged_training_sql()
