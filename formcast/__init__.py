"""formcast: rolling team-form features, win models and matchup forecasts on Spark.

The package turns a per-game esports match log into pre-game form features, fits
two classifiers on them with MLlib, reports accuracy by confidence band and scores
requested matchups week by week.  Every job is a DataFrame plan: the heavy work is
windowing, grouping, joining and aggregating on the cluster; only model
coefficients and k x k matrices reach the Spark driver.

Layout:
    spec        column lists, feature order, frames and band thresholds
    session     shared storage folder and session defaults
    sources/    typed scans of the log, extracts, scores and matchup requests
    functions/  column expressions (time, percents, rounding)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs, one per published query, taking (spark, folder)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["spec"]
