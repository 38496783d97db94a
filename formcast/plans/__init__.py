"""End-to-end jobs.  Each public job takes (spark, folder) where folder holds the
stored tables, and returns a DataFrame."""
