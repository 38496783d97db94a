"""Intermediate tables, written to the cluster's shared folder to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formcast.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later jobs read the files instead of recomputing the rows, also after executors are lost.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
