"""The stored training table: gameid, result and the 48 model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast import spec

TRAINING_SCHEMA = T.StructType(
    [T.StructField("gameid", T.StringType()), T.StructField(spec.LABEL, T.IntegerType())]
    + [T.StructField(f, T.DoubleType()) for f in spec.FEATURES]
)


def write_training_table(table: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` whole; CSV gets a header of column names."""
    writer = table.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def read_training_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the table back with the declared schema, matching columns by name.

    Stored column order does not matter and extra stored columns are ignored.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in TRAINING_SCHEMA.fields])
    return spark.read.schema(TRAINING_SCHEMA).format(fmt).load(path)
