"""Tables that are updated commit by commit, where a commit writes only the months that changed.

    <table>/version=<id>/part=<month>/    rows written by one commit
    commits/<n>                           which version of each month is in force after commit n

The marker is written after the data.  Readers and restarts follow the last marker only, so a crash between the
two leaves the previous state in force, and what the crashed attempt wrote is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.session import list_names, read_marker, write_marker

#: The column whose month places a row: the first of these that its table has. Tables without any are one part.
PLACED_BY = ("date", "week_end", "scored_at")
MONTH = r"^\d{4}-\d{2}"
#: The part of rows without a readable month.
OTHER = "other"


def placed_by(columns: Iterable[str]) -> str | None:
    return next((c for c in PLACED_BY if c in columns), None)


def part_of(df: DataFrame) -> Column:
    """The part that a row belongs to."""
    column = placed_by(df.columns)
    if column is None:
        return F.lit(OTHER)
    text = F.col(column).cast("string")
    return F.when(text.rlike(MONTH), F.substring(text, 1, 7)).otherwise(OTHER)


def in_parts(df: DataFrame, parts: Iterable[str]) -> Column:
    """Whether a row belongs to one of the parts; a condition on text prefixes, which skips files of other months."""
    column = placed_by(df.columns)
    if column is None:
        return F.lit(OTHER in parts)
    text = F.col(column).cast("string")
    rules = [~F.coalesce(text.rlike(MONTH), F.lit(False)) if p == OTHER else text.startswith(p) for p in sorted(parts)]
    return reduce(Column.__or__, rules, F.lit(False))


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _state(self) -> tuple[int, dict] | None:
        names = [n for n in list_names(self.spark, f"{self.root}/commits") if n.isdigit()]
        if not names:
            return None
        last = max(names, key=int)
        return int(last), json.loads(read_marker(self.spark, f"{self.root}/commits/{last}"))

    def last(self) -> tuple[int, str] | None:
        """(number, tag) of the last commit, or None."""
        state = self._state()
        return state and (state[0], state[1]["tag"])

    def read(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """The named tables as the last commit left them."""
        tables = self._state()[1]["tables"]
        return {name: self._table(name, tables[name]) for name in names}

    def latest(self, name: str) -> DataFrame:
        return self.read([name])[name]

    def _table(self, name: str, stored: dict) -> DataFrame:
        schema, base = T.StructType.fromJson(stored["schema"]), f"{self.root}/{name}"
        if not stored["parts"]:
            return self.spark.createDataFrame([], schema)
        paths = [f"{base}/version={version}/part={part}" for part, version in sorted(stored["parts"].items())]
        placed = T.StructType([*schema.fields, T.StructField("version", T.StringType()), T.StructField("part", T.StringType())])
        return self.spark.read.schema(placed).option("basePath", base).parquet(*paths).select(*schema.names)

    def commit(self, n: int, tables: Mapping[str, DataFrame], tag: str,
               touched: Mapping[str, DataFrame] | None = None) -> None:
        """Write the tables as commit ``n``.

        ``touched`` has, for some tables, rows that hold the dates of all rows added or removed since the last commit:
        only their months are written. Other tables are written whole.
        """
        version = f"{n:06d}-{uuid.uuid4().hex}"
        before = self._state()[1]["tables"] if n else {}
        changed: dict[str, set[str]] = {name: set() for name in touched or {}}
        if touched:
            found = [df.select(F.lit(name).alias("name"), part_of(df).alias("part")) for name, df in touched.items()]
            for row in reduce(DataFrame.union, found).distinct().collect():
                changed[row["name"]].add(row["part"])
        stored = {}
        for name, df in tables.items():
            parts = dict(before[name]["parts"]) if name in changed else {}
            if name not in changed or changed[name]:
                rows = df.where(in_parts(df, changed[name])) if name in changed else df
                path = f"{self.root}/{name}/version={version}"
                # Few files per month, and a month that holds most rows is still written by several tasks.
                rows.withColumn("part", part_of(df)).hint("rebalance", "part").write.partitionBy("part").parquet(path)
                written = {p.removeprefix("part=") for p in list_names(self.spark, path) if p.startswith("part=")}
                parts = {p: v for p, v in parts.items() if p not in changed[name]} if name in changed else {}
                parts |= dict.fromkeys(written, version)
            stored[name] = {"schema": json.loads(df.schema.json()), "parts": parts}
        write_marker(self.spark, f"{self.root}/commits/{n:06d}", json.dumps({"tag": tag, "tables": stored}))
