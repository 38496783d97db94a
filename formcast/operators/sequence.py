"""Per-entity game numbering and rolling statistics that tolerate a hot entity.

A plain ``Window.partitionBy(team)`` sends all games of a team to one task, and a
single team can hold a large share of all games.  These operators never do that:

* ``number_within`` numbers rows 1..n per entity by first numbering them inside
  small chunks (entity x day), then adding each chunk's offset, which comes from
  a prefix sum over the per-chunk counts (one row per entity and day).
* ``rolling_stats`` cuts each entity's numbered rows into blocks of ``block``
  rows, copies the last rows of every block into the next one as a halo, and
  runs the sliding window per (entity, block).  Every task sees at most
  ``block`` rows plus the halo, and the result is exact.
* ``number_all`` numbers all rows 1..n in one order: they are dealt out in ranges
  of it, stored once, and each range starts after the sizes of those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one entity that one window task handles at most (plus the halo).  A
# session can override it with the setting below.
DEFAULT_BLOCK_ROWS = 50_000
BLOCK_ROWS_SETTING = "formcast.form.blockRows"


def block_rows(df: DataFrame, block: int | None = None) -> int:
    """The block size: an explicit value, else the session setting, else the default."""
    if block:
        return int(block)
    configured = df.sparkSession.conf.get(BLOCK_ROWS_SETTING, None)
    return int(configured) if configured else DEFAULT_BLOCK_ROWS


def distinct_within(df: DataFrame, cluster: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, after clustering rows by ``cluster``.

    Exact copies share their cluster columns, so the shuffle that clusters the
    rows for the next window also serves the de-duplication.
    """
    clustered = df.repartition(*cluster)
    w = Window.partitionBy(*cluster, *keys).orderBy(*[F.col(k) for k in keys])
    return (clustered.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def number_within(df: DataFrame, entity: str, order: Sequence[Column | str], chunk: str,
                  seq: str = "seq", total: str | None = None) -> DataFrame:
    """Add ``seq`` = 1..n per ``entity`` in ``order``; optionally ``total`` = n.

    ``chunk`` must be a column that orders consistently with ``order`` (for
    example the day of the game time), so chunk offsets give global numbers.
    """
    w_chunk = Window.partitionBy(entity, chunk).orderBy(*order)
    local = df.withColumn("_local", F.row_number().over(w_chunk))
    counts = local.groupBy(entity, chunk).agg(F.max("_local").alias("_n"))
    w_entity = Window.partitionBy(entity).orderBy(chunk)
    offset_cols = [
        F.coalesce(F.sum("_n").over(w_entity.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    ]
    if total:
        offset_cols.append(F.sum("_n").over(Window.partitionBy(entity)).alias(total))
    offsets = counts.select(entity, chunk, *offset_cols)
    numbered = local.join(offsets, [entity, chunk], "inner")
    return (numbered.withColumn(seq, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_offset", "_local"))


def rolling_stats(df: DataFrame, entity: str, seq: str, metrics: Sequence[str],
                  frame: tuple[int, int], min_rows: int,
                  block: int | None = None) -> DataFrame:
    """Mean and sample deviation of each metric over a frame of rows per entity.

    ``frame`` is (first, last) as row offsets from the current row, e.g. (-9, -1)
    for the nine previous rows.  Only rows whose frame holds ``min_rows`` rows are
    returned.  Adds ``{m}_mean`` and ``{m}_std`` per metric.
    """
    lo, hi = frame
    halo = max(0, -lo)
    block = block_rows(df, block)
    if block <= halo:
        raise ValueError("block must be larger than the frame's reach")
    position = (F.col(seq) - 1) % block
    home = F.floor((F.col(seq) - 1) / block)
    copies = F.when(position >= block - halo, F.array(F.lit(False), F.lit(True))) \
        .otherwise(F.array(F.lit(False)))
    spread = (df.withColumn("_halo", F.explode(copies))
              .withColumn("_block", home + F.col("_halo").cast("long")))
    w = Window.partitionBy(entity, "_block").orderBy(seq).rowsBetween(lo, hi)
    stats = []
    for m in metrics:
        stats.append(F.avg(m).over(w).alias(f"{m}_mean"))
    for m in metrics:
        stats.append(F.stddev_samp(m).over(w).alias(f"{m}_std"))
    # A row's frame is full once seq + hi reaches min_rows rows from the first game.
    min_seq = min_rows - hi
    return (spread.select("*", *stats)
            .where(~F.col("_halo") & (F.col(seq) >= min_seq))
            .drop("_halo", "_block"))


def number_all(df: DataFrame, order: Sequence[Column | str], path: str, number: str = "row_id") -> DataFrame:
    """Add ``number`` = 1..n over all rows in ``order``, whose values should differ for a stable result.

    The ranges are stored at ``path``, so that counting and numbering see the same ones.
    """
    # The id of a row holds its partition in the upper bits and its place there in the lower 33.
    df.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").count()
    starts = sizes.select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_at").bitwiseAND((1 << 33) - 1)
    return ranged.join(starts, "_range").withColumn(number, F.col("_start") + place + 1) \
        .drop("_range", "_start", "_at")
