"""Moving documents between shards so that all get near-equal sizes, at the least bytes moved.

Rows are planned in blocks, of which there is a bounded number whatever the corpus: big documents are
blocks of their own, the others are dealt over a fixed number of blocks per shard.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.storage import stored
from formcast.session import run_folder

BLOCKS_PER_SHARD = 256
ROWS_PER_RUN = 100_000


def cheapest_flow(supply: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """Bytes that go from each old to each new shard, with the fewest bytes leaving their shard.

    Old shard ``k`` becomes new shard ``k``, if there is one. Capacities add up to the supplies at least.
    Successive shortest paths: each round finds the cheapest way from a shard with bytes left to one with
    room, which may send earlier bytes elsewhere, and fills it.
    """
    olds, news = range(len(supply)), range(len(capacity))
    left, room = list(supply), list(capacity)
    flow: dict[tuple[int, int], int] = defaultdict(int)
    cost = {(a, b): int(a != b) for a in olds for b in news}
    while any(left):
        far = {("old", a): 0 for a in olds if left[a]}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for (a, b), price in cost.items():
                old, new = ("old", a), ("new", b)
                if old in far and far[old] + price < far.get(new, 1 << 60):
                    far[new], came[new], changed = far[old] + price, old, True
                if flow[a, b] and new in far and far[new] - price < far.get(old, 1 << 60):
                    far[old], came[old], changed = far[new] - price, new, True
        end = min((("new", b) for b in news if room[b] and ("new", b) in far), key=far.__getitem__)
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min([left[path[-1][1]], room[end[1]],
                      *(flow[b[1], a[1]] for a, b in steps if a[0] == "new")])
        for a, b in steps:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[-1][1]] -= amount
        room[end[1]] -= amount
    return {pair: amount for pair, amount in flow.items() if amount}


def block_moves(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each (old shard, block), from their (old shard, block, bytes).

    Blocks follow the cheapest flow, largest first. As blocks are not cut, sizes then differ by some of
    them; blocks go from the fullest to the emptiest shard as long as that narrows the gap.
    """
    total = sum(size for _, _, size in blocks)
    supply = [0] * (1 + max((old for old, _, _ in blocks), default=0))
    for old, _, size in blocks:
        supply[old] += size
    capacity = [total // shards + (k < total % shards) for k in range(shards)]
    due: dict[int, dict[int, int]] = defaultdict(dict)
    for (old, new), amount in cheapest_flow(supply, capacity).items():
        due[old][new] = amount
    target, held = {}, [0] * shards
    inside: list[list[tuple[int, tuple[int, int]]]] = [[] for _ in range(shards)]
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b)):
        new = max(due[old], key=lambda n: (due[old][n], -n)) if due[old] else old % shards
        due[old][new] = due[old].get(new, 0) - size
        target[old, block] = new
        held[new] += size
        inside[new].append((size, (old, block)))
    for _ in range(4 * len(blocks)):
        full, empty = max(range(shards), key=held.__getitem__), min(range(shards), key=held.__getitem__)
        gap = held[full] - held[empty]
        fitting = [found for found in inside[full] if found[0] < gap]
        if not fitting:
            break
        found = min(fitting, key=lambda f: (abs(gap - 2 * f[0]), f))
        inside[full].remove(found)
        inside[empty].append(found)
        held[full] -= found[0]
        held[empty] += found[0]
        target[found[1]] = empty
    return target


def resharded(rows: DataFrame, shards: int, old: str = "old_shard", size: str = "size", key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it, without gaps.

    ``rows`` should be a narrow stored table: it is read several times. ``old`` is the number of the shard
    that holds a row now, ``size`` its bytes. Both must be filled in; a null ``key`` is allowed. Rows with
    equal keys may share a block. Slots follow a hash of the key.
    """
    big, moves = _planned(rows, shards, old, size, key)
    placed = _placed(rows, big, moves, old, size, key)
    return _with_slots(placed, placed, key, rows.columns)


def _blocked(rows: DataFrame, big: int, size: str, key: str) -> DataFrame:
    place = F.pmod(F.xxhash64(key), F.lit(BLOCKS_PER_SHARD))
    return rows.withColumn("block", F.when(F.col(size) > big, F.xxhash64(key, F.lit("big"))).otherwise(place))


def _planned(rows: DataFrame, shards: int, old: str, size: str, key: str) -> tuple[int, dict[tuple[int, int], int]]:
    """The bytes above which a row is a block of its own, and the new shard of each (old shard, block)."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    big = max(1, total // (shards * BLOCKS_PER_SHARD))
    sizes = _blocked(rows, big, size, key).groupBy(old, "block").agg(F.sum(size).alias("bytes")).collect()
    return big, block_moves([tuple(row) for row in sizes], shards)


def _placed(rows: DataFrame, big: int, moves: dict[tuple[int, int], int], old: str, size: str, key: str) -> DataFrame:
    """``rows`` with their new ``shard``. Rows meet the plan by block, so none is lost or doubled, whatever its key."""
    plan = rows.sparkSession.createDataFrame([(*at, new) for at, new in moves.items()] or [(0, 0, 0)],
                                             f"`{old}` long, block long, shard int")
    return (_blocked(rows, big, size, key).withColumn(old, F.col(old).cast("long"))
            .join(F.broadcast(plan), [old, "block"]).drop("block"))


def _with_slots(placed: DataFrame, narrow: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Numbers the rows of each shard in runs of about ``ROWS_PER_RUN``, so that no task sorts a whole shard.

    ``narrow`` has the same rows with ``key`` and ``shard`` at least; they are counted there.
    """
    run = F.pmod(F.xxhash64(key), F.lit(1 + narrow.count() // ROWS_PER_RUN))
    sizes = narrow.withColumn("run", run).groupBy("shard", "run").count()
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy(F.xxhash64(key), *columns))
    return (placed.withColumn("run", run).withColumn("within", within).join(starts, ["shard", "run"])
            .select(*columns, "shard", (F.col("start") + F.col("within") - 1).cast("long").alias("slot")))


def rewrite_shards(docs: DataFrame, shards: int, old: Column, size: Column, key: str = "doc_id") -> DataFrame:
    """Moves ``docs`` to ``shards`` shards of near-equal size; returns them as stored, with ``shard`` and ``slot``.

    ``old`` is the number of the shard that holds a row now, ``size`` its bytes; neither may be null. Every
    shard that gains or loses rows is written whole, as ``shard=<number>`` in a new folder under
    ``spark.checkpoint.dir``, and read from there. Shards that keep all their rows are left and read where
    they are. Each row is stored once, also rows without a key and rows given twice. Columns of any name stay as they
    are, but for former ones named ``shard`` and ``slot``, which the new ones replace.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    sized = docs.select(key, old.cast("long").alias("old_shard"), size.alias("size"), F.struct(*kept).alias("row"))
    narrow = stored(sized.select(key, "old_shard", "size"), "document-sizes")
    big, moves = _planned(narrow, shards, "old_shard", "size", key)
    placed = _with_slots(_placed(sized, big, moves, "old_shard", "size", key),
                         _placed(narrow, big, moves, "old_shard", "size", key), key, ["row"]).select("row.*", "shard", "slot")
    changed = {shard for (was, _), new in moves.items() if was != new for shard in (was, new)}
    path = run_folder(docs.sparkSession, "shards")
    placed.where(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(placed.schema).parquet(path).select(*[F.col(f"`{c}`") for c in placed.columns])
    if changed.issuperset(moves.values()):
        return written
    return written.union(placed.where(~F.col("shard").isin(changed)))
