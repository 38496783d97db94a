"""Dialogues rendered once per participant, with that speaker as the assistant.

Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS_PER_PART = 256


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a marker of the template; null counts as empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotated_dialogues(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, participant and part of the dialogue.

    Takes ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. Returns ``conv_id``,
    ``perspective``, ``part``, ``n_turns``, ``text`` and ``mask``: the character spans
    (``start``, ``stop``) to learn from, which are the words of the perspective with their end
    marker. Everyone else speaks as a user with a name. A ``system`` turn stays a system turn and
    is nobody's perspective.

    Part ``k`` holds the turns from ``k * turns_per_part`` on, so that a very long conversation is
    not rendered by a single task; usual ones have part 0 only. A turn given several times counts
    once. Turns with the same number follow each other by speaker and text. Turns without a number
    come after all others, dealt over parts of their own. A missing speaker is called ``unknown``.
    A conversation in which only the system speaks gives no rows. Other columns are ignored.
    """
    said = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        _plain(F.coalesce(F.col("role"), F.lit("unknown"))).alias("speaker"),
        _plain(F.col("text")).alias("words")).distinct()
    unnumbered = F.lit(1 << 40) + F.crc32(F.col("words").cast("binary")) % 4096
    parts = (said.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_part), unnumbered).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "words"))).alias("turns")))
    speakers = (said.where("speaker != 'system'")
                .select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct())
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    def header(turn: Column) -> Column:
        own = turn["speaker"] == F.col("perspective")
        return F.concat(F.lit(START), F.when(turn["speaker"] == "system", F.lit("system"))
                        .when(own, F.lit("assistant"))
                        .otherwise(F.concat(F.lit("user name="), turn["speaker"])), F.lit("\n"))

    pieces = views.withColumn("pieces", F.transform("turns", lambda t: F.struct(
        header(t).alias("header"), F.concat(t["words"], F.lit(END)).alias("body"),
        (t["speaker"] == F.col("perspective")).alias("own"))))

    def further(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["header"])
        stop = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(piece["own"], F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    none = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,stop:int>>))")
    return pieces.select(
        "conv_id", "perspective", "part", F.size("pieces").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"])), "").alias("text"),
        F.aggregate("pieces", none, further, lambda seen: seen["spans"]).alias("mask"))
