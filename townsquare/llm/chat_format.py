"""Chat transcripts for training, without the shorter snapshots of conversations.

A service that logs a conversation after every turn stores each beginning again
and again.  Turns are hashed together with their numbers, and the hashes of a
conversation's first turns are combined into one rolling hash per turn.  A
conversation whose last rolling hash is another's at an earlier turn is a
snapshot of it; an anti join leaves the maximal conversations, which are then
rendered.

Conversations are hashed in parts of PART_TURNS turn numbers, so that a long one
is spread over tasks.  All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 512
_HASHES = ["hash_a", "hash_b"]


def _part(turn: Column) -> Column:
    return F.floor(F.coalesce(turn, F.lit(-1)) / PART_TURNS)


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Rolling hashes of each conversation's first turns: (conv_id, part, turn, hash_a, hash_b).

    ``turns`` has conv_id, turn, role and text.  Repeated rows count once.  A
    turn's hash depends on its number, so XOR combines them in any order.
    """
    whole = [F.coalesce("turn", F.lit(-1)), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    distinct = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), F.xxhash64(*whole).alias("hash_a"),
                            F.xxhash64(F.lit("b"), *whole).alias("hash_b")).distinct()
    steps = distinct.groupBy("conv_id", _part(F.col("turn")).alias("part"), "turn").agg(*[F.bit_xor(h).alias(h) for h in _HASHES])
    sums = steps.groupBy("conv_id", "part").agg(*[F.bit_xor(h).alias(h) for h in _HASHES])
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("conv_id", "part", *[F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"{h}_before") for h in _HASHES])
    within = Window.partitionBy("conv_id", "part").orderBy("turn")
    return steps.withColumns({h: F.bit_xor(h).over(within) for h in _HASHES}).join(carried, ["conv_id", "part"]).select(
        "conv_id", "part", "turn", *[F.col(h).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in _HASHES])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id of the conversations that are no beginning of another; of equal ones, the smallest."""
    rolling = prefix_hashes(turns)
    last = rolling.groupBy("conv_id").agg(F.max(F.struct("turn", *_HASHES)).alias("last"))
    whole = last.groupBy("last").agg(F.min("conv_id").alias("conv_id"))
    ends = last.select("conv_id", F.col("last.turn").alias("end"))
    inner = rolling.join(ends, "conv_id").filter(F.col("turn") < F.col("end")).select(F.struct("turn", *_HASHES).alias("last")).distinct()
    return whole.join(inner, "last", "left_anti").select("conv_id")


def render_conversations(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Maximal conversations as text: one row (conv_id, n_turns, text) for each, however long.

    A turn becomes ``start`` role, line break, text, ``end``, line break.
    Markers inside a role or text are broken up, so neither can end its turn or
    begin another.  Repeated rows count once, and different rows of one turn
    follow each other by role and text.  A NULL turn comes first, a NULL role is
    ``unknown``, a NULL text is empty, and rows with a NULL conv_id are left
    out, since they belong to no conversation.  Other columns are not read.
    """
    own = turns.select("conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull())
    grouped = own.join(maximal_conversations(own), "conv_id", "left_semi").groupBy("conv_id").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))

    def harmless(text: Column) -> Column:
        for mark in (start, end):
            text = F.replace(text, F.lit(mark), F.lit(mark[:1] + " " + mark[1:]))
        return text

    def rendered(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("unknown")), F.coalesce(turn["text"], F.lit(""))
        return F.concat(F.lit(start), harmless(role), F.lit("\n"), harmless(text), F.lit(end + "\n"))

    return grouped.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(F.transform("turns", rendered), "").alias("text"))
