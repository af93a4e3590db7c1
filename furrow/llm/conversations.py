"""Formats logged conversations, without those that are only the beginning of a longer one.

Chat services often log a conversation again after every turn. A rolling hash of the turns so far names
each beginning of each conversation. Conversations whose whole hash is also the beginning of a longer
one drop out in an anti-join, equal ones keep their least id, and the rest are rendered.

Everything runs as DataFrame operations. Beginnings are made distinct before they meet others, so that
a first turn that many conversations share is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def render_maximal(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, n_copies (conversations with the same turns) and text: each turn as
    ``<|role|>`` and its text on lines of their own. Turns stand by their number; those without one come
    first, and those with equal numbers stand by role and text. A turn that is logged twice with the
    same number, role and text counts once. A null role is rendered as ``unknown`` and a null text as empty.
    Rows without conv_id are left out; other columns are ignored.
    """
    turns = (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                                                       F.coalesce("text", F.lit("")).alias("text")).distinct())
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", F.row_number().over(order).alias("place"), F.xxhash64("role", "text").alias("said"))
    # exclusive or over hashes of (place, turn): two of them, so that chance never makes two beginnings equal
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    begun = placed.select("conv_id", "place", *[
        F.bit_xor(F.xxhash64(F.lit(salt), "place", "said")).over(so_far).alias(name) for salt, name in ((1, "h1"), (2, "h2"))],
        F.max("place").over(Window.partitionBy("conv_id")).alias("n_turns"))
    whole = (begun.where("place = n_turns").groupBy("n_turns", "h1", "h2")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    beginnings = begun.where("place < n_turns").select(F.col("place").alias("n_turns"), "h1", "h2").distinct()
    maximal = whole.join(beginnings, ["n_turns", "h1", "h2"], "left_anti").select("conv_id", "n_turns", "n_copies")
    line = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"))
    rendered = (turns.join(maximal, "conv_id").groupBy("conv_id", "n_turns", "n_copies")
                .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("turns")))
    return rendered.select("conv_id", "n_turns", "n_copies", F.array_join("turns.line", "\n").alias("text"))
