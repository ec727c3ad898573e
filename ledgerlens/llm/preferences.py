"""Preference pairs for training: one prompt, two completions, and their loss masks.

A pair is two conversations that start alike.  Their longest common prefix of
turns is rendered once, as the prompt; what follows is rendered for either
side.  The output has one row per rendered turn, so a conversation of any
length needs no task that holds all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN = ["pair_id", "turn", "role", "text"]


def format_preferences(chosen: DataFrame, rejected: DataFrame,
                       opening: str = "<|", closing: str = "|>",
                       end: str = "<|end|>\n", trained_role: str = "assistant") -> DataFrame:
    """``pair_id, part, turn, role, rendered, loss_start, loss_end``.

    Both inputs have ``pair_id, turn, role, text``.  ``part`` is ``prompt``,
    ``chosen`` or ``rejected``; within a part, ``turn`` gives the order.  The loss
    covers characters ``loss_start`` to ``loss_end`` of ``rendered``: text and
    end mark of trained turns in completions, and nothing elsewhere.

    Turns are common up to the first number whose turns differ in role or text
    or are missing on one side.  Identical conversations are all prompt.
    Repeated rows count once, null texts and roles render as empty, null turns
    come first, and the opening mark inside a text is broken up by a space.
    """
    sides = (chosen.select(*TURN, F.lit(True).alias("won"))
             .unionByName(rejected.select(*TURN, F.lit(False).alias("won"))))
    turns = sides.groupBy(*TURN).agg(F.bool_or("won").alias("in_chosen"),
                                     F.bool_or(~F.col("won")).alias("in_rejected"))
    place = F.coalesce("turn", F.lit(-(1 << 31)))
    common = F.col("in_chosen") & F.col("in_rejected")
    splits = (turns.groupBy("pair_id").agg(F.min(F.when(~common, place)).alias("split"))
              .withColumnRenamed("pair_id", "split_id"))
    joined = turns.join(splits, F.col("pair_id").eqNullSafe(F.col("split_id")))
    is_prompt = F.col("split").isNull() | (place < F.col("split"))
    parts = F.when(is_prompt, F.array(F.lit("prompt"))).otherwise(F.array_compact(F.array(
        F.when(F.col("in_chosen"), "chosen"), F.when(F.col("in_rejected"), "rejected"))))
    head = F.concat(F.lit(opening), F.coalesce("role", F.lit("")), F.lit(closing + "\n"))
    body = F.replace(F.coalesce("text", F.lit("")), F.lit(opening),
                     F.lit(" ".join(opening) if len(opening) > 1 else opening + " "))
    rendered = (joined.withColumn("part", F.explode(parts)).withColumn("head", head)
                .withColumn("rendered", F.concat("head", body, F.lit(end))))
    trained = (F.col("part") != "prompt") & F.col("role").eqNullSafe(trained_role)
    return rendered.select(
        "pair_id", "part", "turn", "role", "rendered",
        F.when(trained, F.length("head")).otherwise(0).alias("loss_start"),
        F.when(trained, F.length("rendered")).otherwise(0).alias("loss_end"))
