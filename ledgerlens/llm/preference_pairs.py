"""Preference examples: one shared prompt, two completions and what to train on in them.

A chosen and a rejected conversation usually start with the same turns. Their
longest common run of turns is rendered once as the prompt, and the rest of each
as its completion. In a completion only the assistant's words carry loss, so
their character ranges come along as a mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def conversation_turns(turns: DataFrame, name: str) -> DataFrame:
    """(conv_id, name): the turns of each conversation in order, as an array of role and text."""
    marked = [F.replace(F.coalesce(F.col(c).cast("string"), F.lit(instead)), F.lit("<|"), F.lit("< |"))
              for c, instead in (("role", "user"), ("text", ""))]
    rows = turns.filter("conv_id is not null").select("conv_id", F.struct("turn", marked[0].alias("role"), marked[1].alias("text")).alias("said"))
    in_order = F.array_sort(F.array_distinct(F.collect_list("said")))
    return rows.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def render(turns: Column) -> Column:
    """Turns as marked text, one after the other."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE + "\n"))), "")


def trained_ranges(turns: Column) -> Column:
    """[start, stop) of the assistant's words, closing mark included, within the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, stop: int>>").alias("ranges"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["role"]) + len(OPEN) + 1
        stop = begin + F.length(turn["text"]) + len(CLOSE)
        own = F.when(turn["role"] == TRAINED_ROLE, F.array(F.struct(begin.alias("start"), stop.alias("stop")))) \
            .otherwise(F.array().cast("array<struct<start: int, stop: int>>"))
        return F.struct((stop + 1).alias("at"), F.concat(state["ranges"], own).alias("ranges"))

    return F.aggregate(turns, start, add, lambda state: state["ranges"])


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One example for each conversation that has both versions, joined by ``conv_id``.

    Both inputs hold one row per turn (conv_id, turn, role, text). Returns
    conv_id, n_prompt_turns, prompt, chosen, rejected, and the trained ranges
    chosen_mask and rejected_mask. Two equal versions give a prompt and two empty
    completions. A null role reads as ``user`` and a null text as empty; a turn
    that is repeated exactly counts once, and turns of equal number are ordered
    by role and text. Rows without ``conv_id`` belong to no conversation. Marks
    that a text itself contains are broken up by a space.
    """
    both = conversation_turns(chosen, "good").join(conversation_turns(rejected, "bad"), "conv_id")
    differs = F.array_position(F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    both = both.withColumn("same", F.when(differs > 0, differs - 1).otherwise(F.size("good")).cast("int"))
    rest = {c: F.slice(F.col(c), F.col("same") + 1, F.size(c)) for c in ("good", "bad")}
    both = both.select("conv_id", "same", F.slice("good", F.lit(1), F.col("same")).alias("prompt"),
                       *[F.when(F.col("same") < F.size(c), turns).otherwise(F.slice(c, 1, 0)).alias(c) for c, turns in rest.items()])
    return both.select("conv_id", F.col("same").alias("n_prompt_turns"), render(F.col("prompt")).alias("prompt"),
                       render(F.col("good")).alias("chosen"), render(F.col("bad")).alias("rejected"),
                       trained_ranges(F.col("good")).alias("chosen_mask"), trained_ranges(F.col("bad")).alias("rejected_mask"))
