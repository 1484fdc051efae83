"""Format preference pairs for training: one prompt and two masked completions.

A pair holds two conversations, one preferred over the other. The turns that
both begin with are rendered once, as the prompt. What follows in each is its
completion, with the character spans on which the loss counts: what the
assistant says and the end of its turn, never what others say.

Defined cases: equal conversations have everything in the prompt and two empty
completions; a missing conversation is an empty one; turns without text are
rendered empty, turns without a role as ``unknown``; text that looks like a
turn marker is broken up, so that no text can open or end a turn; other columns
are kept, and those named like the added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.shared import bind

LEARNED_ROLE = "assistant"
_TURNS = "array<struct<role:string,text:string>>"
_DONE = "struct<text:string,loss:array<struct<start:int,end:int>>>"


def conversation(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its turns in order, from one row per turn (conv_id, turn, role, text)."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations begin with."""
    differs = F.array_position(F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(chosen), F.size(rejected))).cast("int")


def _clean(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rendered(turns: Column) -> Column:
    """The turns as text, and loss: the spans of the assistant's words and turn ends."""

    def add(done: Column, turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit("unknown"))
        opened = F.concat(done["text"], F.lit("<|"), _clean(role), F.lit("|>\n"))
        closed = F.concat(opened, _clean(turn["text"]), F.lit("<|end|>\n"))
        span = F.struct(F.length(opened).alias("start"), (F.length(closed) - 1).alias("end"))
        loss = F.when(role == LEARNED_ROLE, F.array_append(done["loss"], span)).otherwise(done["loss"])
        return F.struct(closed.alias("text"), loss.alias("loss")).cast(_DONE)

    start = F.struct(F.lit("").alias("text"), F.array().alias("loss")).cast(_DONE)
    return F.aggregate(turns, start, add)


def preference_examples(pairs: DataFrame) -> DataFrame:
    """``pairs`` with prompt, chosen, rejected, chosen_loss and rejected_loss.

    ``pairs`` holds the two conversations as chosen and rejected, each an array
    of (role, text); they are replaced by their completions.
    """
    both = [F.coalesce(F.col(c), F.array()).cast(_TURNS) for c in ("chosen", "rejected")]
    turns = F.struct(both[0].alias("chosen"), both[1].alias("rejected"))

    def parts(t: Column) -> Column:
        def cut(n: Column) -> Column:
            return F.struct(
                rendered(F.slice(t["chosen"], F.lit(1), n))["text"].alias("prompt"),
                rendered(F.slice(t["chosen"], n + 1, F.size(t["chosen"]))).alias("chosen"),
                rendered(F.slice(t["rejected"], n + 1, F.size(t["rejected"]))).alias("rejected"),
            )

        return bind(common_turns(t["chosen"], t["rejected"]), cut)

    added = ("prompt", "chosen", "rejected", "chosen_loss", "rejected_loss")
    kept = [c for c in pairs.columns if c not in added]
    return pairs.select(*kept, bind(turns, parts).alias("_example")).select(
        *kept,
        "_example.prompt",
        F.col("_example.chosen.text").alias("chosen"),
        F.col("_example.rejected.text").alias("rejected"),
        F.col("_example.chosen.loss").alias("chosen_loss"),
        F.col("_example.rejected.loss").alias("rejected_loss"),
    )
