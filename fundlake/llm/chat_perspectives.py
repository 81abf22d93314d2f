"""Dialogues rendered from each participant's point of view.

For every speaker of a conversation the whole dialogue is written once with that speaker as the
assistant and all others as named users. Masks mark what the model should learn to say: the speaker's
own words and the marker that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|turn|>", "<|end|>"
#: Roles that instruct everyone and never speak for themselves.
INSTRUCTIONS = ("system",)
#: Turn numbers rendered into one row; longer dialogues continue in further parts.
TURNS_PER_PART = 128


def escape(text: Column) -> Column:
    """Keep markers inside a text from acting as markers; `<|` becomes `<\\|` and `<\\` becomes `<\\\\`."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def _segment(turn: Column, speaker: Column) -> Column:
    own = F.coalesce(turn["role"] == speaker, F.lit(False))
    head = (
        F.when(own, F.lit("assistant"))
        .when(turn["role"].isin(*INSTRUCTIONS), turn["role"])
        .when(turn["role"].isNull(), F.lit("user"))
        .otherwise(F.concat(F.lit("user name="), escape(F.regexp_replace(turn["role"], r"\s+", " "))))
    )
    return F.struct(F.concat(F.lit(BEGIN), head, F.lit("\n")).alias("head"),
                    F.concat(escape(F.coalesce(turn["text"], F.lit(""))), F.lit(END)).alias("body"), own.alias("own"))


def _masks(segments: Column) -> Column:
    """Character spans [start, end) of the speaker's own turns in the rendered text."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + F.length(s["head"])
        end = start + F.length(s["body"])
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        # A line break follows each turn.
        return F.struct((end + 1).cast("int").alias("at"),
                        F.when(s["own"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(segments, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])


def render_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """(conv_id, speaker, part, n_turns, text, masks) for every speaker of every conversation.

    Turns are ordered by number, then role and text; a row that landed twice is one turn. A null text is
    an empty turn, a turn without a role is an unnamed user's, and one without a number comes first.
    Conversations in which nobody but an instruction role speaks give no row. A dialogue's parts, joined
    in order, are its whole text; so one very long dialogue spreads over many tasks.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    speakers = rows.where(F.col("role").isNotNull() & ~F.col("role").isin(*INSTRUCTIONS)).select(
        F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    parts = rows.groupBy("conv_id", F.floor(F.coalesce("turn", F.lit(0)) / turns_per_part).alias("part")).agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn(
        "turns", F.transform("turns", lambda t: _segment(t, F.col("speaker"))))
    return seen.select(
        "conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
        F.concat_ws("", F.transform("turns", lambda s: F.concat(s["head"], s["body"], F.lit("\n")))).alias("text"),
        _masks(F.col("turns")).alias("masks"))
