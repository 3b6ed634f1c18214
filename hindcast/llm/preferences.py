"""Formatting preference pairs: one shared prompt and two completions with training masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>"


def render_turn(turn: Column) -> Column:
    """``<|start|>role\\ntext<|end|>\\n``; a null role or text is empty."""
    return F.concat(
        F.lit(START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"), F.coalesce(turn["text"], F.lit("")), F.lit(f"{END}\n")
    )


def _masked(turns: Column, start: Column) -> Column:
    """Segments of the turns after ``start``: only text that the assistant wrote is trained on."""
    rest = F.slice(turns, start + 1, F.size(turns))
    return F.flatten(
        F.transform(
            rest,
            lambda t: F.array(
                F.struct(
                    F.concat(F.lit(START), F.coalesce(t["role"], F.lit("")), F.lit("\n")).alias("text"),
                    F.lit(False).alias("trained"),
                ),
                F.struct(
                    F.concat(F.coalesce(t["text"], F.lit("")), F.lit(f"{END}\n")).alias("text"),
                    F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained"),
                ),
            ),
        )
    )


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs`` with prompt, chosen_segments, rejected_segments and shared_turns.

    ``pairs`` has the columns chosen and rejected, each an array of turns
    (role, text); they are replaced by the new columns, and all others stay.
    The longest common prefix of turns is rendered once as the prompt; what
    follows on either side becomes segments (text, trained), which joined
    after the prompt give the whole conversation.

    Null turns and null conversations count as empty.  Two equal
    conversations share all turns and have no segments, so they carry no
    preference; so does one that only continues the other on its shorter side.
    """
    empty = lambda name: F.coalesce(F.col(name), F.array().cast(dict(pairs.dtypes)[name]))
    sides = pairs.withColumn("chosen", empty("chosen")).withColumn("rejected", empty("rejected"))
    same = F.zip_with(
        "chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
    )
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differs = F.array_position(F.slice(same, 1, F.greatest(shorter, F.lit(0))), False)
    shared = sides.withColumn("shared_turns", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))
    prompt = F.array_join(F.transform(F.slice("chosen", 1, F.col("shared_turns")), render_turn), "")
    return (
        shared.withColumn("prompt", prompt)
        .withColumn("chosen_segments", _masked(F.col("chosen"), F.col("shared_turns")))
        .withColumn("rejected_segments", _masked(F.col("rejected"), F.col("shared_turns")))
        .drop("chosen", "rejected")
    )
