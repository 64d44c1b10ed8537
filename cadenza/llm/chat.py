"""Preference pairs as training text.

A pair holds two conversations, one preferred over the other, that begin alike.
Their longest common run of turns is the prompt, rendered once.  What follows
is rendered for either side as segments, each marked as trained on or not, so that
a trainer computes the loss on the assistant's own words alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Turns of this role are learnt from.
LEARNT_ROLE = "assistant"


def _safe(text: Column) -> Column:
    """A turn's text with the template's markers broken up, so that no user can open a turn of another role."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _safe(turn["role"]), F.lit("\n"))


def _segments(turns: Column) -> Column:
    """Markers and other roles' turns are masked; the assistant's text with its closing marker is not."""
    def parts(turn: Column) -> Column:
        learnt = F.coalesce(turn["role"] == LEARNT_ROLE, F.lit(False))
        return F.array(
            F.struct(_head(turn).alias("text"), F.lit(False).alias("learnt")),
            F.struct(F.concat(_safe(turn["text"]), F.lit(CLOSE)).alias("text"), learnt.alias("learnt")),
            F.struct(F.lit("\n").alias("text"), F.lit(False).alias("learnt")),
        )
    return F.flatten(F.transform(turns, parts))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render pairs of conversations: ``prompt``, and the segments ``chosen`` and ``rejected`` that follow it.

    ``pairs`` has ``pair_id`` and the arrays of (role, text) ``chosen`` and ``rejected``;
    other columns are dropped.  ``prompt_turns`` counts the turns in common.  Turns are equal if role and text
    are, nulls included.  If one conversation begins with the whole other one, that one has no
    segments.  Null and empty conversations have no turns; null roles and texts render as empty.  Repeated
    rows are rendered each on its own, without any shuffle.
    """
    turns = lambda side: F.filter(F.coalesce(F.col(side), F.array().cast(pairs.schema[side].dataType)), lambda t: t.isNotNull())
    both = pairs.select("pair_id", turns("chosen").alias("chosen"), turns("rejected").alias("rejected"))
    short = F.least(F.size("chosen"), F.size("rejected"))
    alike = lambda i: F.get("chosen", i)["role"].eqNullSafe(F.get("rejected", i)["role"]) & F.get("chosen", i)["text"].eqNullSafe(F.get("rejected", i)["text"])
    places = F.when(short > 0, F.sequence(F.lit(0), short - 1)).otherwise(F.array().cast("array<int>"))
    common = both.withColumn("prompt_turns", F.coalesce(F.get(F.filter(places, lambda i: ~alike(i)), F.lit(0)), short))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_head(t), _safe(t["text"]), F.lit(CLOSE + "\n"))), "")
    return common.select(
        "pair_id", "prompt_turns", prompt.alias("prompt"), _segments(rest("chosen")).alias("chosen"), _segments(rest("rejected")).alias("rejected")
    )
