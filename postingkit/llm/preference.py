"""Preference pairs for training: one prompt and two completions from a chosen and a rejected conversation.

The turns that both conversations begin with are the prompt, which is rendered
once.  What follows in each is a completion, cut into segments with a mask: only
what the assistant says, with its closing mark, is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rendered(turns: str | Column) -> Column:
    """Turns as segments of text; ``trained`` is true for an assistant's words and the mark that closes them."""
    header = lambda t: F.concat(F.lit("<|im_start|>"), F.coalesce(t["role"], F.lit("user")), F.lit("\n"))
    body = lambda t: F.concat(F.coalesce(t["text"], F.lit("")), F.lit("<|im_end|>\n"))
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    each = lambda t: F.array(
        segment(header(t), F.lit(False)), segment(body(t), F.coalesce(t["role"] == "assistant", F.lit(False)))
    )
    return F.flatten(F.transform(turns, each))


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct(F.col("turn"), F.col("role"), F.col("text"))
    listed = conversations.where("pair_id is not null and turn is not null").distinct().groupBy("pair_id")
    ordered = F.array_sort(F.collect_list(turn))
    return listed.agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``pair_id``, ``prompt``, ``chosen`` and ``rejected`` for every pair whose conversations part ways.

    Both inputs have ``pair_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  The prompt is the longest common prefix of turns, compared by role and text,
    NULL being equal to NULL.  A completion is an array of segments with ``text`` and
    ``trained``; it is empty if that conversation ends with the prompt.  Repeated rows
    count once, and turns with one number follow each other by role and text.  Pairs
    without a difference, with one side only, or without a key or turn number teach
    nothing and give no row.

    A pair is one training example and so has to fit into a task, as its turns do.
    """
    both = _turns(chosen, "c").join(_turns(rejected, "r"), "pair_id")
    same = F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b))
    shorter = F.least(F.size("c"), F.size("r"))
    first_other = F.array_position(same, False).cast("int")
    common = F.when(first_other > 0, F.least(first_other - 1, shorter)).otherwise(shorter)
    parted = both.withColumn("common", common).where((F.col("common") < F.size("c")) | (F.col("common") < F.size("r")))
    rest = lambda side: F.slice(side, F.col("common") + 1, F.greatest(F.size(side) - F.col("common"), F.lit(0)))
    prompt = F.array_join(F.transform(_rendered(F.slice("c", 1, F.col("common"))), lambda s: s["text"]), "")
    return parted.select(
        "pair_id", prompt.alias("prompt"), _rendered(rest("c")).alias("chosen"), _rendered(rest("r")).alias("rejected")
    )
