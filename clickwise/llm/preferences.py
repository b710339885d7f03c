"""Turn pairs of chosen and rejected conversations into preference-training examples.

Both conversations of a pair usually begin alike.  Their longest common beginning
is the prompt and is rendered once; what follows is rendered for each side, with
a mask that lets only the assistant's own words be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


def rendered(role: Column, text: Column) -> Column:
    """One turn in chat markup."""
    return F.concat(header(role), F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def header(role: Column) -> Column:
    """What comes before a turn's own words."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("")), F.lit("\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per rendered turn of each pair, from two tables (conv_id, turn, role, text).

    ``part`` is prompt, chosen or rejected; in order of ``turn`` (then role and
    text), the rows of a part are its text.  ``learn`` marks the assistant's turns
    in the completions; they are learned from character ``learn_from`` on, after the
    header that names the role (null for other turns).  Turns are compared with role and text, null equal to null.
    A conversation on one side only is all completion; equal ones are all prompt.
    Repeated rows count once, rows with null conv_id or turn are left out, other
    columns are ignored.

    Turns stay rows of their own, so a conversation of any length is spread over
    tasks; ``examples`` puts them together.
    """
    turn = [F.col("conv_id"), F.col("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")]
    both = chosen.select(*turn, F.lit(1).alias("side")).union(rejected.select(*turn, F.lit(2).alias("side")))
    turns = both.where("conv_id is not null and turn is not null").groupBy("conv_id", "turn", "role", "text").agg(F.bit_or("side").alias("sides"))
    parting = turns.where("sides <> 3").groupBy("conv_id").agg(F.min("turn").alias("parting"))
    common = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    parts = F.when(common, F.array(F.lit("prompt"))).otherwise(
        F.filter(F.array(*[F.when(F.col("sides").bitwiseAND(k) > 0, F.lit(name)) for k, name in enumerate(SIDES, 1)]), lambda p: p.isNotNull())
    )
    learn = F.col("role").eqNullSafe("assistant") & (F.col("part") != "prompt")
    return turns.join(parting, "conv_id", "left").select("conv_id", "turn", "role", "text", F.explode(parts).alias("part")).select(
        "conv_id", "part", "turn", rendered(F.col("role"), F.col("text")).alias("text"), learn.alias("learn"),
        F.when(learn, F.length(header(F.col("role")))).alias("learn_from"),
    )


def examples(turns: DataFrame) -> DataFrame:
    """One row per pair with prompt, chosen and rejected, each a list of (turn, text, learn, learn_from) in order."""
    part = lambda name: F.array_sort(F.collect_list(F.when(F.col("part") == name, F.struct("turn", "text", "learn", "learn_from")))).alias(name)
    return turns.groupBy("conv_id").agg(part("prompt"), *map(part, SIDES))
