"""Preference pairs as training text: one prompt and two masked completions.

The turns that the chosen and the rejected conversation share from the start are rendered once
as the prompt.  What follows is rendered per side, with the parts that a model should learn
(the assistant's own words) given as spans.  Everything is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Template:
    """Markers around a turn: ``open`` role ``middle`` text ``close``.  ``escape`` breaks markers inside a text."""

    open: str = "<|im_start|>"
    middle: str = "\n"
    close: str = "<|im_end|>\n"
    marker: str = "<|"
    escape: str = "< |"


def conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from rows ``(conv_id, turn, role, text)``: one list per conversation, in turn order.

    Repeated rows count once; rows that share a turn number are ordered by role and text; null roles and
    texts become empty; rows without a conversation or turn number belong nowhere and are left out.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = turns.filter("conv_id IS NOT NULL AND turn IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_set(row)).alias("turns"))
    return placed.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _rendered(turns: Column, style: Template) -> Column:
    """Per turn its text before the content, the content, and the text after it."""
    return F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(style.open), F.replace(t["role"], F.lit(style.marker), F.lit(style.escape)), F.lit(style.middle)).alias("head"),
        F.replace(t["text"], F.lit(style.marker), F.lit(style.escape)).alias("body"),
        (t["role"] == "assistant").alias("learnt")))


def _joined(parts: Column, style: Template) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(style.close))), "")


def _learnt(parts: Column, style: Template) -> Column:
    """Spans of the assistant's words and closing marker, in code points of the joined text."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["head"])
        end = start + F.length(part["body"]) + len(style.close)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["learnt"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, begin, add, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, style: Template = Template()) -> DataFrame:
    """``(pair_id, shared_turns, prompt, chosen, chosen_learnt, rejected, rejected_learnt)`` per row of ``pairs``.

    ``pairs`` has ``pair_id`` and two lists of turns, ``chosen`` and ``rejected`` (see ``conversations``); a null
    list counts as empty.  If one side is the start of the other, its completion is empty; if both are
    equal, both are.  The spans ``*_learnt`` count code points in their completion; all else is masked, the
    prompt included.
    """
    empty = F.array().cast(TURNS)
    sides = pairs.select("pair_id", *[F.coalesce(F.col(c).cast(TURNS), empty).alias(c) for c in ("chosen", "rejected")])
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differs = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i < shorter) & ~F.get("chosen", i).eqNullSafe(F.get("rejected", i)))
    shared = sides.withColumn("shared_turns", F.coalesce(F.array_min(differs), shorter))
    rest = lambda c: _rendered(F.slice(c, F.col("shared_turns") + 1, F.size(c)), style)
    parts = shared.select("pair_id", "shared_turns", _rendered(F.slice("chosen", F.lit(1), F.col("shared_turns")), style).alias("prompt"),
                          rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return parts.select("pair_id", "shared_turns", _joined(F.col("prompt"), style).alias("prompt"),
                        *[e for c in ("chosen", "rejected") for e in (_joined(F.col(c), style).alias(c), _learnt(F.col(c), style).alias(f"{c}_learnt"))])
