"""Dialogues rendered once for every participant, who then speaks as the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_START, _END = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, speaker: str = "role", part_turns: int | None = None) -> DataFrame:
    """``(conv_id, assistant, part, text, mask, n_messages)``: each dialogue from each participant's side.

    ``turns`` has ``conv_id, turn, text`` and a column naming the speaker. In the
    rendering for one participant their messages are the assistant's, everyone
    else's are a user's with the speaker as ``name``, and messages of the speaker
    ``system`` stay system messages; ``system`` takes no perspective of its own
    unless nobody else speaks. ``mask`` lists the spans ``(start, end)`` of ``text``,
    in characters from 0, that the assistant says: the text and the closing mark,
    to be learnt.

    A dialogue is rendered whole, unless ``part_turns`` is given: then in parts of so many
    turn numbers each, for dialogues too long for one text. Turns with the same number
    follow each other by speaker and text; exact repeats count once. A null turn
    comes first, a null text is empty, a null speaker is called ``unknown``. Rows
    without ``conv_id`` belong to no dialogue: each different one is rendered alone.
    Control marks inside texts are broken up, so no message can end itself.
    """
    who = F.regexp_replace(F.coalesce(F.col(speaker), F.lit("unknown")), r"[<>|\s]+", "_")
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", speaker, "text"))
    part = (F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)) if part_turns else F.lit(0)).cast("bigint").alias("part")
    said = turns.select("conv_id", alone.alias("alone"), part, F.struct(F.col("turn"), who.alias("who"), text.alias("text")).alias("message"))
    parts = said.groupBy("conv_id", "alone", "part").agg(F.sort_array(F.collect_set("message")).alias("messages"))

    speakers = said.select("conv_id", "alone", F.col("message.who").alias("assistant")).distinct()
    ranked = speakers.groupBy("conv_id", "alone").agg(F.max(F.col("assistant") != "system").alias("people"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("conv_id", "alone")]
    speakers = speakers.alias("a").join(ranked.alias("b"), same).filter("assistant <> 'system' OR NOT people").select("a.*")

    joined = parts.alias("a").join(speakers.alias("b"), same).select("a.*", "b.assistant")

    def render(m):
        mine, system = m["who"] == F.col("assistant"), m["who"] == "system"
        head = F.when(mine, "assistant\n").when(system, "system\n").otherwise(F.concat(F.lit("user name="), m["who"], F.lit("\n")))
        return F.struct(F.concat(F.lit(_START), head).alias("head"), F.concat(m["text"], F.lit(_END)).alias("body"), mine.alias("mine"))

    rendered = joined.withColumn("rendered", F.transform("messages", render))
    # Running lengths: each message starts where the ones before it end.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(a, m):
        begin = a["at"] + F.length(m["head"])
        end = begin + F.length(m["body"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["mine"], F.array_append(a["spans"], span)).otherwise(a["spans"]).alias("spans"))

    return rendered.select(
        "conv_id",
        "assistant",
        "part",
        F.array_join(F.transform("rendered", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("rendered", start, add, lambda a: a["spans"]).alias("mask"),
        F.size("rendered").alias("n_messages"),
    )
