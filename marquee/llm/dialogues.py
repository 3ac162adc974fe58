"""Conversations as training dialogues, once from every participant's side.

For each participant the dialogue is written in a chat format with that speaker
as the assistant and all others as users with their names. The mask marks what
the model is to learn: the assistant's own words and the end of their message.
Everything is made of Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

TURNS = 512  # turns in one row at most
SYSTEM = "system"
UNKNOWN = "unknown"


def _plain(text: Column) -> Column:
    """Text that can't be taken for the format's own marks."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _segments(message: Column, speaker: Column) -> Column:
    """One message as what is given (who speaks) and what is said, each with its mask."""
    own = message["name"] == speaker
    who = (F.when(own, F.lit("assistant")).when(message["name"] == SYSTEM, F.lit(SYSTEM))
           .otherwise(F.concat(F.lit("user name="), message["name"])))
    return F.array(F.struct(F.concat(F.lit("<|im_start|>"), who, F.lit("\n")).alias("text"), F.lit(False).alias("learned")),
                   F.struct(F.concat(message["text"], F.lit("<|im_end|>")).alias("text"), own.alias("learned")),
                   F.struct(F.lit("\n").alias("text"), F.lit(False).alias("learned")))


def speaker_dialogues(messages: DataFrame, turns: int = TURNS) -> DataFrame:
    """Every conversation from the side of each of its participants.

    ``messages`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``;
    other columns are ignored. Returns ``conv_id``, ``part``, ``speaker``,
    ``n_messages``, the rendered ``text`` and ``mask``: runs of ``chars``
    characters that are ``learned`` or not, in order, which add up to the text.

    Messages stand in order of ``turn``, then speaker and text; an exact
    repetition of a row is one message. System messages set the scene and are
    nobody's side. A null speaker is called ``unknown``, a null text is empty.
    A conversation of more than ``turns`` turns comes in parts, numbered in
    order, so no row or task grows with its length; every participant gets all
    of them, also those where they are silent. A message without a turn number
    has no place in a dialogue: it is a part of its own, with a negative number,
    and only its speaker's.
    """
    name = F.regexp_replace(F.coalesce("role", F.lit(UNKNOWN)), r"[\s<>|]+", "_")
    part = F.coalesce(F.floor(F.col("turn") / turns), -1 - F.pmod(F.xxhash64("role", "text"), F.lit(1 << 40)))
    said = F.struct(F.col("turn"), name.alias("name"), _plain(F.col("text")).alias("text"))
    parts = (messages.groupBy("conv_id", part.cast("long").alias("part"))
             .agg(F.array_sort(F.collect_set(said)).alias("messages")))
    sides = F.explode(F.array_except(F.array_distinct("messages.name"), F.array(F.lit(SYSTEM)))).alias("speaker")
    speakers = parts.where("part >= 0").select(F.col("conv_id").alias("theirs"), sides).distinct()
    dialogues = (parts.where("part >= 0").join(speakers, F.col("conv_id").eqNullSafe(F.col("theirs")))
                 .select("conv_id", "part", "messages", "speaker")
                 .union(parts.where("part < 0").select("conv_id", "part", "messages", sides)))
    segments = F.flatten(F.transform("messages", lambda m: _segments(m, F.col("speaker"))))
    return (dialogues.withColumn("segments", segments)
            .select("conv_id", "part", "speaker", F.size("messages").alias("n_messages"),
                    F.array_join("segments.text", "").alias("text"),
                    F.transform("segments", lambda s: F.struct(s["learned"].alias("learned"), F.length(s["text"]).alias("chars")))
                    .alias("mask")))


def speaker_dialogues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``speaker_dialogues`` of the conversations table."""
    return speaker_dialogues(read_table(spark, tables_dir, "conversations"))
