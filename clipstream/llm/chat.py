"""Training dialogues from conversations of several people, one for each point of view.

A conversation of n speakers gives n dialogues.  In each, one speaker is the assistant,
whose words are to be learned; the others are users under their own names.  System
messages stay what they are and belong to nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a control mark."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _segments(message: Column, speaker: Column) -> Column:
    """The pieces of one message, each with whether it is to be learned."""
    own = message.speaker == speaker
    head = (
        F.when(own, F.lit("<|assistant|>\n"))
        .when(message.speaker == SYSTEM, F.lit("<|system|>\n"))
        .otherwise(F.concat(F.lit("<|user|>\n"), _plain(message.speaker), F.lit(": ")))
    )
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    return F.array(piece(head, F.lit(False)), piece(F.concat(_plain(message.text), F.lit("<|end|>\n")), own))


def rotate_perspectives(messages: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", speaker_column: str = "role", text_column: str = "text", part_turns: int | None = None) -> DataFrame:
    """One row per conversation, part and speaker: (conversation, part, assistant, n_turns, text, mask).

    ``text`` is the rendered dialogue; ``mask`` cuts it into runs (chars, learn) in order,
    ``learn`` being true for what the speaker in the assistant's place says, with its end
    mark.  A dialogue holds the whole conversation, in part 0, and so fits in a task's memory
    as it must in a row.  If ``part_turns`` is given, a part holds that many turn numbers,
    speakers who are silent in a part get no dialogue for it, and each part begins with the
    system messages of the parts before it, which ``n_turns`` does not count.  Repeated messages count once;
    different messages of one turn follow each other by speaker and text.  A null text is
    an empty message, a null speaker is called ``unknown``.  Messages without a turn number
    follow the last turn, by speaker and text, as turns of their own.  Messages without a
    conversation have no place in a dialogue and are left out.
    """
    given = messages.select(
        F.col(conversation_column).alias("conversation"),
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_column), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).filter("conversation is not null")
    loose = given.filter("turn is null").drop("turn").distinct()
    last = given.join(loose.select("conversation").distinct(), "conversation", "left_semi").groupBy("conversation").agg(F.coalesce(F.max("turn"), F.lit(-1)).alias("last"))
    place = F.row_number().over(Window.partitionBy("conversation").orderBy("speaker", "text"))
    placed = loose.join(last, "conversation").select("conversation", (F.col("last") + place).alias("turn"), "speaker", "text")
    part = F.floor(F.col("turn") / part_turns).cast("long") if part_turns else F.lit(0).cast("long")
    said = given.filter("turn is not null").union(placed).select("conversation", part.alias("part"), F.struct("turn", "speaker", "text").alias("m"))
    if part_turns:
        system = said.filter(F.col("m.speaker") == SYSTEM).select("conversation", F.col("part").alias("since"), "m")
        later = said.select("conversation", "part").distinct().join(system, "conversation").filter("part > since").select("conversation", "part", "m")
        # Messages are ordered by turn, so those of earlier parts come first.
        said = said.union(later)
    parts = said.groupBy("conversation", "part").agg(F.sort_array(F.collect_set("m")).alias("said"))
    views = parts.select("*", F.explode(F.filter(F.array_distinct(F.col("said.speaker")), lambda s: s != SYSTEM)).alias("assistant"))
    rendered = views.withColumn("_s", F.explode(F.array(F.flatten(F.transform("said", lambda m: _segments(m, F.col("assistant")))))))
    return rendered.select(
        F.col("conversation").alias(conversation_column),
        "part",
        "assistant",
        F.size(F.filter("said", lambda m: m.turn >= F.col("part") * part_turns) if part_turns else "said").alias("n_turns"),
        F.array_join(F.col("_s.text"), "").alias("text"),
        F.transform("_s", lambda s: F.struct(F.length(s.text).alias("chars"), s.learn.alias("learn"))).alias("mask"),
    )
