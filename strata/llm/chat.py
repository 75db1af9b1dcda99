"""Render conversations for training, once from each participant's point of view.

For every participant, the dialogue is written with that speaker as the
assistant and all others as named users.  A mask marks what the model should
learn: the words of the speaker in question.  Long conversations come in parts
of bounded length, so no conversation has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored, table, whole_text
from strata.operators.keys import with_surrogate_key

PART_MESSAGES = 128
SYSTEM = "system"
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


def _safe(text: Column) -> Column:
    """Text that can't be taken for a turn marker."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def perspectives(messages: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                 speaker_column: str = "role", text_column: str = "text", part_messages: int = PART_MESSAGES) -> DataFrame:
    """One row per conversation, participant and part of the conversation.

    Returns ``conv_id``, ``assistant`` (the participant), ``part`` (from 0), ``n_messages``,
    ``text`` and ``mask``, the spans (``start``, ``end`` in code points) of ``text`` to learn.
    Messages are ordered by turn, then speaker and text; NULL turns come first and
    repeated messages stay.  A NULL speaker is the participant ''; a NULL text is empty.
    System messages keep their role and have no perspective; a conversation of
    nothing else gives no row.  Other columns are ignored.
    """
    rows = messages.select(F.col(conversation_column).alias("conv_id"), F.col(turn_column).alias("turn"),
                           whole_text(speaker_column).alias("speaker"), whole_text(text_column).alias("said"))
    # Numbers over all messages, so that a conversation of any length splits into even parts.
    numbered = with_surrogate_key(rows, "at", [F.col(c) for c in ("conv_id", "turn", "speaker", "said")])
    numbered = stored(numbered, "messages")
    first = numbered.groupBy("conv_id").agg(F.min("at").alias("first")).withColumnRenamed("conv_id", "of")
    people = numbered.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("speaker").alias("assistant")).distinct()
    views = people.join(first.withColumnRenamed("of", "same"), F.col("of").eqNullSafe(F.col("same"))).drop("same")
    own = F.col("speaker") == F.col("assistant")
    head = F.concat(F.lit(_OPEN), F.when(F.col("speaker") == SYSTEM, SYSTEM).when(own, "assistant")
                    .otherwise(F.concat(F.lit("user name="), F.regexp_replace(_safe(F.col("speaker")), r"\s", "_"))), F.lit("\n"))
    message = F.struct("at", head.alias("head"), F.concat(_safe(F.col("said")), F.lit(_CLOSE)).alias("body"), own.alias("learn"))
    parts = (numbered.join(views, F.col("conv_id").eqNullSafe(F.col("of")))
             .groupBy("conv_id", "assistant", F.floor((F.col("at") - F.col("first")) / part_messages).alias("part"))
             .agg(F.sort_array(F.collect_list(message)).alias("messages")))
    text = F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "")
    return parts.select("conv_id", "assistant", "part", F.size("messages").cast("long").alias("n_messages"),
                        text.alias("text"), _mask(F.col("messages")).alias("mask"))


def _mask(messages: Column) -> Column:
    """Spans of the messages to learn, end marker included."""
    none = F.array().cast("array<struct<start: int, end: int>>")

    def add(done: Column, m: Column) -> Column:
        start = done["length"] + F.char_length(m["head"])
        end = start + F.char_length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("length"), F.when(m["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(messages, F.struct(F.lit(0).alias("length"), none.alias("spans")), add, lambda done: done["spans"])


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, from each participant's point of view."""
    return perspectives(table(spark, folder, "conversations"))
