"""Render a dialogue once for every speaker, with that speaker as the assistant.

A chat model can learn from each side of a conversation. For every participant
the dialogue is written out with that participant's turns as the assistant's and
all others' as those of named users; only the assistant's turns are to be
learnt from, which the mask states as character spans. Turns of ``system`` set the
scene: they stay as they are in every rendering, and nobody learns to say them.

A dialogue of up to ``segment_turns`` turns is one row. Longer ones continue in
numbered segments, whose texts joined in order are the whole rendering, so that
no conversation has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import text_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def rotate_perspectives(turns: DataFrame, segment_turns: int = 64) -> DataFrame:
    """One rendering per conversation, speaker and segment.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``;
    other columns are ignored. Turns are in the order of ``turn``, those that
    share a number in the order of speaker and text. Rows repeated in full are
    one turn. A turn without number comes first, a null or blank speaker is
    called ``unknown``, and a null text is empty. Kinds of white space in a name make
    no difference. It is written with ``_`` for a blank and ``__`` for a ``_``. A
    conversation in which only ``system`` speaks has no rendering. Rows without ``conv_id`` are
    left out. Markers inside a text lose their bars, so that no turn can pose as
    another one.

    Returns ``text``, ``learn`` (spans of characters with start and end, the end
    mark of the assistant's turns included), ``n_turns`` and ``n_own``.
    """
    name = F.trim(F.regexp_replace(F.coalesce(F.col("role").cast("string"), F.lit("")), r"\s+", " "))
    said = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.when(name == "", "unknown").otherwise(name).alias("speaker"),
        F.regexp_replace(said, r"<\|(im_start|im_end)\|>", "<$1>").alias("text"),
    )
    segment = F.floor(F.col("turn") / segment_turns).alias("segment")
    spoken = rows.groupBy("conv_id", segment).agg(
        F.array_sort(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns")
    )
    speakers = rows.filter(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("assistant")).distinct()

    own = lambda t: t.speaker == F.col("assistant")
    written = lambda name: F.translate(F.replace(name, F.lit("_"), F.lit("__")), " <|>", "_‹¦›")
    head = lambda t: (
        F.when(own(t), f"{OPEN}assistant\n")
        .when(t.speaker == SYSTEM, f"{OPEN}system\n")
        .otherwise(F.concat(F.lit(f"{OPEN}user name="), written(t.speaker), F.lit("\n")))
    )
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(head(t), t.text, F.lit(CLOSE)).alias("piece"),
            F.length(head(t)).alias("head"),
            own(t).alias("own"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    spans = F.aggregate(
        "pieces",
        start,
        lambda a, p: F.struct(
            (a.at + F.length(p.piece)).alias("at"),
            F.when(
                p.own,
                F.concat(
                    a.spans,
                    F.array(
                        F.struct(
                            (a.at + p.head).alias("start"),
                            (a.at + F.length(p.piece) - 1).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(a.spans)
            .alias("spans"),
        ),
        lambda a: a.spans,
    )
    return (
        spoken.join(speakers, "conv_id")
        .withColumn("pieces", pieces)
        .select(
            "conv_id",
            "assistant",
            "segment",
            F.array_join("pieces.piece", "").alias("text"),
            spans.alias("learn"),
            F.size("pieces").alias("n_turns"),
            F.size(F.filter("pieces", lambda p: p.own)).alias("n_own"),
        )
    )


def conversation_perspectives(spark: SparkSession, location: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return rotate_perspectives(text_table(spark, location, "conversations"))
