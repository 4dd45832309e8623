"""Turn dialogues into training texts from the perspective of each participant.

Every speaker takes the assistant's place once: their turns are rendered as the assistant's,
all others as named users, and the mask marks the characters to learn, which are the
speaker's own words. System turns stay instructions in every rotation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rotate_perspectives(turns: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """One row per speaker of a dialogue, from turns (conv_id, turn, role, text).

    Dialogues come out whole. ``turns_per_part`` cuts them into parts of so many turn numbers
    where texts must not get longer than a model can take.

    Returns conv_id, part, speaker, text, mask (start and end of each stretch to learn, in
    characters of the text) and n_turns, the number of turns in the text. The text of a later part
    starts with the system turns of all earlier ones, and a speaker who is silent in a part has
    nothing to learn there. Turns are ordered by number, then speaker, then text;
    exactly repeated turns count once. A NULL speaker is called "unknown", a NULL text is
    empty, and turns without a number come first. A dialogue in which only the system speaks
    gives no row.
    """
    message = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("unknown")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"))
    part = F.lit(0) if turns_per_part is None else F.floor(F.col("turn") / turns_per_part)
    placed = turns.select("conv_id", message.alias("message"),
                          F.coalesce(part, F.lit(0)).cast("long").alias("part"))
    speaker = F.col("message.speaker")
    dialogues = placed.groupBy(F.col("conv_id").alias("dialogue")).agg(
        F.array_sort(F.collect_set(F.when(speaker != "system", speaker))).alias("speakers"),
        F.sort_array(F.collect_set(F.when(speaker == "system", F.struct("part", "message"))))
        .alias("instructions"))
    parts = (
        placed.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("message")).alias("messages"))
        .join(dialogues, F.col("conv_id").eqNullSafe(F.col("dialogue")))
        .withColumn("messages", F.concat(
            F.transform(F.filter("instructions", lambda i: i["part"] < F.col("part")),
                        lambda i: i["message"]), "messages"))
    )

    def header(speaker):
        return (F.when(speaker == F.col("speaker"), F.lit("<|assistant|>\n"))
                .when(speaker == "system", F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user|> "), speaker, F.lit("\n"))))

    rendered = (
        parts.withColumn("speaker", F.explode("speakers"))
        .withColumn("pieces", F.transform("messages", lambda m: F.struct(
            header(m["speaker"]).alias("header"), m["text"].alias("text"),
            (m["speaker"] == F.col("speaker")).alias("learn"))))
    )
    mask = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"),
                 F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["header"]) + F.length(p["text"]) + 1).alias("at"),
            F.when(p["learn"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["header"])).alias("start"),
                (done["at"] + F.length(p["header"]) + F.length(p["text"])).alias("end")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return rendered.select(
        "conv_id", "part", "speaker",
        F.concat_ws("", F.transform(
            "pieces", lambda p: F.concat(p["header"], p["text"], F.lit("\n")))).alias("text"),
        mask.alias("mask"), F.size("pieces").alias("n_turns"))
