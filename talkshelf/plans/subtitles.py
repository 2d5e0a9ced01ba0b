"""Transcripts as subtitles: when each cue is shown, and its text as players take it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.functions.cues import clock_time, is_plain_integer, time_bucket, time_order_key
from talkshelf.functions.words import trimmed

#: How long the last cue of a talk is shown, in milliseconds.
LAST_CUE_MS = 5000


def subtitle_text(text: Column) -> Column:
    """The lines of a text without white space at their ends or empty lines, with markup characters escaped."""
    lines = F.regexp_replace(trimmed(text), r"(?<![\s\p{Z}])[\s\p{Z}]*[\r\n][\s\p{Z}]*", "\n")
    for character, reference in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        lines = F.replace(lines, F.lit(character), F.lit(reference))
    return lines


def subtitles(cues: DataFrame) -> DataFrame:
    """``(id, position, start_time, end_time, text)``: the cues that players show, in order of time.

    Cues need a talk id, a time in whole milliseconds and some text. Equal cues
    count once. A cue is shown until the next greater time of its talk.

    Cues are ordered within stretches of 100 seconds and moved on by the cues
    of the stretches before. So a long talk is spread over many tasks, and
    what is ordered per talk is one row per stretch.
    """
    shown = cues.select("id", "time", "text").where(F.col("id").isNotNull() & is_plain_integer("time") & (trimmed(F.col("text")) != ""))
    timed = shown.distinct().withColumn("stretch", time_bucket("time")).withColumn("at", time_order_key("time"))
    order, keys = ["at", "text", "time"], ["id", "stretch"]
    forward = Window.partitionBy(*keys).orderBy(*order)
    backward = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    following = F.lead("at").over(forward)
    placed = timed.withColumn("place", F.row_number().over(forward)).withColumn("next", F.when(following != F.col("at"), following))
    placed = placed.withColumn("next", F.last("next", ignorenulls=True).over(backward))

    in_talk = Window.partitionBy("id").orderBy("stretch")
    stretches = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("opening"))
    stretches = stretches.withColumn("before", F.sum("n").over(in_talk) - F.col("n")).withColumn("later", F.lead("opening").over(in_talk))
    joined = placed.join(stretches.select(*keys, "before", "later").repartition(*keys), keys).withColumn("end", F.coalesce("next", "later"))
    end_time = F.when(F.col("end").isNull(), clock_time(F.col("at.digits"), LAST_CUE_MS)).otherwise(clock_time(F.col("end.digits")))
    return joined.select(
        "id",
        (F.col("before") + F.col("place")).alias("position"),
        clock_time(F.col("at.digits")).alias("start_time"),
        end_time.alias("end_time"),
        subtitle_text(F.col("text")).alias("text"),
    )
