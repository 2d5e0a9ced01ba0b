"""What is said in the talks: phrases at their place, and the words that set a talk apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.functions.cues import is_plain_integer, time_bucket, time_order_key, timecode
from talkshelf.functions.words import phrase_words, words
from talkshelf.sources.storage import stored_rows

#: Cues whose words one task counts.
CUES_PER_TASK = 50_000


def cue_search(cues: DataFrame, phrase: str) -> DataFrame:
    """``(id, time, text, timecode)``: every cue in which a match of ``phrase`` begins.

    Words are compared whole, whatever their case and what stands between
    them, and a match may run on into the next cues of the talk, in order of
    time. A cue without a valid time is searched on its own. Equal cues count
    once.

    A match needs at most as many words after its cue as the phrase has, less
    one. So cues only look at the first words of those that follow. That order
    is found within stretches of 100 seconds, and the last cues of a stretch
    get the first words of the stretches after it. So a long talk is spread
    over many tasks, and what is ordered per talk is one row per stretch.
    """
    wanted = phrase_words(phrase)
    if not wanted:
        raise ValueError("the phrase has no words")
    more = len(wanted) - 1
    found = cues.select("id", "time", "text").distinct().withColumn("words", words(F.col("text"))).where(F.size("words") > 0)
    sought = F.lit(" " + " ".join(wanted) + " ")
    matches = lambda following: F.contains(F.concat(F.lit(" "), F.array_join(F.concat("words", following), " "), F.lit(" ")), sought)
    nothing = F.array().cast("array<string>")
    result = ["id", "time", "text", timecode("time").alias("timecode")]
    if not more:
        return found.where(matches(nothing)).select(*result)

    in_order = is_plain_integer("time")
    alone = found.where(~in_order & matches(nothing))
    timed = found.where(in_order).withColumn("stretch", time_bucket("time")).withColumn("head", F.slice("words", 1, more))
    order = [time_order_key("time"), F.col("text"), F.col("time")]
    stretch = Window.partitionBy("id", "stretch").orderBy(*order)
    first_words = lambda heads: F.slice(F.flatten(heads), 1, more)
    timed = timed.withColumn("next", first_words(F.collect_list("head").over(stretch.rowsBetween(1, more))))
    # The first cue of a stretch opens it with its own first words and those that follow.
    opening = F.min_by(F.slice(F.concat("head", "next"), 1, more), F.struct(*order))
    later = Window.partitionBy("id").orderBy("stretch").rowsBetween(1, more)
    stretches = timed.groupBy("id", "stretch").agg(opening.alias("opening")).withColumn("after", first_words(F.collect_list("opening").over(later)))
    joined = timed.join(stretches.select("id", "stretch", "after").repartition("id", "stretch"), ["id", "stretch"])
    following = F.slice(F.concat("next", "after"), 1, more)
    return joined.where(matches(following)).select(*result).unionByName(alone.select(*result))


def talk_keywords(cues: DataFrame, per_talk: int = 10) -> DataFrame:
    """``(id, position, word, n_uses, score)``: the words that weigh most in each talk.

    A word's weight is its number of uses in the talk times the logarithm of
    all talks over the talks that use it. Equal cues count once. Uses are
    counted before anything is ranked, and each task ranks only its best
    ``per_talk`` words of a talk before they meet.

    Words take far more memory than the cues they come from. So cues are dealt
    over as many tasks as their number needs, and the uses are stored.
    """
    parts = -(-cues.count() // CUES_PER_TASK) or 1
    once = cues.select("id", "time", "text").repartition(parts, "id", "time", "text").distinct()
    spoken = once.select("id", F.explode(words(F.col("text"))).alias("word"))
    uses = stored_rows(spoken.groupBy("id", "word").agg(F.count(F.lit(1)).alias("n_uses")), "word-uses")
    talks = F.lit(uses.select("id").distinct().count())
    rarity = uses.groupBy("word").agg(F.count(F.lit(1)).alias("n_talks"))
    score = F.round(F.col("n_uses") * F.log(talks / F.col("n_talks")), 6)
    scored = uses.join(rarity, "word").select("id", "word", "n_uses", score.alias("score")).repartition(parts, "id", "word")
    position = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "word"))
    ranked = scored.withColumn("position", position.cast("bigint")).where(F.col("position") <= per_talk)
    return ranked.select("id", "position", "word", "n_uses", "score")
