"""Full-text search: an index of the talks' words, and talks ranked for a search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.functions.words import phrase_words, words


def search_index(talks: DataFrame, details: DataFrame, tags: DataFrame, cues: DataFrame) -> DataFrame:
    """``(_id, id, n_uses, n_words)``: how often each talk uses each word, here ``_id``, and all its words.

    A talk's words are those of its title, speakers, description, tags and
    transcript. Repeated rows count once, and so do words before they are
    shuffled. Rows of unknown talks are left out.
    """
    texts = [
        talks.distinct().select("id", F.explode(F.array("title", "speakers")).alias("text")),
        details.distinct().select("id", F.col("description").alias("text")),
        tags.distinct().select("id", F.col("tag").alias("text")),
        cues.distinct().select("id", "text"),
    ]
    uses = reduce(DataFrame.unionByName, texts).select("id", F.explode(words(F.col("text"))).alias("_id"))
    counted = uses.groupBy("_id", "id").agg(F.count(F.lit(1)).alias("n_uses")).join(talks.select("id"), "id", "left_semi")
    return counted.join(counted.groupBy("id").agg(F.sum("n_uses").alias("n_words")), "id").select("_id", "id", "n_uses", "n_words")


def search_words(searches: list[str]) -> list[tuple[str, str]]:
    """``(search, word)`` for each distinct word of each search."""
    return [(search, word) for search in searches for word in sorted(set(phrase_words(search)))]


def search_talks(index: DataFrame, wanted: DataFrame, n_talks: int, n_words: int, per_search: int = 10) -> DataFrame:
    """``(search, position, id, score)``: the best talks for each search of ``wanted`` (``search``, ``_id``).

    Scores are BM25: rare words weigh more, repeated uses ever less, and long
    talks need more of them. ``n_talks`` and ``n_words`` count all talks and all
    their words. ``index`` needs only the rows of the words searched for.
    """
    having = index.groupBy("_id").agg(F.count(F.lit(1)).alias("n_having"))
    rarity = F.log(1 + (F.lit(n_talks) - F.col("n_having") + 0.5) / (F.col("n_having") + 0.5))
    length = F.col("n_words") * F.lit(n_talks / max(1, n_words))
    weight = rarity * 2.2 * F.col("n_uses") / (F.col("n_uses") + 0.3 + 0.9 * length)
    scored = index.join(having, "_id").join(wanted, "_id").groupBy("search", "id").agg(F.round(F.sum(weight), 6).alias("score"))
    position = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    return scored.withColumn("position", position.cast("bigint")).where(F.col("position") <= per_search).select("search", "position", "id", "score")
