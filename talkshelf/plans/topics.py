"""Talks by topic and by speaker, and suggestions by shared topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.functions.words import trimmed
from talkshelf.operators.skew import spread_join
from talkshelf.sources.storage import stored_rows


def tag_catalog(tags: DataFrame, talks: DataFrame) -> DataFrame:
    """``(tag, id, n_talks)``: the talks of every topic, and how many it has.

    Tags that differ only in case or in white space at their ends are one
    topic. Empty tags, and tags of unknown talks, are left out.
    """
    named = tags.select(trimmed(F.lower("tag")).alias("tag"), "id").where("tag <> ''").distinct()
    known = named.join(talks.select("id"), "id", "left_semi").select("tag", "id")
    return known.join(known.groupBy("tag").agg(F.count(F.lit(1)).alias("n_talks")), "tag")


def speaker_documents(talks: DataFrame, details: DataFrame) -> DataFrame:
    """``(_id, n_talks, talks)``: one document per speaker name with all their talks, latest first.

    A talk row names its speakers between commas. A talk known under several
    titles or with several details has an element for each, but counts once.
    """
    fields = ["id", "title", "url", "description", "duration", "publishedAt"]
    name = F.explode(F.transform(F.split("speakers", ","), trimmed))
    named = talks.where("id is not null").select(name.alias("_id"), "id", "title", "url").where("_id <> ''").distinct()
    listed = named.join(details.select("id", *fields[3:]).distinct(), "id", "left").select("_id", F.struct(*fields).alias("talk"))
    # Sorted by all fields first; the second sort keeps that order among talks of one date.
    later = lambda a, b: (
        F.when(a["publishedAt"].eqNullSafe(b["publishedAt"]), 0).when(b["publishedAt"].isNull() | (a["publishedAt"] > b["publishedAt"]), -1).otherwise(1)
    )
    found = listed.groupBy("_id").agg(F.count_distinct("talk.id").alias("n_talks"), F.sort_array(F.collect_list("talk")).alias("talks"))
    return found.withColumn("talks", F.array_sort("talks", later))


#: Talks with more topics than this are compared one by one; the others meet by groups of topics, of which n topics have 2 ** n.
MOST_GROUPED = 10


def fill_watch_next(talks: DataFrame, details: DataFrame, tags: DataFrame, edges: DataFrame, per_talk: int = 6) -> DataFrame:
    """``(id, position, suggested_id, n_shared, score)``: suggestions for talks without a watch-next list.

    A talk gets the ``per_talk`` talks with the greatest score: the sum, over
    the ``n_shared`` topics that both have, of the logarithm of all talks over
    the talks of that topic. Ties go to the smaller id. Only talks with a title
    and a description are suggested. A talk without topics gets nothing.

    Talks with the same topics are alike, so only distinct sets of topics are
    looked at. For every group of topics the first few talks that have them
    all are kept. A talk's suggestions are among those kept for the groups
    of its own topics: one that is not kept for the topics it shares has
    enough talks before it that share at least these. So the work grows with
    the talks, not with their pairs. The few talks with very many topics
    would have too many groups and are compared with each set that shares one
    of their topics.
    """
    known = talks.where("id is not null")
    n_talks = known.agg(F.count_distinct("id")).first()[0]
    listed = details.where("interalId is not null").join(edges.select(F.col("internalId").alias("interalId")), "interalId", "left_semi")
    asking = known.select("id").distinct().join(listed.select("id"), "id", "left_anti").withColumn("asks", F.lit(True))
    complete = details.where("description is not null").select("id")
    offered = known.where("title is not null").select("id").distinct().join(complete, "id", "left_semi").withColumn("offered", F.lit(True))

    named = stored_rows(tag_catalog(tags, talks).join(offered, "id", "left"), "talk-topics")
    # Stored, so that a task that runs again finds the same numbers.
    numbers = named.groupBy("tag").agg(F.count("offered").alias("n_offered")).withColumn("topic", F.monotonically_increasing_id())
    numbers = stored_rows(numbers, "topic-numbers")
    topics = F.sort_array(F.collect_list(F.struct("n_talks", "topic", "n_offered"))).alias("topics")
    sets = named.join(numbers, "tag").groupBy("id", "offered").agg(topics).join(asking, "id", "left")
    sets = stored_rows(sets.withColumn("set", F.array_join("topics.topic", ",")), "topic-sets")

    weight = lambda topic: F.log(F.lit(n_talks) / topic["n_talks"])
    total = lambda topics: F.aggregate(topics, F.lit(0.0), lambda sum, topic: sum + weight(topic))
    # One more than needed everywhere, as a talk may find itself.
    first = lambda key: F.row_number().over(Window.partitionBy(key).orderBy("id"))
    few = sets.where("offered").withColumn("_n", first("set")).where(F.col("_n") <= per_talk + 1).groupBy("set", "topics").agg(F.collect_list("id").alias("ids"))
    # Some scores surely reach "sure"; rounding moves each by less than a millionth.
    sure = F.array_max(F.transform(F.filter("topics", lambda topic: topic["n_offered"] > per_talk), weight))
    wanted = sets.where("asks").select("set", "topics").distinct().withColumn("sure", F.coalesce(sure, F.lit(0.0)) - 2e-6)
    many = F.size("topics") > MOST_GROUPED

    kept = few.where(~many).select(F.explode(_groups(lambda topic: F.lit(0.0))["group"]).alias("group"), "ids").select("group", F.explode("ids").alias("id"))
    kept = kept.withColumn("_n", first("group")).where(F.col("_n") <= per_talk + 1).groupBy("group").agg(F.collect_list("id").alias("ids"))
    grouped = wanted.where(~many).select("set", "sure", F.inline(_groups(weight))).where("score >= sure").join(kept, "group")

    def compared(few: DataFrame, wanted: DataFrame) -> DataFrame:
        """Pairs of sets that meet on a topic that can decide: topics come rarest first."""
        few = few.select(F.explode("topics.topic").alias("topic"), F.col("topics.topic").alias("others"), "ids")
        from_here = lambda at: total(F.slice("topics", at + 1, F.size("topics")))
        deciding = F.filter("topics", lambda topic, at: from_here(at) >= F.col("sure"))
        wanted = wanted.select(F.explode(F.transform(deciding, lambda topic: topic["topic"])).alias("topic"), "set", "topics")
        shared = F.filter("topics", lambda topic: F.array_contains("others", topic["topic"]))
        met = spread_join(few, wanted, "topic", salt_by=["others"]).withColumn("shared", shared).where(F.col("shared")[0]["topic"] == F.col("topic"))
        return met.select("set", total("shared").alias("score"), F.size("shared").alias("n_shared"), "ids")

    scored = grouped.select("set", "score", "n_shared", "ids")
    scored = scored.unionByName(compared(few.where(many), wanted)).unionByName(compared(few.where(~many), wanted.where(many)))
    # A talk kept for several groups counts with the most that it shares.
    most = F.max(F.struct("score", "n_shared")).alias("most")
    scored = scored.select("set", "score", "n_shared", F.explode("ids").alias("suggested_id")).groupBy("set", "suggested_id").agg(most)
    scored = scored.select("set", "suggested_id", F.col("most.n_shared").cast("bigint").alias("n_shared"), F.round("most.score", 6).alias("score"))

    best = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "suggested_id")).cast("bigint")
    leading = scored.withColumn("position", best("set")).where(F.col("position") <= per_talk + 1).drop("position")
    found = sets.where("asks").select("id", "set").join(leading, "set").where("id <> suggested_id").drop("set")
    return found.withColumn("position", best("id")).where(F.col("position") <= per_talk).select("id", "position", "suggested_id", "n_shared", "score")


def _groups(weight: Callable[[Column], Column]) -> Column:
    """Every group of one or more of the column ``topics``: ``(group, n_shared, score)``, with the sum of their weights."""
    group = lambda name, n, score: F.struct(name.alias("group"), n.alias("n_shared"), score.alias("score"))
    with_topic = lambda topic: lambda g: group(F.concat(g["group"], topic["topic"].cast("string"), F.lit(",")), g["n_shared"] + 1, g["score"] + weight(topic))
    none = F.array(group(F.lit(""), F.lit(0), F.lit(0.0)))
    groups = F.aggregate("topics", none, lambda groups, topic: F.concat(groups, F.transform(groups, with_topic(topic))))
    return F.slice(groups, 2, F.size(groups))
