"""Mix sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.llm.tables import set_aside, small_side, stored, taken_back, unit_hash

#: Shares of its source's target that part the documents into classes by size.
CLASSES = (0.05, 0.005)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    sorted by code point, null last, take ``weights`` in turn, again and
    again. They share the total size by weight, but no target exceeds
    ``max_repeats`` times its source; what is over goes to the others by
    weight. The result adds ``target``.

    With the sources in order of size per weight, exactly a first part of
    them is at its limit. One running sum finds where that part ends and the
    words per unit of weight (``level``) that the rest gets. The table has
    one row per source, so a single sorted pass over it is cheap.
    """
    ranked = sizes.withColumn("_place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = ranked.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
    by_room = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    whole = Window.partitionBy()
    shares = (
        limited.withColumn("_taken_before", F.sum("_limit").over(by_room) - F.col("_limit"))
        .withColumn("_weight_left", F.sum("_weight").over(whole) - F.sum("_weight").over(by_room) + F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(whole) - F.col("_taken_before")) / F.col("_weight_left"))
        .withColumn("_free", F.col("_limit") >= F.col("_level") * F.col("_weight"))
    )
    level = F.coalesce(F.min(F.when(F.col("_free"), F.struct("_taken_before", "_place", "_level"))).over(whole)["_level"], F.lit(0.0))
    return shares.withColumn("target", F.least(F.col("_limit"), level * F.col("_weight"))).select("source", "source_size", "target")


def with_copies(
    docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: str = "mix", id_column: str = "doc_id"
) -> DataFrame:
    """How often the mix takes each document of ``docs``.

    Sizes are summed per source, and target over sum is the source's rate.
    Every document is taken floor(rate) times, plus once more with
    probability equal to the fraction, decided by a hash of its id; reruns
    agree. Where single documents hold a good part of their source, chance
    alone would miss the target. So the documents are drawn in classes, from
    the largest (``CLASSES``) to the smallest, and the probability for each
    class makes up for what those before took too much or too little; over
    all seeds it still averages the fraction.

    Adds ``size``, ``source_size``, ``target`` and ``copies``; columns of
    ``docs`` with these names are replaced. A null source is a source of its
    own, an empty document has size 0, and an empty table gives an empty
    result.
    """
    drawn = unit_hash(seed, F.col(id_column))
    docs = docs.drop("source_size", "target", "copies").withColumn("size", size)
    sizes = stored(docs.select("source", "size", drawn.alias("_drawn")), "mixing-sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = targets.withColumn("_rate", rate).withColumn("_chances", F.array(rate - F.floor(rate))).withColumnRenamed("source", "_source")
    targets = small_side(targets, "mixing-targets")
    same = F.col("source").eqNullSafe(F.col("_source"))
    rank = sum((F.col("size") <= F.col("target") * part).cast("int") for part in CLASSES)

    for done in range(1, len(CLASSES) + 1):
        taken = F.sum(F.when((rank < done) & (F.col("_drawn") < F.get("_chances", rank)), F.col("size")).otherwise(0))
        left = F.sum(F.when(rank >= done, F.col("size")).otherwise(0))
        missing = F.sum(F.col("size") * F.get("_chances", F.lit(0))) - taken
        chance = F.when(left > 0, missing / left).otherwise(0.0)
        known = [F.col(c) for c in targets.columns]
        targets = sizes.join(targets, same).groupBy(*known).agg(chance.alias("_next"))
        targets = small_side(targets.withColumn("_chances", F.array_append("_chances", F.col("_next"))).drop("_next"), "mixing-chances")

    extra = (drawn < F.get("_chances", rank)) & (F.get("_chances", F.lit(0)) > 0)
    return docs.join(targets, same, "left").withColumn("copies", F.floor("_rate") + extra.cast("long")).drop("_source", "_rate", "_chances")


def mixed(docs: DataFrame, size: Column, id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: ``docs`` unchanged, each document as many times as ``with_copies`` says."""
    needed = (id_column, "source")
    own = set_aside(docs.withColumn("_mixing_size", size), *needed, "_mixing_size")
    taken = with_copies(own, F.col("_mixing_size"), id_column=id_column, **options).where("copies > 0")
    return taken_back(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs, *needed)
