"""Folding child rows into arrays per key.

Rules shared by every fold:

* values are kept unchanged and repeats stay; null values are skipped, so a
  key whose values are all null gets ``[]``;
* a key with no child rows has no row here, so attaching it with a left
  join gives a null array;
* arrays are sorted (their order carries no meaning in the inputs, so the
  sort only makes results reproducible); cues sort by numeric time.

Each fold is a hash aggregate with a partial step before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkshelf.functions.cues import time_order_key


def nest(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """``(key, name)`` with the sorted list of non-null ``value`` per key."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def collect_tags(tags: DataFrame) -> DataFrame:
    """``(id, tags)``: every tag of a talk, case and spaces unchanged."""
    return nest(tags, "id", F.col("tag"), "tags")


def collect_images(images: DataFrame) -> DataFrame:
    """``(id, url_images)``: every image url of a talk."""
    return nest(images, "id", F.col("url"), "url_images")


RELATED_FIELDS = ["title", "speaker", "duration", "url", "description", "publishedAt", "url_images"]


def collect_related(edges: DataFrame) -> DataFrame:
    """``(internalId, related_videos)`` from enriched edges, one element per edge row.

    Elements are seven-field structs; structs of nulls from dangling edges
    are kept (a struct is never null, so ``collect_list`` keeps it).
    """
    return nest(edges, "internalId", F.struct(*RELATED_FIELDS), "related_videos")


def collect_transcript(cues: DataFrame, key: str = "id") -> DataFrame:
    """``(key, transcript)`` of ``{time, text}`` cues in time order.

    Plain-integer times come in ascending numeric order ('900' before
    '10000'); other times come first, ordered by their text. A cue of two
    nulls stays an element, repeats stay.
    """
    keyed = F.struct(
        time_order_key(F.col("time")).alias("k"), F.col("time").alias("time"), F.col("text").alias("text")
    )
    return cues.groupBy(key).agg(
        F.transform(
            F.sort_array(F.collect_list(keyed)), lambda c: F.struct(c["time"].alias("time"), c["text"].alias("text"))
        ).alias("transcript")
    )
