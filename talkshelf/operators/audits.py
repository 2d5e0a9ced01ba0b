"""Data-quality checks of the catalog inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.functions.cues import is_plain_integer


def key_counts(df: DataFrame, key: str = "id") -> DataFrame:
    """One row ``(n_rows, n_with_key)`` from a single scan."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.col(key)).alias("n_with_key"))


def key_audit(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """``(table_name, n_rows, n_with_key)`` for each named table."""
    parts = [
        key_counts(df.select(key), key).select(F.lit(name).alias("table_name"), "n_rows", "n_with_key")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def talks_without_details(talks: DataFrame, details: DataFrame) -> DataFrame:
    """Talk rows whose id is null or has no details row; they get no internal id."""
    return talks.join(details.select("id"), "id", "left_anti").select(*talks.columns)


def duplicate_ids(talks: DataFrame) -> DataFrame:
    """``(id, n_rows, n_titles)`` for talk ids on more than one row."""
    return (
        talks.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("title").alias("n_titles"))
        .where(F.col("n_rows") > 1)
    )


def known_internal_ids(talks: DataFrame, details: DataFrame) -> DataFrame:
    """``(interalId)`` of details rows whose id is a talk id: the reachable targets."""
    return (
        details.select("id", "interalId")
        .where(F.col("interalId").isNotNull())
        .join(talks.select("id"), "id", "left_semi")
        .select("interalId")
    )


def dangling_edges(edges: DataFrame, talks: DataFrame, details: DataFrame) -> DataFrame:
    """Edges whose ``related_id`` is no internal id of a known talk."""
    known = known_internal_ids(talks, details).withColumnRenamed("interalId", "related_id")
    return edges.join(known, "related_id", "left_anti").select(*edges.columns)


def unparsable_cue_times(cues: DataFrame) -> DataFrame:
    """Cues whose time is null, empty, or not only ASCII digits."""
    return cues.where(~is_plain_integer("time"))


def slug_conflicts(details: DataFrame) -> DataFrame:
    """``(slug, n_ids, ids)`` for slugs used by several distinct talk ids.

    The distinct (slug, id) pairs are taken first, so each task sends each
    pair at most once before the slugs are grouped.
    """
    pairs = details.where(F.col("slug").isNotNull() & F.col("id").isNotNull()).select("slug", "id").distinct()
    return (
        pairs.groupBy("slug")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .select("slug", F.array_size("ids").cast("bigint").alias("n_ids"), "ids")
        .where(F.col("n_ids") > 1)
    )


def lost_rows(talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame, edges: DataFrame, cues: DataFrame) -> dict[str, DataFrame]:
    """The rows of each child table that reach no document, unchanged.

    A row is lost if no talk has its id. A watch-next edge is lost if its source
    is no internal id of a known talk; its own talk id and its target play no
    part.
    """
    children = {"details": details, "images": images, "tags": tags, "transcripts": cues}
    lost = {name: rows.join(talks.select("id"), "id", "left_anti").select(*rows.columns) for name, rows in children.items()}
    known = known_internal_ids(talks, details).withColumnRenamed("interalId", "internalId")
    return lost | {"related_videos": edges.join(known, "internalId", "left_anti").select(*edges.columns)}
