"""The joins of the document builds.

All are single-key equi-joins on exact string equality: a null key matches
nothing. None carries a broadcast hint; the catalog tables all grow with the
data, so the planner (and adaptive execution, from runtime sizes) decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.operators.skew import spread_join


def join_details(talks: DataFrame, details: DataFrame, fields: list[str]) -> DataFrame:
    """Talk rows with ``fields`` of every details row of the same id.

    Talks without details keep one row with null fields; a talk id with
    several details rows gets one row per record.
    """
    return talks.join(details.select("id", *fields), "id", "left")


def join_images_flat(rows: DataFrame, images: DataFrame) -> DataFrame:
    """One row per row and image of its id (``url_image``); rows without images keep one row."""
    return rows.join(images.select("id", F.col("url").alias("url_image")), "id", "left")


def attach_children(parent: DataFrame, nested: DataFrame, key: str) -> DataFrame:
    """Add an already folded array by key; a parent without children gets null."""
    return parent.join(nested, key, "left")


def enrich_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Each edge with its target talk's url, description, publishedAt and url_images.

    ``targets`` are talk rows with details (``interalId, url, description,
    publishedAt, url_images``). Title, speaker and duration stay those of
    the edge. A dangling edge keeps one row with the target fields null;
    repeated targets repeat the edge. The edge's own talk id is not used.
    A very popular target (a large share of all edges point to it) is
    spread over several tasks.
    """
    e = edges.select(
        "internalId",
        "related_id",
        "title",
        F.col("presenterDisplayName").alias("speaker"),
        "duration",
    )
    t = targets.select(
        F.col("interalId").alias("related_id"), "url", "description", "publishedAt", "url_images"
    )
    return spread_join(e, t, "related_id", how="left", few_unique=True).select(
        "internalId", "related_id", "title", "speaker", "duration", "url", "description", "publishedAt", "url_images"
    )


def attach_related(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Add the related list to each talk row by internal id (plain equality)."""
    r = related.withColumnRenamed("internalId", "interalId")
    return talks.join(r, "interalId", "left")


def pending(entries: DataFrame, done: DataFrame, key: str = "slug") -> DataFrame:
    """Entries whose ``key`` is not in ``done``; a null key matches a null in ``done``."""
    d = done.select(F.col(key).alias("_done"))
    return entries.join(d, entries[key].eqNullSafe(d["_done"]), "left_anti")
