"""The per-talk document builds: catalog, watch-next, transcript and full documents.

A document row is one talk row and one of its details rows (a talk without
details keeps one row with null detail fields). Child tables are folded into
arrays by key *before* they are attached, so tags, images, edges and cues
never multiply each other. Ids match by exact string equality and a null id
matches nothing; talks with a null id stay, without children.

The watch-next list of a talk comes from the edges whose ``internalId`` is
the talk's ``interalId``: title, speaker and duration from the edge; url,
description, publishedAt and images from the target talk row whose
``interalId`` is the edge's ``related_id`` (null for a dangling edge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.operators.dedup import unique_by_key
from talkshelf.operators.client import cards_from_items, lines_from_cues
from talkshelf.operators.joins import (
    attach_children,
    attach_related,
    enrich_edges,
    join_details,
    join_images_flat,
)
from talkshelf.operators.nesting import collect_images, collect_related, collect_tags, collect_transcript
from talkshelf.operators.projection import promote_key
from talkshelf.operators.skew import spread_join
from talkshelf.schemas import CATALOG_DETAIL_FIELDS, DOCUMENT_DETAIL_FIELDS

# Column order that decides which document a collection keyed by _id keeps
# when a talk id has several rows: the first by these columns, nulls first.
DOCUMENT_ORDER = ["title", "slug", "speakers", "url", "description", "duration", "publishedAt", "interalId"]
CATALOG_ORDER = ["title", "slug", "speakers", "url", "description", "duration", "interalId", "publishedAt", "url_image"]


def _order(rows: DataFrame, preferred: list[str]) -> list[str]:
    """``preferred`` columns present in ``rows``, then every other non-key column."""
    first = [c for c in preferred if c in rows.columns]
    return first + [c for c in rows.columns if c not in first and c != "id"]


def talk_columns(talks: DataFrame) -> list[str]:
    """Talk columns after the id; extra columns of the talk list pass through."""
    return [c for c in talks.columns if c != "id"]


def talk_details(talks: DataFrame, details: DataFrame, fields: list[str] = DOCUMENT_DETAIL_FIELDS) -> DataFrame:
    """Talk rows with detail fields, one row per talk row and details row of its id."""
    return join_details(talks, details, fields).select("id", *talk_columns(talks), *fields)


def talk_base(talks: DataFrame, details: DataFrame, images: DataFrame) -> DataFrame:
    """Talk rows with detail fields and their image list, shared by two collections."""
    rows = talk_details(talks, details)
    return attach_children(rows, collect_images(images), "id").select(*rows.columns, "url_images")


def targets(talks: DataFrame, details: DataFrame, images: DataFrame) -> DataFrame:
    """Talk rows that can be an edge's target: those with an internal id."""
    return talk_base(talks, details, images).where(F.col("interalId").isNotNull())


def enriched_edges(talks: DataFrame, details: DataFrame, images: DataFrame, edges: DataFrame) -> DataFrame:
    """Flat edges with target fields; one row per edge and matching target row."""
    return enrich_edges(edges, targets(talks, details, images))


def related_per_source(talks: DataFrame, details: DataFrame, images: DataFrame, edges: DataFrame) -> DataFrame:
    """``(internalId, related_videos)``: the enriched edges folded per source."""
    return collect_related(enriched_edges(talks, details, images, edges))


def _document(
    rows: DataFrame,
    talks: DataFrame,
    images: DataFrame,
    tags: DataFrame,
    edges: DataFrame | None,
    cues: DataFrame | None,
    details: DataFrame,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """Attach image and tag lists, and the related list or transcript when asked, to talk/detail rows.

    Columns ``more`` of the rows are kept as well.
    """
    columns = ["id", *talk_columns(talks), *DOCUMENT_DETAIL_FIELDS, *more, "url_images", "tags"]
    docs = attach_children(rows, collect_images(images), "id")
    docs = attach_children(docs, collect_tags(tags), "id")
    if edges is not None:
        docs = attach_related(docs, related_per_source(talks, details, images, edges))
        columns.append("related_videos")
    if cues is not None:
        docs = attach_children(docs, collect_transcript(cues), "id")
        columns.append("transcript")
    return promote_key(docs.select(*columns))


def build_catalog(talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame) -> DataFrame:
    """Catalog rows: one per talk row, details row and image row, with the talk's tags.

    Images are joined flat, so a talk with several images has several rows.
    """
    rows = join_images_flat(talk_details(talks, details, CATALOG_DETAIL_FIELDS), images)
    rows = attach_children(rows, collect_tags(tags), "id")
    return promote_key(rows.select("id", *talk_columns(talks), *CATALOG_DETAIL_FIELDS, "url_image", "tags"))


def unique_catalog(talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame) -> DataFrame:
    """Catalog rows reduced to one per ``_id`` (null ids form one group).

    The choice is made on the flat talk/detail/image rows before tags are
    attached; tags depend on the id alone, so the result is one of the
    catalog rows of that id.
    """
    rows = join_images_flat(talk_details(talks, details, CATALOG_DETAIL_FIELDS), images)
    rows = rows.select("id", *talk_columns(talks), *CATALOG_DETAIL_FIELDS, "url_image")
    rows = unique_by_key(rows, "id", _order(rows, CATALOG_ORDER))
    rows = attach_children(rows, collect_tags(tags), "id")
    return promote_key(rows.select("id", *talk_columns(talks), *CATALOG_DETAIL_FIELDS, "url_image", "tags"))


def build_watch_next(
    talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame, edges: DataFrame
) -> DataFrame:
    """Watch-next documents: images, tags and the enriched related-video list."""
    return _document(talk_details(talks, details), talks, images, tags, edges, None, details)


def build_transcripts(
    talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame, cues: DataFrame
) -> DataFrame:
    """Transcript documents: images, tags and the cues of the talk in time order."""
    return _document(talk_details(talks, details), talks, images, tags, None, cues, details)


def build_full_documents(
    talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame, edges: DataFrame, cues: DataFrame, mark: str | None = None
) -> DataFrame:
    """Watch-next documents with the transcript added.

    With ``mark`` a boolean column of that name is added, true for one document
    per ``_id``: the one that ``unique_documents`` gives.
    """
    rows = talk_details(talks, details)
    if mark is None:
        return _document(rows, talks, images, tags, edges, cues, details)
    ranked = Window.partitionBy("id").orderBy(*[F.asc_nulls_first(c) for c in _order(rows, DOCUMENT_ORDER)])
    rows = rows.withColumn(mark, F.row_number().over(ranked) == 1)
    return _document(rows, talks, images, tags, edges, cues, details, (mark,))


def unique_documents(
    talks: DataFrame,
    details: DataFrame,
    images: DataFrame,
    tags: DataFrame,
    edges: DataFrame | None = None,
    cues: DataFrame | None = None,
) -> DataFrame:
    """One watch-next or transcript document per ``_id``, as a keyed collection holds them.

    The document is chosen among the talk/detail rows by ``DOCUMENT_ORDER``
    before any array is built: arrays depend only on the id and the internal
    id, so the result equals choosing among the finished documents, without
    moving arrays through the choice.
    """
    return _document(unique_talk_details(talks, details), talks, images, tags, edges, cues, details)


def unique_talk_details(talks: DataFrame, details: DataFrame) -> DataFrame:
    """The talk/detail row each keyed document is built from: one per talk id."""
    rows = talk_details(talks, details)
    return unique_by_key(rows, "id", _order(rows, DOCUMENT_ORDER))


def document_rows(talks: DataFrame, details: DataFrame) -> DataFrame:
    """``(_id, interalId)`` of every document row, for flat views of the arrays."""
    return promote_key(join_details(talks.select("id"), details, ["interalId"]))


def related_card_items(talks: DataFrame, details: DataFrame, images: DataFrame, edges: DataFrame) -> DataFrame:
    """A card ``(_id, title, details, mainSpeaker, url)`` per element of every watch-next list.

    Equals exploding ``related_videos`` of each document, but joins the
    document rows to the enriched edges directly, so no list is built, each
    card is shaped once per edge, and a source with very many edges or
    document rows is spread over tasks.
    """
    edges_e = enriched_edges(talks, details, images, edges).withColumnRenamed("internalId", "interalId")
    cards = cards_from_items(edges_e, "interalId")
    sources = edges.select(F.col("internalId").alias("interalId"))
    joined = spread_join(cards, document_rows(talks, details), "interalId", many_keys=sources, salt_by=cards.columns)
    return joined.select("_id", "title", "details", "mainSpeaker", "url")


def transcript_line_items(talks: DataFrame, details: DataFrame, cues: DataFrame) -> DataFrame:
    """Every cue of every transcript document as a timed line ``(_id, time, text, timecode)``.

    Joins the document rows to the cue table directly (no transcript is
    built), shaping each cue once before the join; a talk holding a large
    share of all cues is spread over tasks.
    """
    rows = promote_key(join_details(talks.select("id"), details.select("id"), []))
    lines = lines_from_cues(cues.select(F.col("id").alias("_id"), "time", "text"), "_id")
    return spread_join(lines, rows, "_id").select("_id", "time", "text", "timecode")
