"""Jobs that build, store and export the per-talk document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.jobs import reference_sql as R
from talkshelf.jobs.tables import Tables, report_talk_keys
from talkshelf.operators.client import with_timecode
from talkshelf.operators.nesting import collect_images, collect_tags, collect_transcript
from talkshelf.plans import documents as D
from talkshelf.plans.subtitles import subtitles
from talkshelf.schemas import (
    CATALOG_DOCUMENT,
    CUE_COLUMNS,
    FULL_DOCUMENT,
    TRANSCRIPT_DOCUMENT,
    WATCH_NEXT_DOCUMENT,
    WATCH_NEXT_LOOKUP,
)
from talkshelf.sources.csv import read_csv_multiline, write_csv
from talkshelf.sources.documents import read_documents, write_documents
from talkshelf.sources.json import read_json_lines_text, write_json_lines
from talkshelf.sources.storage import run_folder, stored_rows
from talkshelf.sources.subtitles import write_subtitles


def store_documents(spark: SparkSession, docs: DataFrame, job: str, schema, **kwargs) -> DataFrame:
    """Write ``docs`` as a collection in a new folder of this run; return it read back by ``schema``.

    Reading back cuts the lineage: later actions read the stored files
    instead of rebuilding the documents.
    """
    path = run_folder(spark, job)
    write_documents(docs, path, **kwargs)
    return read_documents(spark, path, schema)


# -- folds of one child table ------------------------------------------------

TAGS_PER_TALK_SQL = R.TAGS_BY_ID


def tags_per_talk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, tags)``: the tag list of every talk id of the tag table."""
    return collect_tags(Tables(spark, tables_dir).tags())


IMAGES_PER_TALK_SQL = R.IMAGES_BY_ID


def images_per_talk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, url_images)``: the image url list of every talk id of the image table."""
    return collect_images(Tables(spark, tables_dir).images())


TRANSCRIPT_PER_TALK_SQL = R.TRANSCRIPT_BY_ID


def transcript_per_talk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, transcript)``: the cues of every talk id in time order."""
    return collect_transcript(Tables(spark, tables_dir).cues())


# -- talk rows and watch-next edges ------------------------------------------

TALK_BASE_SQL = """
SELECT b.*, im.url_images
FROM (""" + R.TALK_DETAILS + """) b
LEFT JOIN (""" + R.IMAGES_BY_ID + """) im ON im.id = b.id"""


def talk_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Talk rows with detail fields and image list, shared by two collections."""
    t = Tables(spark, tables_dir)
    return D.talk_base(t.talks(), t.details(), t.images())


ENRICHED_EDGES_SQL = R.ENRICHED_EDGES


def enriched_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every watch-next edge with its target's link, description, date and images, flat."""
    t = Tables(spark, tables_dir)
    return D.enriched_edges(t.talks(), t.details(), t.images(), t.edges())


RELATED_PER_SOURCE_SQL = R.RELATED_BY_SOURCE


def related_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(internalId, related_videos)``: enriched edges folded per source talk."""
    t = Tables(spark, tables_dir)
    return D.related_per_source(t.talks(), t.details(), t.images(), t.edges())


# -- the collections -----------------------------------------------------------

BUILD_CATALOG_SQL = """
SELECT t.id AS _id, t.slug, t.speakers, t.title, t.url,
       d.description, d.duration, d.interalId, d.publishedAt, i.url AS url_image, tg.tags
FROM talks t
LEFT JOIN details d ON d.id = t.id
LEFT JOIN images i ON i.id = t.id
LEFT JOIN (""" + R.TAGS_BY_ID + """) tg ON tg.id = t.id"""


def build_catalog(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """Build and store the catalog: one document per talk row, details row and image.

    ``format`` says whether the folder holds Parquet tables or their CSV exports.
    """
    t = Tables(spark, tables_dir, format)
    talks = t.talks()
    report_talk_keys(talks)
    docs = D.build_catalog(talks, t.details(), t.images(), t.tags())
    return store_documents(spark, docs, "catalog", CATALOG_DOCUMENT)


UNIQUE_CATALOG_DOCUMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT c.*, row_number() OVER (
      PARTITION BY c._id
      ORDER BY c.title NULLS FIRST, c.slug NULLS FIRST, c.speakers NULLS FIRST, c.url NULLS FIRST,
               c.description NULLS FIRST, c.duration NULLS FIRST, c.interalId NULLS FIRST,
               c.publishedAt NULLS FIRST, c.url_image NULLS FIRST) AS rn
  FROM (""" + BUILD_CATALOG_SQL + """) c)
WHERE rn = 1"""


def unique_catalog_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalog with one document per ``_id``, hash-partitioned by key."""
    t = Tables(spark, tables_dir)
    docs = D.unique_catalog(t.talks(), t.details(), t.images(), t.tags())
    return store_documents(spark, docs, "catalog-unique", CATALOG_DOCUMENT, clustered=True)


BUILD_WATCH_NEXT_SQL = R.WATCH_NEXT_DOCUMENTS


def watch_next_documents(t: Tables) -> DataFrame:
    """The watch-next documents of the tables, lazily."""
    return D.build_watch_next(t.talks(), t.details(), t.images(), t.tags(), t.edges())


def build_watch_next(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """Build and store the watch-next collection: one document per talk and details row.

    ``format`` is that of ``build_catalog``.
    """
    t = Tables(spark, tables_dir, format)
    report_talk_keys(t.talks())
    return store_documents(spark, watch_next_documents(t), "watch-next", WATCH_NEXT_DOCUMENT)


BUILD_TRANSCRIPTS_SQL = R.TRANSCRIPT_DOCUMENTS


def build_transcripts(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """Build and store the transcript collection: documents with their cues in time order.

    ``format`` is that of ``build_catalog``.
    """
    t = Tables(spark, tables_dir, format)
    report_talk_keys(t.talks())
    docs = D.build_transcripts(t.talks(), t.details(), t.images(), t.tags(), t.cues())
    return store_documents(spark, docs, "transcripts", TRANSCRIPT_DOCUMENT)


BUILD_FULL_TALK_DOCUMENTS_SQL = """
SELECT w.*, tr.transcript
FROM (""" + R.WATCH_NEXT_DOCUMENTS + """) w
LEFT JOIN (""" + R.TRANSCRIPT_BY_ID + """) tr ON tr.id = w._id"""


def build_full_talk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store one collection with the watch-next fields and the transcript."""
    t = Tables(spark, tables_dir)
    docs = D.build_full_documents(t.talks(), t.details(), t.images(), t.tags(), t.edges(), t.cues())
    return store_documents(spark, docs, "full-documents", FULL_DOCUMENT)


RELOAD_DOCUMENTS_PARTIAL_SQL = """
SELECT _id, title, url, related_videos FROM (""" + R.WATCH_NEXT_DOCUMENTS + """)"""


def reload_documents_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the watch-next collection, then read it back through the lookups' partial schema."""
    t = Tables(spark, tables_dir)
    return store_documents(spark, watch_next_documents(t), "watch-next-partial", WATCH_NEXT_LOOKUP)


def export_watch_next_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the watch-next collection as JSON Lines; return each line with its ``_id``."""
    t = Tables(spark, tables_dir)
    path = run_folder(spark, "watch-next-jsonl")
    write_json_lines(watch_next_documents(t), path)
    lines = read_json_lines_text(spark, path)
    return lines.select(F.get_json_object("value", "$._id").alias("_id"), F.col("value").alias("json"))


# -- what the clients show, over whole collections -------------------------------

RELATED_CARDS_SQL = """
SELECT b.id AS _id, ee.title, ee.description AS details,
       coalesce(ee.speaker, '') AS mainSpeaker, coalesce(ee.url, '') AS url
FROM talks t JOIN details b ON b.id = t.id
JOIN (""" + R.ENRICHED_EDGES + """) ee ON ee.internalId = b.interalId"""


def related_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One card per related video of every watch-next document.

    Computed from the flat document rows and enriched edges, which gives the
    same rows as exploding every document's list without building the lists.
    """
    t = Tables(spark, tables_dir)
    return D.related_card_items(t.talks(), t.details(), t.images(), t.edges())


ALL_TRANSCRIPT_LINES_SQL = """
SELECT c.id AS _id, coalesce(c.time, '') AS time, coalesce(c.text, '') AS text,
       """ + R.TIMECODE_OF.format(time="c.time") + """ AS timecode
FROM (""" + R.TALK_DETAILS + """) b JOIN transcripts c ON c.id = b.id"""


def all_transcript_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed lines with ``mm:ss`` codes for every cue of every transcript document.

    Computed from the flat document rows and the cue table, which gives the
    same rows as exploding every document's transcript.
    """
    t = Tables(spark, tables_dir)
    return D.transcript_line_items(t.talks(), t.details(), t.cues())


CUE_TIMECODES_SQL = "SELECT id, time, " + R.TIMECODE_OF.format(time="time") + " AS timecode FROM transcripts"


def cue_timecodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cue of the flat cue table with its ``mm:ss`` time code."""
    cues = Tables(spark, tables_dir).cues().select("id", "time")
    return with_timecode(cues, "time")


# -- flat cue files ---------------------------------------------------------------

EXPORT_CUES_CSV_SQL = """
SELECT nullif(id, '') AS id, nullif(internalId, '') AS internalId,
       nullif(time, '') AS time, nullif(text, '') AS text
FROM transcripts"""


def export_cues_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cue table as header CSV part files and read it back by header name.

    Quotes, commas, line breaks, surrounding spaces and non-ASCII text come
    back unchanged; only the empty string comes back as null.
    """
    cues = Tables(spark, tables_dir).cues()
    path = run_folder(spark, "cues-csv")
    write_csv(cues, path)
    return read_csv_multiline(spark, path).select(*CUE_COLUMNS)


# -- subtitle files ---------------------------------------------------------------

EXPORT_SUBTITLES_SQL = r"""
WITH shown AS (
  SELECT DISTINCT id, time, text, CAST(time AS HUGEINT) AS ms FROM transcripts
  WHERE regexp_full_match(time, '[0-9]+') AND NOT regexp_full_match(text, '[\s\x0B\p{Z}]*')),
ends AS (SELECT id, ms, coalesce(lead(ms) OVER (PARTITION BY id ORDER BY ms), ms + 5000) AS until FROM (SELECT DISTINCT id, ms FROM shown)),
lines AS (
  SELECT s.*, e.until, list_filter(list_transform(regexp_split_to_array(s.text, '[\r\n]'),
           lambda line: regexp_replace(line, '^[\s\x0B\p{Z}]+|[\s\x0B\p{Z}]+$', '', 'g')), lambda line: line <> '') AS kept
  FROM shown s JOIN ends e ON e.id = s.id AND e.ms = s.ms)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY ms, text, time) AS position,
       printf('%02d:%02d:%02d.%03d', CAST(ms // 3600000 AS BIGINT), CAST(ms // 60000 % 60 AS BIGINT), CAST(ms // 1000 % 60 AS BIGINT), CAST(ms % 1000 AS BIGINT)) AS start_time,
       printf('%02d:%02d:%02d.%03d', CAST(until // 3600000 AS BIGINT), CAST(until // 60000 % 60 AS BIGINT), CAST(until // 1000 % 60 AS BIGINT), CAST(until % 1000 AS BIGINT)) AS end_time,
       replace(replace(replace(array_to_string(kept, chr(10)), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS text
FROM lines"""


def export_subtitles(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every talk's transcript as a WebVTT file in ``folder``, a new one by default; return all cues in them."""
    rows = stored_rows(subtitles(Tables(spark, tables_dir).cues()), "subtitles")
    write_subtitles(rows, folder or run_folder(spark, "subtitle-files"))
    return rows
