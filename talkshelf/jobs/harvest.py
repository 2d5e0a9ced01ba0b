"""Harvest jobs: stored transcript API responses -> cue tables and work lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkshelf.jobs import reference_sql as R
from talkshelf.jobs.collections import store_documents
from talkshelf.jobs.tables import Tables
from talkshelf.operators.dedup import first_per_slug
from talkshelf.plans import documents as D
from talkshelf.plans import harvest as H
from talkshelf.plans.harvest_store import HarvestStore
from talkshelf.schemas import TRANSCRIPT_DOCUMENT
from talkshelf.sources.storage import run_folder

LATEST_RESPONSES_SQL = R.LATEST_RESPONSES


def latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored response per internal id: the latest fetch (ties: greatest body)."""
    return H.latest_responses(Tables(spark, tables_dir).responses())


RESPONSES_WITH_TRANSCRIPT_SQL = R.usable("SELECT * FROM responses")


def responses_with_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses whose body carries a transcript."""
    return H.responses_with_transcript(Tables(spark, tables_dir).responses())


FLATTEN_RESPONSES_SQL = R.response_cues("SELECT * FROM responses")


def flatten_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cue of every stored response, with the response's id and fetch time."""
    return H.flatten_responses(Tables(spark, tables_dir).responses())


FIRST_DETAIL_PER_SLUG_SQL = R.FIRST_DETAIL_PER_SLUG


def first_detail_per_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The details record the harvester uses for each slug."""
    return first_per_slug(Tables(spark, tables_dir).details())


PENDING_SLUGS_SQL = """
SELECT slug, count(*) AS n_records FROM details d
WHERE NOT EXISTS (SELECT 1 FROM harvested_slugs h WHERE h.slug = d.slug)
GROUP BY slug"""


def pending_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail slugs the harvester has not attempted yet, with their record counts."""
    t = Tables(spark, tables_dir)
    return H.pending_slugs(t.details(), t.harvested_slugs())


TRANSCRIPT_FETCH_REQUESTS_SQL = (
    """
SELECT id, slug, interalId,
       '[{"operationName":null,"variables":{},"query":"{ translation(videoId: \\"' || interalId
       || '\\", language: \\"en\\") { paragraphs { cues { time text } } } }"}]' AS payload
FROM ("""
    + R.work_list("harvested_slugs")
    + """) WHERE interalId IS NOT NULL"""
)


def transcript_fetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The API request payload for every pending slug's chosen record."""
    t = Tables(spark, tables_dir)
    return H.transcript_requests(t.details(), t.harvested_slugs())


HARVEST_TRANSCRIPTS_SQL = R.harvested_cues("harvested_slugs")


def harvest_store(spark: SparkSession, t: Tables, path: str | None) -> HarvestStore:
    """The store at ``path``, or a new one; a new store starts from the table of attempted slugs."""
    store = HarvestStore(spark, path or run_folder(spark, "harvest"))
    if store.version() < 0:
        store.start(t.harvested_slugs())
    return store


def harvest_transcripts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Harvest cues for every pending slug into a resumable store; return this run's cues.

    The store starts from the table of slugs already attempted, writes the
    cues as header CSV files, then commits the slugs it attempted. Called
    again with the same ``store`` folder, it harvests only what is new.
    """
    t = Tables(spark, tables_dir)
    harvests = harvest_store(spark, t, store)
    harvests.run(t.details(), t.responses())
    return harvests.cues(harvests.version())


UPDATED_HARVESTED_SLUGS_SQL = """
SELECT DISTINCT slug FROM (
  SELECT slug FROM harvested_slugs
  UNION ALL
  SELECT slug FROM (""" + R.work_list("harvested_slugs") + """))"""


def updated_harvested_slugs(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Run a harvest, in the ``store`` folder if given, and return all slugs attempted so far."""
    t = Tables(spark, tables_dir)
    harvests = harvest_store(spark, t, store)
    harvests.run(t.details(), t.responses())
    return harvests.slugs()


HARVEST_MISSES_SQL = """
SELECT w.slug, w.id, w.interalId,
       CASE WHEN w.interalId IS NULL THEN 'no_id'
            WHEN l.interalId IS NULL THEN 'no_response'
            ELSE 'no_cues' END AS reason
FROM (""" + R.work_list("harvested_slugs") + """) w
LEFT JOIN (""" + R.LATEST_RESPONSES + """) l ON l.interalId = w.interalId
WHERE w.interalId IS NULL OR l.interalId IS NULL
   OR NOT EXISTS (SELECT 1 FROM (""" + R.response_cues(R.LATEST_RESPONSES) + """) c
                  WHERE c.interalId = w.interalId)"""


def harvest_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending slugs whose harvest gives no cue, with the reason."""
    t = Tables(spark, tables_dir)
    return H.harvest(t.details(), t.responses(), t.harvested_slugs()).misses


BUILD_TRANSCRIPTS_FROM_HARVEST_SQL = R.transcript_documents(
    "(" + R.harvested_cues("(SELECT NULL::VARCHAR AS slug WHERE false)") + ")"
)


def build_transcripts_from_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the transcript collection with cues harvested from stored responses."""
    t = Tables(spark, tables_dir)
    cues = H.harvest_transcripts(t.details(), t.responses())
    docs = D.build_transcripts(t.talks(), t.details(), t.images(), t.tags(), cues)
    return store_documents(spark, docs, "transcripts-from-harvest", TRANSCRIPT_DOCUMENT)


#: The time of the check, 21 May 2024 UTC, and the greatest age of a response: 8 days.
CHECKED_AT, MAX_AGE = 1_716_249_600, 8 * 86_400

STALE_RESPONSES_SQL = f"""
SELECT l.interalId, l.fetched_at, CASE WHEN u.interalId IS NULL THEN 'unusable' ELSE 'old' END AS reason
FROM ({R.LATEST_RESPONSES}) l LEFT JOIN ({R.usable(R.LATEST_RESPONSES)}) u ON u.interalId = l.interalId
WHERE u.interalId IS NULL OR epoch(l.fetched_at) < {CHECKED_AT - MAX_AGE}"""


def stale_responses(spark: SparkSession, tables_dir: str, now: int = CHECKED_AT, max_age: int = MAX_AGE) -> DataFrame:
    """Internal ids whose latest stored response is unusable or too old, to fetch them again."""
    return H.stale_responses(Tables(spark, tables_dir).responses(), now, max_age)
