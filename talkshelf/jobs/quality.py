"""Data-quality jobs: key audits and the rows that make documents incomplete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.jobs.tables import Tables
from talkshelf.operators import audits
from talkshelf.operators.projection import filter_key_present
from talkshelf.sources.storage import run_folder
from talkshelf.sources.tables import table_path

KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(id) AS n_with_key FROM {name}"
    for name in ["talks", "details", "images", "tags", "related_videos", "transcripts"]
)


def key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(table_name, n_rows, n_with_key)`` for each catalog input, one scan each."""
    t = Tables(spark, tables_dir)
    return audits.key_audit(
        {
            "talks": t.talks(),
            "details": t.details(),
            "images": t.images(),
            "tags": t.tags(),
            "related_videos": t.edges(),
            "transcripts": t.cues(),
        }
    )


TALKS_WITH_KEY_SQL = "SELECT id, slug, speakers, title, url FROM talks WHERE id IS NOT NULL"


def talks_with_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Talk rows that carry an id (blank ids count as present)."""
    return filter_key_present(Tables(spark, tables_dir).talks(), "id")


TALKS_WITHOUT_DETAILS_SQL = """
SELECT t.id, t.slug, t.speakers, t.title, t.url FROM talks t
WHERE t.id IS NULL OR NOT EXISTS (SELECT 1 FROM details d WHERE d.id = t.id)"""


def talks_without_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Talk rows with no details record, and so no internal id or related videos."""
    t = Tables(spark, tables_dir)
    return audits.talks_without_details(t.talks(), t.details())


DUPLICATE_TALK_IDS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT title) AS n_titles
FROM talks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


def duplicate_talk_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Talk ids on several talk rows, with their row and distinct-title counts."""
    return audits.duplicate_ids(Tables(spark, tables_dir).talks())


DANGLING_EDGES_SQL = """
SELECT e.* FROM related_videos e
WHERE NOT EXISTS (SELECT 1 FROM details d JOIN talks t ON t.id = d.id WHERE d.interalId = e.related_id)"""


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch-next edges whose target is no known talk's internal id."""
    t = Tables(spark, tables_dir)
    return audits.dangling_edges(t.edges(), t.talks(), t.details())


UNPARSABLE_CUE_TIMES_SQL = """
SELECT * FROM transcripts WHERE time IS NULL OR NOT regexp_full_match(time, '[0-9]+')"""


def unparsable_cue_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cues whose time is not a whole number of milliseconds."""
    return audits.unparsable_cue_times(Tables(spark, tables_dir).cues())


SLUG_CONFLICTS_SQL = """
SELECT slug, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM details WHERE slug IS NOT NULL AND id IS NOT NULL
GROUP BY slug HAVING count(DISTINCT id) > 1"""


def slug_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slugs shared by several talk ids, of which the harvester fetches one."""
    return audits.slug_conflicts(Tables(spark, tables_dir).details())


LOST_ROWS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS source, id AS row_key, count(*) AS n_rows FROM {name} WHERE id NOT IN (SELECT id FROM talks WHERE id IS NOT NULL) GROUP BY id" for name in ("details", "images", "tags", "transcripts")]
    + [
        """SELECT 'related_videos', internalId, count(*) FROM related_videos
WHERE internalId NOT IN (SELECT interalId FROM details WHERE interalId IS NOT NULL AND id IN (SELECT id FROM talks WHERE id IS NOT NULL))
GROUP BY internalId"""
    ]
)


def lost_rows(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Keys of rows that reach no document, per table, with their number.

    The rows themselves are set aside as one Parquet table per name in a new
    folder, or in ``store``, which must not hold them yet.
    """
    t, folder = Tables(spark, tables_dir), store or run_folder(spark, "lost-rows")
    parts = []
    for name, rows in audits.lost_rows(t.talks(), t.details(), t.images(), t.tags(), t.edges(), t.cues()).items():
        rows.write.parquet(table_path(folder, name))
        key = "internalId" if name == "related_videos" else "id"
        kept = spark.read.schema(rows.schema).parquet(table_path(folder, name))
        parts.append(kept.groupBy(F.col(key).alias("row_key")).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("source"), "row_key", "n_rows"))
    return reduce(DataFrame.unionByName, parts)
