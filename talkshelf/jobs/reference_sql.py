"""Shared pieces of the reference SQL that states what the jobs return.

The statements run in DuckDB over views named after the tables. They build
the same results with flat joins and ordered lists, independently of the
Spark plans, and the tests compare the two.
"""

# Tags and image urls folded per talk id: nulls skipped, repeats kept, sorted.
TAGS_BY_ID = """
SELECT id, coalesce(list(tag ORDER BY tag) FILTER (WHERE tag IS NOT NULL), []) AS tags
FROM tags GROUP BY id"""

IMAGES_BY_ID = """
SELECT id, coalesce(list(url ORDER BY url) FILTER (WHERE url IS NOT NULL), []) AS url_images
FROM images GROUP BY id"""

# Talk rows with their detail fields, one row per talk row and details row.
TALK_DETAILS = """
SELECT t.id, t.slug, t.speakers, t.title, t.url,
       d.description, d.duration, d.publishedAt, d.interalId
FROM talks t LEFT JOIN details d ON d.id = t.id"""

# Edges with their target's fields, one row per edge and target row.
ENRICHED_EDGES = """
SELECT e.internalId, e.related_id, e.title, e.presenterDisplayName AS speaker, e.duration,
       g.url, g.description, g.publishedAt, g.url_images
FROM related_videos e
LEFT JOIN (SELECT b.*, im.url_images
           FROM (""" + TALK_DETAILS + """) b
           LEFT JOIN (""" + IMAGES_BY_ID + """) im ON im.id = b.id
           WHERE b.interalId IS NOT NULL) g
  ON g.interalId = e.related_id"""

RELATED_BY_SOURCE = """
SELECT internalId,
       list({'title': title, 'speaker': speaker, 'duration': duration, 'url': url,
             'description': description, 'publishedAt': publishedAt, 'url_images': url_images}
            ORDER BY title NULLS FIRST, speaker NULLS FIRST, duration NULLS FIRST, url NULLS FIRST,
                     description NULLS FIRST, publishedAt NULLS FIRST, url_images NULLS FIRST)
         AS related_videos
FROM (""" + ENRICHED_EDGES + """) GROUP BY internalId"""

# Digits of a plain-integer time without leading zeros; null for other times.
TIME_DIGITS = """CASE WHEN regexp_full_match(time, '[0-9]+')
     THEN CASE WHEN ltrim(time, '0') = '' THEN '0' ELSE ltrim(time, '0') END END"""



def transcript_by_id(cues: str) -> str:
    """Cues of the relation ``cues`` folded per id in time order."""
    return """
SELECT id,
       list({'time': time, 'text': text}
            ORDER BY length(dg) NULLS FIRST, dg NULLS FIRST, time NULLS FIRST, text NULLS FIRST)
         AS transcript
FROM (SELECT id, time, text, """ + TIME_DIGITS + """ AS dg FROM """ + cues + """)
GROUP BY id"""


TRANSCRIPT_BY_ID = transcript_by_id("transcripts")

# The mm:ss time code of a plain-integer time that fits a 64-bit integer;
# fill in the time column with TIMECODE_OF.format(time=...).
TIMECODE_OF = """CASE WHEN regexp_full_match({time}, '[0-9]+') AND TRY_CAST({time} AS BIGINT) IS NOT NULL
     THEN printf('%02d:%02d', TRY_CAST({time} AS BIGINT) // 60000, (TRY_CAST({time} AS BIGINT) // 1000) % 60) END"""

WATCH_NEXT_DOCUMENTS = """
SELECT b.id AS _id, b.slug, b.speakers, b.title, b.url, b.description, b.duration, b.publishedAt,
       b.interalId, im.url_images, tg.tags, rel.related_videos
FROM (""" + TALK_DETAILS + """) b
LEFT JOIN (""" + IMAGES_BY_ID + """) im ON im.id = b.id
LEFT JOIN (""" + TAGS_BY_ID + """) tg ON tg.id = b.id
LEFT JOIN (""" + RELATED_BY_SOURCE + """) rel ON rel.internalId = b.interalId"""



def transcript_documents(cues: str) -> str:
    """Transcript documents whose cues come from the relation ``cues``."""
    return """
SELECT b.id AS _id, b.slug, b.speakers, b.title, b.url, b.description, b.duration, b.publishedAt,
       b.interalId, im.url_images, tg.tags, tr.transcript
FROM (""" + TALK_DETAILS + """) b
LEFT JOIN (""" + IMAGES_BY_ID + """) im ON im.id = b.id
LEFT JOIN (""" + TAGS_BY_ID + """) tg ON tg.id = b.id
LEFT JOIN (""" + transcript_by_id(cues) + """) tr ON tr.id = b.id"""


TRANSCRIPT_DOCUMENTS = transcript_documents("transcripts")

# The first talk/detail row per id by title, slug, speakers, url, description,
# duration, publishedAt, interalId (nulls first): the document a keyed
# collection keeps.
UNIQUE_TALK_DETAILS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT b.*, row_number() OVER (
      PARTITION BY b.id
      ORDER BY b.title NULLS FIRST, b.slug NULLS FIRST, b.speakers NULLS FIRST, b.url NULLS FIRST,
               b.description NULLS FIRST, b.duration NULLS FIRST, b.publishedAt NULLS FIRST,
               b.interalId NULLS FIRST) AS rn
  FROM (""" + TALK_DETAILS + """) b)
WHERE rn = 1"""

UNIQUE_WATCH_NEXT_DOCUMENTS = """
SELECT b.id AS _id, b.title, b.url, rel.related_videos
FROM (""" + UNIQUE_TALK_DETAILS + """) b
LEFT JOIN (""" + RELATED_BY_SOURCE + """) rel ON rel.internalId = b.interalId"""

UNIQUE_TRANSCRIPT_DOCUMENTS = """
SELECT b.id AS _id, b.title, b.url, tr.transcript
FROM (""" + UNIQUE_TALK_DETAILS + """) b
LEFT JOIN (""" + TRANSCRIPT_BY_ID + """) tr ON tr.id = b.id"""

# -- stored transcript API responses -----------------------------------------


def usable(responses: str) -> str:
    """Rows of ``responses`` whose body is a JSON array whose first element
    carries a non-empty paragraph array."""
    return """
SELECT * FROM (""" + responses + """) u
WHERE coalesce(CASE WHEN json_valid(u.body) AND json_type(CASE WHEN json_valid(u.body) THEN u.body END) = 'ARRAY'
                    THEN json_type(u.body, '$[0].data.translation.paragraphs') = 'ARRAY'
                         AND json_array_length(u.body, '$[0].data.translation.paragraphs') > 0 END, false)"""


def response_cues(responses: str) -> str:
    """One row per cue of every usable row of ``responses``, with its columns."""
    return """
SELECT r.interalId, r.fetched_at,
       json_extract_string(c.value, '$.time') AS time,
       json_extract_string(c.value, '$.text') AS text
FROM (""" + usable(responses) + """) r,
     json_each(r.body, '$[0].data.translation.paragraphs') p,
     json_each(p.value, '$.cues') c"""


LATEST_RESPONSES = """
SELECT interalId, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY interalId ORDER BY fetched_at DESC, body DESC) AS rn
  FROM responses)
WHERE rn = 1"""

# The details record the harvester uses per slug, with the slug's record count.
FIRST_DETAIL_PER_SLUG = """
SELECT slug, id, interalId, n_records FROM (
  SELECT slug, id, interalId,
         count(*) OVER (PARTITION BY slug) AS n_records,
         row_number() OVER (PARTITION BY slug ORDER BY id, interalId NULLS LAST) AS rn
  FROM details)
WHERE rn = 1"""


def work_list(done: str) -> str:
    """Chosen records of the slugs that the relation ``done`` does not hold."""
    return """
SELECT * FROM (""" + FIRST_DETAIL_PER_SLUG + """) f
WHERE NOT EXISTS (SELECT 1 FROM """ + done + """ h WHERE h.slug IS NOT DISTINCT FROM f.slug)"""


def harvested_cues(done: str) -> str:
    """``(id, internalId, time, text)`` harvested for the slugs not in ``done``."""
    return """
SELECT w.id, w.interalId AS internalId, c.time, c.text
FROM (""" + work_list(done) + """) w
JOIN (""" + response_cues(LATEST_RESPONSES) + """) c ON c.interalId = w.interalId"""
