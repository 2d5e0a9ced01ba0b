"""Column lists and declared schemas of the inputs and the stored documents.

Every catalog column is a nullable string, even where it holds a number or a
date, because the tables arrive as CSV exports. Two key spaces exist: the
talk id (``id``) and the internal id, which the details table spells
``interalId`` and every other table ``internalId``. Both spellings are part
of the data and are kept.
"""

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TALK_COLUMNS = ["id", "slug", "speakers", "title", "url"]
DETAIL_COLUMNS = [
    "id",
    "slug",
    "interalId",
    "description",
    "duration",
    "socialDescription",
    "presenterDisplayName",
    "publishedAt",
]
IMAGE_COLUMNS = ["id", "url"]
TAG_COLUMNS = ["id", "tag"]
EDGE_COLUMNS = ["id", "internalId", "related_id", "title", "presenterDisplayName", "duration"]
CUE_COLUMNS = ["id", "internalId", "time", "text"]

# Detail fields copied onto documents, in the order each collection stores them.
CATALOG_DETAIL_FIELDS = ["description", "duration", "interalId", "publishedAt"]
DOCUMENT_DETAIL_FIELDS = ["description", "duration", "publishedAt", "interalId"]


def strings(*names: str) -> StructType:
    """A struct of nullable string fields, in the given order."""
    return StructType([StructField(n, StringType(), True) for n in names])


TALKS_SCHEMA = strings(*TALK_COLUMNS)
DETAILS_SCHEMA = strings(*DETAIL_COLUMNS)
IMAGES_SCHEMA = strings(*IMAGE_COLUMNS)
TAGS_SCHEMA = strings(*TAG_COLUMNS)
EDGES_SCHEMA = strings(*EDGE_COLUMNS)
CUES_SCHEMA = strings(*CUE_COLUMNS)

RESPONSES_SCHEMA = StructType(
    [
        StructField("interalId", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)
HARVESTED_SLUGS_SCHEMA = strings("slug")
REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("route", StringType(), True),
        StructField("body", StringType(), True),
    ]
)

STRING_LIST = ArrayType(StringType(), True)

RELATED_VIDEO = StructType(
    [
        StructField("title", StringType(), True),
        StructField("speaker", StringType(), True),
        StructField("duration", StringType(), True),
        StructField("url", StringType(), True),
        StructField("description", StringType(), True),
        StructField("publishedAt", StringType(), True),
        StructField("url_images", STRING_LIST, True),
    ]
)
RELATED_VIDEOS = ArrayType(RELATED_VIDEO, True)

CUE = strings("time", "text")
TRANSCRIPT = ArrayType(CUE, True)

_TALK_FIELDS = [StructField(n, StringType(), True) for n in ["_id"] + TALK_COLUMNS[1:]]

CATALOG_DOCUMENT = StructType(
    _TALK_FIELDS
    + [StructField(n, StringType(), True) for n in CATALOG_DETAIL_FIELDS]
    + [StructField("url_image", StringType(), True), StructField("tags", STRING_LIST, True)]
)

_DOCUMENT_BASE = (
    _TALK_FIELDS
    + [StructField(n, StringType(), True) for n in DOCUMENT_DETAIL_FIELDS]
    + [StructField("url_images", STRING_LIST, True), StructField("tags", STRING_LIST, True)]
)

WATCH_NEXT_DOCUMENT = StructType(_DOCUMENT_BASE + [StructField("related_videos", RELATED_VIDEOS, True)])
TRANSCRIPT_DOCUMENT = StructType(_DOCUMENT_BASE + [StructField("transcript", TRANSCRIPT, True)])
FULL_DOCUMENT = StructType(
    _DOCUMENT_BASE
    + [
        StructField("related_videos", RELATED_VIDEOS, True),
        StructField("transcript", TRANSCRIPT, True),
    ]
)

# The partial schemas the lookups declare when they read a stored collection:
# only the key, the title, the link and the one array they answer with.
WATCH_NEXT_LOOKUP = StructType(
    [
        StructField("_id", StringType(), True),
        StructField("title", StringType(), True),
        StructField("url", StringType(), True),
        StructField("related_videos", RELATED_VIDEOS, True),
    ]
)
TRANSCRIPT_LOOKUP = StructType(
    [
        StructField("_id", StringType(), True),
        StructField("title", StringType(), True),
        StructField("url", StringType(), True),
        StructField("transcript", TRANSCRIPT, True),
    ]
)
