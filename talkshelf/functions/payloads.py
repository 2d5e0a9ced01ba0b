"""Transcript fetch payloads: the GraphQL request the harvester posts per video."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def transcript_query(internal_id: Column, language: str = "en") -> Column:
    """GraphQL text asking for a video's translation: paragraphs, then cue time and text."""
    return F.format_string(
        '{ translation(videoId: "%s", language: "' + language + '") '
        "{ paragraphs { cues { time text } } } }",
        internal_id,
    )


def transcript_payload(internal_id: Column, language: str = "en") -> Column:
    """JSON text of the one-element request batch.

    ``[{"operationName": null, "variables": {}, "query": "<graphql>"}]``
    """
    request = F.struct(
        F.lit(None).cast("string").alias("operationName"),
        F.struct().alias("variables"),
        transcript_query(internal_id, language).alias("query"),
    )
    return F.to_json(F.array(request), {"ignoreNullFields": "false"})
