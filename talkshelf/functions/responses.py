"""Stored transcript API responses: parsing, the usability test and cue extraction.

A usable body is a JSON array whose first element has
``data.translation.paragraphs`` as a non-empty array; each paragraph holds
``cues`` of ``{time, text}``. Anything else (``[]``, ``[{}]``, null data or
translation, an ``errors`` list, no paragraphs, HTML, cut-off JSON) carries
no transcript. The body is parsed once into a typed column and every test
reads fields of that column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talkshelf.functions.json_text import is_json, plain_number

RESPONSE_ELEMENT = (
    "data struct<translation:struct<"
    "paragraphs:array<struct<cues:array<struct<time:string,text:string>>>>>>"
)


def parse_response(body: Column) -> Column:
    """The first element of the body, typed; null unless the body is a valid JSON array.

    Only the first element has to have the shape of a transcript. A cue's JSON
    number lands in the string ``time``.
    """
    is_array = body.rlike(r"\A\s*\[") & is_json(body)
    return F.when(is_array, F.from_json(F.get_json_object(body, "$[0]"), RESPONSE_ELEMENT))


def paragraphs(parsed: Column) -> Column:
    """Paragraphs of the first element; null if it has none."""
    return parsed["data"]["translation"]["paragraphs"]


def is_usable(parsed: Column) -> Column:
    """True when the first element carries a non-empty paragraph array."""
    return F.coalesce(F.array_size(paragraphs(parsed)) > 0, F.lit(False))


def cues(parsed: Column) -> Column:
    """All cues of a usable body in order, paragraph boundaries dropped; null otherwise.

    Times are written in plain decimal digits: ``1e3`` in the body gives ``1000``.
    """
    paras = paragraphs(parsed)
    found = F.flatten(F.transform(paras, lambda p: F.coalesce(p["cues"], F.array().cast("array<struct<time:string,text:string>>"))))
    return F.when(is_usable(parsed), F.transform(found, lambda cue: F.struct(whole_time(cue["time"]).alias("time"), cue["text"].alias("text"))))


def whole_time(time: Column) -> Column:
    """A number's text without exponent and without zeros after the point."""
    return F.regexp_replace(plain_number(time), r"\A(-?[0-9]+)\.0+\z", "$1")
