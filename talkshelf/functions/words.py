"""Words of titles, tags and cues, as searches compare them."""

from __future__ import annotations

from unicodedata import category

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A longest run of letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words(text: Column) -> Column:
    """All words of a text in order, in lower case; null has none."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def phrase_words(phrase: str) -> list[str]:
    """The words of a phrase that a caller gives."""
    in_word = lambda c: category(c)[0] in "LM" or category(c) == "Nd"
    return "".join(c if in_word(c) else " " for c in phrase.lower()).split()


def trimmed(text: Column) -> Column:
    """The text without white space at its ends: spaces, tabs, line breaks and no-break spaces."""
    return F.regexp_replace(text, r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", "")
