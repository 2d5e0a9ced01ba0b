"""Checks and conversions on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(text: Column) -> Column:
    """Whether the text is one valid JSON value and nothing else; false for null.

    Alone in an array the text must be its one element, and followed by
    another element it must still be one; so cut-off text, several values and
    text after the value all fail. Spark's parser also takes texts in single
    quotes and raw control characters inside texts, which JSON does not.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed & has_plain_strings(text), F.lit(False))


def has_plain_strings(text: Column) -> Column:
    """Whether all strings of JSON-like text are in double quotes and free of control characters.

    Escaped characters go first, then all proper strings; no quote may be
    left. Only texts with a single quote or a control character are searched.
    """
    unescaped = F.regexp_replace(text, r"(?s)\\.", "")
    outside = F.regexp_replace(unescaped, r'"[^"\x00-\x1F]*"', "")
    return F.when(text.rlike(r"['\x00-\x1F]"), ~outside.rlike("[\"']")).otherwise(True)


def plain_number(text: Column) -> Column:
    """JSON text with a number in exponent notation written out: ``1.0E7`` gives ``10000000``.

    Such a number is a double; it keeps its shortest digits, and no double has
    over 340 places after the point. Other text is unchanged.
    """
    written = F.format_string("%.340f", text.try_cast("double"))
    return F.when(text.rlike(r"\A-?[0-9.]+[Ee][+-]?[0-9]+\z"), F.regexp_replace(written, r"\.?0+\z", "")).otherwise(text)
