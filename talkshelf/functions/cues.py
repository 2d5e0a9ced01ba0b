"""Cue times: plain-integer tests, time ordering keys and mm:ss time codes.

A cue time is meant to be whole milliseconds, stored as text. Only a text of
one or more ASCII digits counts; ``''``, ``'12.0'``, ``'3:05'`` or ``' 5'``
do not, and such cues get no time code and no place in time order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor at the very ends; "$" would also match before a final newline.
PLAIN_INTEGER = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_integer(time: Column | str) -> Column:
    """True when the text is one or more ASCII digits; false for null.

    Removing every digit must leave nothing: a character test that needs no
    regular expression per row.
    """
    t = _col(time)
    return F.coalesce((F.length(t) > 0) & (F.translate(t, "0123456789", "") == ""), F.lit(False))


def time_order_key(time: Column | str) -> Column:
    """A struct that sorts plain-integer times in numeric order, at any length.

    Digits without leading zeros compare numerically when compared first by
    length and then as text, so no cast can overflow. Other times get a null
    key and sort first; ties keep comparing on the raw text.
    """
    t = _col(time)
    digits = F.when(is_plain_integer(t), F.regexp_replace(t, r"\A0+(?=[0-9])", ""))
    return F.struct(F.length(digits).alias("n_digits"), digits.alias("digits"))


def time_bucket(time: Column | str) -> Column:
    """A text that sorts like ``time_order_key`` and is equal within each 100 seconds.

    Times that are no plain integers share the empty text, which sorts first.
    """
    key = time_order_key(time)
    start = F.substring(key["digits"], F.lit(1), F.greatest(key["n_digits"] - 5, F.lit(0)))
    return F.coalesce(F.concat(F.lpad(key["n_digits"].cast("string"), 10, "0"), start), F.lit(""))


def _mm_ss(minutes: Column, seconds: Column) -> Column:
    """``minutes:seconds`` of two texts, each padded to at least two digits."""
    padded = F.when(F.length(minutes) < 2, F.concat(F.lit("0"), minutes)).otherwise(minutes)
    return F.concat(padded, F.lit(":"), F.lpad(seconds, 2, "0"))


def _divided(digits: Column, divisor: int) -> tuple[Column, Column]:
    """Quotient, as text without leading zeros, and remainder of a whole number divided by one below 100.

    The number is a text of any length. It is divided in blocks of 15 digits
    from the left, each with the remainder of the block before.
    """
    width = 15
    blocks = F.ceil(F.length(digits) / F.lit(width)).cast("int")
    padded = F.lpad(digits, blocks * width, F.lit("0"))
    start = F.struct(F.lit("").alias("quotient"), F.lit(0).cast("bigint").alias("rest"))

    def step(state: Column, block: Column) -> Column:
        value = state["rest"] * F.lit(10**width) + F.substring(padded, block * width + 1, F.lit(width)).cast("bigint")
        quotient = F.lpad(F.call_function("div", value, F.lit(divisor)).cast("string"), width, "0")
        return F.struct(F.concat(state["quotient"], quotient).alias("quotient"), (value % divisor).alias("rest"))

    done = F.aggregate(F.sequence(F.lit(0), blocks - 1), start, step)
    return F.regexp_replace(done["quotient"], r"\A0+(?=[0-9])", ""), done["rest"]


def timecode(time: Column | str) -> Column:
    """``mm:ss`` for a plain-integer millisecond time, else null.

    Minutes are ``ms div 60000`` padded to at least two digits and do not wrap
    at 60 (6000000 gives ``100:00``); seconds are ``(ms div 1000) mod 60``.
    A time of up to 18 digits is a ``bigint``. For a longer one, which no
    number type holds, ``ms div 60000`` is the text without its last four
    digits divided by 6.
    """
    t = _col(time)
    ms = t.try_cast("bigint")
    short = _mm_ss(F.call_function("div", ms, F.lit(60000)).cast("string"), F.call_function("div", ms % 60000, F.lit(1000)).cast("string"))
    minutes, tens = _divided(F.substring(t, F.lit(1), F.length(t) - 4), 6)
    long = _mm_ss(minutes, (tens * 10 + F.substring(t, -4, 1).cast("bigint")).cast("string"))
    return F.when(is_plain_integer(t), F.when(F.length(t) <= 18, short).otherwise(long))


def _next_number(digits: Column) -> Column:
    """The whole number after one given as text of any length."""
    nines = F.length(F.regexp_extract(digits, r"9*\z", 0))
    raised = F.substring(digits, F.length(digits) - nines, F.lit(1)).cast("int") + 1
    head = F.substring(digits, F.lit(1), F.length(digits) - nines - 1)
    one_up = F.when(nines == F.length(digits), F.lit("1")).otherwise(F.concat(head, raised.cast("string")))
    return F.concat(one_up, F.repeat(F.lit("0"), nines))


def clock_time(digits: Column, after: int = 0) -> Column:
    """``HH:MM:SS.mmm`` for the moment ``after`` milliseconds past a time, with more hour digits where needed.

    ``digits`` is the time in milliseconds without leading zeros, at any
    length; ``after`` is less than an hour.
    """
    hour = 3_600_000
    ms = digits.try_cast("bigint") + after
    hours, rest = _divided(F.substring(digits, F.lit(1), F.length(digits) - 5), 36)
    late = rest * 100_000 + F.substring(digits, -5, 5).cast("bigint") + after
    short = F.length(digits) <= 18
    hours = F.when(short, F.call_function("div", ms, F.lit(hour)).cast("string")).when(late < hour, hours).otherwise(_next_number(hours))
    within = F.when(short, ms % hour).otherwise(late % hour)
    part = lambda unit, size, width: F.lpad((F.call_function("div", within, F.lit(unit)) % size).cast("string"), width, "0")
    padded = F.when(F.length(hours) < 2, F.concat(F.lit("0"), hours)).otherwise(hours)
    return F.concat(padded, F.lit(":"), part(60_000, 60, 2), F.lit(":"), part(1000, 60, 2), F.lit("."), part(1, 1000, 3))


def blank_if_null(c: Column | str) -> Column:
    """The value, or ``''`` where it is null, as the clients display it."""
    return F.coalesce(_col(c), F.lit(""))
