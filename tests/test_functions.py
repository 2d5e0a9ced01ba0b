"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talkshelf.functions.cues import is_plain_integer, time_order_key, timecode
from talkshelf.functions.payloads import transcript_payload
from talkshelf.functions.responses import cues, is_usable, parse_response


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


TIMECODES = [
    ("0", "00:00"),
    ("59999", "00:59"),
    ("61000", "01:01"),
    ("3600000", "60:00"),
    ("6000000", "100:00"),
    ("000900", "00:00"),
    ("123456789012345678", "2057613150205:45"),
    ("1234567890123456789", "20576131502057:36"),
    ("9" * 37, "1" + "6" * 32 + ":39"),
    ("9" * 38, "1" + "6" * 33 + ":39"),
    ("9" * 60, "1" + "6" * 55 + ":39"),
    ("0" * 40 + "61000", "01:01"),
    (None, None),
    ("", None),
    ("12.0", None),
    ("3:05", None),
    (" 5", None),
    ("5\n", None),
    ("-100", None),
]


def test_timecodes(spark):
    df = one_column(spark, [t for t, _ in TIMECODES], "time")
    got = dict(df.select("time", timecode("time").alias("tc")).collect())
    assert got == dict(TIMECODES)


def test_plain_integer_and_time_order(spark):
    times = ["10000", "900", "0900", None, "", "3:05", "12.0", "99999999999999999999999", "7"]
    df = one_column(spark, times, "time")
    flags = dict(df.select("time", is_plain_integer("time")).collect())
    assert flags["900"] and flags["0900"] and flags["99999999999999999999999"]
    assert not flags[None] and not flags[""] and not flags["3:05"] and not flags["12.0"]
    ordered = [r.time for r in df.orderBy(time_order_key("time"), "time").collect()]
    integers = [t for t in ordered if t and t.isdigit()]
    # 0900 and 900 are equal in time; equal times order by their text.
    assert integers == ["7", "0900", "900", "10000", "99999999999999999999999"]


# Made-up request bodies for the test only, deliberately broken ones included:
# (body, expected id, page, doc_per_page, error)
REQUESTS = [
    ('{"id":"1"}', "1", 1, 10, None),
    ('{"id":"1","page":1,"doc_per_page":1}', "1", 1, 1, None),
    ('{"id":"1","page":2,"doc_per_page":6}', "1", 2, 6, None),
    ('{"id":1,"page":0,"doc_per_page":0}', "1", 1, 10, None),
    ('{"id":"0"}', "0", 1, 10, None),
    ('{"id":" 12 "}', " 12 ", 1, 10, None),
    ('{"doc_per_page":6,"page":1,"id":"5","lang":"en"}', "5", 1, 6, None),
    ('{"id":"5","page":"3"}', "5", 3, 10, None),
    ('{"id":"5","page":"","doc_per_page":null}', "5", 1, 10, None),
    ('{"id":"5","page":false}', "5", 1, 10, None),
    ('{"id":1.50}', "1.5", 1, 10, None),
    (None, None, None, None, "missing id"),
    ("", None, None, None, "missing id"),
    ("{}", None, None, None, "missing id"),
    ('{"id":""}', None, None, None, "missing id"),
    ('{"id":0}', None, None, None, "missing id"),
    ('{"id":false}', None, None, None, "missing id"),
    ('{"id":null}', None, None, None, "missing id"),
    ("[1]", None, None, None, "missing id"),
    ('"text"', None, None, None, "missing id"),
    ('{"id":"0","page":-1}', None, None, None, "invalid"),
    ("{bad", None, None, None, "invalid"),
    ('{"id": "12"', None, None, None, "invalid"),
    ('{"id":"5","doc_per_page":1.5}', None, None, None, "invalid"),
    ('{"id":"5","page":"0"}', None, None, None, "invalid"),
    ('{"id":"5","page":"two"}', None, None, None, "invalid"),
    ('{"id":"5","page":true}', None, None, None, "invalid"),
    ('{"id":true}', None, None, None, "invalid"),
    ('{"id":["1"]}', None, None, None, "invalid"),
    ('{"id":0,"page":-1}', None, None, None, "missing id"),
    ('{"id":1e25}', "1" + "0" * 25, 1, 10, None),
    ('{"id":"it\'s"}', "it's", 1, 10, None),
    ('{"id":"5"},{"id":"6"}]', None, None, None, "invalid"),
    ('{"id":"5"}]', None, None, None, "invalid"),
    ("{'id':'5'}", None, None, None, "invalid"),
    ('{"id":"a\nb"}', None, None, None, "invalid"),
    ('{\n\t"id": "5"\n}', "5", 1, 10, None),
]


# Made-up API response bodies, for the test only.
GOOD = (
    '[{"data":{"translation":{"paragraphs":[{"cues":[{"time":900,"text":"a\\nb"},'
    '{"time":null,"text":null}]},{"cues":[]}]}}}]'
)
NO_CUES = [
    "[]",
    "[{}]",
    '[{"data":null}]',
    '[{"errors":[1]}]',
    '[{"data":{"translation":null}}]',
    '[{"data":{"translation":{"paragraphs":[]}}}]',
    "<html>",
    '[{"data":{"translation":{"paragraphs":[{"cues":[{"time":1,"text":"x"}]}]}',
    '{"data":{"translation":{"paragraphs":[{"cues":[{"time":1,"text":"x"}]}]}}}',
    None,
]


def test_response_cues(spark):
    df = one_column(spark, [GOOD] + NO_CUES, "body")
    parsed = df.select("body", parse_response(F.col("body")).alias("p"))
    rows = parsed.select("body", is_usable(F.col("p")).alias("ok"), cues(F.col("p")).alias("c")).collect()
    by_body = {r.body: r for r in rows}
    good = by_body[GOOD]
    assert good.ok and [(c.time, c.text) for c in good.c] == [("900", "a\nb"), (None, None)]
    for body in NO_CUES:
        assert not by_body[body].ok and by_body[body].c is None, body


def test_empty_paragraphs_are_usable_without_cues(spark):
    body = '[{"data":{"translation":{"paragraphs":[{"cues":[]},{"cues":null}]}}}]'
    row = one_column(spark, [body], "body").select(parse_response(F.col("body")).alias("p")).select(
        is_usable(F.col("p")).alias("ok"), cues(F.col("p")).alias("c")
    ).first()
    assert row.ok and row.c == []


def test_fetch_payload(spark):
    import json

    row = one_column(spark, ["500181"], "i").select(transcript_payload(F.col("i")).alias("p")).first()
    payload = json.loads(row.p)
    assert len(payload) == 1
    assert payload[0]["operationName"] is None and payload[0]["variables"] == {}
    query = payload[0]["query"]
    assert "".join(query.split()) == '{translation(videoId:"500181",language:"en"){paragraphs{cues{timetext}}}}'
    assert "time text" in " ".join(query.split())


def test_only_the_first_response_element_counts(spark):
    # Made-up response bodies.
    good = '{"data":{"translation":{"paragraphs":[{"cues":[{"time":1e3,"text":"a"}]}]}}}'
    rows = one_column(spark, [f"[{good}]", f'[{good},"err"]', f"[{good}] x", f"[{good}", f'["err",{good}]', f"[{good}],1]", f"[{good}]".replace('"', "'")], "body")
    found = [r[0] for r in rows.select(cues(parse_response(F.col("body")))).collect()]
    assert [x and [tuple(c) for c in x] for x in found] == [[("1000", "a")], [("1000", "a")], None, None, None, None, None]
