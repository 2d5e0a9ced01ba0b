"""Readers and writers: CSV dialects, exact round trips, JSON records, collections."""

from __future__ import annotations

import json
import os

from talkshelf.schemas import DETAILS_SCHEMA, WATCH_NEXT_DOCUMENT, WATCH_NEXT_LOOKUP
from talkshelf.sources.csv import read_csv_multiline, read_csv_plain, read_csv_quoted, write_csv
from talkshelf.sources.documents import read_documents, write_documents
from talkshelf.sources.json import read_json_lines_text, read_json_records, write_json_lines
from tests.conftest import bag


def write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_quoted_dialect_keeps_doubled_quotes(spark, scratch):
    p = write_text(os.path.join(scratch, "a.csv"), 'k,v,z\n1,"say ""hi"", ok",e\n4,"",e\n')
    rows = {r.k: r for r in read_csv_quoted(spark, p).collect()}
    assert rows["1"].v == 'say "hi", ok' and rows["1"].z == "e"
    assert rows["4"].v is None


def test_plain_dialect_uses_backslash_escape(spark, scratch):
    p = write_text(os.path.join(scratch, "b.csv"), 'k,v,z\n3,"a \\"b\\"",e\n1,"say ""hi"", ok",e\n')
    rows = {r.k: r for r in read_csv_plain(spark, p).collect()}
    assert rows["3"].v == 'a "b"'
    assert rows["1"].v != 'say "hi", ok'


def test_multiline_dialect_keeps_line_breaks(spark, scratch):
    p = write_text(os.path.join(scratch, "c.csv"), 'k,v,z\n1,"one\ntwo",e\n')
    assert [tuple(r) for r in read_csv_multiline(spark, p).collect()] == [("1", "one\ntwo", "e")]
    assert read_csv_quoted(spark, p).count() == 2


def test_csv_round_trip_is_exact_but_for_empty_strings(spark, scratch):
    # Made-up cue rows with quotes, commas, breaks, spaces and non-ASCII text.
    rows = [
        ("1", "101", "900", 'say "hi", ok'),
        ("1", "101", "10000", "two\nlines\r\nand more"),
        ("2", "102", None, None),
        ("3", "103", "", "  spaced  "),
        ("4", "104", "5", "Zoë 中文 \\ back\\slash"),
        ("5", "105", "6", '""'),
        ("6", "106", "7", "#not a comment"),
    ]
    df = spark.createDataFrame(rows, "id string, internalId string, time string, text string").repartition(3)
    write_csv(df, scratch + "/cues")
    back = read_csv_multiline(spark, scratch + "/cues")
    assert back.columns == ["id", "internalId", "time", "text"]
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert bag(back.collect()) == bag(expected)
    assert len([f for f in os.listdir(scratch + "/cues") if f.endswith(".csv")]) > 1


def test_json_records_from_arrays_spanning_lines(spark, scratch):
    # Made-up detail records, one of them with quotes, a line break and a null.
    recs = [
        {"id": "1", "slug": "a", "interalId": "101", "description": 'x "q"\ny', "duration": None},
        {"id": "2", "slug": None, "extra": 5},
    ]
    text = "[" + ",\n".join(json.dumps(r, ensure_ascii=False) for r in recs) + "]\n"
    write_text(os.path.join(scratch, "part-0.json"), text)
    rows = read_json_records(spark, scratch, DETAILS_SCHEMA).collect()
    assert len(rows) == 2 and rows[0].description == 'x "q"\ny' and rows[0].duration is None
    assert rows[1].slug is None and rows[1].interalId is None


def test_documents_round_trip_keeps_null_and_empty_arrays(spark, scratch):
    rel = [("t", None, "5", None, None, None, None)]
    rows = [
        ("1", "A", "u", None, None, None, "101", ["i"], ["x", "x"], rel),
        ("2", "B", None, None, None, None, None, [], [], []),
        ("3", None, None, None, None, None, None, None, None, None),
        (None, "N", None, None, None, None, None, None, None, None),
    ]
    names = [f.name for f in WATCH_NEXT_DOCUMENT.fields if f.name not in ("slug", "speakers")]
    from pyspark.sql.types import StructType

    schema = StructType([WATCH_NEXT_DOCUMENT[n] for n in names])
    df = spark.createDataFrame(rows, schema)
    for fmt in ("parquet", "json"):
        path = f"{scratch}/docs-{fmt}"
        write_documents(df, path, format=fmt)
        back = read_documents(spark, path, WATCH_NEXT_LOOKUP, format=fmt)
        got = {r._id: r for r in back.collect()}
        assert got["1"].related_videos[0].speaker is None and got["1"].related_videos[0].duration == "5"
        assert got["2"].related_videos == [] and got["3"].related_videos is None
        assert got[None].title == "N"


def test_unique_collection_keeps_one_document_per_key(spark, scratch):
    df = spark.createDataFrame([("1", "b"), ("1", "a"), (None, "z"), (None, "y"), ("2", None)], "_id string, title string")
    write_documents(df, scratch + "/u", unique_by=["title"])
    got = sorted((r._id or "", r.title) for r in read_documents(spark, scratch + "/u").collect())
    assert got == [("", "y"), ("1", "a"), ("2", None)]


def test_json_lines_one_document_per_line(spark, scratch):
    df = spark.createDataFrame([("1", "a\nb", ["x"]), ("2", None, None)], "_id string, t string, a array<string>")
    write_json_lines(df, scratch + "/jl")
    lines = [r.value for r in read_json_lines_text(spark, scratch + "/jl").collect()]
    assert len(lines) == 2 and all("\n" not in line for line in lines)
    parsed = {d["_id"]: d for d in map(json.loads, lines)}
    assert parsed["1"] == {"_id": "1", "t": "a\nb", "a": ["x"]} and parsed["2"].get("a") is None


def test_writers_never_replace_an_existing_path(spark, scratch):
    from pyspark.errors import AnalysisException

    df = spark.createDataFrame([("1", "a")], "id string, t string")
    write_csv(df, scratch + "/keep")
    before = sorted(os.listdir(scratch + "/keep"))
    for write in (write_csv, write_json_lines, write_documents):
        try:
            write(df.withColumnRenamed("id", "_id"), scratch + "/keep")
        except AnalysisException:
            pass
        else:
            raise AssertionError(f"{write.__name__} replaced an existing path")
    assert sorted(os.listdir(scratch + "/keep")) == before
