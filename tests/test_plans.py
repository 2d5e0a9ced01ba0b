"""Document builds, harvest and lookup plans on the small hand-written catalog."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talkshelf.jobs import collections
from talkshelf.operators.audits import key_counts
from talkshelf.operators.dedup import first_per_slug
from talkshelf.operators.projection import find_by_id
from talkshelf.plans import documents as D
from talkshelf.sources.documents import read_documents, write_documents
from talkshelf.schemas import WATCH_NEXT_LOOKUP
from tests.conftest import data_dir
from tests.small_catalog import frames


@pytest.fixture(scope="module")
def cat(spark):
    return frames(spark)


def test_key_audit_counts(cat):
    row = key_counts(cat["talks"], "id").first()
    assert (row.n_rows, row.n_with_key) == (4, 3)


def test_catalog_repeats_a_talk_per_image(cat):
    rows = D.build_catalog(cat["talks"], cat["details"], cat["images"], cat["tags"]).collect()
    assert len(rows) == 5
    assert sorted(r.url_image for r in rows if r._id == "1") == ["i1a", "i1b"]
    assert [r for r in rows if r._id is None][0].tags is None


def test_watch_next_documents(cat):
    docs = D.build_watch_next(cat["talks"], cat["details"], cat["images"], cat["tags"], cat["edges"])
    assert docs.columns == [
        "_id", "title", "url", "description", "duration", "publishedAt", "interalId",
        "url_images", "tags", "related_videos",
    ]
    by_id = {r._id: r for r in docs.collect()}
    assert len(by_id) == 4
    one = by_id["1"]
    assert one.url_images == ["i1a", "i1b"] and one.tags == ["art", "art", "tech"]
    assert [tuple(v) for v in one.related_videos] == [
        ("Beta (edge)", "Bo", "701", "u2", "d2", "2024-02-01", ["i2"]),
        ("Gone", None, "5", None, None, None, None),
    ]
    two = by_id["2"]
    assert two.tags == [] and [tuple(v) for v in two.related_videos] == [
        ("Self", "Bo", "700", "u2", "d2", "2024-02-01", ["i2"])
    ]
    for key in ("3", None):
        r = by_id[key]
        assert r.url_images is None and r.tags is None and r.related_videos is None


def test_transcript_documents_order_cues_by_number(cat):
    docs = D.build_transcripts(cat["talks"], cat["details"], cat["images"], cat["tags"], cat["cues"])
    by_id = {r._id: r for r in docs.collect()}
    assert [c.time for c in by_id["1"].transcript] == ["900", "10000", "6000000"]
    assert by_id["1"].transcript[1].text == "two\nlines"
    assert [tuple(c) for c in by_id["2"].transcript] == [(None, None)]
    assert by_id["3"].transcript is None and by_id[None].transcript is None


def test_first_record_per_slug(cat):
    got = {tuple(r) for r in first_per_slug(cat["details"]).collect()}
    assert got == {("alpha", "1", "101", 2), ("beta", "2", "102", 1)}


def test_unique_documents_keep_one_per_id(cat):
    talks = cat["talks"].union(cat["talks"].where("id = '1'").withColumn("title", F.lit("ALPHA")))
    docs = D.unique_documents(talks, cat["details"], cat["images"], cat["tags"], edges=cat["edges"])
    rows = docs.collect()
    assert sorted((r._id or "") for r in rows) == ["", "1", "2", "3"]
    assert [r.title for r in rows if r._id == "1"] == ["ALPHA"]


def test_results_do_not_depend_on_input_partitioning(spark):
    tables = data_dir("odd")
    base = collections.build_watch_next(spark, tables)
    from talkshelf.jobs.tables import Tables

    t = Tables(spark, tables)
    one = D.build_watch_next(
        t.talks().repartition(1), t.details().repartition(3), t.images().repartition(5),
        t.tags().repartition(2), t.edges().repartition(7),
    )
    assert sorted(map(str, base.collect())) == sorted(map(str, one.collect()))


def test_lookup_reads_only_what_it_declares(spark, cat, scratch):
    docs = D.build_watch_next(cat["talks"], cat["details"], cat["images"], cat["tags"], cat["edges"])
    write_documents(docs, scratch + "/wn", unique_by=D.DOCUMENT_ORDER[:1] + ["url", "interalId"])
    stored = read_documents(spark, scratch + "/wn", WATCH_NEXT_LOOKUP)
    hit = find_by_id(stored, "1").select("_id", "related_videos")
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(_id), EqualTo(_id,1)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    # Only the key and the one array are read; the document's own title and url are not.
    assert read_schema.startswith("struct<_id:string,related_videos:array<struct<title:string,")
    assert [r._id for r in hit.collect()] == ["1"]


@pytest.mark.parametrize("job", [ collections.related_cards])
def test_results_do_not_depend_on_shuffle_partitions(spark, job):
    tables = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(str, job(spark, tables).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(str, job(spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
