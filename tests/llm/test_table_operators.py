"""Operators on vectors, URLs, archives and rows against plain versions, on small rows made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from talkshelf.llm import sharding, url_filter, vector_dedup, vector_search, warc
from talkshelf.llm.components import components

VECTORS = "vec_id long, embedding array<float>, score string"


def made_up(n: int, seed: int = 0) -> list[tuple]:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(n // 8 + 1, 12))
    rows = [(i, (centres[i % len(centres)] + draw.normal(size=12) * 0.12 * (i % 3)).astype(float).tolist(), "clash") for i in range(n)]
    rows += [(n + 1, None, ""), (n + 2, [0.0] * 12, ""), (n + 3, [float("nan")] * 12, ""), (n + 4, [None] * 12, ""), (n + 5, [1.0], ""), (None, rows[0][1], "")]
    return rows + [(n + 20, rows[0][1], "")]


def usable(rows):
    good = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if i is not None and v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v)]
    return [i for i, _ in good], np.stack([v for _, v in good])


@pytest.mark.parametrize("block", [8192, 60])
def test_vector_links_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows = made_up(300)
    found = {r.vec_id: r for r in vector_dedup.with_links(spark.createDataFrame(rows, VECTORS)).collect()}
    ids, vectors = usable(rows)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = vectors @ vectors.T >= 0.95
    group = np.array(ids)
    for _ in ids:
        group = np.where(links, group, np.iinfo(np.int64).max).min(1)
    want = {i: (n - 1, g) for i, n, g in zip(ids, links.sum(1), group)}
    assert {i: (r.n_links, r.component_id) for i, r in found.items() if i in want} == want
    assert all(r.n_links == 0 and r.kept for i, r in found.items() if i not in want) and len(found) == len(rows)
    assert vector_dedup.with_links(spark.createDataFrame([], VECTORS)).count() == 0


def test_copies_of_vectors_are_sent_in_small_pieces():
    places = [np.arange(n) for n in (3, 0, 25, 1)]
    found = list(vector_dedup.pieces(places, most=10))
    assert [len(at) for at, _ in found] == [10, 10, 9]
    assert [(i, p) for at, other in found for i, p in zip(at, other)] == [(i, p) for i, row in enumerate(places) for p in row]


def test_nearest_vectors_are_the_true_ones(spark):
    rows = made_up(400, 3)
    found = vector_search.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, neighbours=7).collect()
    ids, vectors = usable(rows)
    right = total = 0
    for q in [i for i in ids if i % 20 == 0]:
        scores = vectors @ vectors[ids.index(q)]
        want = sorted((-s, i) for i, s in zip(ids, scores) if i != q)[:7]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [g[0] for g in got] == list(range(1, 8)) and [g[2] for g in got] == sorted((g[2] for g in got), reverse=True)
        right, total = right + len({g[1] for g in got} & {w[1] for w in want}), total + 7
    assert right >= 0.9 * total
    few = vector_search.nearest(spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [2.0, 1.0], "")], VECTORS), F.col("vec_id") == 0)
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in few.collect()] == [(0, 1, 1, 4.0)]
    assert vector_search.nearest(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_a_query_of_another_length_takes_no_part(spark):
    rows = [(i, [1.0, float(i)], "") for i in range(1, 6)] + [(0, [1.0, 2.0, 3.0], "")]
    found = vector_search.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0)
    assert found.count() == 0
    found = vector_search.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") < 2, neighbours=2).collect()
    assert [(r.query_id, r.vec_id) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 5), (1, 4)]


def test_nearest_vectors_come_from_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SAMPLE", 400)
    monkeypatch.setattr(vector_search, "LIST_ROWS", 60)
    rows = made_up(4000, 8)
    ids, vectors = usable(rows)
    table, fitted = spark.createDataFrame(rows, VECTORS), vector_search.fitted
    scores = vectors[::40] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(ids), 40)] = -np.inf
    true = {ids[40 * i]: {ids[k] for k in np.argsort(-s)[:20]} for i, s in enumerate(scores)}
    for probes in (None, 1):

        def changed(*args):
            index = fitted(*args)
            assert len(index.centres) > 50 and len(index.ids) < 600
            return replace(index, ids=-1 - index.ids, probes=probes or index.probes)

        monkeypatch.setattr(vector_search, "fitted", changed)
        found = vector_search.nearest(table, F.col("vec_id").isin(list(true))).toPandas().groupby("query_id").vec_id.agg(set)
        assert set(found.index) == set(true) and all(len(found[q]) == 20 and min(found[q]) >= 0 for q in true)
        assert probes or sum(len(found[q] & true[q]) for q in true) >= 0.9 * 20 * len(true)


def test_components_across_partitions(spark):
    draw = random.Random(2)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1040)] + [(None, 1), (5, 5)]
    least = {x: x for e in edges for x in e if x is not None}
    for _ in least:
        for a, b in edges:
            if a is not None:
                least[a] = least[b] = min(least[a], least[b])
    want = {x: least[x] for a, b in edges if a is not None and a != b for x in (a, b)}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 17, 1000])
def test_the_shuffle_is_a_permutation(spark, n):
    numbers = spark.range(n).select(sharding.permuted(F.col("id"), F.lit(n).cast("long"), 7)).collect()
    assert sorted(r[0] for r in numbers) == list(range(n))
    rows = spark.range(n).withColumn("shard", F.lit("clash"))
    placed = sharding.sharded(rows, ["id"], 4).toPandas()
    sizes = [len(placed[placed.shard == s]) for s in range(4)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.b", "/x", "block"), ("b", "/xy/z", "allow"), ("a.b", "/x", "allow")]
    cases = {
        "http://WWW.Example.NET/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"), "https://x.net/EN": ("x.net", "/EN", "net/", "block"),
        "http://x.net": ("x.net", "", None, "allow"), "http://a.b/xy/z#f": ("a.b", "/xy/z", "b/xy/z", "allow"), "http://a.b/xq": ("a.b", "/xq", "a.b/x", "block"),
        "no scheme.net/": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://": ("", "", None, "allow"), "http://xnet/": ("xnet", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, "http://x.net"]], "url string, rule string")
    found = url_filter.judged(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(cases) + 1 and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in found)


def test_archives_come_back_whole(spark, tmp_path):
    html = {1: "<p>é\r\n\r\nx</p>", 2: "", 3: None, 4: "<p>é\r\n\r\nx</p>", 5: "long " * 300_000, None: "alone", 7: "WARC/1.1\r\n\r\n"}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://h/{i} \n", h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_monolithic(pages.repartition(2), str(tmp_path / "whole"))
    index = warc.normalise(spark, str(tmp_path / "whole"), str(tmp_path / "records"))
    found = {r.record_id: r for r in warc.read_records(index).collect()}
    assert len(found) == len(html)
    for i, text in html.items():
        record, payload = found[f"<urn:page:{'' if i is None else i}>"], (text or "").encode()
        revisit = {1: 4, 2: 3}.get(i)
        assert (record.record_type, record.refers_to) == (("revisit", f"<urn:page:{revisit}>") if revisit else ("response", None))
        assert record.payload_bytes == len(payload) and record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert revisit or bytes(record.payload) == payload
    entry = index.where("record_id = '<urn:page:7>'").first()
    with open(entry.archive.removeprefix("file:").replace("//", "/"), "rb") as file:
        file.seek(entry.offset)
        assert gzip.decompress(file.read(entry.length)).startswith(b"WARC/1.1\r\nWARC-Type: response")
    warc.write_monolithic(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_records(warc.normalise(spark, str(tmp_path / "none"), str(tmp_path / "none2"))).count() == 0
