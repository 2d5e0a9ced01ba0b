"""The ready-made corpus jobs on whole small tables, each against a plain version of what it promises."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from talkshelf.llm import queries
from tests.conftest import data_dir
from tests.llm.test_text_operators import TOKENIZER, WORD, plain_components

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def tables(spark):
    return {name: [r.asDict() for r in spark.read.parquet(f"{data_dir(FOLDER)}/{name}.parquet").collect()] for name in ("documents", "labels", "pages", "embeddings")}


@pytest.fixture
def found(spark):
    return lambda job: getattr(queries, job)(spark, data_dir(FOLDER)).toPandas()


def id_part(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def test_source_mix(tables, found):
    mix = found("source_mix")
    words = {d["doc_id"]: len(WORD.findall(d["text"] or "")) for d in tables["documents"]}
    sums = defaultdict(int)
    for d in tables["documents"]:
        sums[d["source"]] += words[d["doc_id"]]
    sources = sorted(sums, key=lambda s: (s is None, s))
    weights, targets, free = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}, {}, set(sources)
    while True:
        level = (sum(sums.values()) - sum(targets.values())) / max(1, sum(weights[s] for s in free))
        over = {s for s in free if level * weights[s] > 3 * sums[s]}
        if not over:
            break
        targets |= {s: 3 * sums[s] for s in over}
        free -= over
    targets |= {s: level * weights[s] for s in free}
    source = {d["doc_id"]: d["source"] for d in tables["documents"]}
    assert set(mix.doc_id) == set(words) and len(mix) == len(words)
    for r in mix.itertuples():
        assert r.size == words[r.doc_id] and r.source_size == sums[source[r.doc_id]] and abs(r.target - targets[source[r.doc_id]]) < 1e-3
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
    assert abs(mix.taken.sum() / sum(words.values()) - 1) < 0.1


def test_document_languages(tables, found):
    rows = found("document_languages").set_index("doc_id")
    docs = {d["doc_id"]: d for d in tables["documents"]}
    assert set(rows.index) == set(docs) and all(r.held_out == (id_part(i, 4) == 2) for i, r in rows.iterrows()) and rows.score.between(0, 1).all()
    judged = [(r.lang_pred, docs[i]["lang"]) for i, r in rows.iterrows() if r.held_out and docs[i]["lang"] and re.search(r"[^\W\d_]", docs[i]["text"] or "")]
    assert np.mean([a == b for a, b in judged]) > 0.9


def test_document_quality(tables, found):
    rows = found("document_quality").set_index("doc_id")
    assert len(rows) == len(tables["documents"]) and all(r.held_out == (id_part(i, 5) == 0) and r.predicted == (r.score >= 0.3) for i, r in rows.iterrows())
    judged = [(rows.predicted[r["doc_id"]], r["quality"]) for r in tables["labels"] if r["doc_id"] in rows.index and r["quality"] is not None and id_part(r["doc_id"], 5) == 0]
    assert np.mean([a == b for a, b in judged]) > 0.8


def test_document_shards(tables, found):
    rows = found("document_shards").set_index("doc_id")
    texts = {d["doc_id"]: (d["text"] or "").encode() for d in tables["documents"]}
    assert set(rows.index) == set(texts) and set(rows.law) == {"rows"} and rows.grown_shard.isna().all()
    assert all((r["size"], r.text_crc32) == (len(texts[i]) + 1, zlib.crc32(texts[i])) for i, r in rows.iterrows())
    slots = [sorted(rows.slot[rows.shard == shard]) for shard in range(16)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_page_verdicts(tables, found):
    rules = sorted([("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")], key=lambda r: -len(r[0] + r[1]))
    urls = {p["page_id"]: p["url"] for p in tables["pages"]}
    for r in found("page_verdicts").itertuples():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (urls[r.page_id] or "").partition("://")[2], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
        fits = next((rule for rule in rules if ("." + host).endswith("." + rule[0]) and path.startswith(rule[1])), None)
        assert (r.host, r.path, r.rule or None, r.verdict) == (host, path, fits and fits[0] + fits[1], fits[2] if fits else "allow")


def test_archived_pages(tables, found):
    payloads = {p["page_id"]: (p["html"] or "").encode() for p in tables["pages"]}
    last = {payload: page for page, payload in sorted(payloads.items())}
    rows = found("archived_pages")
    assert sorted(rows.page_id) == sorted(payloads)
    for r in rows.itertuples():
        payload = payloads[r.page_id]
        first = last[payload] == r.page_id
        assert (r.payload_bytes, r.payload_digest, r.record_type) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if first else "revisit")
        assert np.isnan(r.refers_to) if first else r.refers_to == last[payload]


def test_page_texts(tables, found):
    rows = found("page_texts").set_index("page_id")
    for page in tables["pages"]:
        inside = re.search("<article>(.*?)</article>", page["html"] or "", re.S)
        want = re.sub(r"\W|amp|quot", "", re.sub("<[^>]*>", "", inside.group(1))) if inside else ""
        text = rows.text[page["page_id"]]
        assert re.sub(r"\W|amp|quot", "", text) == want and rows.n_chars[page["page_id"]] == len(text)


def test_document_duplicates(tables, found):
    rows = found("document_duplicates")
    want = plain_components([(d["doc_id"], d["text"]) for d in tables["documents"]], 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows.itertuples()} == want and (rows.kept == (rows.doc_id == rows.component_id)).all()


def test_vector_jobs(tables, found):
    good = {r["vec_id"]: np.array(r["embedding"], float) for r in tables["embeddings"] if r["embedding"] is not None and None not in r["embedding"] and np.isfinite(r["embedding"]).all() and any(r["embedding"])}
    ids, vectors = np.array(list(good)), np.stack(list(good.values()))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    rows = found("vector_duplicates").set_index("vec_id")
    assert len(rows) == len(tables["embeddings"]) and all(rows.n_links[i] == n - 1 for i, n in zip(ids, links.sum(1)))
    nearest, hits = found("nearest_vectors"), 0
    for query, results in nearest.groupby("query_id"):
        scores = np.where(ids == query, -np.inf, vectors @ good[query])
        assert query % 20 == 0 and results["rank"].tolist() == list(range(1, min(20, len(ids) - 1) + 1)) and np.allclose(results.score, [good[query] @ good[i] for i in results.vec_id])
        hits += len(set(results.vec_id) & set(ids[np.argsort(-scores)[:20]]))
    assert set(nearest.query_id) == {i for i in good if i % 20 == 0} and hits >= 0.9 * len(nearest)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the vocabulary files")
def test_packed_sequences(tables, found):
    from tokenizers import Tokenizer

    encoder, rows = Tokenizer.from_file(TOKENIZER), found("packed_sequences")
    pieces = rows.sort_values("start").groupby("doc_id")
    for d in tables["documents"]:
        ids = np.array([*encoder.encode(d["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces.get_group(d["doc_id"])
        assert own.length.sum() == len(ids) and (own.doc_tokens == len(ids)).all()
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own.itertuples())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
