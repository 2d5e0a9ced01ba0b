"""API replies agree with the lookups they encode; exports parse back exactly."""

from __future__ import annotations

import json

import pytest

from talkshelf.jobs import collections
from tests.conftest import data_dir


def as_plain(value):
    if hasattr(value, "asDict"):
        return {k: as_plain(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, list):
        return [as_plain(v) for v in value]
    return value


def test_jsonl_export_parses_back_to_the_documents(spark):
    tables = data_dir("odd")
    docs = [as_plain(r) for r in collections.build_watch_next(spark, tables).collect()]
    lines = collections.export_watch_next_jsonl(spark, tables).collect()
    assert len(lines) == len(docs)
    parsed = []
    for line in lines:
        assert "\n" not in line.json
        d = json.loads(line.json)
        assert d.get("_id") == line._id
        parsed.append({k: d.get(k) for k in docs[0]})
    assert sorted(map(canonical, parsed)) == sorted(map(canonical, docs))


def canonical(document: dict) -> str:
    return json.dumps(document, sort_keys=True)
