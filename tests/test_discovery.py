"""Ranks, further suggestions, phrases and keywords against plain versions, on rows made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from talkshelf.plans import spoken, topics

EDGES = "internalId string, related_id string"


def plain_rank(edges: list[tuple[str, str]]) -> dict[str, float]:
    talks = sorted({x for edge in edges for x in edge})
    at = {talk: i for i, talk in enumerate(talks)}
    moves = np.zeros((len(talks), len(talks)))
    for a, b in {(a, b) for a, b in edges if a != b}:
        moves[at[b], at[a]] = 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(talks))
    rank = np.linalg.solve(np.eye(len(talks)) - 0.85 * moves, np.full(len(talks), 0.15 / len(talks)))
    return dict(zip(talks, rank))


def made_up_edges(kind: str) -> list[tuple[str, str]]:
    draw = random.Random(kind)
    if kind == "hub":
        return [(str(draw.randrange(200)), "0" if draw.random() < 0.4 else str(draw.randrange(260))) for _ in range(900)]
    if kind == "chains":
        return [(f"{c}-{i}", f"{c}-{i + 1}") for c in range(3) for i in range(4 + 9 * c)] + [("loop", "loop"), ("a", "b"), ("b", "a"), ("a", "b")]
    return [("x", "x")]


def test_phrases_run_on_into_the_next_cues(spark):
    rows = [
        ("1", "900", "So THE"), ("1", "1000", " -- "), ("1", "05000", "Idea\nof"), ("1", "5000", "it, the ideas"), ("1", "99999999", "is the"), ("1", "100000000", "idea"),
        ("1", None, "the"), ("1", "3:05", "The idea!"), ("1", "", "idea"), ("2", "1", "the"), ("3", "2", "idea the-idea"), ("3", "2", "idea the-idea"), ("2", "7", None),
    ]
    cues = spark.createDataFrame(rows, "id string, time string, text string")
    found = lambda phrase: sorted((r.id, r.time, r.timecode) for r in spoken.cue_search(cues, phrase).collect())
    assert found("the idea") == [("1", "3:05", None), ("1", "900", "00:00"), ("1", "99999999", "1666:39"), ("3", "2", "00:00")]
    assert found("so the idea of it") == [("1", "900", "00:00")]
    assert found("ideas is the idea") == [("1", "5000", "00:05")]
    assert found("IDEAS") == [("1", "5000", "00:05")]
    with pytest.raises(ValueError):
        spoken.cue_search(cues, " - ")


def test_topics_ignore_case_and_outer_spaces(spark):
    tags = spark.createDataFrame([("1", "Music"), ("1", " MUSIC\u00a0"), ("2", "\tmusic\n"), ("9", "music"), ("1", " "), ("1", None), ("2", "Straße x")], "id string, tag string")
    talks = spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "id string")
    found = topics.tag_catalog(tags, talks).collect()
    assert sorted(map(tuple, found)) == [("music", "1", 2), ("music", "2", 2), ("straße x", "2", 1)]


def test_speakers_list_their_latest_talks_first(spark):
    rows = [("1", "Ann, Bo\u00a0,", "a", "u"), ("1", "Ann", "b", None), ("2", "Ann", None, "u"), ("3", " Ann,Ann", "c", "u"), (None, "Ann", "d", "u"), ("4", None, "e", "u")]
    details = [("1", "d", "5", "2020"), ("2", "d", "5", "2021"), ("2", "d", "5", "2021"), ("9", "d", "5", "2022")]
    talks = spark.createDataFrame(rows, "id string, speakers string, title string, url string")
    found = {r._id: r for r in topics.speaker_documents(talks, spark.createDataFrame(details, "id string, description string, duration string, publishedAt string")).collect()}
    assert set(found) == {"Ann", "Bo"} and found["Ann"].n_talks == 3
    assert [(t.id, t.title, t.publishedAt) for t in found["Ann"].talks] == [("2", None, "2021"), ("1", "a", "2020"), ("1", "b", "2020"), ("3", "c", None)]


@pytest.mark.parametrize("n_topics", [4, 60])
def test_suggestions_by_topic_equal_a_plain_search(spark, n_topics):
    draw = random.Random(n_topics)
    ids = [str(i) for i in range(300)]
    tags = [(i, f"t{int(n_topics * draw.random() ** 3)}") for i in ids[:290] for _ in range(draw.randrange(6))] + [("404", "t0"), ("1", "T0 ")]
    talks = [(i, None if i.endswith("7") else "title") for i in ids] + [(None, "title"), ("5", None)]
    details = [(i, f"i{i}", None if i.endswith("3") else "text") for i in ids if not i.endswith("9")] + [("2", None, None)]
    edges = [(f"i{i}",) for i in ids if draw.random() < 0.6]
    frames = [(talks, "id string, title string"), (details, "id string, interalId string, description string"), (tags, "id string, tag string"), (edges, "internalId string")]
    found = topics.fill_watch_next(*[spark.createDataFrame(rows, schema) for rows, schema in frames]).collect()

    of = {i: {tag.strip().lower() for j, tag in tags if i == j} for i in ids}
    weight = {tag: math.log(300 / sum(tag in own for own in of.values())) for tag in set().union(*of.values())}
    offered = [i for i in ids if i[-1] not in "379"]
    want = []
    for i in ids:
        if (f"i{i}",) not in edges or i.endswith("9"):
            scored = [(-round(sum(weight[t] for t in of[i] & of[j]), 6), j, len(of[i] & of[j])) for j in offered if j != i and of[i] & of[j]]
            want += [(i, at, j, n, -score) for at, (score, j, n) in enumerate(sorted(scored)[:6], 1)]
    assert [tuple(r)[:4] for r in sorted(found)] == [row[:4] for row in sorted(want)]
    assert np.allclose([r.score for r in sorted(found)], [row[4] for row in sorted(want)], atol=2e-6)


def test_only_talks_with_very_many_topics_are_compared_in_pairs(spark, monkeypatch):
    draw = random.Random(6)
    ids = [str(i) for i in range(120)]
    tags = [(i, f"t{t}") for i in ids for t in draw.sample(range(14), 13 if i in ("5", "60") else draw.randint(1, 5))]
    frames = [
        spark.createDataFrame([(i, "title") for i in ids], "id string, title string"),
        spark.createDataFrame([(i, f"i{i}", "text") for i in ids], "id string, interalId string, description string"),
        spark.createDataFrame(tags, "id string, tag string"),
        spark.createDataFrame([("i1",)], "internalId string"),
    ]
    pairs, join = [], topics.spread_join

    def counted(few, wanted, *args, **more):
        pairs.append(few.select("others").distinct().count() * wanted.select("set").distinct().count())
        return join(few, wanted, *args, **more)

    monkeypatch.setattr(topics, "spread_join", counted)
    found = sorted(map(tuple, topics.fill_watch_next(*frames).collect()))
    sets = len({frozenset(t for j, t in tags if i == j) for i in ids})
    assert sum(pairs) <= 2 * 2 * sets
    monkeypatch.setattr(topics, "MOST_GROUPED", 0)
    assert sorted(map(tuple, topics.fill_watch_next(*frames).collect())) == found


def test_words_are_counted_in_as_many_tasks_as_there_are_cues_for(spark, monkeypatch):
    cues = spark.createDataFrame([("1", str(i), "text") for i in range(100)], "id string, time string, text string")
    # Each cue says only which task counts its words.
    monkeypatch.setattr(spoken, "words", lambda text: F.array(F.spark_partition_id().cast("string")))
    monkeypatch.setattr(spoken, "CUES_PER_TASK", 10, raising=False)
    found = spoken.talk_keywords(cues, per_talk=100).collect()
    assert sum(r.n_uses for r in found) == 100
    assert len(found) > 5 and max(r.n_uses for r in found) < 40
