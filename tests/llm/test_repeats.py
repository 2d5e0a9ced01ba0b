"""Periodic runs against a plain search with every period, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from talkshelf.llm.repeats import periodic_runs, with_runs


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(draw: random.Random) -> list[int]:
    letters, n = draw.choice([1, 2, 2, 3]), draw.choice([0, 1, 2, 13, 60, 150])
    words = draw.choices(range(letters), k=n)
    part = draw.choices(range(letters), k=draw.randint(1, 1 + n // 3))
    if draw.random() < 0.6:
        words = (words[: n // 4] + part * n)[:n]
    if n and draw.random() < 0.5:
        words[draw.randrange(n)] = 9
    return words


def test_runs_equal_a_plain_search():
    draw = random.Random(1)
    for least in [2, 12] * 60:
        texts = [repetitive(draw) for _ in range(draw.randint(1, 6))]
        firsts = np.cumsum([0, *map(len, texts)])
        found = periodic_runs(np.array([w for t in texts for w in t], np.uint64), firsts, least)
        assert [*zip(*(x.tolist() for x in found))] == [(s + int(f), n, p) for t, f in zip(texts, firsts) for s, n, p in plain_runs(t, least)]


def test_runs_and_collapsed_texts_of_documents(spark):
    texts = ["a b  c " * 5 + "end", "say\tit " * 6, "x " * 40_000, "no repeats here", "é " * 11, "é " * 12, "", None, " \n"]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "n int, text string").withColumn("runs", F.lit("clash"))
    found = {r.n: ([tuple(run) for run in r.runs], r.collapsed) for r in with_runs(docs).collect()}
    assert found == {
        0: ([(0, 15, 3)], "a b c end"), 1: ([(0, 12, 2)], "say it"), 2: ([(0, 40_000, 1)], "x"), 3: ([], "no repeats here"),
        4: ([], " ".join("é" * 11)), 5: ([(0, 12, 1)], "é"), 6: ([], ""), 7: ([], ""), 8: ([], ""), 9: ([(0, 15, 3)], "a b c end"),
    }
    assert with_runs(docs.limit(0)).count() == 0
