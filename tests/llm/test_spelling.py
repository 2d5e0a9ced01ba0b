"""Spelling variants against a plain search of all one-letter edits, on rows made up for the test."""

from __future__ import annotations

import random

import pytest

from talkshelf.llm import spelling

WORDS = "word string, n long"


def edits(word: str, letters: str) -> set[str]:
    places = range(len(word))
    removed = {word[:i] + word[i + 1 :] for i in places}
    replaced = {word[:i] + x + word[i + 1 :] for i in places for x in letters}
    added = {word[:i] + x + word[i:] for i in range(len(word) + 1) for x in letters}
    return (removed | replaced | added) - {word}


def plain_forms(counts: dict[str, int]) -> dict[str, tuple]:
    letters = "".join({x for word in counts for x in word})
    near = {word: edits(word, letters) & set(counts) for word in counts}
    best = {word: min(near[word], key=lambda v: (-counts[v], v), default=None) for word in counts}
    form = {word: b if b and counts[b] >= 2 * counts[word] else None for word, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), n, len(near[word]), counts[form[word]] if form[word] else None) for word, n in counts.items()}


@pytest.mark.parametrize("shared", [64, 2])
def test_forms_equal_a_plain_search(spark, monkeypatch, shared):
    monkeypatch.setattr(spelling, "SHARED_CHUNK", shared)
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(400)} | {"aaaa", "aaaaa", "aaaaaa", "x" * 500, "x" * 499}
    counts = {word: draw.choice([1, 2, 3, 4, 8, 17, 40]) for word in sorted(words)}
    found = spelling.with_forms(spark.createDataFrame([*counts.items(), (None, 4)], WORDS))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in found.collect()} == plain_forms(counts)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Über über, ÜBER-Über", "naïve2naïve a", None, "", "漢字 don't", "x" * 300_000, "Über"]
    found = spelling.word_counts(spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")).collect()
    assert {r.word: r.n for r in found} == {"Über": 4, "über": 1, "naïve": 2, "a": 1, "don": 1, "t": 1, "x" * 300_000: 1}


def test_no_words_give_no_forms(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "text string")).count() == 0
    lone = spelling.spelling_forms(spark.createDataFrame([("alone alone alone",)], "text string")).collect()
    assert [tuple(r) for r in lone] == [("alone", None, "alone", 3, 0, None)]
