"""Stages of the corpus pipeline, on small rows made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from talkshelf.llm import queries


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "да", None), (3, "12 -- 7", None), (4, None, "en"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_documents_in_scripts_of_no_labelled_language_go(spark):
    texts = ["some words", "плохо знаю", "été à Köln", "a longer text about да", "да нет or", "漢字かな", "한글", "हिन्दी", "ქართული", "αβγ", None]
    rows = [(i, text, "en" if i == 0 else "el" if text == "αβγ" else None) for i, text in enumerate(texts)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 8, 9]


def made_up_folder(spark, folder: str) -> list[tuple]:
    """Documents with columns named like those that stages add, and labels: texts in capitals are bad."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(400):
        text = " ".join(draw.choices(words, k=60)) + "."
        rows.append((i, text if i % 4 else text.upper().replace(" ", "!! "), "en", f"s{i % 3}", 60, i + 0.5, f"size {i}", f"target {i}", "kept", f"copies {i}"))
    rows += [(1000 + i, rows[i][1] + " one more", *rows[i][2:]) for i in range(1, 40, 4)] + [(2000, None, None, None, None, 1.5, None, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, size string, target string, kept string, Copies string"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return rows


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_every_stage_keeps_what_it_should_and_changes_no_column(spark, tmp_path):
    rows = {row[0]: row for row in made_up_folder(spark, str(tmp_path))}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    good = {i for i in rows if i < 400 and i % 4}
    kept = {"language": set(rows) - {2000}, "quality": good | {i for i in rows if 1000 <= i < 2000}, "near_duplicates": good}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = queries.stored(stage(spark, docs, str(tmp_path)), f"test-{name}")
        found = docs.collect()
        assert [f.name for f in docs.schema][5:] == ["score", "size", "target", "kept", "Copies"]
        assert all(tuple(r) == rows[r.doc_id] for r in found), name
        if name in kept:
            assert sorted(r.doc_id for r in found) == sorted(kept[name]), name
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).toPandas()
    assert set(packed.doc_id) == {r.doc_id for r in found} and (packed.start == 0).sum() == len(found)
