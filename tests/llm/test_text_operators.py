"""Operators on texts against plain versions of themselves, on small rows made up for the test."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talkshelf.llm import language, mixing, packing, quality, text_dedup
from talkshelf.llm.tables import word_count
from talkshelf.llm.words import WINDOW, shingle_hashes, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, size string"


def made_up(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    return [" ".join(draw.choices(words, k=draw.choice([1, 3, 4, 40, 90]))) for _ in range(n)]


def test_word_hashes_tell_words_apart_at_any_place():
    texts = ["a b a", "", None, "x" * (WINDOW + 5), " b\ta ", "é\x0bA", "a" * 10, ("ab " * WINDOW)[: WINDOW + 9]]
    hashes, firsts = word_hashes(pa.array(texts))
    words = [w for t in texts for w in WORD.findall(t or "")]
    assert list(np.diff(firsts)) == [len(WORD.findall(t or "")) for t in texts]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    folded, _ = word_hashes(pa.array(["Ab É", "aB é"]), fold_case=True)
    assert folded[0] == folded[2] and folded[1] != folded[3]
    runs, run_firsts = shingle_hashes(*word_hashes(pa.array(["a b c", "a b", "", "a b c d"])), 3)
    assert list(np.diff(run_firsts)) == [1, 1, 0, 2] and runs[0] == runs[2] and runs[1] != runs[0]


def plain_components(rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("small_node", [200, 3])
def test_near_duplicates_equal_a_full_comparison(spark, monkeypatch, small_node):
    monkeypatch.setattr(text_dedup, "SMALL_NODE", small_node)
    monkeypatch.setattr(text_dedup, "BLOCK", 8)
    draw, rows = random.Random(1), []
    for text in [*made_up(2, 40), *made_up(3, 1, 5000)]:
        for _ in range(draw.choice([1, 1, 2, 12])):
            words = text.split()
            if draw.random() < 0.7:
                words[draw.randrange(len(words))] = "edited"
            rows.append((len(rows) + 5, " ".join(words), "en", "s", "clash"))
    rows += [(1, None, None, None, None), (2, "", None, None, None), (3, " \n", None, None, None), (4, rows[0][1].upper(), None, None, None)]
    found = text_dedup.with_components(spark.createDataFrame(rows, DOCS), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_near_duplicates_of_odd_tables(spark):
    assert text_dedup.with_components(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b c d e f", None, None, None), (7, "a b c d e f", None, None, None), (7, "a b c d e f", None, None, None)]
    found = text_dedup.with_components(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (7, 7, True), (7, 7, True)]


def test_mix_meets_targets(spark):
    rows = [(i, "x " * (1 + i % 50), None, ["a", "b", "c", None][i % 4 if i > 30 else 0], "clash") for i in range(2000)]
    taken = mixing.with_copies(spark.createDataFrame(rows, DOCS), word_count(F.col("text"))).toPandas()
    sums = taken.assign(taken=taken["size"] * taken.copies).groupby(taken.source.fillna("~")).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert abs(sums.target.sum() - taken["size"].sum()) < 1e-3
    assert (abs(sums.taken / sums.target - 1) < 0.05).all() and (sums.target <= 3 * sums.source_size + 1e-6).all()
    total, share = taken["size"].sum(), [5 / 13, 2 / 13, 1 / 13, 5 / 13]
    assert np.allclose(sums.target.loc[["a", "b", "c", "~"]], [total * s for s in share])
    again = mixing.mixed(spark.createDataFrame(rows[::-1], DOCS), word_count(F.col("text")))
    assert again.columns == ["doc_id", "text", "lang", "source", "size"] and again.count() == taken.copies.sum()
    assert mixing.mixed(spark.createDataFrame([], DOCS), word_count(F.col("text"))).count() == 0


def test_mix_gives_on_what_exceeds_a_small_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 990), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found == {"a": 30.0, "b": 970.0, None: 0.0}


def test_languages_of_held_out_and_mixed_texts(spark):
    draw = random.Random(4)
    sounds = {"aa": ["ka", "ro", "ti"], "bb": ["ble", "shu", "wen"], "cc": ["да", "но", "ли"]}
    text = lambda lang, n: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 20), lang, "s", "clash") for i in range(60) for lang in sounds]
    model = language.trained(spark.createDataFrame(rows, DOCS))
    mixed = text("aa", 30) + " " + text("bb", 50) + " " + text("cc", 10)
    odd = [(1, text("aa", 5), None), (2, text("cc", 5000), None), (3, mixed, None), (4, None, None), (5, "12 -- 7", None), (6, "", None)]
    found = {r.doc_id: r for r in language.with_language(spark.createDataFrame(odd, "doc_id long, text string, score string"), model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["aa", "cc", "bb", "und", "und", "und"]
    assert [tuple(s) for s in found[3].spans] == [("aa", 0, 30), ("bb", 30, 50), ("cc", 80, 10)]
    nothing = language.trained(spark.createDataFrame([], DOCS))
    assert language.with_language(spark.createDataFrame(odd, "doc_id long, text string, x string"), nothing).select("lang_pred").distinct().collect()[0][0] == "und"


def test_best_labels_equal_the_best_of_all_labelings():
    draw = np.random.default_rng(0)
    scores = draw.normal(size=(7, 2)).astype(np.float32) * 3
    ways = [[(way >> t) & 1 for t in range(7)] for way in range(128)]
    value = lambda way: sum(scores[t, x] for t, x in enumerate(way)) - 2.0 * sum(a != b for a, b in zip(way, way[1:]))
    assert language.best_labels(scores, np.array([0, 7]), 2.0).tolist() == max(ways, key=value)


def test_more_than_256_languages():
    scores = np.eye(300, dtype=np.float32)[[290, 290, 34]] * 50
    assert language.best_labels(scores, np.array([0, 2, 3]), 2.0).tolist() == [290, 290, 34]


def test_quality_of_held_out_texts(spark):
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), float(i % 3 > 0)) for i, t in enumerate(made_up(9, 600)) if len(t) > 20]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = quality.trained(docs.where("doc_id < 400"))
    found = quality.with_quality(docs.where("doc_id >= 400").withColumn("score", F.lit("clash")), model).toPandas()
    assert ((found.predicted == 1) == (found.label == 1)).mean() > 0.97 and found.score.between(0, 1).all()
    odd = quality.with_quality(spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000)], "doc_id long, text string"), model).collect()
    assert len(odd) == 3 and odd[0].score == odd[1].score
    assert quality.trained(docs.limit(0)).intercept == 0


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the vocabulary files")
def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    odd = ["<|endoftext|> a", "hello <|endoftext|> world", "a<|startoftext|>B <|ENDOFTEXT|>", "İstanbul ΣΑΣ", "don't x's ,'s a_b 12²½ ªº", "a\x1cb c\x85d", "é ́a", "日本語 テスト", "I'LL 'D ß×÷", None, "", "Word, " * 9000]
    rows = list(enumerate([*odd, *made_up(6, 60)])) + [(None, "no id"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("offset", F.lit("clash"))
    found = packing.packed_documents(docs, TOKENIZER, capacity=64).toPandas()
    encoder = Tokenizer.from_file(TOKENIZER)
    want = sorted(str([*encoder.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows if i != 3)
    single = found[found.doc_id != 3].sort_values("start").groupby("doc_id", dropna=False)
    assert sorted(str(np.frombuffer(b"".join(g.ids), "<u4").tolist()) for _, g in single) == want
    assert (found.ids.map(len) == 4 * found.length).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert sorted(found.sequence_id.unique()) == list(range(found.sequence_id.nunique()))
    assert packing.packed_documents(docs.limit(0), TOKENIZER).count() == 0
    assert zlib.crc32(found.ids.iloc[0]) >= 0


def test_packing_patterns_place_each_length():
    histogram = {2048: 5, 1500: 7, 600: 3, 548: 4, 100: 50, 1: 9}
    patterns = packing.packing_patterns(histogram, 2048)
    assert all(sum(p) <= 2048 for p, _ in patterns)
    assert {n: sum(c * p.count(n) for p, c in patterns) for n in histogram} == histogram
