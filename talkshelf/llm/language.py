"""Identify the language of every word, and so of every text, mixed ones included."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.tables import unit_hash
from talkshelf.llm.words import slices, text_buffers, word_windows

#: Hashed three-byte sequences that the models tell apart.
GRAMS = 1 << 16
#: Words that are labelled as one chain; longer texts are labelled stretch by stretch.
STRETCH = 2048
#: First bytes, in UTF-8, of the letters of each script.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)],
    "greek": [(0xCD, 0xCF)],
    "cyrillic": [(0xD0, 0xD4)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDD)],
    "indic": [(0xE0, 0xE0)],
    "han and kana": [(0xE3, 0xE9)],
    "hangul": [(0xEA, 0xED)],
}
_SCRIPT_BITS = np.zeros(256, np.uint8)
for _i, _ranges in enumerate(SCRIPTS.values()):
    for _low, _high in _ranges:
        _SCRIPT_BITS[_low : _high + 1] = 1 << _i
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32


def word_grams(window: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each byte of a window the number of the three-byte sequence that it ends.

    A word is preceded by two blanks. Bytes outside words get ``GRAMS``.
    """
    now = _FOLDED[window]
    before, earlier = np.full(len(now), 32, np.uint32), np.full(len(now), 32, np.uint32)
    before[1:], earlier[2:] = now[:-1], now[:-2]
    before[starts] = earlier[starts] = 32
    second = starts[ends - starts > 1] + 1
    earlier[second] = 32
    grams = ((now * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA77) ^ earlier * np.uint32(0xC2B2AE3D)) >> np.uint32(16)).astype(np.int64)
    inside = np.zeros(len(now) + 1, np.int8)
    inside[starts] = 1
    np.subtract.at(inside, ends, 1)
    grams[np.cumsum(inside[:-1], dtype=np.int8) == 0] = GRAMS
    return grams


@dataclass
class LanguageModel:
    """Scores of every gram in every language, the languages each set of scripts allows, and the scripts in use."""

    languages: list[str]
    scores: np.ndarray
    penalties: np.ndarray
    scripts: list[str]

    def word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each word in each language, and each text's first word."""
        data, bounds = text_buffers(texts)
        found, begins = [np.empty((0, len(self.languages)), np.float32)], [np.empty(0, np.int64)]
        for position, window, starts, ends in word_windows(data, bounds):
            if not len(starts):
                continue
            grams = word_grams(window, starts, ends)
            scripts = np.bitwise_or.reduceat(_SCRIPT_BITS[window], starts)
            found.append(np.stack([np.add.reduceat(scores[grams], starts) for scores in self.scores], 1) + self.penalties[scripts])
            begins.append(starts + position)
        return np.concatenate(found), np.searchsorted(np.concatenate(begins), bounds)


def best_labels(scores: np.ndarray, firsts: np.ndarray, switch_penalty: float) -> np.ndarray:
    """The most likely language of every word, if each change of language costs ``switch_penalty``.

    Viterbi search over many texts at once: step t handles word t of all
    stretches that are that long.
    """
    counts = np.diff(firsts)
    stretches = -(-counts // STRETCH)
    text = np.repeat(np.arange(len(counts)), stretches)
    part = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    begins = firsts[:-1][text] + part * STRETCH
    lengths = np.minimum(firsts[1:][text] - begins, STRETCH)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    kind = np.min_scalar_type(scores.shape[1])
    came_from = np.empty(scores.shape, kind)
    own = np.arange(scores.shape[1], dtype=kind)
    best = np.zeros((len(begins), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        at, state = begins[:n] + t, best[:n]
        top = state.argmax(1)
        switched = state[np.arange(n), top][:, None] - np.float32(switch_penalty)
        stays = state >= switched
        came_from[at] = np.where(stays, own, top[:, None].astype(kind))
        best[:n] = np.where(stays, state, switched) + scores[at]
    labels = np.empty(len(scores), kind)
    label = best.argmax(1).astype(kind)
    for t in range(len(active) - 1, -1, -1):
        at = begins[: active[t]] + t
        labels[at] = label[: active[t]]
        label[: active[t]] = came_from[at, label[: active[t]]]
    return labels


def trained(docs: DataFrame, docs_per_language: int = 2000, id_column: str = "doc_id") -> LanguageModel:
    """Learn a model from ``text`` and ``lang`` of ``docs``.

    The model is fitted on about ``docs_per_language`` whole texts of each
    language, drawn by a hash of the id; grams are counted on the executors.
    Rows without text or language are left out; without any rows the model
    knows no language.
    """
    docs = docs.where("text is not null and lang is not null")
    totals = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel([], np.empty((0, GRAMS + 1), np.float32), np.empty((256, 0), np.float32), [])
    share = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, docs_per_language / n))])
    sample = docs.where(unit_hash("language", F.col(id_column)) < share[F.col("lang")])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                total = seen.setdefault(lang, np.zeros(GRAMS + 1 + 8, np.int64))
                texts = batch.column(1).filter(pa.compute.equal(batch.column(0), lang))
                for _, window, starts, ends in word_windows(*text_buffers(texts)):
                    total[: GRAMS + 1] += np.bincount(word_grams(window, starts, ends), minlength=GRAMS + 1)
                    bits = np.bincount(_SCRIPT_BITS[window], minlength=256)
                    total[GRAMS + 1 :] += bits[1 << np.arange(8)]
        for lang, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "gram", "n"])

    found = sample.select("lang", "text").mapInArrow(counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(totals)
    table = np.zeros((len(languages), GRAMS + 1 + 8))
    table[found["lang"].map(languages.index), found["gram"]] = found["n"]
    grams, scripts = table[:, :GRAMS], table[:, GRAMS + 1 :]
    likelihood = np.log((grams + 0.1) / (grams.sum(1, keepdims=True) + 0.1 * GRAMS))
    scores = np.zeros((len(languages), GRAMS + 1), np.float32)
    scores[:, :GRAMS] = likelihood - likelihood.mean(0)
    uses = ((scripts > 0.01 * scripts.sum(1, keepdims=True)) << np.arange(8)).sum(1)
    allowed = (np.arange(256)[:, None] & uses) != 0
    penalties = np.where(allowed | ~allowed.any(1, keepdims=True), 0, -100).astype(np.float32)
    return LanguageModel(languages, scores, penalties, [name for i, name in enumerate(SCRIPTS) if (uses >> i & 1).any()])


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def letter_pattern(scripts: list[str]) -> str:
    """Regular expression, for Spark, of one letter of any of these ``SCRIPTS``."""

    def code_points(low: int, high: int) -> tuple[int, int]:
        if high < 0x80:
            return low, high
        if high < 0xE0:
            return (low & 0x1F) << 6, ((high & 0x1F) << 6) + 0x3F
        return max(0x800, (low & 0xF) << 12), min(0xD7FF, ((high & 0xF) << 12) + 0xFFF)

    bounds = [code_points(*firsts) for script in scripts for firsts in SCRIPTS[script]]
    return r"[\p{L}&&[" + "".join(rf"\x{{{low:x}}}-\x{{{high:x}}}" for low, high in bounds) + "]]"


def in_unknown_script(text: Column, model: LanguageModel) -> Column:
    """Whether most letters of a text are in ``SCRIPTS`` that no language of the model uses; false for null."""
    unknown = [script for script in SCRIPTS if script not in model.scripts]
    if not unknown:
        return F.lit(False)
    pattern = letter_pattern(unknown)
    most = 2 * F.regexp_count(text, F.lit(pattern)) > F.regexp_count(text, F.lit(r"\p{L}"))
    return F.when(text.rlike(pattern), most).otherwise(False)


def with_language(docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every document.

    The scripts of a word's letters narrow the candidate languages, its grams
    score them, and a Viterbi search labels the words. ``spans`` lists the
    stretches in one language with their first word and number of words.
    ``lang_pred`` is the language of most words (the first by name, if tied)
    and ``score`` its share of the words. A text that is null or has no
    letter is ``und`` with score 0 and no spans, and so is every text for a
    model without languages. Only the text is looked at. Columns of ``docs``
    named like the added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "spans", "_letters")
    span = "array<struct<lang: string, first_word: int, words: int>>"
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "spans": F.array().cast(span)})
    names = pa.array(model.languages)
    place = docs.columns.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, place, 1 << 23)):
            scores, firsts = model.word_scores(batch.column(place))
            labels = best_labels(scores, firsts, switch_penalty)
            counts = np.diff(firsts)
            text = np.repeat(np.arange(len(counts)), counts)
            votes = np.bincount(text * len(names) + labels.astype(np.int64), minlength=len(counts) * len(names)).reshape(-1, len(names))
            starts = np.ones(len(labels), bool)
            starts[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
            at = np.flatnonzero(starts)
            sizes = np.diff(np.append(at, len(labels)))
            fields = [names.take(pa.array(labels[at])), pa.array((at - firsts[:-1][text[at]]).astype(np.int32)), pa.array(sizes.astype(np.int32))]
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, firsts).astype(np.int32)), pa.StructArray.from_arrays(fields, ["lang", "first_word", "words"]))
            added = [names.take(pa.array(votes.argmax(1))), pa.array(votes.max(1) / np.maximum(counts, 1)), spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score", "spans"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "_letters boolean, lang_pred string, score double", f"spans {span}"])
    known = docs.withColumn("_letters", has_letter(F.col("text"))).mapInArrow(label, schema)
    return known.withColumns(
        {"lang_pred": F.when(F.col("_letters"), F.col("lang_pred")).otherwise("und"), "score": F.when(F.col("_letters"), F.col("score")).otherwise(0.0), "spans": F.when(F.col("_letters"), F.col("spans")).otherwise(F.array().cast(span))}
    ).drop("_letters")
