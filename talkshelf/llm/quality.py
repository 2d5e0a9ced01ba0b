"""Score the quality of texts by logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.tables import unit_hash
from talkshelf.llm.words import mixed, slices, text_buffers, word_hashes, word_windows

#: Weights of the model; n-grams are hashed to them.
WEIGHTS = 1 << 18
#: Most learners that each see a part of the training rows; their weights are averaged.
LEARNERS = 8
#: Training rows that a learner sees at least, if there are so many.
ROWS_PER_LEARNER = 2000
#: Factor on the frequencies of n-grams, so that weights stay small.
SCALE = 16.0

_KIND = np.arange(256, dtype=np.uint64)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 48, 65, 97, 97


def _shapes(texts: pa.Array, words: np.ndarray) -> np.ndarray:
    """What each word looks like: the kinds of its first, second, last but one and last bytes, and whether it repeats the word before."""
    shapes = [np.empty(0, np.uint64)]
    for _, window, starts, ends in word_windows(*text_buffers(texts)):
        kinds = _KIND[window]
        shape = kinds[starts]
        for at in (np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1):
            shape = shape * np.uint64(256) + kinds[at]
        shapes.append(shape)
    found = np.concatenate(shapes)
    found[1:] += (words[1:] == words[:-1]).astype(np.uint64) << np.uint64(40)
    return found


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all n-grams, three for every word, and each text's first.

    They stand for the word, for the word and the one before, and for the
    shapes of both; case and punctuation count.
    """
    words, firsts = word_hashes(texts)
    shapes = _shapes(texts, words)
    begins = firsts[:-1][np.diff(firsts) > 0]
    before, shape_before = np.roll(words, 1), np.roll(shapes, 1)
    before[begins] = shape_before[begins] = 1
    shapes[begins] &= np.uint64((1 << 40) - 1)
    grams = [words, mixed(words * np.uint64(3) + before), mixed(shapes * np.uint64(0x9E3779B97F4A7C15) + shape_before)]
    return (np.stack(grams, 1).ravel() >> np.uint64(46)).astype(np.int64), firsts * len(grams)


def learned(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[float], passes: int, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> np.ndarray:
    """Weights and, last, the intercept after follow-the-regularised-leader updates.

    Each example is the numbers of its features and their values. ``z`` and
    ``n`` sum gradients and their squares per weight; a weight is not zero
    only where its ``z`` exceeds ``l1``.
    """
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) > l1, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(passes):
        for (at, values), label in zip(examples, labels):
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(slice(None))


@dataclass
class QualityModel:
    """Weights of the hashed n-grams, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text: a sparse dot product of weights and frequencies."""
        features, firsts = text_features(texts)
        counts = np.diff(firsts)
        sums = np.zeros(len(counts))
        if len(features):
            full = counts > 0
            sums[full] = np.add.reduceat(self.weights[features], firsts[:-1][full])
        return 1 / (1 + np.exp(-np.clip(self.intercept + SCALE * sums / np.maximum(counts, 1), -30, 30)))


def trained(docs: DataFrame, max_docs: int = 16_000, passes: int = 3, id_column: str = "doc_id") -> QualityModel:
    """Fit a model on ``text`` and ``label`` (0 or 1) of ``docs``.

    At most about ``max_docs`` rows are used, drawn by a hash of the id.
    They are dealt to up to ``LEARNERS`` tasks, whose weights are averaged. Rows
    without text or label are left out; without any rows every score is 0.5.
    """
    docs = docs.where("text is not null and label is not null")
    total = docs.count()
    if not total:
        return QualityModel(np.zeros(WEIGHTS, np.float32), 0.0)
    drawn = unit_hash("quality", F.col(id_column))
    learners = max(1, min(LEARNERS, min(total, max_docs) // ROWS_PER_LEARNER))
    part = F.floor(unit_hash("learner", F.col(id_column)) * learners)
    sample = docs.where(drawn < max_docs / total).select(part.alias("part"), F.col(id_column).alias("id"), "text", F.col("label").cast("double").alias("label"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort(mixed(rows["id"].map(hash).to_numpy().astype(np.uint64)), kind="stable")]
        examples = []
        for text in rows["text"]:
            features, _ = text_features(pa.array([text]))
            at, counts = np.unique(features, return_counts=True)
            examples.append((np.append(at, WEIGHTS), np.append(SCALE * counts / max(1, len(features)), 1.0)))
        weights = learned(examples, rows["label"].tolist(), passes)
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": used, "weight": weights[used], "part": rows["part"].iloc[0]})

    fitted = sample.groupBy("part").applyInPandas(fit, "feature long, weight double, part long")
    found = fitted.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow().to_pandas()
    weights = np.zeros(WEIGHTS + 1)
    weights[found["feature"]] = found["weight"] / learners
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def with_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 from ``threshold`` up.

    Only the text is looked at, and all of it. Null and empty texts get the
    score of the intercept. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    place = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, place)):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(place)))], [*batch.schema.names, "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "score double"])
    return docs.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
