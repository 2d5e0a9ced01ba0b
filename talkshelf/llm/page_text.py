"""Extract the main text of web pages: a bidirectional LSTM labels their blocks."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.page_blocks import MARKS, Blocks, made_up_page
from talkshelf.llm.tables import unit_hash
from talkshelf.llm.words import slices, word_hashes

#: Numbers that words are hashed to.
WORDS = 1 << 12
#: Length of the vectors of element names and of words.
VECTOR = 16
#: Length of the state of each direction.
STATE = 24
#: Blocks, with padding, that are labelled at once; a longer page is labelled alone.
AT_ONCE = 1 << 15


@dataclass
class Sequences:
    """Blocks of several pages as numbers: hashed names and words of each block, and its length and links."""

    marks: np.ndarray
    mark_firsts: np.ndarray
    words: np.ndarray
    word_firsts: np.ndarray
    measures: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, pages: list[Blocks]) -> Sequences:
        texts = [text for page in pages for text in page.texts]
        marks = [own for page in pages for own in page.marks]
        hashes, word_firsts = word_hashes(pa.array(texts, pa.large_string()), fold_case=True)
        linked = np.array([share for page in pages for share in page.linked], np.float32)
        measures = np.stack([np.log1p(np.diff(word_firsts)).astype(np.float32) / 3, linked, np.ones(len(texts), np.float32)], 1)
        first = lambda counts: np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        flat = np.fromiter((m for own in marks for m in own), np.int64)
        return cls(flat, first([len(own) for own in marks]), (hashes % np.uint64(WORDS)).astype(np.int64), word_firsts, measures, first([len(page.texts) for page in pages]))


    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_firsts).astype(np.float32)[:, None]

    def of_pages(self, chosen: np.ndarray) -> tuple[Sequences, np.ndarray]:
        """The chosen pages alone, and the numbers that their blocks have here."""
        blocks, firsts = _ranges(self.firsts, chosen)
        (marks, mark_firsts), (words, word_firsts) = _ranges(self.mark_firsts, blocks), _ranges(self.word_firsts, blocks)
        return Sequences(self.marks[marks], mark_firsts, self.words[words], word_firsts, self.measures[blocks], firsts), blocks


def _ranges(firsts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of the chosen groups, of which ``firsts`` has the bounds, and the bounds of the groups among them."""
    counts = np.diff(firsts)[chosen]
    bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return np.arange(bounds[-1]) + np.repeat(firsts[chosen] - bounds[:-1], counts), bounds


def _sums(vectors: np.ndarray, numbers: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of the numbered vectors of each block; every block has some."""
    return np.add.reduceat(vectors[numbers], firsts[:-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _states(inputs: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Outputs, cells and gates of one direction for inputs of shape steps x pages x numbers."""
    gates = inputs @ w
    steps, pages, _ = gates.shape
    outputs, cells = np.zeros((2, steps + 1, pages, STATE), np.float32)
    for t in range(steps):
        gate = gates[t]
        gate += outputs[t] @ u
        gate[:, : 3 * STATE] = _sigmoid(gate[:, : 3 * STATE])
        gate[:, 3 * STATE :] = np.tanh(gate[:, 3 * STATE :])
        keep, add, show, new = np.split(gate, 4, 1)
        cells[t + 1] = keep * cells[t] + add * new
        outputs[t + 1] = show * np.tanh(cells[t + 1])
    return outputs, cells, gates


def _slopes(inputs: np.ndarray, u: np.ndarray, w: np.ndarray, states: tuple, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slopes of the inputs and of both weight matrices, from those of the outputs."""
    outputs, cells, gates = states
    on_gates = np.empty_like(gates)
    back, cell_back = np.zeros((2, *outputs.shape[1:]), np.float32)
    for t in range(len(gates) - 1, -1, -1):
        keep, add, show, new = np.split(gates[t], 4, 1)
        shown = np.tanh(cells[t + 1])
        total = slope[t] + back
        cell = cell_back + total * show * (1 - shown**2)
        parts = [cell * cells[t] * keep * (1 - keep), cell * new * add * (1 - add), total * shown * show * (1 - show), cell * add * (1 - new**2)]
        on_gates[t] = np.concatenate(parts, 1)
        back, cell_back = on_gates[t] @ u.T, cell * keep
    flat = on_gates.reshape(-1, 4 * STATE)
    return on_gates @ w.T, inputs.reshape(len(flat), -1).T @ flat, outputs[:-1].reshape(-1, STATE).T @ flat


class Labeller:
    """A two-way LSTM over the blocks of a page, with the vectors it reads."""

    def __init__(self, seed: int = 3) -> None:
        draw, size = np.random.default_rng(seed), 2 * VECTOR + 3
        normal = lambda *shape: draw.normal(size=shape).astype(np.float32)
        self.weights = {"marks": normal(MARKS, VECTOR) * 0.3, "words": normal(WORDS, VECTOR) * 0.3, "out": normal(2 * STATE + 1, 1) * 0.2}
        for way in ("on", "back"):
            self.weights[f"{way}_w"] = normal(size, 4 * STATE) / size**0.5
            self.weights[f"{way}_u"] = normal(STATE, 4 * STATE) / STATE**0.5

    def _batch(self, pages: Sequences, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block numbers of the chosen pages as steps x pages in both directions, and which of them are real."""
        counts = np.diff(pages.firsts)[chosen]
        step = np.arange(counts.max())[:, None]
        real = step < counts
        on = np.where(real, pages.firsts[chosen] + step, pages.firsts[chosen])
        return on, np.where(real, pages.firsts[chosen] + counts - 1 - step, pages.firsts[chosen]), real

    def _read(self, pages: Sequences) -> np.ndarray:
        marks, words = _sums(self.weights["marks"], pages.marks, pages.mark_firsts), _sums(self.weights["words"], pages.words, pages.word_firsts)
        return np.hstack([marks, words / pages.word_counts, pages.measures])

    def scores(self, pages: Sequences) -> np.ndarray:
        """For every block how likely it is main text, above 0 if more likely than not."""
        found = np.zeros(len(pages.measures), np.float32)
        if not len(found):
            return found
        inputs, counts, w = self._read(pages), np.diff(pages.firsts), self.weights
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        while len(order):
            chosen, order = np.split(order, [max(1, AT_ONCE // counts[order[0]])])
            on, back, real = self._batch(pages, chosen)
            for way, at, weights in (("on", on, w["out"][:STATE]), ("back", back, w["out"][STATE:-1])):
                outputs = _states(inputs[at], w[f"{way}_w"], w[f"{way}_u"])[0]
                found[at[real]] += (outputs[1:] @ weights)[..., 0][real]
        return found + w["out"][-1]

    def learn(self, pages: Sequences, labels: np.ndarray, passes: int, batch: int = 32, rate: float = 0.01, seed: int = 4) -> None:
        """Fit all weights to labelled blocks by gradient steps of adapted size (Adam)."""
        draw, w = np.random.default_rng(seed), self.weights
        first, second = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
        full = np.flatnonzero(np.diff(pages.firsts))
        total, step = passes * -(-len(full) // batch), 0
        for _ in range(passes):
            shuffled = draw.permutation(full)
            for chosen in (shuffled[i : i + batch] for i in range(0, len(shuffled), batch)):
                some, blocks = pages.of_pages(chosen)
                on, back, real = self._batch(some, np.arange(len(chosen)))
                inputs = self._read(some)
                outputs, on_inputs = np.ones((len(inputs), 2 * STATE + 1), np.float32), np.zeros_like(inputs)
                ways = [("on", on, slice(STATE)), ("back", back, slice(STATE, 2 * STATE))]
                states = {way: _states(inputs[at], w[f"{way}_w"], w[f"{way}_u"]) for way, at, _ in ways}
                for way, at, part in ways:
                    outputs[at[real], part] = states[way][0][1:][real]
                miss = ((_sigmoid(outputs @ w["out"])[:, 0] - labels[blocks]) / len(blocks))[:, None]
                slopes = {"out": outputs.T @ miss}
                for way, at, part in ways:
                    slope = np.where(real[..., None], (miss @ w["out"][part].T)[at], 0)
                    read, slopes[f"{way}_w"], slopes[f"{way}_u"] = _slopes(inputs[at], w[f"{way}_u"], w[f"{way}_w"], states[way], slope)
                    on_inputs[at[real]] += read[real]
                on_marks, on_words = on_inputs[:, :VECTOR], on_inputs[:, VECTOR : 2 * VECTOR] / some.word_counts
                for name, numbers, firsts, slope in (("marks", some.marks, some.mark_firsts, on_marks), ("words", some.words, some.word_firsts, on_words)):
                    slopes[name] = np.zeros_like(w[name])
                    np.add.at(slopes[name], numbers, np.repeat(slope, np.diff(firsts), 0))
                step += 1
                for name, slope in slopes.items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.01 * (slope**2 - second[name])
                    size = rate * (1 - step / (total + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    w[name] -= (size * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)


def sample_texts(pages: DataFrame, id_column: str, count: int = 400) -> list[str]:
    """Texts of blocks of about ``count`` pages, drawn by a hash of the id, shortened to 60 words."""
    total = pages.count()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sorted({" ".join(text.split()[:60]) for html in batch.column(0) for text in Blocks(html.as_py() or "").texts[:100]})
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["text"])

    drawn = pages.where(unit_hash("pages", F.col(id_column)) < count / max(1, total)).select("html").mapInArrow(texts, "text string")
    return sorted(row[0] for row in drawn.distinct().orderBy(F.xxhash64("text")).limit(20 * count).collect())


def trained(texts: list[str], pages: int = 3000, passes: int = 4, seed: int = 1) -> Labeller:
    """A labeller that has learned from made-up pages of many layouts with these texts.

    The layouts put the same texts in articles, menus, adverts, comments and so
    on, so the model learns to tell them by markup, length, links and the
    blocks before and after, not by what a text says.
    """
    draw = random.Random(seed)
    made = [Blocks(made_up_page(texts or ["Some words."], draw)) for _ in range(pages)]
    labeller = Labeller()
    labeller.learn(Sequences.of(made), np.array([label for page in made for label in page.labels], np.float32), passes)
    return labeller


def with_main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``: blocks joined by an empty line.

    Main text is the article with its headings, without menus, headers,
    footers, sidebars, notices, adverts, forms, comments, scripts and styles.
    Every block is labelled with all others of its page in view, and none is
    cut. Null and empty pages, and pages without main text, get an empty
    text. A column of ``pages`` with this name is replaced; an empty table stays
    empty.
    """
    pages = pages.drop("text")
    place = pages.columns.index("html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, place)):
            blocks = [Blocks(html.as_py() or "") for html in batch.column(place)]
            sequences = Sequences.of(blocks)
            main = labeller.scores(sequences) > 0
            texts = ["\n\n".join(t for t, kept in zip(page.texts, main[first:]) if kept) for page, first in zip(blocks, sequences.firsts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema), "text string"])
    return pages.mapInArrow(extract, schema)
