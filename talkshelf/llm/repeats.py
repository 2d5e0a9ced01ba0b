"""Find stretches of words that repeat periodically, with a dictionary of basic factors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from talkshelf.llm.words import mixed, slices, text_buffers, word_hashes

_RUN = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]


class Factors:
    """The factors of one length that occur again in their text.

    ``places`` has their positions in ascending order, ``names`` equal numbers
    for equal factors of the same text.
    """

    def __init__(self, length: int, places: np.ndarray, keys: np.ndarray, total: int) -> None:
        order = np.argsort(keys, kind="stable")
        keys, grouped = keys[order], places[order]
        name = np.cumsum(np.append(False, keys[1:] != keys[:-1])[: len(keys)])
        again = np.bincount(name, minlength=1)[name] > 1
        self.length, self.grouped, self.grouped_names = length, grouped[again], name[again]
        self.all = np.full(total, -1, np.int32)
        self.all[self.grouped] = self.grouped_names
        self.places = np.sort(self.grouped)
        self.names = self.all[self.places]

    def longer(self, ends: np.ndarray) -> Factors:
        """The factors of twice the length: pairs of neighbouring ones."""
        places = self.places[self.places + 2 * self.length <= ends[self.places]]
        second = self.all[places + self.length]
        places, second = places[second >= 0], second[second >= 0]
        return Factors(2 * self.length, places, self.all[places].astype(np.int64) * len(ends) + second, len(ends))

    def at(self, places: np.ndarray) -> np.ndarray:
        """Names of the factors at these positions, -1 for those that occur once."""
        found = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return np.where(self.places[found] == places, self.names[found], -1)

    def proposals(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a run may start and where its second period would.

        A run whose period is from one to two factor lengths shows as a factor
        at its start that occurs again one period later. Occurrences at most
        half a length apart form an arithmetic progression, inside which the
        text repeats with a shorter period. So of each further progression only
        two members can match: the first, and the one that has as many members
        after it as the start has in its own. Less than two lengths hold only a
        few progressions. The words before both must differ.
        """
        place, length = self.grouped, self.length
        gap = np.full(len(place), 4 * length)
        linked = self.grouped_names[1:] == self.grouped_names[:-1]
        gap[:-1][linked] = np.diff(place)[linked]
        ends = np.flatnonzero(2 * gap > length)
        last = ends[np.searchsorted(ends, np.arange(len(place)))]
        start = np.arange(len(place))
        at, found = last.copy(), []
        while len(start):
            on = gap[at] < 2 * length
            start, at = start[on], at[on] + 1
            on = place[at] - place[start] < 2 * length
            start, at = start[on], at[on]
            aligned = last[at] - (last[start] - start)
            later = aligned > at
            found += [(start, at), (start[later], aligned[later])]
            at = last[at]
        a, b = (place[np.concatenate(side)] for side in zip(*found)) if found else (place[:0], place[:0])
        fits = (b - a >= length) & (b - a < 2 * length) & ((a == 0) | (words[a - 1] != words[b - 1]))
        return a[fits], b[fits]


def periodic_runs(words: np.ndarray, firsts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, sorted by start and period.

    ``words`` has numbers for the words of several texts, ``firsts`` the index
    of each text's first word and, last, the number of all words. A run has at
    least ``least`` words and two periods, and no neighbouring word extends it.
    """
    counts = np.diff(firsts)
    ends = np.repeat(firsts[1:], counts)
    words = mixed(words + np.repeat(mixed(np.arange(1, len(counts) + 1, dtype=np.uint64)), counts))  # words of two texts always differ
    levels, starts, seconds = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    factors = Factors(1, np.arange(len(words)), words, len(words))
    while len(factors.places):
        a, b = factors.proposals(words)
        starts.append(a)
        seconds.append(b)
        levels.append(factors)
        longer = factors.longer(ends)
        del factors.all, factors.grouped, factors.grouped_names
        factors = longer
    start, second = np.concatenate(starts), np.concatenate(seconds)
    period, equal = second - start, np.zeros(len(start), np.int64)
    for factors in reversed(levels):
        name = factors.at(start + equal)
        equal[(name >= 0) & (name == factors.at(second + equal))] += factors.length
    on = (equal >= period) & (equal + period >= least)
    start, period, length = start[on], period[on], (equal + period)[on]
    order = np.lexsort((period, length, start))
    start, period, length = start[order], period[order], length[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, period, length = start[first], period[first], length[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def with_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents with a ``text``.

    ``runs`` lists the longest stretches of words that repeat with a period:
    the number of the first word, the number of words and the smallest period,
    by start and then period. A run has at least ``least`` words and at least two
    periods. ``collapsed`` is the text with the first period of each run alone,
    its words joined by single spaces; what another run repeats goes as well.

    Whole texts are searched, many short ones at once; the work grows with
    the number of words times its logarithm, whatever repeats. Null and empty
    texts have no runs and collapse to an empty text. Columns of ``docs`` with
    these names are replaced; an empty table stays empty.
    """
    docs = docs.drop("runs", "collapsed")
    place = docs.columns.index("text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, place)):
            texts = batch.column(place)
            words, firsts = word_hashes(texts)
            start, length, period = periodic_runs(words, firsts, least)
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, start + period, 1)
            np.add.at(repeated, start + length, -1)
            kept = np.cumsum(repeated[:-1]) == 0
            data, bounds = text_buffers(texts)
            collapsed = []
            for i in range(len(texts)):
                found = data[bounds[i] : bounds[i + 1]].tobytes().split()
                own = kept[firsts[i] : firsts[i + 1]]
                collapsed.append(b" ".join(found if own.all() else compress(found, own)))
            owner = np.searchsorted(firsts, start, "right") - 1
            fields = [pa.array(values) for values in (start - firsts[owner], length, period)]
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, firsts).astype(np.int32)), pa.StructArray.from_arrays(fields, [name for name, _ in _RUN]))
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, pa.array(collapsed, pa.binary()).cast(pa.string())], [*batch.schema.names, "runs", "collapsed"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "runs array<struct<start: long, length: long, period: long>>, collapsed string"])
    return docs.mapInArrow(search, schema)
