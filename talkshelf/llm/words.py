"""Words of whole text columns as 64-bit numbers.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
The functions work on Arrow string arrays, the form in which Spark hands
batches to Python, and process the bytes of a batch in windows, so memory
follows the number of words and not the length of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a bijection."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _VALUE.copy()
_FOLDED[65:91] = _VALUE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_POWERS, _INVERSES = _powers(_BASE, WINDOW), _powers(_INVERSE, WINDOW)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the bounds of its texts in them; null is empty."""
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data if data is not None else b"", np.uint8), bounds


def word_windows(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Windows of whole words: position, bytes, and the words' starts and ends in the window.

    No word lies in two windows. A window is longer than WINDOW only if one
    word is.
    """
    position, end = int(bounds[0]), int(bounds[-1])
    while position < end:
        size = WINDOW
        while True:
            stop = min(position + size, end)
            if stop == end:
                break
            spaces = np.flatnonzero(_SPACE[data[position:stop]])
            text = int(bounds[np.searchsorted(bounds, stop, "right") - 1])
            cut = max(position + int(spaces[-1]) + 1 if len(spaces) else 0, text)
            if cut > position:
                stop = cut
                break
            size *= 2
        window = data[position:stop]
        solid = ~_SPACE[window]
        edge = np.zeros(len(window) + 1, dtype=bool)
        edge[bounds[np.searchsorted(bounds, position) : np.searchsorted(bounds, stop, "right")] - position] = True
        edge[0] = edge[-1] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~solid[:-1]
        after[:-1] |= ~solid[1:]
        yield position, window, np.flatnonzero(before & solid), np.flatnonzero(after & solid) + 1
        position = stop


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word.

    The second array has one more entry, the number of all words. With
    ``fold_case`` the letters A-Z count as a-z.
    """
    data, bounds = text_buffers(texts)
    values = _FOLDED if fold_case else _VALUE
    hashes, begins = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for position, window, starts, ends in word_windows(data, bounds):
        n = len(window)
        powers, inverses = (_POWERS, _INVERSES) if n <= WINDOW else (_powers(_BASE, n), _powers(_INVERSE, n))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[window] * powers[:n], out=sums[1:])
        hashes.append(mixed((sums[ends] - sums[starts]) * inverses[starts]))
        begins.append(starts + position)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), bounds)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of ``width`` words, and the index of each text's first run.

    A text with fewer words has one run, of all its words; one without words
    has none.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    run_firsts = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(run_firsts[-1]) - run_firsts[:-1][text] + firsts[:-1][text]
    last = firsts[1:][text]
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    hashes = np.minimum(counts, width).astype(np.uint64)[text]
    for i in range(width):
        word = padded[at + i]
        if i:
            word[at + i >= last] = 0
        hashes = hashes * np.uint64(_BASE) + word
        hashes ^= hashes >> np.uint64(31)
    return mixed(hashes), run_firsts


def slices(batch: pa.RecordBatch, texts: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, in column number ``texts``."""
    _, bounds = text_buffers(batch.column(texts))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
