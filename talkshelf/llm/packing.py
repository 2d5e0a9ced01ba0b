"""Tokenize documents and pack them into sequences of fixed length with little padding."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.tables import numbered, stored

#: Pieces of equal length that one task ranks.
RANKED_PIECES = 100_000
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Token ids that a worker gathers before it hands them on.
BATCH_TOKENS = 1 << 20
#: Printable ASCII and the Latin-1 letters: unchanged by NFC, and lower-cased letter by letter.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
#: How the tokenizer's own pattern splits a lower-case plain word.
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    For a lower-casing BPE tokenizer that drops white space, a text's ids are
    those of its words in a row. Most words of a corpus occur again, so each
    is encoded once. Plain words go straight to the BPE model, any other word
    through the whole tokenizer, and so does a word that holds the string of a
    special token: that string is one id, as the tokenizer has it by default.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelt = {i: spelling(chr(i))[0][0] for i in range(0xDF, 0x100)}
        self.parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            tokens = self.tokenizer.model.tokenize(part if part.isascii() else part.translate(self.spelt))
            ids = self.parts[part] = np.array([token.id for token in tokens], "<u4").tobytes()
        return ids

    def __missing__(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and not self.special.search(word):
            ids = b"".join(map(self.part, _PARTS.findall(word.lower())))
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if len(self) + len(self.parts) > REMEMBERED_WORDS:
            self.clear()
            self.parts.clear()
        return b"".join(map(self.__getitem__, _SPACES.sub(" ", text).split(" ") if _ODD.search(text) else text.split()))


#: Characters that Python's split() takes for white space and the tokenizer does not.
_ODD = re.compile("[\x1c-\x1f]")
_SPACES = re.compile("[ \t\n\r]+")


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of this Python worker, kept from task to task."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, id_column: str = "doc_id") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    A document is its text's ids and ``end_id``; null text is empty, so every
    row gives at least one piece. Returns ``id_column``, ``start`` (ids before
    the piece), ``length``, ``ids`` (little-endian 32-bit) and ``doc_tokens``.
    Rows with the same id are separate documents. ``tokenizer`` is the path
    of the vocabulary file, which every executor must have.
    """
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_column].dataType.simpleString()
    names = [id_column, "start", "length", "ids", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).text
        for batch in batches:
            rows, held = [[] for _ in names], 0
            at: list[int] = []

            def gathered() -> pa.RecordBatch:
                keys = batch.column(0).take(pa.array(at, pa.int64()))
                kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int64()]
                return pa.RecordBatch.from_arrays([keys, *[pa.array(v, k) for v, k in zip(rows[1:], kinds)]], names)

            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    at.append(i)
                    for column, value in zip(rows[1:], (start, len(piece) // 4, piece, total)):
                        column.append(value)
                held += total
                if held >= BATCH_TOKENS:
                    yield gathered()
                    rows, held, at = [[] for _ in names], 0, []
            if at:
                yield gathered()

    return docs.select(id_column, "text").mapInArrow(cut, f"`{id_column}` {id_type}, start long, length int, ids binary, doc_tokens long")


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that fill sequences, each with the number of sequences.

    Shortest-pack-first: lengths are placed longest first, and each goes into
    the emptiest open pattern that has room. Sequences of one pattern are
    never told apart; a length that needs only some of them splits the
    pattern's count. A length without room opens new sequences. The work
    depends on the number of distinct lengths, not on the number of pieces.
    """
    open_by_room: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for room in sorted((r for r in open_by_room if r >= length), reverse=True):
            waiting = open_by_room.pop(room)
            while left and waiting:
                pattern, count = waiting.pop()
                used = min(left, count)
                open_by_room[room - length].append(([*pattern, length], used))
                if count > used:
                    waiting.append((pattern, count - used))
                left -= used
            if waiting:
                open_by_room[room].extend(waiting)
            if not left:
                break
        if left:
            open_by_room[capacity - length].append(([length], left))
    return [entry for room in sorted(open_by_room) for entry in open_by_room[room]]


def packed(pieces: DataFrame, order: list[str], capacity: int = 2048) -> DataFrame:
    """Assign every piece to a sequence: adds ``sequence_id`` and ``offset``.

    ``pieces`` has ``length`` from 1 to ``capacity``; other columns pass
    through. Only the counts by length, at most ``capacity`` numbers, reach
    the driver. There the patterns are made; pieces then find their place by
    rank among the pieces of equal length, so the table is never sorted as a
    whole and no length is gathered in one task. ``order`` should tell pieces
    apart, for equal results in every run. ``pieces`` is read twice and should
    be stored. An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    keys, firsts, offsets = [], [], []
    ranks: dict[int, int] = defaultdict(int)
    sequences = 0
    for pattern, count in packing_patterns(histogram, capacity):
        offset = 0
        for length in pattern:
            keys.append((length, ranks[length]))
            firsts.append(sequences)
            offsets.append(offset)
            ranks[length] += count
            offset += length
        sequences += count
    by_rank = sorted(range(len(keys)), key=keys.__getitem__)
    lengths, starts = np.array([keys[i] for i in by_rank], np.int64).reshape(-1, 2).T
    firsts, offsets = np.array(firsts, np.int64)[by_rank], np.array(offsets, np.int64)[by_rank]
    bounds = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.empty(len(length), np.int64)
        for n, rows in length.groupby(length).indices.items():
            at[rows] = bounds[n] + np.searchsorted(starts[bounds[n] : bounds[n + 1]], rank.to_numpy()[rows], "right") - 1
        return pd.DataFrame({"sequence_id": firsts[at] + rank.to_numpy() - starts[at], "offset": offsets[at]})

    buckets = max(64, -(-max(histogram.values(), default=0) // RANKED_PIECES))
    ranked = numbered(pieces, "_rank", order, ["length"], buckets)
    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, id_column: str = "doc_id") -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece, with its ids."""
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, id_column), "token-pieces")
    return packed(pieces, [id_column, "start"], capacity)
