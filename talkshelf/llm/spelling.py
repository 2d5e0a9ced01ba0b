"""Group spelling variants: words one edit apart, found by joining chunks of one with grams of the other."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.tables import small_side, stored

#: Words that a task counts before it hands its counts on.
COUNTED_WORDS = 200_000
#: Words that may share a chunk; if more do, it is made longer.
SHARED_CHUNK = 64

_LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {i: i + 32 for i in range(65, 91)}


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs in ``text``.

    A run is as long as possible, and only A-Z are lower-cased. Null texts
    have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(_LETTERS.findall((text.as_py() or "").translate(_LOWER)))
                if len(seen) > COUNTED_WORDS:
                    yield counts()
                    seen.clear()
        yield counts()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that one inserted, deleted or replaced letter tells apart.

    ``words`` has each ``word`` once. The word ``a``, the shorter one if their
    lengths differ, is cut into two chunks. One edit leaves one of them whole,
    and it is found in ``b`` at the same place or one further on. So ``b`` gives
    its grams of a chunk's length at these places, and equal ones are joined;
    grams elsewhere could not match. The pairs found are then verified.

    If more than ``SHARED_CHUNK`` words share a chunk, the rest of these words,
    where the edit must be, is cut in two again and either half joins the
    chunk. So pairs to verify grow in step with the words, whatever prefixes
    or endings are common, and none is lost.
    """
    length = F.length("word")
    # "shift" tells how much longer a word is than the one whose chunks it is compared with.
    cut = words.select("word", F.explode(F.array(F.lit(0), F.lit(1))).alias("shift")).select("word", "shift", F.lit(0).alias("low"), (length - F.col("shift")).alias("high"))
    found = []
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
        cut = cut.select("word", "shift", F.inline(halves))
        outside = [F.substring("word", F.lit(1), F.col("low")), F.substring("word", F.col("high") + F.col("shift") + 1, length)]
        chunk = F.xxhash64(length - F.col("shift"), "low", "high", *outside)
        cut = stored(cut.withColumn("chunk", chunk), "word-chunks")
        sharing = F.count(F.when(F.col("shift") == 0, True))
        common = small_side(cut.where("high - low > 1").groupBy("chunk").agg(sharing.alias("n")).where(F.col("n") > SHARED_CHUNK).select("chunk"), "common-chunks")
        rest = cut.join(common, "chunk", "left_anti")
        own = rest.where("shift = 0").select("chunk", F.col("word").alias("a"))
        pairs = own.join(rest.select("chunk", F.col("word").alias("b"), "shift"), "chunk").where("shift = 1 or a < b")
        found.append(pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "b"))
        cut = cut.join(common, "chunk", "left_semi").select("word", "shift", "low", "high")
        if common.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()


def with_forms(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Find for each word the more frequent one that it is a variant of.

    ``words`` has each ``word`` once, with its count ``n``. The form of a word
    is the most frequent word near it (of equally frequent ones the first by
    code point), if that is at least ``ratio`` times as frequent. ``root`` is
    the last word on the way from form to form, or the word itself. Adds
    ``form``, ``root``, ``n_near`` (number of near words) and ``form_n``
    (count of the form). Counts rise on every way, so it ends, and its length
    is at most the logarithm of the highest count; each step doubles what is
    covered. Null words are left out, and an empty table stays empty.
    """
    words = stored(words.where("word is not null").select("word", "n"), "spelling-words")
    pairs = stored(near_words(words.select("word")), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(words.select(F.col("word").alias("b"), "n"), "b").groupBy(F.col("a").alias("word"))
    best = near.agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "b")).alias("best"))
    is_form = -F.col("best.n") >= F.lit(ratio) * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.b")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")
    )
    forms = stored(forms, "spelling-forms")
    ways = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = stored(ways.join(further, "root", "left"), "spelling-roots")
        ways = joined.select("word", F.coalesce("_next", "root").alias("root"))
        if joined.where("_next is not null").isEmpty():
            break
    return forms.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_forms(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Spelling variants among the words of all texts; see ``word_counts`` and ``with_forms``.

    Only words of ``min_length`` letters and ``min_count`` occurrences take part.
    """
    words = word_counts(docs).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    return with_forms(words, ratio)
