"""Find near-duplicate texts by a set similarity join over chosen paths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.components import components, smallest_reachable
from talkshelf.llm.tables import small_side, stored
from talkshelf.llm.words import mixed, shingle_hashes, slices, word_hashes

#: Minwise tokens kept of each set.
TOKENS = 64
#: Independent trees. All of them miss a pair at a threshold of 0.8 with odds of 2 in a million after one level,
#: 1 in 1,000 after three and 8 in 1,000 after five; levels past the first occur only where large nodes share tokens.
TREES = 8
#: Sets in a node up to which all its pairs are compared.
SMALL_NODE = 200
#: Levels after which a node that is still large holds one dense group.
DEPTH = 5
#: Texts in one block of the exact comparison.
BLOCK = 512

_SEEDS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def text_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of each text in a row, and where each text's begin.

    A-Z count as a-z. A text with fewer than ``width`` words has one shingle
    of all of them; without words it has none.
    """
    hashes, firsts = shingle_hashes(*word_hashes(texts, fold_case=True), width)
    sets = [np.unique(hashes[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """For each row of ``id`` and ``text``: size and 128-bit fingerprint of its set, and its minwise tokens."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            hashes, firsts = text_sets(batch.column(1), width)
            full = np.diff(firsts) > 0
            begins = firsts[:-1][full]
            tokens = np.zeros((batch.num_rows, TOKENS), "<u4")
            prints = np.zeros((2, batch.num_rows), np.uint64)
            if len(begins):
                for i, seed in enumerate(_SEEDS):
                    tokens[full, i] = np.minimum.reduceat(hashes * seed, begins) >> np.uint64(32)
                prints[0, full] = np.add.reduceat(hashes, begins)
                prints[1, full] = np.add.reduceat(mixed(hashes), begins)
            columns = [batch.column(0), np.diff(firsts), *prints.view(np.int64), [row.tobytes() for row in tokens]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "size", "print_a", "print_b", "tokens"])

    return docs.mapInArrow(sketch, "id long, size long, print_a long, print_b long, tokens binary")


def _matrix(tokens: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(tokens), "<u4").reshape(-1, TOKENS)


def _children(nodes: np.ndarray, tokens: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows that go on from each node, and the child nodes they go to.

    A node chooses one position of the minwise tokens, and with some
    probability another, so that 1 / ``threshold`` are chosen on average. Sets
    with the same token there meet again in the child; for a pair at the
    threshold one common child is expected at every level.
    """
    rows, found = [], []
    for turn, chance in enumerate((1.0, 1 / threshold - 1)):
        drawn = mixed(nodes + np.uint64(turn + 1))
        at = np.flatnonzero((drawn >> np.uint64(40)) < chance * (1 << 24))
        position = (drawn[at] % np.uint64(TOKENS)).astype(np.int64)
        rows.append(at)
        found.append(mixed(mixed(nodes[at] ^ np.uint64(turn + 17)) + (position.astype(np.uint64) << np.uint64(32)) + tokens[at, position]))
    return np.concatenate(rows), np.concatenate(found)


def candidate_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``-``b`` that join at least all sets of ``threshold`` similarity.

    ``sets`` has ``id`` and ``tokens``, each set once. The sets walk down
    ``TREES`` random trees. Small nodes compare all their pairs by the tokens,
    with four standard deviations to spare, and report a spanning forest of
    the similar ones. Large nodes branch again. A node still large after
    ``DEPTH`` levels holds sets that agree nearly everywhere and is linked as a
    whole, so no set is ever dropped.
    """
    needed = TOKENS * threshold - 4 * (TOKENS * threshold * (1 - threshold)) ** 0.5

    def branch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, tokens = frame["id"].to_numpy(), _matrix(frame["tokens"])
            if "node" in frame:
                rows, nodes = _children(frame["node"].to_numpy().view(np.uint64), tokens, threshold)
                yield pd.DataFrame({"id": ids[rows], "node": nodes.view(np.int64)})
                continue
            for tree in range(TREES):
                rows, nodes = _children(np.full(len(ids), (tree + 1) << 32, np.uint64), tokens, threshold)
                yield pd.DataFrame({"id": ids[rows], "node": nodes.view(np.int64)})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "node": [], "tokens": []}), *frames])
        if rows.empty:
            return
        rows = rows.sort_values("node", kind="stable")
        tokens, nodes = _matrix(rows["tokens"]), rows["node"].to_numpy(np.int64)
        ids, row_ids = np.unique(rows["id"].to_numpy(np.int64), return_inverse=True)
        later = np.searchsorted(nodes, nodes, "right") - np.arange(len(nodes)) - 1
        done = np.concatenate([[0], np.cumsum(later)])
        found, start = [], 0
        while start < len(nodes):
            stop = max(start + 1, int(np.searchsorted(done, done[start] + (1 << 18), "right")) - 1)
            a = np.repeat(np.arange(start, stop), later[start:stop])
            b = a + 1 + np.arange(len(a)) - (done[a] - done[start])
            alike = (tokens[a] == tokens[b]).sum(1) >= needed
            found.append(np.stack([row_ids[a[alike]], row_ids[b[alike]]]))
            start = stop
        least = smallest_reachable(*np.concatenate(found, 1), len(ids))
        joined = np.flatnonzero(least != np.arange(len(ids)))
        yield pd.DataFrame({"a": ids[joined], "b": ids[least[joined]]})

    level = sets.select("id", "tokens").mapInPandas(branch, "id long, node long")
    links = []
    for depth in range(1, DEPTH + 1):
        level = stored(level, "chosen-paths")
        sizes = level.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first")).where("size > 1")
        level = stored(level.join(sizes, "node"), "chosen-nodes")
        small = level.where(F.col("size") <= SMALL_NODE).select("id", "node").join(sets.select("id", "tokens"), "id")
        links.append(small.repartition("node").mapInPandas(compare, "a long, b long"))
        level = level.where(F.col("size") > SMALL_NODE)
        if level.isEmpty():
            break
        if depth == DEPTH:
            links.append(level.select(F.col("id").alias("a"), F.col("first").alias("b")))
        level = level.select("id", "node").join(sets.select("id", "tokens"), "id").mapInPandas(branch, "id long, node long")
    union = links[0]
    for more in links[1:]:
        union = union.unionByName(more)
    return union


def common_counts(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """How many elements each two of the sets share, as a matrix.

    Elements of many sets are counted by a matrix product, those of few by
    listing the pairs of sets that hold them.
    """
    n = len(firsts) - 1
    owner = np.repeat(np.arange(n), np.diff(firsts))
    order = np.argsort(hashes, kind="stable")
    owner, hashes = owner[order], hashes[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(hashes)))
    common = np.zeros((n, n), np.float32)
    frequent = np.flatnonzero(sizes > max(4, n // 32))
    for i in range(0, len(frequent), 2048):
        part = frequent[i : i + 2048]
        held = np.zeros((n, len(part)), np.float32)
        rows = np.repeat(starts[part], sizes[part]) + np.arange(sizes[part].sum()) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        held[owner[rows], np.repeat(np.arange(len(part)), sizes[part])] = 1
        common += held @ held.T
    rare = sizes <= max(4, n // 32)
    for shift in range(1, int(sizes[rare].max(initial=1))):
        first = np.repeat(starts[rare], np.maximum(sizes[rare] - shift, 0))
        counts = np.maximum(sizes[rare] - shift, 0)
        first = first + np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
        pairs = np.bincount(owner[first] * n + owner[first + shift], minlength=n * n).reshape(n, n)
        common += pairs + pairs.T
    return common


def exact_links(members: DataFrame, width: int, threshold_percent: int) -> DataFrame:
    """A spanning forest ``a``-``b`` of the true links within each group.

    ``members`` has ``id``, ``text``, ``group`` and ``group_size``. Groups over
    ``BLOCK`` texts are dealt to blocks, and each two blocks meet in one task,
    so a task holds two blocks at most. All pairs that meet are compared on
    their full sets: 100 x common >= ``threshold_percent`` x union.
    """
    blocks = F.ceil(F.col("group_size") / BLOCK)
    block = F.pmod(F.xxhash64("id"), blocks)
    other = F.explode(F.when(blocks == 1, F.array(F.lit(0).cast("long"))).otherwise(F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda i: i != F.col("block"))))
    dealt = members.withColumn("block", block).withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def links(ids: list[int], texts: list[str]) -> pd.DataFrame:
        hashes, firsts = text_sets(pa.array(texts, pa.large_string()), width)
        sizes, common = np.diff(firsts), common_counts(hashes, firsts)
        linked = 100 * common.astype(np.float64) >= threshold_percent * (sizes[:, None] + sizes[None, :] - common)
        a, b = np.nonzero(np.triu(linked, 1))
        keys = np.array(ids, np.int64)
        order = np.argsort(keys, kind="stable")
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        least = smallest_reachable(place[a], place[b], len(keys))
        joined = np.flatnonzero(least != np.arange(len(keys)))
        return pd.DataFrame({"a": keys[order][joined], "b": keys[order][least[joined]]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, texts = None, [], []
        for frame in frames:
            for group, low, high, i, text in zip(*(frame[c] for c in ("group", "low", "high", "id", "text"))):
                if (group, low, high) != key:
                    if len(ids) > 1:
                        yield links(ids, texts)
                    key, ids, texts = (group, low, high), [], []
                ids.append(i)
                texts.append(text)
        if len(ids) > 1:
            yield links(ids, texts)

    keys = ["group", "low", "high"]
    return dealt.select(*keys, "id", "text").repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a long, b long")


def with_components(docs: DataFrame, width: int = 5, threshold_percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Two documents are linked if their sets' intersection is at least
    ``threshold_percent`` of the union. Adds ``n_shingles``, ``component_id``
    (the smallest id that links lead to, the own one included) and ``kept``
    (whether that is the own id); columns of ``docs`` with these names are
    replaced.

    Texts with equal sets form a class and are compared once. Chosen paths
    find groups that may hold links, and only their texts are compared in full.
    Ids are integers. Texts that are null or without words link with nothing.
    Rows with a null id are kept and link with nothing. Repeated rows stay,
    each with the same component. An empty table stays empty.
    """
    docs = docs.drop("n_shingles", "component_id", "kept")
    own = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    sketches = stored(sketched(own, width), "text-sketches")
    prints = ["size", "print_a", "print_b"]
    classes = stored(sketches.where("size > 0 and id is not null").groupBy(*prints).agg(F.min("id").alias("id"), F.first("tokens").alias("tokens")), "text-classes")
    groups = components(candidate_links(classes, threshold_percent / 100), "a", "b")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    members = small_side(groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("group"), "group_size"), "text-groups")
    links = exact_links(own.join(members, "id"), width, threshold_percent)
    same = classes.select(F.col("id").alias("class"), *prints)
    alike = sketches.where("size > 0 and id is not null").join(same, prints).select("id", "class")
    found = components(links, "a", "b").select(F.col("node").alias("class"), "component")
    merged = alike.join(found, "class", "left").select("id", F.coalesce("component", "class").alias("component"))
    ids = sketches.where("id is not null").groupBy("id").agg(F.max("size").alias("n_shingles"))
    result = ids.join(merged.groupBy("id").agg(F.min("component").alias("component_id")), "id", "left")
    result = result.withColumn("component_id", F.coalesce("component_id", "id")).withColumnRenamed("id", "_id")
    joined = docs.join(stored(result, "text-components"), F.col(id_column) == F.col("_id"), "left").drop("_id")
    return joined.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
