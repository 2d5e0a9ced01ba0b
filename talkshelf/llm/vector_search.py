"""Search nearest vectors by inner product in probed lists, giving up on candidates after part of their dimensions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.llm.tables import stored
from talkshelf.llm.vectors import matrix, usable

#: Rows on which the index is fitted.
SAMPLE = 16_000
#: Rows for which the index gets one more list.
LIST_ROWS = 1000
#: Sample rows that a list's centre is fitted on, at least; they bound the number of lists. Longer lists are split over tasks.
CENTRE_ROWS = 6
#: Candidates, and queries, that meet in one task at most, up to chance.
BLOCK = 4096
#: Dimensions that are added between two tests of a candidate.
STEP = 16
#: Allowed error of a test, as in a bound of 1 + EPSILON / sqrt(dimensions seen) on the distance ratio.
EPSILON = 2.1


@dataclass
class Index:
    """Rotation, list centres and number of lists to probe, fitted on a bounded sample.

    Vectors get one more dimension that gives all the same length ``norm``.
    Then the largest inner product is the smallest distance. ``ids`` and
    ``sample`` are rows that tell how near a query's neighbours are at least.
    """

    norm: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    ids: np.ndarray
    sample: np.ndarray

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(0, self.norm**2 - (vectors * vectors).sum(1, keepdims=True)))
        return np.hstack([vectors, missing]) @ self.rotation

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([vectors, np.zeros((len(vectors), 1))]) @ self.rotation

    def limits(self, ids: np.ndarray, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Squared distance within which each query has ``neighbours`` rows of the sample; infinite if there are too few."""
        if len(self.ids) < neighbours:
            return np.full(len(ids), np.inf)
        scores = vectors @ self.sample.T
        scores[ids[:, None] == self.ids] = -np.inf
        return (vectors * vectors).sum(1) + self.norm**2 - 2 * np.partition(scores, -neighbours, 1)[:, -neighbours]


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T)


def fitted(rows: DataFrame, count: int, neighbours: int, target_recall: float, seed: int = 5) -> Index:
    """Fit an index on at most about ``SAMPLE`` rows, drawn by a hash of the id.

    Sample rows also serve as queries: their true neighbours in the sample,
    as many as stand for ``neighbours`` of all rows, show how many lists must
    be probed for ``target_recall``. Vectors without clusters need most lists.
    Half of the misses allowed are left to the tests of candidates by part of
    their dimensions.
    The index keeps sample rows for a quarter of the table at most, so limits
    leave room for more than the true neighbours in a table of any size.
    """
    norm = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0] ** 0.5
    drawn = rows.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)) < SAMPLE).orderBy("id").limit(2 * SAMPLE).toPandas()
    vectors, random = matrix(drawn["vector"]), np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(vectors.shape[1] + 1,) * 2))[0]
    index = Index(norm, rotation, np.empty(0), 1, np.empty(0), np.empty(0))
    points = index.candidates(vectors)
    centres = points[random.choice(len(points), min(len(points), max(1, min(len(points) // CENTRE_ROWS, count // LIST_ROWS))), replace=False)]
    for _ in range(8):
        nearest = squared_distances(points, centres).argmin(1)
        centres = np.stack([points[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
    index.centres = centres
    nearest = squared_distances(points, centres).argmin(1)
    asked = random.choice(len(points), min(len(points), 256), replace=False)
    queries = index.queries(vectors[asked])
    wanted = max(1, round(neighbours * len(points) / count))
    away = squared_distances(queries, points)
    away[np.arange(len(asked)), asked] = np.inf
    true = np.argsort(away, 1)[:, :wanted]
    rank_of_list = np.argsort(np.argsort(squared_distances(queries, centres), 1), 1)
    needed = np.sort(np.take_along_axis(rank_of_list, nearest[true], 1).ravel())
    index.probes = int(needed[min(len(needed) - 1, int((1 + target_recall) / 2 * len(needed)))]) + 1
    ids, first = np.unique(drawn["id"].to_numpy(), return_index=True)
    kept = random.permutation(len(ids))[: -(-count // 4)]
    index.ids, index.sample = ids[kept], vectors[first[kept]]
    return index


def exact_scores(queries: np.ndarray, candidates: np.ndarray, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of the pairs ``q``, ``c`` of rows, the same for equal rows wherever they stand."""
    total = np.zeros(len(q))
    for a, b in zip(queries.T, candidates.T):
        total += a[q] * b[c]
    return total


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, neighbours: int) -> np.ndarray:
    """Positions of each query's highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered, "left") < neighbours]


def survivors(queries: np.ndarray, candidates: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of queries and candidates whose squared distance is within the query's limit.

    The rotation spreads every distance evenly over the dimensions, so a part
    of them estimates the whole. After each block of columns a test drops the
    candidates whose estimate is too far above the limit to be chance; the
    others go on to the next block, and the last one measures exactly.
    """
    dimensions = queries.shape[1]
    partial = squared_distances(queries[:, :STEP], candidates[:, :STEP])
    seen = min(STEP, dimensions)
    bound = lambda: limits * (seen / dimensions * (1 + EPSILON / seen**0.5) ** 2 if seen < dimensions else 1 + 1e-9)
    q, c = np.nonzero(partial <= bound()[:, None])
    partial = partial[q, c]
    while seen < dimensions:
        columns = slice(seen, seen + STEP)
        seen = min(seen + STEP, dimensions)
        if len(q) > 0.05 * len(queries) * len(candidates):
            partial += squared_distances(queries[:, columns], candidates[:, columns])[q, c]
        else:
            partial += ((queries[q, columns] - candidates[c, columns]) ** 2).sum(1)
        on = partial <= bound()[q]
        q, c, partial = q[on], c[on], partial[on]
    return q, c


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 20, target_recall: float = 0.97, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product found for each query row.

    Queries are the rows where ``is_query`` holds; candidates are all rows
    with another id. Returns ``query_id``, ``rank`` from 1, the id column and
    ``score``, computed in double precision from the original vectors; ties go
    to the smaller id. Rows with a null id or an unusable vector (null, zero,
    with null or non-finite components, or of another length than most) take
    no part. Of rows that repeat an id, the best counts. A query has fewer
    results only if there are fewer candidates; an empty table gives none.

    Every row is in the index, and all results come from its lists. The sample
    the index was fitted on only gives each query a limit. A query with too few
    results in the lists nearest to it goes on to further lists, and at last
    through all of them without a limit. A list's rows and the queries that
    probe it are dealt to blocks, each two of which meet in one task; so no task
    holds a whole list, and a list is copied only for its own queries.
    """
    both = stored(usable(vectors, id_column, vector_column, asked=F.coalesce(is_query, F.lit(False))), "search-vectors")
    rows, asked = both.drop("asked"), both.where("asked").drop("asked")
    count, queries = rows.count(), asked.count()
    schema = f"query_id long, {id_column} long, score double"
    if not count or not queries:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    index = fitted(rows, count, neighbours, target_recall)
    vector_type = rows.schema["vector"].dataType.simpleString()

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(list=squared_distances(index.candidates(matrix(frame["vector"])), index.centres).argmin(1))

    listed = stored(rows.mapInPandas(assign, f"id long, vector {vector_type}, list int"), "search-lists")

    def blocks(members: DataFrame) -> Column:
        """The number of blocks that each list's members fill; 0 for a list without any."""
        sizes = {r["list"]: -(-r["count"] // BLOCK) for r in members.groupBy("list").count().collect()}
        return F.get(F.array(*[F.lit(sizes.get(i, 0)) for i in range(len(index.centres))]), F.col("list"))

    parts = blocks(listed)
    every = lambda n: F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)))
    keys = ["list", "part", "query_part"]

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], id_column: [], "score": []})
        found = []
        vectors, ids = matrix(candidates["vector"]), candidates["id"].to_numpy()
        rotated = index.candidates(vectors)
        for i in range(0, len(queries), 512):
            part = queries.iloc[i : i + 512]
            own, own_ids = matrix(part["vector"]), part["id"].to_numpy()
            q, c = survivors(index.queries(own), rotated, part["limit"].to_numpy() * (1 + 1e-9) + 1e-12 * index.norm**2)
            on = own_ids[q] != ids[c]
            q, c = q[on], c[on]
            scores = exact_scores(own, vectors, q, c)
            kept = best(q, ids[c], scores, neighbours)
            found.append(pd.DataFrame({"query_id": own_ids[q[kept]], id_column: ids[c[kept]], "score": scores[kept]}))
        return pd.concat(found)

    def probed(asked: DataFrame, first: int, last: int, limited: bool) -> DataFrame:
        """What ``asked`` find in their nearest lists from number ``first`` to before ``last``."""

        def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in (f.iloc[i : i + 1024] for f in frames for i in range(0, len(f), 1024)):
                vectors = matrix(frame["vector"])
                limits = index.limits(frame["id"].to_numpy(), vectors, neighbours) if limited else np.inf
                lists = np.argsort(squared_distances(index.queries(vectors), index.centres), 1)[:, first:last]
                yield frame.assign(limit=limits, lists=list(lists))

        probing = asked.mapInPandas(start, f"id long, vector {vector_type}, limit double, lists array<int>")
        probing = stored(probing.withColumn("list", F.explode("lists")).drop("lists"), "search-probes")
        query_parts = blocks(probing)
        candidates = listed.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("query_part", every(query_parts))
        probing = probing.withColumn("query_part", F.pmod(F.xxhash64("id"), query_parts).cast("int")).withColumn("part", every(parts))
        return probing.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, schema)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_column))
    results = vectors.sparkSession.createDataFrame([], schema)
    for limited in (True, False):
        last = 0
        while queries and last < len(index.centres):
            first, last = last, max(index.probes, 2 * last)
            found = results.select("query_id", id_column, "score").unionByName(probed(asked, first, last, limited))
            found = found.groupBy("query_id", id_column).agg(F.max("score").alias("score")).withColumn("rank", rank)
            results = stored(found.where(F.col("rank") <= neighbours).select("query_id", "rank", id_column, "score"), "search-results")
            complete = results.where(F.col("rank") == min(neighbours, count - 1)).select(F.col("query_id").alias("id"))
            asked = stored(asked.join(complete, "id", "left_anti"), "search-queries")
            queries = asked.count()
    return results
