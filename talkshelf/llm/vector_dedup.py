"""Find all pairs of vectors above a cosine threshold by dual traversal of cover trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.components import components, smallest_reachable
from talkshelf.llm.tables import stored
from talkshelf.llm.vectors import matrix, unit, usable

#: Distances on the unit sphere within which a node covers its children, level by level.
RADII = (1.0, 0.5, 0.25, 0.125)
#: Vectors in one tree, and in one of a table so large that more trees would mean too many copies of every vector.
BLOCK, LARGE_BLOCK = 8192, 32768
#: Trees up to which they stay small.
SMALL_BLOCKS = 64
#: Rows of a distance matrix that are held at once, and numbers in it.
ROWS, NUMBERS = 1024, 1 << 23
#: Allowance for rounding when bounds are compared.
SLACK = 1e-5


def rows_at_once(width: int) -> int:
    """How many rows of a distance matrix with ``width`` columns are held at once."""
    return max(1, min(ROWS, NUMBERS // max(width, 1)))


def pieces(places: list[np.ndarray], most: int = 10_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For rows that each go to several places, the row numbers and places, at most ``most`` at a time."""
    ends = np.cumsum([len(p) for p in places])
    every = np.concatenate(places) if places else np.empty(0, np.int64)
    for start in range(0, len(every), most):
        part = np.arange(start, min(start + most, len(every)))
        yield np.searchsorted(ends, part, side="right"), every[part]


def net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the index of a centre within ``radius``; centres are points further apart than that."""
    centre_of = np.empty(len(points), np.int64)
    centres = np.empty(0, np.int64)
    least = 1 - radius * radius / 2
    start = 0
    while start < len(points):
        rows = np.arange(start, min(start + rows_at_once(len(centres)), len(points)))
        start += len(rows)
        if len(centres):
            cosines = points[rows] @ points[centres].T
            nearest = cosines.argmax(1)
            covered = cosines[np.arange(len(rows)), nearest] >= least
            centre_of[rows[covered]] = centres[nearest[covered]]
            rows = rows[~covered]
        near = points[rows] @ points[rows].T >= least
        open_, new = np.ones(len(rows), bool), []
        for i in range(len(rows)):
            if open_[i]:
                taken = open_ & near[i]
                taken[i] = True
                centre_of[rows[taken]] = rows[i]
                open_ &= ~taken
                new.append(rows[i])
        centres = np.concatenate([centres, np.array(new, np.int64)])
    return centre_of


def nested_centres(points: np.ndarray) -> np.ndarray:
    """For each point and level the centre that covers it; the centres of a level are among those of the next."""
    path = np.empty((len(points), len(RADII)), np.int64)
    nodes = np.arange(len(points))
    covering = np.arange(len(points))
    for level in range(len(RADII) - 1, -1, -1):
        parents = nodes[net(points[nodes], RADII[level])]
        covering = parents[np.searchsorted(nodes, covering)]
        path[:, level] = covering
        nodes = np.unique(parents)
    return path


class Tree:
    """A cover tree over unit vectors, rebuilt from the centres that cover each of them."""

    def __init__(self, points: np.ndarray, weights: np.ndarray, path: np.ndarray) -> None:
        """``path`` holds any labels of the covering centres; a group without its centre gets another."""
        order = np.lexsort(path.T[::-1])
        self.order, self.points, self.weights = order, points[order], weights[order]
        self.rough = self.points.astype(np.float32)
        n = len(points)
        self.starts, self.radii = [], []
        new = np.zeros(n, bool)
        new[:1] = True
        for level in path[order].T:
            new[1:] |= level[1:] != level[:-1]
            starts = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            away = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", self.points, self.points[starts[group]])))
            self.starts.append(np.append(starts, n))
            self.radii.append(np.maximum.reduceat(np.where(np.arange(n) == starts[group], 0, away), starts))
        self.starts.append(np.arange(n + 1))
        self.radii.append(np.zeros(n))

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The points that some nodes of a level cover."""
        sizes = np.diff(self.starts[level])[nodes]
        return np.repeat(self.starts[level][nodes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def children(self, level: int, node: int) -> np.ndarray:
        """The nodes of the next level below a node."""
        begin, end = self.starts[level][node : node + 2]
        return np.arange(*np.searchsorted(self.starts[level + 1], [begin, end]))


class Traversal:
    """Dual traversal of two trees: sums the weight linked to each point and links the components."""

    def __init__(self, a: Tree, b: Tree, cosine: float) -> None:
        self.a, self.b, self.cosine = a, b, cosine
        self.reach = (2 - 2 * cosine) ** 0.5
        self.linked = np.zeros(len(a.points)), np.zeros(len(b.points))
        self.edges: list[np.ndarray] = []
        level = self.first_level()
        self.visit(level, np.arange(len(a.radii[level])), np.arange(len(b.radii[level])))

    def first_level(self) -> int:
        """The coarsest level from which few pairs of nodes must be opened, judged by a sample of pairs."""
        for level in range(len(RADII)):
            sizes = [np.diff(t.starts[level]) for t in (self.a, self.b)]
            n, m = map(len, sizes)
            a, b = np.arange(0, n, -(-n // 256)), np.arange(m // 512, m, -(-m // 256))
            opened = self.near(level, a, b) & ((sizes[0][a][:, None] > 1) | (sizes[1][b] > 1))
            if opened.mean() * n * m <= n + m:
                return level
        return len(RADII) - 1

    def near(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes may hold links, by the distance of their centres and their covering radii."""
        cosines = self.a.rough[self.a.starts[level][a]] @ self.b.rough[self.b.starts[level][b]].T
        bound = np.minimum(self.reach + self.a.radii[level][a][:, None] + self.b.radii[level][b], 2)
        return cosines >= 1 - bound * bound / 2 - SLACK

    def visit(self, level: int, a: np.ndarray, b: np.ndarray) -> None:
        """Find the links between all nodes ``a`` and all nodes ``b`` of a level.

        Single points are compared at once. Pairs with a larger node are
        opened if the bounds allow links; if they allow nearly all, opening
        them one by one gains nothing, and their points are compared as well.
        """
        large_a, large_b = np.diff(self.a.starts[level])[a] > 1, np.diff(self.b.starts[level])[b] > 1
        self.compare(self.a.starts[level][a[~large_a]], self.b.starts[level][b[~large_b]])
        for left, right in ((a[large_a], b), (a[~large_a], b[large_b])):
            step = rows_at_once(len(right))
            for start in range(0, len(left) if len(right) else 0, step):
                rows = left[start : start + step]
                pairs = np.nonzero(self.near(level, rows, right))
                if len(pairs[0]) > 4 * (len(rows) + len(right)):
                    self.compare(self.a.below(level, rows), self.b.below(level, right))
                    continue
                for i, j in zip(rows[pairs[0]], right[pairs[1]]):
                    points = self.a.below(level, np.array([i])), self.b.below(level, np.array([j]))
                    if len(points[0]) * len(points[1]) <= ROWS * ROWS:
                        self.compare(*points)
                    else:
                        self.visit(level + 1, self.a.children(level, i), self.b.children(level, j))

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link points ``a`` and ``b`` by their cosines, first roughly and then in double precision."""
        step = rows_at_once(len(b))
        for start in range(0, len(a) if len(b) else 0, step):
            part = a[start : start + step]
            likely = self.a.rough[part] @ self.b.rough[b].T >= self.cosine - SLACK
            rows = np.flatnonzero(likely.any(1))
            if len(rows):
                columns = np.flatnonzero(likely[rows].any(0))
                x, y = part[rows], b[columns]
                self.link(x, y, self.a.points[x] @ self.b.points[y].T >= self.cosine)

    def link(self, a: np.ndarray, b: np.ndarray, links: np.ndarray) -> None:
        """Count links between points and keep a spanning forest of them, with the points of ``b`` numbered after ``a``'s."""
        self.linked[0][a] += links @ self.b.weights[b]
        self.linked[1][b] += self.a.weights[a] @ links
        rows, columns = np.nonzero(links)
        least = smallest_reachable(rows, len(a) + columns, len(a) + len(b))
        points = np.concatenate([a, len(self.a.points) + b])
        self.edges.append(np.stack([points, points[least]])[:, least != np.arange(len(least))])


def with_links(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine``, in double precision.

    Adds ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id that links lead to) and ``kept`` (whether that is the own id);
    columns of ``vectors`` with these names are replaced. Null and zero
    vectors, those with null or non-finite components, and those of another
    length than most link with nothing. So do rows with a null id, which are
    kept. Rows that repeat an id count as vectors of their own and share a
    component; ``n_links`` is then the largest of them.

    Equal vectors are one weighted point. Points go to the nearest of some
    centres, in blocks of about ``BLOCK``, or more in very large tables; each
    block gets a cover tree once.
    Every two blocks then meet in one task, but a point goes only where it may
    find a partner: the radius of the other cell must reach it, and it must lie
    close enough to the plane between the two cells. The result is exact.
    Vectors without any structure leave the bounds nothing to prune, and the
    work then grows with the square of their number.
    """
    vectors = vectors.drop("n_links", "component_id", "kept")
    rows = usable(vectors, id_column, vector_column)
    points = stored(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "vector-classes")
    n_points = points.count()
    block_size = min(LARGE_BLOCK, max(BLOCK, n_points // SMALL_BLOCKS))
    cells = min(1024, -(-n_points // block_size))
    sample = points.orderBy(F.xxhash64("id"), "id").limit(cells).toPandas()
    if not cells:
        return vectors.withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col(id_column).cast("long"), "kept": F.lit(True)})
    centres = unit(matrix(sample["vector"]))

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cosines = unit(matrix(frame["vector"])) @ centres.T
            yield frame.assign(cell=cosines.argmax(1), away=np.sqrt(np.maximum(0, 2 - 2 * cosines.max(1))))

    vector_type = points.schema["vector"].dataType.simpleString()
    schema = f"vector {vector_type}, id long, weight long"
    celled = stored(points.mapInPandas(nearest, f"{schema}, cell int, away double"), "vector-cells")
    extent = {r["cell"]: r for r in celled.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect()}
    blocks = np.array([-(-extent[c]["n"] // block_size) if c in extent else 0 for c in range(cells)])
    firsts = np.cumsum(blocks) - blocks
    radii = np.array([extent[c]["radius"] if c in extent else -9.0 for c in range(cells)])
    reach = (2 - 2 * cosine) ** 0.5
    gaps = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    lookup = F.array(*[F.struct(F.lit(int(f)).alias("first"), F.lit(int(max(n, 1))).alias("n")) for f, n in zip(firsts, blocks)])
    cell = F.get(lookup, F.col("cell"))
    blocked = celled.withColumn("block", (cell["first"] + F.pmod(F.xxhash64("id"), cell["n"])).cast("int"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        path = nested_centres(unit(matrix(frame["vector"])))
        return frame[["vector", "id", "weight", "block"]].assign(path=list(path))

    trees = blocked.groupBy("block").applyInPandas(build, f"{schema}, block int, path array<long>")

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f.iloc[i : i + ROWS] for f in frames for i in range(0, len(f), ROWS)):
            cosines = unit(matrix(frame["vector"])) @ centres.T
            # A partner is no nearer to this cell's centre than to its own, so the plane between them is within reach.
            beyond = cosines.max(1, keepdims=True) - cosines <= reach * gaps[cosines.argmax(1)] + SLACK
            cells_near = beyond & (np.sqrt(np.maximum(0, 2 - 2 * cosines)) <= radii + reach + SLACK)
            others = [np.flatnonzero(np.repeat(row, blocks)) for row in cells_near]
            for at, other in pieces(others):
                own = frame["block"].to_numpy()[at]
                yield frame.iloc[at].assign(low=np.minimum(own, other), high=np.maximum(own, other))

    met = stored(trees, "vector-trees").mapInPandas(meet, f"{schema}, block int, path array<long>, low int, high int")

    def traverse(frame: pd.DataFrame) -> pd.DataFrame:
        low, high = frame["low"].iloc[0], frame["high"].iloc[0]
        sides = [frame[frame["block"] == block] for block in (low, high)]
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame({"id": [], "linked": [], "to": []})
        a, b = (Tree(unit(matrix(s["vector"])), s["weight"].to_numpy(np.float64), matrix(s["path"]).astype(np.int64)) for s in sides)
        ids = [s["id"].to_numpy()[t.order] for s, t in zip(sides, (a, b))]
        found = Traversal(a, b, cosine)
        edges = np.concatenate(found.edges, 1) if found.edges else np.empty((2, 0), np.int64)
        parts = [pd.DataFrame({"id": i, "linked": n, "to": i})[n > 0] for i, n in zip(ids, found.linked[: 1 if low == high else 2])]
        both = np.concatenate(ids)
        parts.append(pd.DataFrame({"id": both[edges[0]], "linked": 0, "to": both[edges[1]]}).query("id != to"))
        return pd.concat(parts)

    found = stored(met.groupBy("low", "high").applyInPandas(traverse, "id long, linked long, to long"), "vector-links")
    groups = components(found, "id", "to").withColumnRenamed("node", "id")
    classes = points.join(found.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left").join(groups, "id", "left")
    classes = classes.select("vector", F.greatest(F.coalesce("linked", "weight") - 1, F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    by_id = rows.join(classes, "vector").groupBy(F.col("id").alias("_id")).agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    result = vectors.join(by_id, F.col(id_column) == F.col("_id"), "left").drop("_id")
    result = result.withColumns({"n_links": F.coalesce("n_links", F.lit(0)).cast("long"), "component_id": F.coalesce("component_id", F.col(id_column).cast("long"))})
    return result.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
