"""Exact top-k search by inner product with M-trees.

Inner products become distances by one more coordinate, which gives all vectors the same
length: the nearest vectors then have the highest products. The vectors are dealt to trees
around centres (a sample of ``CENTRES`` vectors); a crowded centre has several trees. A tree has a
root with a covering radius, and pages with their centre, covering radius and distance from the root.
A page's entries are stored in order of their distance from its centre.

A query visits the pages of a tree by their lower bound, the nearest first, and stops once
no page can hold a better vector than those found. Stored distances and the triangle
inequality rule out pages without computing the distance of their centre, and entries
without computing theirs. The scores of the rest are integers, computed exactly.

Each tree is built once. A query first searches the tree that it is in itself. The last of the scores
found there then rules out other trees by their root and radius; only the rest are searched. Queries
reach a tree as a stream behind its entries, so a task holds one tree at a time, however many ask it.

*Size.* A tree holds about ``TREE_ROWS`` vectors, and more only where there would be over ``MOST_TREES``
trees, whose roots every task knows.

Defined results: vectors that are NULL, empty, or hold a NULL or non-finite component take
no part; rows that share an id are vectors of their own, each a candidate for the others;
missing trailing components count as zero; ties go to the smaller id. Only the columns ``id`` and
``vector`` are looked at.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.ordered import in_order
from matchmart.sources.stage import drop_staged, stage

CENTRES = 32
TREE_ROWS, MOST_TREES = 8192, 1 << 14
PAGE_ROWS = 256
# Entries of trees by page, nearest to its centre first. A tree's root is a row with page -1.
ENTRIES = "tree int, page int, apart double, from_root double, key long, id long, vector binary"
FOUND = "key long, query_id long, id long, score long"


def scaled(vector: str, factor: int = 1024) -> Column:
    """Column expression: floor(factor * x) of every component as a long; NULL if unusable."""
    usable = (f"size({vector}) > 0 AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x)"
              f" AND abs(x) < double('infinity'))")
    return F.expr(f"IF({usable}, transform({vector}, x -> floor({factor} * double(x))), NULL)")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    rows = np.zeros((len(column), width), dtype=np.int64)
    for row, value in zip(rows, column):
        numbers = value.values.to_numpy()
        row[:len(numbers)] = numbers
    return rows


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the coordinate that gives them all the squared length ``longest``."""
    rows = rows.astype(np.float64)
    rest = np.maximum(longest - np.einsum("ij,ij->i", rows, rows), 0.0)
    return np.hstack([rows, np.sqrt(rest)[:, None]])


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - centre).sum(axis=1))


def _split(points: np.ndarray, page_rows: int) -> Iterator[np.ndarray]:
    """Halves a set of points between two far ones until each part fits a page."""
    stack = [np.arange(len(points))]
    while stack:
        own = stack.pop()
        if len(own) <= page_rows:
            yield own
            continue
        first = own[np.argmax(_distances(points[own], points[own[0]]))]
        apart = _distances(points[own], points[first])
        second = own[np.argmax(apart)]
        order = np.argsort(apart - _distances(points[own], points[second]), kind="stable")
        half = len(own) // 2
        stack += [own[order[half:]], own[order[:half]]]


def build(rows: pa.Table, width: int, longest: float) -> pa.Table:
    """The entries of one tree, given its vectors."""
    tree, vectors = rows["tree"][0].as_py(), _matrix(rows["vector"], width)
    points = _lifted(vectors, longest)
    root = points.mean(axis=0)
    entries = [(-1, float(_distances(points, root).max()), 0.0, None, None, root.tobytes())]
    keys, ids = rows["key"].to_pylist(), rows["id"].to_pylist()
    for page, own in enumerate(_split(points, PAGE_ROWS)):
        centre = points[own[0]]
        from_root = float(np.sqrt(np.square(centre - root).sum()))
        entries += [(page, apart, from_root, keys[i], ids[i], vectors[i].tobytes())
                    for i, apart in zip(own, _distances(points[own], centre).tolist())]
    return pa.table([pa.array([tree] * len(entries), pa.int32()), *(
        pa.array(c, t) for c, t in zip(zip(*entries), (
            pa.int32(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.binary())))],
        [part.split()[0] for part in ENTRIES.split(", ")])


class Page:
    """A leaf page: its entries in order of distance from its centre, which is the first."""

    def __init__(self, entries: list[tuple], longest: float):
        apart, from_root, keys, ids, vectors = zip(*entries)
        self.apart, self.keys, self.ids = np.array(apart), np.array(keys), np.array(ids)
        self.rows = np.frombuffer(b"".join(vectors), np.int64).reshape(len(entries), -1)
        self.centre, self.radius, self.from_root = _lifted(self.rows[:1], longest)[0], apart[-1], from_root[0]


class MTree:
    """One tree, put together from its entries in order."""

    def __init__(self, longest: float, root: bytes):
        self.longest, self.root = longest, np.frombuffer(root)
        self.pages: list[Page] = []

    def search(self, query: np.ndarray, own: int, count: int, floor: float = -np.inf) -> list[tuple[int, int]]:
        """The best ``(score, -id)`` of this tree, in no order; the row with key ``own`` is left out.

        Scores below ``floor`` are of no use and may be left out too.
        """
        length = float(query.astype(np.float64) @ query)
        point = np.append(query.astype(np.float64), 0.0)
        best: list[tuple[int, int]] = []

        def least() -> float:
            return max(best[0][0], floor) if len(best) == count else floor

        def reach() -> float:
            """No vector further away than this can enter the best ones."""
            return farthest(length, self.longest, least())

        to_root = float(np.sqrt(np.square(point - self.root).sum()))
        # A page's first bound uses stored distances only; the exact one waits for its turn.
        waiting = [(max(abs(to_root - p.from_root) - p.radius, 0.0), i, None)
                   for i, p in enumerate(self.pages)]
        heapq.heapify(waiting)
        while waiting:
            bound, place, to_centre = heapq.heappop(waiting)
            if bound > reach():
                break
            page = self.pages[place]
            if to_centre is None:
                to_centre = float(np.sqrt(np.square(point - page.centre).sum()))
                heapq.heappush(waiting, (max(to_centre - page.radius, bound), place, to_centre))
                continue
            low, high = np.searchsorted(page.apart, [to_centre - reach(), to_centre + reach()])
            scores = page.rows[low:high] @ query
            keys, ids = page.keys[low:high], page.ids[low:high]
            better = scores >= least()
            scores, keys, ids = scores[better], keys[better], ids[better]
            for key, entry in zip(keys.tolist(), zip(scores.tolist(), (-ids).tolist())):
                if key != own:
                    if len(best) < count:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
        return best


def farthest(length: float, longest: float, score: float) -> float:
    """The distance of a vector with this ``score``, with some room for rounding."""
    return np.sqrt(max(length + longest - 2.0 * score, 0.0)) + 1e-6 * (1.0 + np.sqrt(length + longest))


def searched(entries: DataFrame, queries: DataFrame, width: int, longest: float, count: int) -> DataFrame:
    """The best of each query's ``tree``. Queries have ``tree``, ``key``, ``id``, ``vector`` and ``floor``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held, number = None, [], 0
        for batch in batches:
            found = []
            for page, apart, from_root, key, name, vector, floor in zip(*(c.to_pylist() for c in batch.columns)):
                if page is not None and page != number and held:
                    tree.pages.append(Page(held, longest))
                    held = []
                if page == -1:
                    tree, number = MTree(longest, vector), page
                elif page is not None:
                    number = page
                    held.append((apart, from_root, key, name, vector))
                else:
                    if held:
                        tree.pages.append(Page(held, longest))
                        held = []
                    query = np.frombuffer(vector, np.int64)
                    found += [(key, name, -i, s) for s, i in tree.search(
                        query, key, count, -np.inf if floor is None else floor)]
            columns = list(zip(*found)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             [part.split()[0] for part in FOUND.split(", ")])

    both = entries.unionByName(queries, allowMissingColumns=True)
    ordered = in_order(both, "tree", F.asc_nulls_last("page"), "apart")
    return ordered.select("page", "apart", "from_root", "key", "id", "vector", "floor").mapInArrow(search, FOUND)


def top_products(vectors: DataFrame, queries: Column, count: int = 10) -> DataFrame:
    """(query_id, rank, id, score) of the ``count`` highest inner products for each query.

    ``vectors`` has ``id`` (long) and ``vector`` (array of longs). Queries are the rows where
    the condition ``queries`` holds; all rows but the query's own are searched. Each row has
    a key of its own, so queries that share an id have ``count`` results each.
    """
    keyed = stage(vectors.where("id IS NOT NULL AND vector IS NOT NULL").select(
        F.monotonically_increasing_id().alias("key"), "id", "vector"), "vectors")
    width, longest, size = keyed.agg(
        F.max(F.size("vector")),
        F.max(F.expr("aggregate(vector, 0D, (a, x) -> a + double(x) * x)")), F.count("*")).first()
    width, longest = width or 0, longest or 0.0
    centres = [r["vector"] for r in
               keyed.orderBy(F.xxhash64("key"), "key").limit(CENTRES).select("vector").collect()]
    centres = _lifted(_matrix(pa.array(centres, pa.list_(pa.int64())), width), longest)

    @F.arrow_udf("int")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            points = _lifted(_matrix(column, width), longest)
            apart = -2.0 * points @ centres.T + np.square(centres).sum(axis=1)
            yield pa.array(apart.argmin(axis=1).astype(np.int32))

    near = stage(keyed.withColumn("centre", nearest("vector")), "near")
    # Trees of a centre are numbered one after the other. One row per centre is collected.
    rows, first, trees = max(TREE_ROWS, size // MOST_TREES), 0, F.lit(None).cast("int")
    for centre, members in sorted(map(tuple, near.groupBy("centre").count().collect())):
        parts = -(-members // rows)
        trees = F.when(F.col("centre") == centre, F.expr(f"int({first} + pmod(xxhash64(key, 1), {parts}))")).otherwise(trees)
        first += parts
    dealt = near.withColumn("tree", trees).drop("centre")
    entries = stage(dealt.groupBy("tree").applyInArrow(lambda group: build(group, width, longest), ENTRIES), "entries")
    drop_staged(keyed)

    @F.arrow_udf("binary")
    def packed(vector: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in _matrix(vector, width)], pa.binary())

    asked = stage(dealt.where(queries).withColumns(
        {"vector": packed("vector"), "floor": F.lit(None).cast("long")}), "queries")
    own = stage(searched(entries, asked, width, longest, count), "own_tree")
    drop_staged(near)
    floors = own.groupBy("key").agg(F.min("score").alias("floor"), F.count("*").alias("held")).where(
        F.col("held") == count).drop("held")

    heads = entries.where("page = -1").orderBy("tree").select("tree", "apart", "vector").collect()
    numbers, covers = np.array([h["tree"] for h in heads]), np.array([h["apart"] for h in heads])
    roots = np.array([np.frombuffer(h["vector"]) for h in heads])

    @F.arrow_udf("array<int>")
    def within_reach(vector: pa.Array, floor: pa.Array, tree: pa.Array) -> pa.Array:
        found = []
        for data, least, home in zip(vector.to_pylist(), floor.to_pylist(), tree.to_pylist()):
            query = np.frombuffer(data, np.int64).astype(np.float64)
            limit = farthest(float(query @ query), longest, -np.inf if least is None else least)
            bounds = _distances(roots, np.append(query, 0.0)) - covers
            found.append(numbers[(bounds <= limit) & (numbers != home)].tolist())
        return pa.array(found, pa.list_(pa.int32()))

    further = asked.drop("floor").join(floors, "key", "left").select(
        "key", "id", "vector", "floor", F.explode(within_reach("vector", "floor", "tree")).alias("tree"))
    best = own.unionByName(searched(entries, further, width, longest, count))
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "id", "score"))
