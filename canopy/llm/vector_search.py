"""Exact search for the highest inner products with M-trees.

Vectors are dealt into blocks, and each block is indexed by an M-tree: pages of
entries around a routing vector, with the page's covering radius and every
entry's distance to its parent. One more coordinate, the root of what a vector
lacks to the block's greatest length, makes the order by inner product the
order by distance.

A search visits a tree's leaves from the least lower bound of their distance on
and stops when no leaf can hold a better match. Stored distances to parents
rule out leaves, and entries in them, before any distance to those is computed.
Queries are handled together: in each step every open query takes its next
leaves, twice as many as before, and those at the same leaf share one matrix
product.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import materialize, ship_package

SCALE = 64
TOP = 20
BLOCK_ROWS = 8192
PAGE_ROWS = 128
#: Every so many ids one is a query.
QUERY_EVERY = 20


@dataclass
class Tree:
    """``vectors`` in the order of the leaves; leaf i holds rows ``starts[i]`` to
    ``starts[i + 1]`` and hangs on the routing vector ``parent[i]`` of ``top``."""

    ids: np.ndarray
    vectors: np.ndarray
    longest: float
    top: np.ndarray
    top_radius: np.ndarray
    parent: np.ndarray
    to_parent: np.ndarray
    route: np.ndarray
    radius: np.ndarray
    starts: np.ndarray
    to_route: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def _raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    lacks = np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))
    return np.column_stack((vectors, lacks))


def _routes(points: np.ndarray, number: int) -> np.ndarray:
    """Rows of ``points`` far from each other, starting with the first."""
    chosen = [0]
    nearest = _distances(points, points[:1])[:, 0]
    while len(chosen) < number and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(points, points[chosen[-1:]])[:, 0])
    return np.array(chosen)


def build(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Index whole-number ``vectors`` (float64, a row each)."""
    longest = float((vectors * vectors).sum(axis=1).max())
    points = _raised(vectors, longest)
    routes = points[_routes(points, -(-len(points) // PAGE_ROWS))]
    to_route = _distances(points, routes)
    owner = to_route.argmin(axis=1)
    to_route = to_route[np.arange(len(points)), owner]
    order = np.lexsort((to_route, owner))
    starts, leaf_of = [], []
    for route in range(len(routes)):
        at = np.searchsorted(owner[order], route)
        end = np.searchsorted(owner[order], route, "right")
        for page in range(at, end, PAGE_ROWS):  # a full page splits into rings
            starts.append(page)
            leaf_of.append(route)
    ends = np.array([*starts[1:], len(points)])
    route = routes[leaf_of]
    radius = to_route[order][ends - 1]
    top = route[_routes(route, max(1, int(np.sqrt(len(route)))))]
    to_top = _distances(route, top)
    parent = to_top.argmin(axis=1)
    to_parent = to_top[np.arange(len(route)), parent]
    top_radius = np.zeros(len(top))
    np.maximum.at(top_radius, parent, to_parent + radius)
    return Tree(ids[order], vectors[order], longest, top, top_radius, parent, to_parent, route, radius,
                np.append(starts, len(points)), to_route[order])


def search(tree: Tree, queries: np.ndarray, own: np.ndarray, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``top`` highest inner products of each query.

    ``own`` is the row of the tree that is the query itself, or -1. Among equal
    scores smaller ids win. Unused places have row -1.
    """
    n = len(queries)
    points = np.column_stack((queries, np.zeros(n)))
    length = (queries * queries).sum(axis=1) + tree.longest
    slack = 1e-6 * np.sqrt(length.max() + 1)
    to_top = _distances(points, tree.top)
    # Bounds from stored distances alone.
    bound = np.maximum(np.abs(to_top[:, tree.parent] - tree.to_parent) - tree.radius,
                       (to_top - tree.top_radius)[:, tree.parent])
    rows = np.full((n, top), -1)
    scores = np.full((n, top), -np.inf)
    reach = np.full(n, np.inf)
    waiting, step = np.arange(n), 1
    while len(waiting):
        leaves = np.argpartition(bound[waiting], min(step, bound.shape[1]) - 1, axis=1)[:, :step]
        query, leaf = np.repeat(waiting, leaves.shape[1]), leaves.ravel()
        go = bound[query, leaf] <= reach[query] + slack
        order = np.argsort(leaf[go], kind="stable")
        query, leaf = query[go][order], leaf[go][order]
        pages, first = np.unique(leaf, return_index=True)
        for page, ready in zip(pages, np.split(query, first[1:])):
            to_leaf = _distances(points[ready], tree.route[page:page + 1])[:, 0]
            bound[ready, page] = np.inf
            near = to_leaf - tree.radius[page] <= reach[ready] + slack
            ready, to_leaf = ready[near], to_leaf[near]
            if not len(ready):
                continue
            start, end = tree.starts[page], tree.starts[page + 1]
            away = tree.to_route[start:end]
            least, most = (to_leaf - reach[ready] - slack).min(), (to_leaf + reach[ready] + slack).max()
            start, end = start + np.searchsorted(away, least), start + np.searchsorted(away, most, "right")
            found = queries[ready] @ tree.vectors[start:end].T
            itself = np.flatnonzero((own[ready] >= start) & (own[ready] < end))
            found[itself, own[ready][itself] - start] = -np.inf
            _merge(rows, scores, ready, found, start, tree.ids, top)
            last = scores[ready, -1]
            reach[ready] = np.sqrt(np.maximum(length[ready] - 2 * last, 0))
        waiting = waiting[bound[waiting].min(axis=1) <= reach[waiting] + slack]
        waiting = waiting[np.isfinite(bound[waiting]).any(axis=1)]
        step = min(2 * step, bound.shape[1])
    return rows, scores


def _merge(rows: np.ndarray, scores: np.ndarray, at: np.ndarray, found: np.ndarray, start: int, ids: np.ndarray, top: int) -> None:
    row, column = np.nonzero(found >= scores[at, -1:])
    if not len(row):
        return
    changed, row = np.unique(row, return_inverse=True)
    at = at[changed]
    # The new ones side by side, as many columns as the fullest row needs.
    place = np.arange(len(row)) - np.searchsorted(row, row)
    width = top + int(place.max()) + 1
    all_scores, all_rows = np.full((len(at), width), -np.inf), np.full((len(at), width), -1)
    all_scores[:, :top], all_rows[:, :top] = scores[at], rows[at]
    all_scores[row, top + place] = found[changed[row], column]
    all_rows[row, top + place] = start + column
    all_rows[np.isneginf(all_scores)] = -1
    order = np.lexsort((ids[all_rows], -all_scores))[:, :top]
    rows[at], scores[at] = np.take_along_axis(all_rows, order, 1), np.take_along_axis(all_scores, order, 1)


def _whole(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector in whole numbers, for rows that take part."""
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)).select("vec_id", value.alias("vector"))


def top_matches(vectors: DataFrame) -> DataFrame:
    """query_id, rank, vec_id and score of the best matches of every query.

    Every row whose ``vec_id`` is divisible by ``QUERY_EVERY`` is a query
    against all other rows. Rows repeated with the same id count as different
    rows. Rows without an id, and vectors that are null, empty or hold a null
    or non-finite number, take no part. Vectors match only those of the same
    length. The queries of ``QUERY_EVERY`` blocks, which fill about one block,
    go together: they meet every block of vectors once, and only the best of
    each meeting are ranked together.
    """
    ship_package(vectors.sparkSession)
    whole = materialize(_whole(vectors))
    numbered = whole.repartition(max(1, -(-whole.count() // BLOCK_ROWS)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.float64()))]))])
        vector = table.column("vector").combine_chunks()
        width = np.diff(np.asarray(vector.offsets))
        ids, flat = table.column("vec_id").to_numpy().astype(np.int64), np.asarray(vector.flatten())
        place = np.concatenate(([0], np.cumsum(width)))
        for size in np.unique(width):
            rows = np.flatnonzero(width == size)
            tree = build(ids[rows], np.stack([flat[place[r]:place[r] + size] for r in rows]))
            asked = np.flatnonzero(tree.ids % QUERY_EVERY == 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(size)]), pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([pickle.dumps(tree)], pa.binary()),
                 pa.array([pickle.dumps((tree.ids[asked], tree.vectors[asked], asked))], pa.binary())],
                names=["width", "block", "tree", "queries"])

    blocks = materialize(numbered.mapInArrow(index, "width long, block long, tree binary, queries binary"))
    asked = (blocks.groupBy("width", F.floor(F.col("block") / QUERY_EVERY).alias("asked"))
             .agg(F.collect_list(F.struct("block", "queries")).alias("queries")))
    # Queries go to the trees, which are larger: each tree has a key of its own.
    last = blocks.agg(F.max("block")).first()[0] or 0
    each_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
    everywhere = asked.withColumn("block", each_block)
    meetings = blocks.select("width", "block", "tree").join(everywhere, ["width", "block"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, block, tree, asked = (c[row].as_py() for c in batch.columns)
                parts = [pickle.loads(a["queries"]) for a in asked]
                ids, queries, own = map(np.concatenate, zip(*parts))
                home = np.repeat([a["block"] for a in asked], [len(p[0]) for p in parts])
                if not len(ids):
                    continue
                tree = pickle.loads(tree)
                rows, scores = search(tree, queries, np.where(home == block, own, -1))
                query, place = np.nonzero(rows >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(home[query]), pa.array(own[query]), pa.array(ids[query]),
                     pa.array(tree.ids[rows[query, place]]), pa.array(scores[query, place].astype(np.int64)), pa.array(np.full(len(query), width))],
                    names=["home", "own", "query_id", "vec_id", "score", "width"])

    best = meetings.select("width", "block", "tree", "queries").mapInArrow(
        meet, "home long, own long, query_id long, vec_id long, score long, width long")
    order = Window.partitionBy("width", "home", "own").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
