"""Exact search for the largest inner products by two cover trees, one of queries and one of data.

Vectors are sorted into blocks around a few far-apart pivots, and every block becomes a cover tree: a
node's points lie within its radius of its centre, and its children halve that radius, unless that
took more than an eighth as many children as points. A search
goes down both trees at once. The product of no pair below two nodes exceeds a bound made of their
centres and radii; node pairs whose bound is under the worst kth score of the query node are dropped.

Blocks are held against each other by centre and radius first, without their vectors. Every query block
then searches the data block that lies best for it. Its worst kth score there rules out most other blocks;
only pairs that are left fetch their vectors. A last step merges each query's best finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlens.operators.numbering import stored

SCALE, NEIGHBOURS = 256, 5
BLOCK, LEAF = 4096, 32
#: Pivots come from a sample of at most this many vectors; they only decide which vectors share a block.
PIVOT_SAMPLE, PIVOTS = 2_000, 64

BALL = ["block", "centre", "size", "radius"]
PARTS = ["rows", "ids", "points", "nodes", "radii"]
TREE = "block bigint, centre array<double>, size double, radius double, " + ", ".join(f"{c} binary" for c in PARTS)
FOUND = "query_row bigint, query_id bigint, vec_id bigint, score bigint"
BEGUN = f"block bigint, data_block bigint, least bigint, worst binary, found array<struct<{FOUND.replace(' ', ':').replace(',:', ',')}>>"


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the points, and nodes (centre, start, end, first child, end of children) with radii.

    A node holds the points from start to end in that order; a leaf has no children.
    """
    points = points.astype(np.float64)
    order, nodes, radii = np.arange(len(points)), [[0, 0, len(points), 0, 0]], [0.0]
    at = 0
    while at < len(nodes):
        centre, start, end = nodes[at][:3]
        own = order[start:end]
        far = np.linalg.norm(points[own] - points[centre], axis=1)
        radii[at] = float(far.max(initial=0))
        if len(own) > LEAF and radii[at] > 0:
            # Greedy net: the farthest point becomes a child's centre until all are within half the radius.
            child, centres = np.zeros(len(own), dtype=np.int64), [centre]
            while far.max() > radii[at] / 2 and len(centres) < len(own) // 8:
                centres.append(int(own[far.argmax()]))
                away = np.linalg.norm(points[own] - points[centres[-1]], axis=1)
                child[away < far] = len(centres) - 1
                far = np.minimum(far, away)
            if len(centres) > 1:
                by = np.argsort(child, kind="stable")
                order[start:end] = own[by]
                edges = start + np.searchsorted(child[by], np.arange(len(centres) + 1))
                nodes[at][3:] = len(nodes), len(nodes) + len(centres)
                for c, a, b in zip(centres, edges, edges[1:]):
                    nodes.append([c, int(a), int(b), 0, 0])
                    radii.append(0.0)
        at += 1
    where = np.empty(len(order), dtype=np.int64)
    where[order] = np.arange(len(order))
    nodes = np.array(nodes, dtype=np.int64)
    nodes[:, 0] = where[nodes[:, 0]]
    return order, nodes, np.array(radii)


class Tree:
    """A block's tree as it is stored."""

    def __init__(self, rows: bytes, ids: bytes, points: bytes, nodes: bytes, radii: bytes):
        self.rows, self.ids = np.frombuffer(rows, dtype=np.int64), np.frombuffer(ids, dtype=np.int64)
        self.points = np.frombuffer(points, dtype=np.int64).reshape(len(self.ids), -1)
        self.nodes, self.radii = np.frombuffer(nodes, dtype=np.int64).reshape(-1, 5), np.frombuffer(radii)
        self.doubles = self.points.astype(np.float64)
        self.sizes = np.linalg.norm(self.doubles, axis=1)
        self.centres = self.doubles[self.nodes[:, 0]]
        self.norms = np.linalg.norm(self.centres, axis=1)


class Search:
    """The best ``k`` finds so far for the queries of one tree; those under a query's ``floor`` don't count."""

    def __init__(self, queries: Tree, k: int, floor: np.ndarray | None = None):
        self.queries, self.k = queries, k
        self.floor = np.full(len(queries.ids), np.iinfo(np.int64).min) if floor is None else floor
        self.scores = np.full((len(queries.ids), k), np.iinfo(np.int64).min)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def visit(self, data: Tree) -> None:
        """Takes in all points of another tree."""
        self._pair(data, 0, np.array([0]))

    def worst(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """What a find must reach to matter, for the queries from start to end."""
        return np.maximum(self.scores[start:end, -1], self.floor[start:end])

    def _bounds(self, data: Tree, node: int, others: np.ndarray) -> np.ndarray:
        q, r = self.queries, self.queries.radii[node]
        rounding = 1e-9 * (data.norms[others] + data.radii[others]) * (q.norms[node] + r) + 1
        return (data.centres[others] @ q.centres[node] + r * data.norms[others]
                + data.radii[others] * (q.norms[node] + r)) + rounding

    def _pair(self, data: Tree, node: int, others: np.ndarray) -> None:
        _, start, end, child, stop = self.queries.nodes[node]
        bounds = self._bounds(data, node, others)
        others = others[bounds >= self.worst(start, end).min()]
        inner = data.nodes[others, 3] > 0
        if inner.any():
            below = [np.arange(*data.nodes[o, 3:]) for o in others[inner]]
            others = np.concatenate([others[~inner], *below])
        if child:
            for c in range(child, stop):
                self._pair(data, c, others)
        elif inner.any():
            self._pair(data, node, others)
        else:
            self._leaves(data, node, others)

    def _leaves(self, data: Tree, node: int, leaves: np.ndarray) -> None:
        """Best bounds first, and only as long as they can matter."""
        start, end = self.queries.nodes[node, 1:3]
        bounds = self._bounds(data, node, leaves)
        by = np.argsort(-bounds)
        leaves, bounds, at = leaves[by], bounds[by], 0
        while at < len(leaves) and bounds[at] >= self.worst(start, end).min():
            size, stop = 0, at
            while stop < len(leaves) and size < 32 * LEAF:
                size += data.nodes[leaves[stop], 2] - data.nodes[leaves[stop], 1]
                stop += 1
            for i in range(at, stop):
                a, b = data.nodes[leaves[i], 1:3]
                if b - a > 32 * LEAF:  # equal vectors share one leaf, however many
                    for c in range(a, b, 32 * LEAF):
                        self._take(data, start, end, np.arange(c, min(b, c + 32 * LEAF)))
            parts = [np.arange(*data.nodes[x, 1:3]) for x in leaves[at:stop] if data.nodes[x, 2] - data.nodes[x, 1] <= 32 * LEAF]
            if parts:
                self._take(data, start, end, np.concatenate(parts))
            at = stop

    def _products(self, data: Tree, start: int, end: int, points: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Exact products of the queries from start to end with some points; ``own`` marks those that don't count."""
        most = np.outer(self.queries.sizes[start:end], data.sizes[points])
        if most.max(initial=0) < 1 << 52:  # doubles hold these exactly
            return (self.queries.doubles[start:end] @ data.doubles[points].T).astype(np.int64)
        for i, j in np.argwhere((most >= 1 << 62) & ~own):
            score = sum(a * b for a, b in zip(self.queries.points[start + i].tolist(), data.points[points[j]].tolist()))
            if abs(score) >= 1 << 63:
                raise OverflowError(f"the score of vectors {self.queries.ids[start + i]} and {data.ids[points[j]]} exceeds 64 bits")
        return self.queries.points[start:end] @ data.points[points].T

    def _take(self, data: Tree, start: int, end: int, points: np.ndarray) -> None:
        own = self.queries.rows[start:end, None] == data.rows[points]
        scores = self._products(data, start, end, points, own)
        scores[own] = np.iinfo(np.int64).min
        for i, row in enumerate(scores, start):
            good = np.flatnonzero((row >= max(self.scores[i, -1], self.floor[i])) & (row > np.iinfo(np.int64).min))
            if len(good):
                score = np.concatenate([self.scores[i], row[good]])
                ids = np.concatenate([self.ids[i], data.ids[points[good]]])
                best = np.lexsort((ids, ~score))[: self.k]
                self.scores[i], self.ids[i] = score[best], ids[best]

    def found(self) -> pa.RecordBatch:
        there = self.scores > np.iinfo(np.int64).min
        count = there.sum(axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (np.repeat(self.queries.rows, count), np.repeat(self.queries.ids, count),
                                   self.ids[there], self.scores[there])],
            names=["query_row", "query_id", "vec_id", "score"])


def _pivots(sample: np.ndarray) -> np.ndarray:
    """Far-apart vectors of the sample: each is the farthest from those before it."""
    chosen, far = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(PIVOTS, len(sample)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled whole components; shorter vectors are filled up with 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if np.abs(values).max(initial=0) >= 1 << 63:
        raise OverflowError("a scaled component exceeds 64 bits")
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _blocks(vectors: DataFrame, pivots: np.ndarray, width: int, most: int) -> DataFrame:
    """Trees over blocks of up to ``most`` vectors that share their nearest two pivots, as far as possible."""
    def cell(rows: pa.Array) -> pa.Array:
        points = _matrix(rows, width).astype(np.float64)
        near = np.argsort((pivots ** 2).sum(axis=1) - 2 * points @ pivots.T, axis=1)
        return pa.array((near[:, 0] * PIVOTS + near[:, min(1, len(pivots) - 1)]).astype(np.int32))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            start = 0
            while start < len(batch):
                held.append(batch.slice(start, most - sum(map(len, held))))
                start += len(held[-1])
                if sum(map(len, held)) == most:
                    yield tree(held)
                    held = []
        if held:
            yield tree(held)

    def tree(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        points = _matrix(table["vector"].combine_chunks(), width)
        order, nodes, radii = cover_tree(points)
        rows, ids = (table[c].to_numpy()[order] for c in ("row", "id"))
        centre = points.mean(axis=0)
        ball = [int(rows[0])], [centre], [np.linalg.norm(centre)], [np.linalg.norm(points - centre, axis=1).max()]
        return pa.RecordBatch.from_arrays([*map(pa.array, ball), *(pa.array([x.tobytes()], pa.binary()) for x in
                                                                   (rows, ids, points[order], nodes, radii))],
                                          names=[*BALL, *PARTS])

    placed = vectors.withColumn("cell", F.arrow_udf(cell, "int")("vector"))
    return stored(placed.repartitionByRange("cell", F.xxhash64("row")).sortWithinPartitions("cell")
                  .select("row", "id", "vector").mapInArrow(build, TREE), "trees")


def _bounded(queries: DataFrame, data: DataFrame) -> DataFrame:
    """(block, data_block, near, bound) for every pair of blocks: the product of their centres and a bound for all their vectors."""
    near = F.aggregate(F.zip_with("centre", "data_centre", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    reach = F.col("size") + F.col("radius")
    bound = (F.col("near") + F.col("radius") * F.col("data_size") + F.col("data_radius") * reach
             + 1e-9 * (F.col("data_size") + F.col("data_radius")) * reach + 1)
    return (queries.select(BALL).crossJoin(data.select([f"data_{c}" for c in BALL]))
            .select("block", "data_block", near.alias("near"), "size", "radius", "data_size", "data_radius")
            .select("block", "data_block", "near", bound.alias("bound")))


def nearest(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS, id_col: str = "vec_id",
            vector_col: str = "embedding", block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows for every row where ``is_query`` holds.

    The score is the inner product of floor(256 * component); ties go to the smaller id. A query's own
    row is no candidate. Rows without an id and vectors that are null or hold null or non-finite components take no part. Rows that
    repeat an id are queries and candidates of their own. Shorter vectors count as filled up with 0.
    An empty table, or one without queries, gives no rows. ``block`` is the most vectors that one tree holds.
    A scaled component or a score that exceeds 64 bits raises an error.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                                 F.col(vector_col).alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
                  .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite), "vectors")
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = rows.orderBy(F.xxhash64("id"), "row").limit(PIVOT_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    pivots = _pivots(_matrix(sample, width).astype(np.float64)) if len(sample) else np.zeros((1, width))
    queries, data = (_blocks(part, pivots, width, block) for part in (rows.where("asks"), rows))
    data = data.toDF(*[f"data_{c}" for c in data.columns])
    both = [*PARTS, *(f"data_{c}" for c in PARTS)]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, data_block, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                search = Search(Tree(*parts[:5]), k)
                search.visit(Tree(*parts[5:]))
                worst, found = search.worst(), search.found().to_struct_array()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query_block]), pa.array([data_block]), pa.array([int(worst.min())]), pa.array([worst.tobytes()]),
                     pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found)],
                    names=["block", "data_block", "least", "worst", "found"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: dict[int, Search] = {}
        for batch in batches:
            for query_block, worst, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                if query_block not in searches:
                    if len(searches) == 64:
                        yield from (s.found() for s in searches.values())
                        searches.clear()
                    searches[query_block] = Search(Tree(*parts[:5]), k, np.frombuffer(worst, dtype=np.int64))
                searches[query_block].visit(Tree(*parts[5:]))
        yield from (s.found() for s in searches.values())

    # The stated queries against all rows, in blocks.
    pairs = stored(_bounded(queries, data), "pairs")
    first = pairs.groupBy("block").agg(F.max_by("data_block", F.struct("near", "data_block")).alias("data_block"))
    begun = stored(first.join(queries, "block").join(data, "data_block").select("block", "data_block", *both)
                   .mapInArrow(begin, BEGUN), "begun")
    left = (pairs.join(begun.select("block", F.col("data_block").alias("seen"), "least", "worst"), "block")
            .where((F.col("data_block") != F.col("seen")) & (F.col("bound") >= F.col("least"))).drop("near", "bound"))
    found = (left.join(queries, "block").join(data, "data_block").select("block", "worst", *both).mapInArrow(search, FOUND)
             .union(begun.select(F.inline("found"))))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 50 = 0")
