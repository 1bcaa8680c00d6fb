"""Nearest neighbours by inner product, through a forest of random-projection trees.

Each tree halves the vectors again and again at the median along a random
direction. A query opens leaves of all trees in the order of a shared priority
queue: the less a query lies on the wrong side of the cuts above a leaf, the sooner
the leaf's turn comes. The vectors in the opened leaves are then ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxspark.llm.vectors import common_length, kind, matrix, stretches, usable

_QUERIES_AT_ONCE = 256
_LEAST_DEPTH = 3


class Forest:
    """Cuts of several trees of equal depth. Node k of a tree has the children 2k + 1 and 2k + 2."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, longest: float, seed: int = 11):
        """Fit on `sample`. Vectors get one more coordinate that brings all to the length `longest`,
        which turns the largest inner product into the smallest angle."""
        self.depth, self.longest = depth, longest
        inner = (1 << depth) - 1
        rng = np.random.default_rng(seed)
        points = self._lifted(sample)
        self.directions = rng.normal(size=(trees, inner, points.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, inner))
        for tree in range(trees):
            node = np.zeros(len(points), np.int64)
            for k in range(inner):
                here = np.flatnonzero(node == k)
                along = points[here] @ self.directions[tree, k]
                self.cuts[tree, k] = np.median(along) if len(along) else 0.0
                node[here] = 2 * k + 1 + (along > self.cuts[tree, k])

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.longest ** 2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack((vectors, np.sqrt(np.maximum(rest, 0))))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over the whole forest."""
        points = self._lifted(vectors)
        found = np.empty((len(points), len(self.cuts)), np.int64)
        for tree, (directions, cuts) in enumerate(zip(self.directions, self.cuts)):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", points, directions[node]) > cuts[node])
            found[:, tree] = node - len(cuts) + (tree << self.depth)
        return found

    def visits(self, queries: np.ndarray, held: np.ndarray, wanted: float) -> list[list[int]]:
        """For each query, the leaves it opens until they hold `wanted` vectors; `held`: vectors per leaf."""
        points = np.column_stack((queries, np.zeros(len(queries))))
        sides = np.einsum("qd,tnd->qtn", points, self.directions, optimize=True) - self.cuts
        inner, opened = self.cuts.shape[1], []
        for side in sides:
            queue = [(0.0, tree, 0) for tree in range(len(self.cuts))]
            found, total = [], 0
            while queue and total < wanted:
                wrong, tree, node = heapq.heappop(queue)
                while node < inner:
                    along = side[tree, node]
                    near, far = (2 * node + 2, 2 * node + 1) if along > 0 else (2 * node + 1, 2 * node + 2)
                    heapq.heappush(queue, (wrong + along * along, tree, far))
                    node = near
                leaf = node - inner + (tree << self.depth)
                found.append(leaf)
                total += held[leaf]
            opened.append(found)
        return opened


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
          count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`(query row, vector row, score)` of the `count` best ids per query, each by its best row, ties to smaller ids."""
    scores = queries @ rows.T
    scores[query_ids[:, None] == ids] = -np.inf
    distinct, number = np.unique(ids, return_inverse=True)
    repeated, by_id = len(distinct) < len(ids), scores
    if repeated:
        grouped = np.argsort(number, kind="stable")
        by_id = np.maximum.reduceat(scores[:, grouped], np.searchsorted(number[grouped], np.arange(len(distinct))), axis=1)
    if len(distinct) > count:
        least = np.partition(by_id, len(distinct) - count, axis=1)[:, len(distinct) - count]
    else:
        least = np.full(len(queries), -np.inf)
    # Products of a matrix may differ in the last bits for equal vectors, so near ties are all scored anew.
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0)
    q, r = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
    exact = np.empty(len(q))
    for at in range(0, len(q), 1 << 15):
        part = slice(at, at + (1 << 15))
        exact[part] = (queries[q[part]] * rows[r[part]]).sum(axis=1)
    order = np.lexsort((ids[r], -exact, q))
    if repeated:
        order = order[np.sort(np.unique(q[order] * len(distinct) + number[r[order]], return_index=True)[1])]
    q, r, exact = q[order], r[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    kept = place < count
    return q[kept], r[kept], exact[kept]


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, trees: int = 3, opened: float = 2.0,
            leaf_rows: int = 4096, sample_rows: int = 8192, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """`(query_id, rank, vec_id, score)`: the `count` vectors found with the largest inner product.

    Queries are the rows of `vectors` for which `is_query` holds; candidates are all
    rows with another id. Scores are inner products of the original vectors in double
    precision, and ties go to the smaller id. Null vectors, zero vectors, vectors with
    null or non-finite components, of an unusual length or with a null id take no part.
    Repeated rows count once.

    `opened` is the number of vectors in the leaves that a query opens, over all trees, as a
    multiple of the table: it trades time for recall. Vectors without any structure need
    more than one pass over the table in several trees for a recall of 0.9 and above,
    clustered ones far less. The cuts are fitted on the `sample_rows` rows with the
    smallest hashed ids; every row is indexed. A leaf that holds many vectors is
    split into parts of about `leaf_rows`, so memory in a task stays bounded. Each tree has at least
    eight leaves, and a query opens enough of them to find `count` others if the table holds as many.
    """
    known = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("id").isNotNull() & usable(F.col("vector")))
    length, rows = common_length(known, "vector")
    known = known.where(F.size("vector") == length)
    depth = max(_LEAST_DEPTH, min(int(np.log2(max(rows, 1) / leaf_rows)), int(np.log2(sample_rows / 16))))
    longest = known.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 0.0
    taken = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    sample = matrix(taken.column(0).combine_chunks(), length) if len(taken) else np.zeros((0, 1))
    forest = Forest(sample, trees, depth, longest)
    shared = known.sparkSession.sparkContext.broadcast(forest)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(trees << depth, np.int64)
        for batch in batches:
            held += np.bincount(shared.value.leaves(matrix(batch.column(0), length)).ravel(), minlength=len(held))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["leaf", "held"])

    held = np.zeros(trees << depth, np.int64)
    counted = known.select("vector").mapInArrow(leaves, "leaf bigint, held bigint").groupBy("leaf").agg(F.sum("held"))
    for leaf, total in counted.collect():
        held[leaf] = total
    parts = np.maximum(1, -(-held // (2 * leaf_rows)))
    wanted = max(opened * rows, trees * (count + 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["leaf", "part", "asks", "id", "vector"]
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), matrix(batch.column(1), length)
            leaf = shared.value.leaves(rows)
            each = np.repeat(np.arange(len(rows)), leaf.shape[1])
            part = (ids[each].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(leaf.ravel()), pa.array(part % parts[leaf.ravel()]), pa.array(np.zeros(len(each), bool)),
                pa.array(ids[each]), batch.column(1).take(pa.array(each))], names)
            asking = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
            for at in range(0, len(asking), _QUERIES_AT_ONCE):
                some = asking[at:at + _QUERIES_AT_ONCE]
                cells = [(q, cell, p) for q, found in zip(some, shared.value.visits(rows[some], held, wanted))
                         for cell in found for p in range(parts[cell])]
                q, cell, part = np.array(cells, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([
                    pa.array(cell), pa.array(part), pa.array(np.ones(len(q), bool)), pa.array(ids[q]),
                    batch.column(1).take(pa.array(q))], names)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, rows = None, [], []
        for batch in batches:
            leaf, part, asks, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            vectors = matrix(batch.column(4), length)
            for start, end in stretches(leaf, part, asks):
                if (leaf[start], part[start]) != current:
                    current, ids, rows = (leaf[start], part[start]), [], []
                if not asks[start]:
                    ids.append(own[start:end])
                    rows.append(vectors[start:end])
                    continue
                if not ids:
                    continue
                ids, rows = [np.concatenate(ids)], [np.concatenate(rows)]
                for at in range(start, end, _QUERIES_AT_ONCE):
                    some = slice(at, min(at + _QUERIES_AT_ONCE, end))
                    q, r, score = _best(vectors[some], own[some], rows[0], ids[0], count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[some][q]), pa.array(ids[0][r]), pa.array(score)], ["query_id", "vec_id", "score"])

    cells = known.mapInArrow(place, f"leaf bigint, part bigint, asks boolean, id bigint, vector {kind(known, 'vector')}")
    found = cells.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks").mapInArrow(
        rank, "query_id bigint, vec_id bigint, score double")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
