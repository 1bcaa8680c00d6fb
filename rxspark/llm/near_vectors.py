"""Near-duplicate embeddings: all pairs above a cosine, found exactly in a partitioned metric space.

Pivots taken from the data split the vectors into cells, each vector to its nearest
pivot. Angles obey the triangle inequality, so a vector can only be close to members
of cells whose pivot is not much farther away than its own; it is copied to
those cells, and each cell then compares its vectors on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.llm.components import components
from rxspark.llm.vectors import common_length, kind, matrix, stretches, usable
from rxspark.sources.store import materialize

_GUESTS_AT_ONCE = 1024
_FEWEST_CELLS = 8


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps very long and very short vectors from overflowing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1, 1))


def _spread(ids: np.ndarray) -> np.ndarray:
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


def _takes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether `second` receives copies from `first`: one of each two units does, and each about as often."""
    return (first != second) & ((first < second) ^ ((first + second) % 2 == 1))


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the smallest row that links lead to."""
    root = np.arange(len(linked))
    a, b = np.nonzero(np.triu(linked, 1))
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, cell_rows: int = 4096, most_cells: int = 1024,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of `vectors`: `vec_id`, `n_links`, `component_id` and `kept`.

    Vectors are linked when their cosine, in double precision, is at least `cosine`.
    `n_links` counts the other rows linked directly, `component_id` is the smallest id
    reachable by links, and one vector of each component, that with this id, is `kept`.
    Null vectors, zero vectors, and vectors with null or non-finite components or of
    an unusual length link with nothing, and neither do rows with a null id. Repeated rows
    link with each other; different vectors under one id share their links.

    Equal vectors are compared once and counted as often as they occur. A cell with more
    than `cell_rows` vectors is split into units that copy to each other, so memory in a
    task stays bounded. Pivots are at most `most_cells` vectors with the smallest
    hashed ids, and at least eight. How many copies are needed depends on the data: clustered vectors stay in
    few cells, while vectors without structure, whose angles are all alike, go to most.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector")).withColumn(
        "vector", F.when(usable(F.col("vector")), F.col("vector")))
    distinct = materialize(rows.where("vector is not null and vec_id is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    length, total = common_length(distinct, "vector")
    distinct = distinct.where(F.size("vector") == length)
    taken = distinct.orderBy(F.xxhash64("id"), "id").limit(max(_FEWEST_CELLS, min(most_cells, total // cell_rows))).select("vector").toArrow()
    pivots = _unit(matrix(taken.column(0).combine_chunks(), length)) if len(taken) else np.zeros((0, 1))
    reach = float(np.arccos(cosine)) + 1e-9

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, inner, outer = np.zeros(len(pivots), np.int64), np.full(len(pivots), np.pi), np.zeros(len(pivots))
        for batch in batches:
            angles = _angles(_unit(matrix(batch.column(0), length)), pivots)
            home = angles.argmin(axis=1)
            own = angles[np.arange(len(home)), home]
            held += np.bincount(home, minlength=len(held))
            np.minimum.at(inner, home, own)
            np.maximum.at(outer, home, own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(held))), *map(pa.array, (held, inner, outer))], ["cell", "held", "inner", "outer"])

    cells = distinct.select("vector").mapInArrow(measure, "cell bigint, held bigint, inner double, outer double").groupBy(
        "cell").agg(F.sum("held"), F.min("inner"), F.max("outer")).orderBy("cell").collect()
    held, inner, outer = (np.array([c[i] for c in cells]) for i in (1, 2, 3))
    parts = np.maximum(1, -(-held // cell_rows)) if len(cells) else np.zeros(0, np.int64)
    first_unit = np.concatenate(([0], np.cumsum(parts)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_unit = np.repeat(np.arange(len(parts)), parts)
        units = np.arange(len(of_unit))
        for batch in batches:
            unit_vectors, ids = _unit(matrix(batch.column(0), length)), batch.column(1).to_numpy()
            for at in range(0, len(ids), 1024):
                some = slice(at, at + 1024)
                angles = _angles(unit_vectors[some], pivots)
                home = angles.argmin(axis=1)
                own = angles[np.arange(len(home)), home][:, None]
                near = (angles <= own + 2 * reach) & (angles <= outer + reach) & (angles >= inner - reach)
                near[np.arange(len(home)), home] = True
                unit = first_unit[home] + _spread(ids[some]) % parts[home]
                goes = near[:, of_unit] & _takes(unit[:, None], units)
                guest, to = np.nonzero(goes)
                row = np.concatenate((np.arange(len(home)), guest))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate((unit, to))), pa.array(np.arange(len(row)) >= len(home)),
                    pa.array(ids[some][row]), batch.column(2).slice(at, 1024).take(pa.array(row)),
                    batch.column(0).slice(at, 1024).take(pa.array(row))], ["unit", "guest", "id", "copies", "vector"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, unit = None, _Unit(cosine)
        for batch in batches:
            units, guest, ids, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            found = _unit(matrix(batch.column(4), length))
            for start, end in stretches(units, guest):
                if units[start] != current:
                    yield from unit.close()
                    current, unit = units[start], _Unit(cosine)
                if not guest[start]:
                    unit.members.append((ids[start:end], copies[start:end], found[start:end]))
                    continue
                yield from unit.close()
                for at in range(start, end, _GUESTS_AT_ONCE):
                    some = slice(at, min(at + _GUESTS_AT_ONCE, end))
                    yield from unit.compare(ids[some], copies[some], found[some])
        yield from unit.close()

    placed = distinct.select("vector", "id", "copies").mapInArrow(
        place, f"unit bigint, guest boolean, id bigint, copies bigint, vector {kind(distinct, 'vector')}")
    links = materialize(placed.repartition("unit").sortWithinPartitions("unit", "guest").mapInArrow(
        link, "id bigint, other bigint, linked bigint"))
    counts = links.where("linked > 0").groupBy("id").agg(F.sum("linked").alias("linked"))
    families = components(links.where("other is not null"), "id", "other")
    known = distinct.join(counts, "id", "left").join(families.withColumnRenamed("node", "id"), "id", "left")
    joined = rows.alias("r").join(known.alias("k"), (F.col("r.vector") == F.col("k.vector")) & F.col("r.vec_id").isNotNull(), "left")
    component = F.coalesce("k.component", "k.id", "r.vec_id")
    return joined.select(
        "r.vec_id", (F.coalesce("k.linked", F.lit(0)) + F.coalesce("k.copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("r.vec_id") == component, F.lit(True)).alias("kept"))


class _Unit:
    """The vectors that live in one unit, compared with each other and with copies from other units."""

    def __init__(self, cosine: float):
        self.cosine, self.members, self.root = cosine, [], None

    def close(self) -> Iterator[pa.RecordBatch]:
        """Compare the members with each other, once, when all have been added."""
        if self.root is not None or not self.members:
            return
        self.ids, self.copies, self.vectors = (np.concatenate(m) for m in zip(*self.members))
        near = self.vectors @ self.vectors.T >= self.cosine
        np.fill_diagonal(near, False)
        self.root = _roots(near)
        yield _linked(self.ids, near @ self.copies)
        moved = np.flatnonzero(self.root != np.arange(len(near)))
        yield _linked(self.ids[moved], others=self.ids[self.root[moved]])

    def compare(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links of the guests with the members: counts for both, and one link per guest and family of members."""
        if self.root is None:
            return
        near = vectors @ self.vectors.T >= self.cosine
        guests, members = np.nonzero(near)
        if len(guests):
            yield _linked(ids, near @ self.copies)
            yield _linked(self.ids, copies @ near)
            guests, roots = np.unique(np.stack((guests, self.root[members])), axis=1)
            yield _linked(ids[guests], others=self.ids[roots])


def _linked(ids: np.ndarray, counts: np.ndarray | None = None, others: np.ndarray | None = None) -> pa.RecordBatch:
    """Either how many links `ids` have, or a link from each to one of `others`."""
    if counts is not None:
        ids, counts = ids[counts > 0], counts[counts > 0]
    empty = pa.nulls(len(ids), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), empty if others is None else pa.array(others, pa.int64()),
         empty if counts is None else pa.array(counts, pa.int64())], ["id", "other", "linked"])
