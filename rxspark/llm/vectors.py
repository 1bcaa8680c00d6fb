"""Reading embedding columns in Spark and in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, at least one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_length(vectors: DataFrame, column: str) -> tuple[int, int]:
    """`(length, rows)` of the most frequent vector length; the smaller one if tied, (0, 0) without rows."""
    found = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return (found["length"], found["count"]) if found else (0, 0)


def kind(vectors: DataFrame, column: str) -> str:
    """SQL type of a vector column."""
    return vectors.schema[column].dataType.simpleString()


def matrix(column: pa.ListArray, length: int) -> np.ndarray:
    """The vectors of a batch as rows, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(np.float64)


def stretches(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each stretch of rows with equal values in all `columns`."""
    if not len(columns[0]):
        return []
    new = np.zeros(len(columns[0]), bool)
    new[0] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    starts = np.flatnonzero(new)
    return list(zip(starts.tolist(), [*starts[1:].tolist(), len(new)]))
