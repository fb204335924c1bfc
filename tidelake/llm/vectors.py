"""Embedding vectors as rows of whole numbers, so that distances and means are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
LARGEST = float(1 << 17)   # components from here on could have distances that do not fit 64 bits


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, dimensions: int, *others: Column) -> DataFrame:
    """``id, vector array<int>`` and the other columns: components times 1024, rounded down.

    Left out are null vectors, those of another length and those with a component that is
    null, not finite, or 2^17 and more from 0.
    """
    vector = F.col(vector_col)
    unusable = F.exists(vector, lambda x: F.coalesce(F.abs(x) >= LARGEST, F.lit(True)))   # NaN is above all numbers
    return rows.where((F.size(vector) == dimensions) & ~unusable).select(
        F.col(id_col).alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"), *others)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as one row of numbers each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The opposite of ``matrix``."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The exact squared distance of every row to every point, for whole numbers."""
    largest = max((int(np.abs(x).max(initial=0)) for x in (rows, points)))
    if largest ** 2 * 4 * rows.shape[1] < 1 << 53:   # then every sum below is a whole number that a double holds
        a, b = rows.astype(float), points.astype(float)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    a = rows.astype(np.int64)
    return np.stack([((a - point) ** 2).sum(axis=1) for point in points.astype(np.int64)], axis=1)


def summed(parts: DataFrame, groups: int, width: int) -> np.ndarray:
    """Add up rows of ``slot int, sums array<long>`` by slot: one row of totals for each of ``groups`` slots.

    Only the totals reach the driver.
    """
    totals = np.zeros((groups, width), np.int64)
    for row in parts.groupBy("slot").agg(*(F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width))).collect():
        totals[row["slot"]] = row[1:]
    return totals


def task_sums(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What a task adds to ``summed``."""
    used = np.flatnonzero(totals.any(axis=1))
    if len(used):
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), lists(totals[used])], ["slot", "sums"])


def per_group(group: Column, values: list) -> Column:
    """The value of each row's group number."""
    return F.element_at(F.array(*map(F.lit, values)), group + 1)

