"""Small numeric helpers for models that are fitted from sums over all partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def column_matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths, without nulls, as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def summed(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum over all rows of the array that ``part`` makes of an Arrow batch; None without rows.

    Each task adds up its own batches. The tasks' sums are added in two more steps, so
    the driver gets a few arrays of one size, however many partitions there are.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [np.asarray(total, np.float64).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for sums in batch.column(0):
                one = np.frombuffer(sums.as_buffer())
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    rows = df.mapInArrow(first, "sums binary").repartition(64).mapInArrow(add, "sums binary")
    rows = rows.repartition(4).mapInArrow(add, "sums binary").collect()
    return sum(np.frombuffer(row.sums) for row in rows) if rows else None


def isotonic(low_to_high: np.ndarray, weight: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points (x, y) of the non-decreasing fit to ``mean`` at ``low_to_high``: one for each pooled block, at its centre."""
    blocks: list[list[float]] = []  # weight, weighted x, weighted y
    for x, w, y in zip(low_to_high, weight, mean):
        blocks.append([w, w * x, w * y])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][0] >= blocks[-1][2] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[1] / b[0] for b in blocks]), np.array([b[2] / b[0] for b in blocks])
