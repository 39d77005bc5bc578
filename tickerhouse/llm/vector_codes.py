"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so codebooks and errors come out the same however the
rows are spread. The distinct parts of a block of vectors form a trie over their
components. It is walked depth-first: the distances that a prefix has gathered to all
entries are computed once and handed to everything below it. Leaves pick the nearest
entry and add their part, weighted by its number of copies, to the entry's new mean.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerhouse.llm.common import written
from tickerhouse.llm.learning import summed

SCALE = 4096  # a component x becomes floor(SCALE * x)
LIMIT = 1 << 25  # whole components are kept within +- LIMIT, so that squared distances fit 64 bits
BLOCK = 8_192  # vectors whose parts share a trie
TWIGS = 1_024  # branches with up to this many leaves are finished level by level, together with their neighbours


@dataclass(frozen=True)
class Codebooks:
    """For each part of a vector its entries: ``entries[part, entry, place]``, whole numbers."""
    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal text joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, sorted and distinct, the nearest entry (of equals the first) and its squared distance."""
    best, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    # Still to visit: rows from, to; the depth of their prefixes; where each prefix starts; the distances it gathered.
    left = [(0, len(parts), 0, np.zeros(1, np.int64), np.zeros((1, len(entries)), np.int64))] if len(parts) else []
    while left:
        low, high, depth, starts, gathered = left.pop()
        if depth == parts.shape[1] or high - low <= 2 * TWIGS:
            leaves = leaf_distances(parts[low:high], depth, starts - low, gathered, entries)
            best[low:high] = leaves.argmin(axis=1)
            error[low:high] = leaves.min(axis=1)
            continue
        column = parts[low:high, depth]
        starts = low + np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
        gathered = gathered + (parts[starts, depth, None] - entries[:, depth]) ** 2
        # Large branches are walked on their own, small neighbours together.
        large = np.diff(np.r_[starts, high]) > TWIGS
        cut = np.r_[True, large[1:] | large[:-1] | (np.diff((starts - low) // TWIGS) > 0)]
        firsts = np.flatnonzero(cut)
        for i, j in zip(firsts, [*firsts[1:], len(starts)]):
            left.append((starts[i], starts[j] if j < len(starts) else high, depth + 1, starts[i:j], gathered[i:j]))
    return best, error


def leaf_distances(rows: np.ndarray, depth: int, starts: np.ndarray, gathered: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Distances of the leaves below some prefixes to all entries; each longer prefix adds its component once."""
    new = np.zeros(len(rows), bool)
    new[starts] = True
    nodes, node_of = gathered, np.cumsum(new) - 1
    for place in range(depth, rows.shape[1]):
        new[1:] |= rows[1:, place] != rows[:-1, place]
        nodes = nodes[node_of[new]] + (rows[new, place, None] - entries[:, place]) ** 2
        node_of = np.cumsum(new) - 1
    return nodes[node_of]


def distinct_parts(vectors: np.ndarray, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: its distinct parts in order, their copies, and which one each vector has."""
    for part in np.split(vectors, parts, axis=1):
        if not part.shape[1]:
            yield part[:1], np.array([len(part)])[:len(part)], np.zeros(len(part), np.int64)
            continue
        order = np.lexsort(part.T[::-1])
        rows = part[order]
        first = np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)][:len(rows)]
        which = np.empty(len(rows), np.int64)
        which[order] = np.cumsum(first) - 1
        yield rows[first], np.bincount(which, minlength=first.sum()), which


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``whole``, the components as whole numbers; rows without a finite vector are dropped."""
    finite = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(
        F.greatest(F.lit(-2.0 * LIMIT), F.least(F.lit(2.0 * LIMIT), x.cast("double") * SCALE))))).cast("int"))
    return vectors.where(finite).withColumn("whole", whole)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists as rows of 64-bit numbers."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), width)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks of ``BLOCK`` or more, so that their parts share tries."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BLOCK:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def fit_codebooks(whole: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks | None:
    """Codebooks for the column ``whole``, started from the rows of the smallest ``vec_id`` and moved to their parts' means.

    Equal ids are ordered by their vectors, a null id comes last. The first row sets the length of all vectors;
    others are left out, as are all if it cannot be cut into ``parts`` equal parts. An
    entry that no part is nearest to stays. None without a usable row. Distinct parts and
    their copies are written once and read in every round.
    """
    first = whole.select("vec_id", "whole").orderBy(F.asc_nulls_last("vec_id"), "whole").limit(1).collect()
    if not first or len(first[0].whole) % parts:
        return None
    width = len(first[0].whole)
    rows = whole.where(F.size("whole") == width)
    start = rows.select("vec_id", "whole").orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).collect()
    books = np.array([row.whole for row in start], np.int64).reshape(len(start), parts, width // parts).transpose(1, 0, 2)

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for part, (found, copies, _) in enumerate(distinct_parts(matrix(block.column(0), width), parts)):
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "rows": [found.astype(np.int32).tobytes()],
                                                  "copies": [copies.astype(np.int64).tobytes()]})

    packed = written(rows.select("whole").mapInArrow(tries, "part int, rows binary, copies binary"), "vector_parts")

    for _ in range(rounds if width else 0):
        def moved(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            sums = np.zeros((parts, len(start), width // parts + 1), np.int64)
            for part, found, copies in zip(*(column.to_pylist() for column in batch.columns)):
                found, copies = np.frombuffer(found, np.int32).reshape(-1, width // parts).astype(np.int64), np.frombuffer(copies, np.int64)
                best, _ = nearest_entries(found, books[part])
                np.add.at(sums[part], best, np.c_[found, np.ones(len(found), np.int64)] * copies[:, None])
            return sums.ravel()

        sums = summed(packed, moved).reshape(parts, len(start), -1).astype(np.int64)
        used = sums[:, :, -1:] > 0
        books = np.where(used, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), books)
    return Codebooks(books)


def with_codes(whole: DataFrame, books: Codebooks | None) -> DataFrame:
    """``whole`` with ``codes`` (the nearest entry of each part, in order) and ``error`` (the squared distances' sum).

    Both are null for vectors of another length than the codebooks', and without codebooks.
    """
    whole = whole.drop("codes", "error")
    schema = T.StructType([*whole.schema, *T.StructType.fromDDL("codes array<int>, error long")])
    place = whole.columns.index("whole")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            column = block.column(place)
            fits = np.zeros(len(block), bool) if books is None else column.value_lengths().to_numpy() == books.width
            codes, error = pa.nulls(len(block), pa.list_(pa.int32())), pa.nulls(len(block), pa.int64())
            if fits.any():
                vectors = matrix(column.filter(pa.array(fits)), books.width)
                found = []
                total = np.zeros(len(vectors), np.int64)
                for entries, (parts, _, which) in zip(books.entries, distinct_parts(vectors, len(books.entries))):
                    best, far = nearest_entries(parts, entries)
                    found.append(best[which])
                    total += far[which]
                at = np.where(fits, np.cumsum(fits) - 1, 0)
                take = pa.array(at, mask=~fits)
                codes = pa.array(list(np.stack(found, axis=1).astype(np.int32)), pa.list_(pa.int32())).take(take)
                error = pa.array(total).take(take)
            yield pa.RecordBatch.from_arrays([*block.columns, codes, error], names=schema.names)

    return whole.mapInArrow(run, schema)


def compression_report(vectors: DataFrame) -> DataFrame:
    """Per vector its code in hexadecimal digits and its error, beside the summed error of its label."""
    whole = whole_vectors(vectors.select("vec_id", "embedding", "label")).drop("embedding")
    books = fit_codebooks(whole)
    coded = written(with_codes(whole, books).select(
        "vec_id", "label", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"), "error"), "vector_codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256"))
