"""Approximate nearest neighbours by counting collisions on single projections.

Each block of vectors is sorted along a number of random lines. A query opens a window
around its own place on every line and widens all of them together, as if the lines
were hashed anew with wider buckets, until enough vectors lie in most of its windows.
Those are verified with exact inner products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
COLLISIONS = 0.6  # share of the lines on which a vector must lie in the query's window
VERIFIED = 0.35  # share of a block that is verified for each query, at least
FIRST, WIDER, ROUNDS = 1.2, 1.1, 16  # first half-width of the windows in vector lengths, its growth, rounds
BLOCK = 16_384  # vectors of a block, about
QUERY_BLOCK = 8_192  # queries that meet a block together, about


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` vectors of one block for each query: largest inner product, then smallest id.

    A further coordinate gives all vectors one length, so that the largest inner product
    is the smallest distance.
    """
    norms = (vectors ** 2).sum(axis=1)
    longest = norms.max()
    lines = np.random.default_rng(3).normal(size=(vectors.shape[1] + 1, LINES))
    spots = vectors @ lines[:-1] + np.sqrt(np.maximum(longest - norms, 0))[:, None] * lines[-1]
    order = np.argsort(spots, axis=0, kind="stable")
    spots = np.take_along_axis(spots, order, axis=0).T.copy()
    # Where each vector stands on each line: it is in a window if its place is.
    places = np.argsort(order, axis=0).T.astype(np.uint16 if len(ids) < 1 << 16 else np.uint32)
    # Queries have the vectors' length too: only their direction decides.
    scaled = queries * np.sqrt(longest / np.maximum((queries ** 2).sum(axis=1), 1e-300))[:, None]
    centres = scaled @ lines[:-1]
    enough = min(len(ids), max(20 * k, int(VERIFIED * len(ids))))
    needed = int(np.ceil(COLLISIONS * LINES))
    radii = np.sqrt(longest) * FIRST * WIDER ** np.arange(ROUNDS)
    radii[-1] = np.inf  # the last round reaches every vector
    low, high = np.empty((2, ROUNDS, len(queries), LINES), places.dtype)
    for i in range(LINES):
        low[:, :, i] = np.searchsorted(spots[i], centres[:, i] - radii[:, None])
        high[:, :, i] = np.searchsorted(spots[i], centres[:, i] + radii[:, None], "right")
    found = []
    for q, query in enumerate(queries):
        for first, size in zip(low[:, q], high[:, q] - low[:, q]):
            collisions = np.zeros(len(ids), np.uint8)
            for i in range(LINES):
                collisions += places[i] - first[i] < size[i]  # unsigned: places before the window are far beyond it
            near = np.flatnonzero(collisions >= needed)
            if len(near) >= enough:
                break
        near = near[ids[near] != query_ids[q]]
        rough = vectors[near] @ query
        if len(near) > k:  # the few that can be among the best, ties and rounding included
            least = np.partition(rough, len(near) - k)[len(near) - k]
            near = near[rough >= least - 1e-9 * max(1.0, longest, abs(least))]
        scores = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[near][best], scores[best]))
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query its ``k`` nearest rows of ``vectors`` (both ``vec_id``, ``embedding``), except its own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product
    in double precision. Every block of queries meets every block of vectors; a query's
    best of each block are then merged. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without an id. Only vectors of the
    query's own length are compared. Repeated ids count as rows of their own among the
    vectors and once among the queries.
    """
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        nonzero = F.exists("embedding", lambda x: x != 0)
        return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
            F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & nonzero)

    vectors, queries = usable(vectors), usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks, query_blocks = max(1, -(-vectors.count() // BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int"), "width": F.size("embedding")}
                                ).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(block["vec_id"].to_numpy(), np.stack(block["embedding"]), asked["vec_id"].to_numpy(),
                            np.stack(asked["embedding"]), k)

    meet = ["width", "block", "query_block"]
    found = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*meet).cogroup(
        dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*meet)).applyInPandas(
            search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
