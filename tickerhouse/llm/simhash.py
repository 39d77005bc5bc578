"""Near-duplicate documents by SimHash, found with deletion-variant signatures.

Two 64-bit fingerprints that differ in at most four bits, cut into three segments,
have one segment that differs in at most one bit. With that bit left out the segments
are equal. So each fingerprint is filed under 64 signatures, one for each bit left out
of its segment; fingerprints that share a signature are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import map_batches, written
from tickerhouse.llm.components import connected_components

SEED = 42
BITS = 64

# Signatures of up to this many fingerprints are compared pair by pair in one go over a
# whole batch; larger ones are searched from fingerprint to fingerprint.
SMALL = 16

# Those of more than this many are first filed again by their other bits.
LARGE = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number; zero without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def simhash_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``simhash`` (longs) of every row of ``docs``; null texts count as empty."""
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    schema = source.select("doc_id", "text_hash", F.lit(0).cast("long").alias("simhash")).schema
    return map_batches(source, ["doc_id", "text_hash", "text"], schema, lambda: lambda ids, hashes, texts: {
        "doc_id": ids, "text_hash": hashes, "simhash": [fingerprint(text, shingle) for text in texts]})


def segments_of(distance: int) -> list[tuple[int, int]]:
    """(shift, width) of the fewest segments of which one differs in at most one bit."""
    count = distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def signatures(distance: int) -> list:
    """One signature expression for each bit that a segment can leave out: the bit's number above the other bits."""
    simhash, out = F.col("simhash"), []
    for shift, width in segments_of(distance):
        for bit in range(shift, shift + width):
            others = ((1 << width) - 1 << shift) & ~(1 << bit)
            kept = simhash.bitwiseAND(F.lit(others - (1 << BITS) if others >> BITS - 1 else others))
            out.append(F.xxhash64(F.lit(bit), kept))
    return out


def walk(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Links that join each connected group of ``values``: (newly reached values, the value they hang on).

    Each value is compared only with those not reached yet, so a dense group costs about
    as many comparisons as it has members, and no value is linked twice.
    """
    left = values
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                reached, left = left[near], left[~near]
                yield reached, at
                queue.extend(reached)


def filed_again(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``values`` under new keys, sorted by them, once for each of ``distance + 1`` parts of the bits in which they vary.

    Values that differ in at most ``distance`` bits agree in one of the parts.
    """
    varying = int(np.bitwise_or.reduce(values ^ values[0]))
    for bits in np.array_split([bit for bit in range(BITS) if varying >> bit & 1], distance + 1):
        keys = values & np.uint64(sum(1 << int(bit) for bit in bits))
        order = np.argsort(keys)
        yield keys[order], values[order]


def links_in(keys: np.ndarray, values: np.ndarray, distance: int, large: float = LARGE) -> tuple[np.ndarray, np.ndarray]:
    """Links between values under the same key; ``keys`` are sorted and each key is complete."""
    if not len(keys):
        return values, values
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    a, b = [], []
    small = np.repeat(sizes <= SMALL, sizes)
    few_keys, few = keys[small], values[small]
    for step in range(1, SMALL):
        near = (few_keys[step:] == few_keys[:-step]) & (np.bitwise_count(few[step:] ^ few[:-step]) <= distance)
        if not (few_keys[step:] == few_keys[:-step]).any():
            break
        a.append(few[step:][near])
        b.append(few[:-step][near])
    for i in np.flatnonzero(sizes > large):
        for linked in (links_in(*again, distance, np.inf) for again in filed_again(values[starts[i]:starts[i] + sizes[i]], distance)):
            a.append(linked[0])
            b.append(linked[1])
    for i in np.flatnonzero((sizes > SMALL) & (sizes <= large)):
        for reached, at in walk(values[starts[i]:starts[i] + sizes[i]], distance):
            a.append(reached)
            b.append(np.full(len(reached), at))
    return np.concatenate([values[:0], *a]), np.concatenate([values[:0], *b])


def near_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``simhash`` that connect all pairs within ``distance`` bits."""
    filed = prints.select("simhash", F.explode(F.array(*signatures(distance))).alias("signature"))
    filed = filed.repartition("signature").sortWithinPartitions("signature").select("signature", "simhash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(upto: int) -> pa.RecordBatch:
            a, b = links_in(keys[:upto], values[:upto], distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < max(100_000, len(keys)):  # a key that fills many batches is put together in few steps
                continue
            keys = np.concatenate([keys, *(x.column(0).to_numpy() for x in held)])
            values = np.concatenate([values, *(x.column(1).to_numpy().view(np.uint64) for x in held)])
            held, rows = [], 0
            done = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if done:
                yield linked(done)
                keys, values = keys[done:], values[done:]
        keys = np.concatenate([keys, *(x.column(0).to_numpy() for x in held)])
        values = np.concatenate([values, *(x.column(1).to_numpy().view(np.uint64) for x in held)])
        yield linked(len(keys))

    return filed.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    One row per row of ``docs``: ``doc_id``, ``text_hash``, ``simhash``, ``component`` (a number
    of the group) and ``component_id`` (the smallest doc_id in it). Equal fingerprints are one
    node, so thousands of copies cost no more than one text. Null and empty texts have
    fingerprint zero and are linked like any other; a null doc_id never names a group
    unless it has no other member. An empty table gives no rows.
    """
    prints = written(simhash_fingerprints(docs, shingle), "simhash")
    firsts = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_fingerprints(firsts.select("simhash"), distance))
    groups = firsts.join(components.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.select("simhash", "component").join(names, "component")
    return prints.join(named, "simhash").select("doc_id", "text_hash", "simhash", "component", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of every group of near duplicates: that of its smallest doc_id.

    Rows that repeat a doc_id within a group count as copies too. Columns stay as they are.
    """
    marked = near_duplicates(docs, shingle, distance)
    chosen = marked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("chosen"))
    packed = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    kept = packed.join(chosen.select(F.col("chosen").alias("key")), "key", "left_semi").dropDuplicates(["key"])
    return kept.select("row.*")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint as 16 hexadecimal digits and its group's smallest doc_id."""
    return near_duplicates(docs, shingle=4, distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
