"""Near-duplicate groups equal those of comparing every pair of fingerprints."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickerhouse.llm.components import connected_components
from tickerhouse.llm.simhash import LARGE, fingerprint, links_in, near_duplicates, near_fingerprints, one_of_each


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(signed: list[int]) -> list[int]:
    """The smallest value reachable from each one over links of at most four bits."""
    unsigned = [v % (1 << 64) for v in signed]
    least = list(signed)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(unsigned):
            for j, b in enumerate(unsigned):
                if least[j] < least[i] and (a ^ b).bit_count() <= 4:
                    least[i], changed = least[j], True
    return least


def test_fingerprints(odd_rows):
    for row in odd_rows[:7] + odd_rows[8:]:
        assert fingerprint(row[1], 4) % (1 << 64) == plain_fingerprint(row[1])


@pytest.mark.parametrize("dense", [False, True])
def test_links_connect_all_near_pairs(spark, dense):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 1 << 63, 3 if dense else 40, dtype=np.uint64)
    values = {int(c) for c in centres}
    for _ in range(300):  # walks of a few bits, so groups form chains as well
        value = int(draw.choice(sorted(values)))
        for bit in draw.integers(0, 64, draw.integers(1, 7)):
            value ^= 1 << int(bit)
        values.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "simhash long"), 4)
    found = dict(connected_components(links).collect())
    assert [found.get(v, v) for v in signed] == groups_of(signed)


def test_large_signatures_lose_no_link():
    draw = np.random.default_rng(7)
    values = draw.integers(0, 1 << 43, 2 * LARGE, dtype=np.uint64)  # all other bits are shared
    near = values[:500].copy()
    for bits in draw.integers(0, 43, (4, 500), dtype=np.uint64):
        near ^= np.uint64(1) << bits
    values = np.unique(np.r_[values, near])
    a, b = links_in(np.zeros(len(values), np.int64), values, 4)
    assert (np.bitwise_count(a ^ b) <= 4).all()
    known = {int(v): {int(v)} for v in values}
    for x, y in zip(a.tolist(), b.tolist()):
        if known[x] is not known[y]:
            known[x] |= known[y]
            known.update(dict.fromkeys(known[y], known[x]))
    for i, value in enumerate(values):
        assert all(int(v) in known[int(value)] for v in values[i + 1:][np.bitwise_count(values[i + 1:] ^ value) <= 4])


def test_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_odd_rows(odd_documents, no_documents, clashing):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    names = {(r.doc_id, r.simhash): r.component_id for r in found}
    assert {v for (_, simhash), v in names.items() if simhash == 0} == {3}  # null and empty texts are one group
    assert near_duplicates(no_documents).count() == 0
    kept = one_of_each(clashing)
    assert kept.columns == clashing.columns
    assert kept.count() == len({r.component for r in found})
