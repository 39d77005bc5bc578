"""Codes, errors and codebooks equal those of comparing every part with every entry."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tickerhouse.llm import vector_codes
from tickerhouse.llm.common import read_table
from tickerhouse.llm.vector_codes import compression_report, distinct_parts, nearest_entries


def plain_report(rows: list[tuple]) -> list[tuple]:
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    parts = np.array([v for _, v, _ in kept]).reshape(len(kept), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()

    def assigned():
        far = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        return far.argmin(axis=2), far.min(axis=2).sum(axis=1)

    for _ in range(6):
        nearest, _ = assigned()
        for part, entry in np.ndindex(books.shape[:2]):
            own = parts[nearest[:, part] == entry, part]
            books[part, entry] = own.sum(axis=0) // len(own) if len(own) else books[part, entry]
    nearest, error = assigned()
    of_label: Counter = Counter()
    for (_, _, label), e in zip(kept, error.tolist()):
        of_label[label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted((i, "".join(f"{n:02x}" for n in row), e, of_label[label], digest)
                  for (i, _, label), row, e in zip(kept, nearest.tolist(), error.tolist()))


@pytest.mark.parametrize("block", [vector_codes.BLOCK, 50])
def test_equals_plain_comparison(spark, sf001, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    table = read_table(spark, sf001, "embeddings").select("vec_id", "embedding", "label")
    assert sorted(map(tuple, compression_report(table.repartition(3)).collect())) == plain_report(table.collect())


def test_odd_vectors(spark):
    rows = [(i, [float(i % 3), -0.5] * 8, i % 2 or None) for i in range(12)] + [(5, [0.1] * 16, 1), (20, None, 1), (21, [float("nan")] * 16, 1),
            (22, [None] * 16, 1), (23, [float("-inf")] * 16, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS whole", "2 AS codes", "3 AS error")
    assert sorted(map(tuple, compression_report(table).collect())) == plain_report([
        (i, None if v is None else [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows])
    short = spark.createDataFrame([(1, [1.0] * 8, 1), (2, [1.0], 1), (None, [1e30] * 8, None)], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in compression_report(short).collect()}
    assert found[1].code == "00" * 8 and found[2].code is None and found[None].code == "01" * 8
    assert compression_report(table.limit(0)).count() == 0


def test_walk_shares_prefixes(monkeypatch):
    """Small branches, large ones and single leaves give the same distances."""
    draw = np.random.default_rng(2)
    rows = np.r_[draw.integers(-3, 3, (3000, 5)), np.c_[np.full(900, 7), draw.integers(-90, 90, (900, 4))]]
    entries = draw.integers(-9, 9, (16, 5))
    (parts, copies, which), = distinct_parts(rows, 1)
    assert (parts[which] == rows).all() and copies.sum() == len(rows)
    plain = ((parts[:, None] - entries) ** 2).sum(axis=2)
    for twigs in (1, 40, 10_000):
        monkeypatch.setattr(vector_codes, "TWIGS", twigs)
        best, error = nearest_entries(parts, entries)
        assert (best == plain.argmin(axis=1)).all() and (error == plain.min(axis=1)).all()
