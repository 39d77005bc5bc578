"""Small document tables with odd rows; all their texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, ties, copies and repeated rows."""
    long = prose(1, 30_000)
    rows = [(1, prose(2, 80), "en", "a"), (1, prose(2, 80), "en", "a"), (2, prose(2, 80) + " more", "en", "b"),
            (3, "", "en", "a"), (4, None, None, None), (None, prose(3, 40), "en", "b"), (None, None, None, None),
            (5, long, "en", "c"), (6, " \t\n ", "en", "c"), (7, "One!", "de", "a"), (8, prose(4, 200), "de", None)]
    return [(*row, len(row[1]) if row[1] else None) for row in rows]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def clashing(odd_documents):
    """The odd rows with extra columns named like those that operators make."""
    from pyspark.sql import functions as F
    return odd_documents.withColumns({name: F.lit("mine") for name in (
        "simhash", "component", "size", "shards", "strict", "spans", "ids", "score", "key", "row", "x")})
