"""I-Match fingerprints: hashes of the terms of a text that are neither common nor unique.

A text keeps its distinct terms within a band of inverse document frequency. Each of
many randomised lexicon subsets hashes the sorted terms that it shares with the text.
An edit changes only the hashes of subsets that hold a changed term, so the share of
equal hashes tells how alike two texts are. Subsets come in several sizes: small ones
tell long texts apart, large ones short texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse.llm.common import column_function

# Share of documents that hold a term: at least, at most. So the band has no more terms than
# 10,000 average documents hold, and may be sent to every task.
BAND = (1e-4, 0.05)
COUNTED = 1 << 18  # term hashes that a Python worker sorts and adds up at once; Spark adds up the rest

SHARES = (1 / 2, 1 / 8, 1 / 32, 1 / 128, 1 / 512, 1 / 2048)  # of all terms in a subset
SUBSETS = 16  # of each size
SALTS = np.random.default_rng(11).integers(1, 1 << 63, len(SHARES) * SUBSETS, dtype=np.uint64) | np.uint64(1)
LIMITS = np.repeat([np.uint64(share * 2 ** 64) for share in SHARES], SUBSETS)
AT_ONCE = 1024  # terms of a text that are hashed for all subsets at once
NONE = "0000"  # a subset that shares no term with the text
HEX = 4


def term_hashes(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct words of a text, without regard to ASCII case."""
    words = set((text or "").encode().lower().split())
    return np.sort(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``term`` (its hash as a signed number) and the number of rows of ``docs`` whose ``text`` holds it; tasks add up before rows move."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added_up() -> pa.RecordBatch:
            terms, rows = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(rows.astype(np.int64))], ["term", "docs"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(term_hashes(text))
                size += len(held[-1])
                if size >= COUNTED:
                    yield added_up()
                    held, size = [], 0
        yield added_up()

    return docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


def terms_in_band(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms whose document frequency, counted over all of ``docs``, is in the band."""
    rows = docs.count()
    chosen = document_frequencies(docs).where((F.col("docs") >= band[0] * rows) & (F.col("docs") <= max(1.0, band[1] * rows)))
    return np.sort(chosen.select("term").toArrow().column(0).to_numpy().view(np.uint64))


def fingerprint(text: str | None, in_band: np.ndarray) -> str:
    """One hash for each lexicon subset. A text without terms in the band uses all its terms.

    A subset's hash adds up those of its terms, so it depends on the set alone.
    """
    found = term_hashes(text)
    places = np.searchsorted(in_band, found)
    kept = found[places < len(in_band)]
    kept = kept[in_band[places[places < len(in_band)]] == kept]
    kept = kept if len(kept) else found
    sums, some = np.zeros(1 + len(SALTS), np.uint64), np.zeros(1 + len(SALTS), bool)
    sums[0], some[0] = np.bitwise_xor.reduce(kept), len(kept) > 0
    for start in range(0, len(kept), AT_ONCE):
        terms = kept[start:start + AT_ONCE, None]
        mixed = (terms ^ (terms >> np.uint64(29))) * SALTS
        mixed ^= mixed >> np.uint64(32)
        member = mixed * np.uint64(0x9E3779B97F4A7C15) < LIMITS
        mixed *= member
        sums[1:] += mixed.sum(axis=0, dtype=np.uint64)
        some[1:] |= member.any(axis=0)
    short = (sums * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(">u2")
    return np.where(some, np.maximum(short, 1), 0).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among the smallest subsets that suffice.

    A size suffices if half of its subsets share terms with the texts. Texts too short
    for all sizes are alike only if their whole term sets are.
    """
    if a == b:
        return 1.0
    for size in reversed(range(len(SHARES))):
        pairs = [(a[i:i + HEX], b[i:i + HEX]) for i in range(HEX * (1 + size * SUBSETS), HEX * (1 + (size + 1) * SUBSETS), HEX)]
        used = [x == y for x, y in pairs if x != NONE or y != NONE]
        if len(used) >= SUBSETS / 2:
            return sum(used) / len(used)
    return float(a[:HEX] == b[:HEX] != NONE)


def with_fingerprints(docs: DataFrame, in_band: np.ndarray, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of one of its text columns. Null counts as empty; equal texts get equal fingerprints."""
    known = docs.sparkSession.sparkContext.broadcast(in_band)
    made = column_function(docs.sparkSession, "string", lambda texts: [fingerprint(t, known.value) for t in texts])
    return docs.withColumn(name, made(text))


def with_likeness(prints: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """``prints`` with the likeness of two fingerprint columns."""
    return prints.withColumn(name, column_function(prints.sparkSession, "double", lambda x, y: list(map(likeness, x, y)))(a, b))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``packed``, the compressed ``text``, in its place."""
    pack = column_function(docs.sparkSession, "binary", lambda texts: [None if t is None else zlib.compress(t.encode(), 1) for t in texts])
    return docs.withColumn("packed", pack("text")).drop("text")


def unpacked(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """``docs`` with texts in place of compressed ones; ``names`` gives each packed column's new name."""
    unpack = column_function(docs.sparkSession, "string", lambda texts: [None if t is None else zlib.decompress(t).decode() for t in texts])
    return docs.withColumns({name: unpack(column) for column, name in names.items()}).drop(*names)


def with_next(docs: DataFrame, columns: list[str], prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row with the next ``doc_id``; the first row follows the last.

    Rows of one id are ordered by a hash of their ``text``, rows without an id come last.
    Rows are dealt out by ranges of ids. The first row of each range is also put at the
    end of the range before, so each range finds its rows' followers by itself. ``prepare``
    adds costly columns to the dealt rows, once for each. Texts move compressed: they are
    most of what the shuffle keeps on disk.
    """
    from pyspark.ml.feature import Bucketizer  # only here: Python workers load this module, and need 30 MB more each with pyspark.ml

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.col("doc_id").cast("double")
    cuts = sorted(set(docs.select(at.alias("at")).approxQuantile("at", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    ranges = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="at", outputCol="range")
    key = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", F.xxhash64("text").alias("text_hash"))
    dealt = ranges.transform(docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), F.coalesce(at, F.lit(float("inf"))).alias("at"))).drop("at")
    firsts = sorted((r["range"], r["first"]) for r in dealt.groupBy("range").agg(F.min("key").alias("first")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    known = docs.sparkSession.createDataFrame(before, f"key {dealt.schema['key'].dataType.simpleString()}, range double")
    heads = dealt.drop("range").join(F.broadcast(known), "key").dropDuplicates(["range"])  # one row for each range
    rows = dealt.withColumn("head", F.lit(0)).unionByName(heads.withColumn("head", F.lit(1)))
    place = "place in order"
    rows = prepare(rows.select("row.*", F.struct("range", "head", "key").alias(place)))
    own = [c for c in rows.columns if c != place and c not in {f"next_{c}" for c in columns}]
    rows = packed(rows.select(place, "text", F.struct(*(c for c in own if c != "text")).alias("row")))
    order = Window.partitionBy(F.col(place)["range"]).orderBy(F.col(place)["head"], F.col(place)["key"])
    following = F.lead(F.struct("packed", "row")).over(order).alias("next")
    pairs = rows.select("row", "packed", following, F.col(place)["head"].alias("head")).where("head = 0")
    moved = [c for c in columns if c != "text"]
    pairs = pairs.select("row", "packed", *([F.col("next")["packed"].alias("next_packed")] if "text" in columns else []),
                         F.struct(F.lit(0), *(F.col("next")["row"][c].alias(c) for c in moved)).alias("next"))
    texts = {"packed": "text"} | ({"next_packed": "next_text"} if "text" in columns else {})
    return unpacked(pairs, texts).select(
        *("text" if c == "text" else F.col("row")[c].alias(c) for c in own),
        *("next_text" if c == "text" else F.col("next")[c].alias(f"next_{c}") for c in columns))
