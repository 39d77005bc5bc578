"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Texts are normalised to words. Every run of ten consecutive words of a benchmark item
is a window; an item with fewer words is one window. Each distinct benchmark word gets a
character of its own, so a window is a string of at most ten characters and a document
one of as many characters as it has words. The automaton over all windows reads that
string once; places in it are word numbers, which lead back to places in the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import with_columns

WINDOW = 10  # words
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Letters of benchmark text for one automaton, about; a larger benchmark is looked for in several passes.
# They hold fewer words than there are characters to stand for them.
PASS_LETTERS = 1_000_000
UNKNOWN = "\0"  # stands for every word that no benchmark item has
FIRST_SYMBOL = 0xE000  # above the surrogates, which are no characters


def lowered(text: str | None) -> str:
    """A text with A-Z in lower case, all else as it was; null is empty."""
    return (text or "").encode().lower().decode()


class Windows:
    """The automaton over the windows of some benchmark items, given as (id, text)."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        texts = defaultdict(set)  # items with the same words share their windows
        for item, text in items:
            texts[tuple(WORDS.findall(lowered(text)))].add(item)
        self.symbols: dict[str, str] = {}
        self.items = [sorted(ids - {None}) for words, ids in texts.items() if words]
        found = defaultdict(list)
        for number, words in enumerate(filter(None, texts)):
            line = "".join(self.symbols.setdefault(w, chr(FIRST_SYMBOL + len(self.symbols))) for w in words)
            for start in range(max(1, len(line) - window + 1)):
                found[line[start:start + window]].append(number)
        self.automaton = ahocorasick.Automaton()
        for line, numbers in found.items():
            self.automaton.add_word(line, (len(line), numbers))
        self.automaton.make_automaton()

    def hits(self, words: list[str]) -> tuple[list[tuple[int, int]], set[int]]:
        """Runs of hit words (first, last exclusive), and the numbers of the items that hit them."""
        if not self.symbols:
            return [], set()
        symbol = self.symbols.get
        runs: list[tuple[int, int]] = []
        numbers: set[int] = set()
        for last, (length, found) in self.automaton.iter("".join([symbol(w, UNKNOWN) for w in words])):
            start, end = last + 1 - length, last + 1
            while runs and runs[-1][1] >= start:  # ends never go back, starts may
                start = min(start, runs.pop()[0])
            runs.append((start, end))
            numbers.update(found)
        return runs, numbers


@lru_cache(maxsize=1)
def windows_of(items: tuple[tuple[str | None, str], ...], window: int) -> Windows:
    """The automaton of some items; tasks that follow each other in one process share it."""
    return Windows(list(items), window)


def benchmark_passes(benchmark: DataFrame) -> Iterator[tuple[tuple[str | None, str], ...]]:
    """The items as (id as text, text) in parts of about ``PASS_LETTERS``, one part at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    letters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = letters // PASS_LETTERS + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield tuple(sorted((tuple(row) for row in rows), key=lambda row: (row[0] or "", row[1])))


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with what it shares with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``hit_spans`` (``first_word``, ``last_word``, ``start``, ``end``: runs of words that lie in
    an occurrence of a window; ends are exclusive and ``start`` and ``end`` count code points of the
    text as it came) and ``hit_items`` (distinct item ids as text, sorted). Null texts have
    no words, items without words no windows. An item without an id marks words, but is
    not listed. Rows of one item_id count as one item with several texts. Columns of
    ``docs`` with these names are replaced. An item's words are looked for in whole texts,
    however long or frequent they are.
    """
    made = ("n_words long, hit_spans array<struct<first_word: long, last_word: long, start: long, end: long>>, "
            "hit_items array<string>")
    for turn, items in enumerate(benchmark_passes(benchmark)):
        known = docs.sparkSession.sparkContext.broadcast(items)

        def start(known=known):
            windows = windows_of(known.value, window)

            def look(texts, spans=None, ids=None):
                out = {"n_words": [], "hit_spans": [], "hit_items": []}
                for i, text in enumerate(map(lowered, texts)):
                    words = WORDS.findall(text)
                    runs, numbers = windows.hits(words)
                    found = {item for number in numbers for item in windows.items[number]}
                    if spans is not None:
                        runs = merged(runs + [(s["first_word"], s["last_word"]) for s in spans[i]])
                        found.update(ids[i])
                    places = [m.span() for m in WORDS.finditer(text)] if runs else []
                    out["n_words"].append(len(words))
                    out["hit_spans"].append([{"first_word": a, "last_word": b, "start": places[a][0], "end": places[b - 1][1]}
                                             for a, b in runs])
                    out["hit_items"].append(sorted(found))
                return out

            return look

        if turn:
            before = {name: f"{name} so far" for name in ("hit_spans", "hit_items")}
            docs = with_columns(docs.withColumnsRenamed(before), ["text", *before.values()], made, start).drop(*before.values())
        else:
            docs = with_columns(docs, ["text"], made, start)
    return docs


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def hit_words(spans: str = "hit_spans") -> Column:
    """How many words the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["last_word"] - s["first_word"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, those hit by benchmark windows, and the items they come from."""
    found = with_benchmark_hits(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))
