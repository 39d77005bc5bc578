"""Token counts that follow edits.

Each document keeps a segment tree over short runs of its text: every node holds the
characters and tokens below it. An edit finds the runs it touches, encodes only those
(with a neighbour where their common edge may no longer separate tokens) and updates the
sums above them.
"""

from __future__ import annotations

import base64
import re
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from tickerhouse.llm.common import with_columns

# How texts are cut before byte pairs are merged; no token spans two of these pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RUN = 400  # characters of a leaf, about

# A single space between two other characters always starts a new piece.
EDGE = re.compile(r"(?<=\S) (?=\S)")


class CountedText:
    """A text with its segment tree, in heap order: node i has the children 2i and 2i + 1."""

    def __init__(self, text: str, encode):
        self.encode = encode
        cuts = [0]
        while cuts[-1] + RUN < len(text) and (edge := EDGE.search(text, cuts[-1] + RUN)):
            cuts.append(edge.start())
        runs = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        self.leaves = 1 << (len(runs) - 1).bit_length()
        self.runs = runs + [""] * (self.leaves - len(runs))
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        self.encoded = 0  # characters encoded so far
        for i, run in enumerate(runs):
            self.chars[self.leaves + i], self.tokens[self.leaves + i] = len(run), self.count(run)
        for node in range(self.leaves - 1, 0, -1):
            self.add_up(node)

    def count(self, run: str) -> int:
        self.encoded += len(run)
        return len(self.encode(run))

    def add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and how far into it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if place >= self.chars[node]:
                place -= self.chars[node]
                node += 1
        return node - self.leaves, place

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to ``end``."""
        length = self.chars[1]
        start = max(0, min(start, length))
        end = max(start, min(end, length))
        if not length:
            first = last = offset = 0
        else:
            # Two characters on either side decide whether a run's edge still holds.
            first, offset = self.leaf_at(max(0, start - 2))
            offset += start - max(0, start - 2)
            last, _ = self.leaf_at(min(length - 1, end + 1))
        old = "".join(self.runs[first:last + 1])
        changed = old[:offset] + new + old[offset + end - start:]
        for i in range(first, last + 1):
            self.set_leaf(i, changed if i == first else "")

    def set_leaf(self, leaf: int, run: str) -> None:
        self.runs[leaf] = run
        node = self.leaves + leaf
        self.chars[node], self.tokens[node] = len(run), self.count(run) if run else 0
        while node > 1:
            node //= 2
            self.add_up(node)

    @property
    def text(self) -> str:
        return "".join(self.runs)


def load_encoder(ranks: bytes):
    """An encoding from the lines of a rank file."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary


def counts_after_edits(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with its token counts before and after its ``edits`` (array of ``start``, ``end``, ``new``), applied in turn.

    Adds ``n_tokens``, ``edited_tokens`` and ``reencoded_chars``, the characters that the
    edits made it encode. Places count code points of the text as it then stands and are
    moved into it. A null text is empty; null edits change nothing; null places are the
    text's start and the edit's own start. ``ranks`` is the path of a rank file on the
    machine that starts the job.
    """
    table = docs.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def start():
        encode = load_encoder(table.value)

        def count(texts, edits):
            out = {"n_tokens": [], "edited_tokens": [], "reencoded_chars": []}
            for text, changes in zip(texts, edits):
                counted = CountedText(text or "", encode)
                out["n_tokens"].append(counted.tokens[1])
                counted.encoded = 0
                for edit in changes or []:
                    if edit is not None:
                        at = edit["start"] or 0
                        counted.replace(at, at if edit["end"] is None else edit["end"], edit["new"] or "")
                out["edited_tokens"].append(counted.tokens[1])
                out["reencoded_chars"].append(counted.encoded)
            return out

        return count

    return with_columns(docs, ["text", "edits"], "n_tokens long, edited_tokens long, reencoded_chars long", start)
