"""BPE encoding and decoding with shared prefixes.

The encoding of a word is fixed by the last token of each of its prefixes: token t ends
prefix p when t is a suffix of p and BPE would leave t apart from the token that ends
the rest of p. So words that share a prefix share its states. The distinct words of a
batch are laid out as a trie (in sorted order, a word's nodes follow those it shares
with the word before) and walked depth-first; the states of each shared prefix are
computed once.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with an end-of-word suffix.
Its normalizer and pre-tokenizer cut texts into words, and its merges rank the pairs.
"""

from __future__ import annotations

import gc
import json
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickerhouse.llm.common import map_batches

# Characters of white-space-free chunks whose ids a task remembers before it starts afresh, and
# the longest chunk that it remembers: longer ones seldom come again.
REMEMBERED = 3_000_000
LONGEST = 40

# How the pre-tokenizer cuts lower-case ASCII text; other text goes through the library.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


class PrefixBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        library = Tokenizer.from_str(spec)
        self.normalize = library.normalizer.normalize_str
        self.cut = library.pre_tokenizer.pre_tokenize_str
        model = parsed["model"]
        self.suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.names = {i: t for t, i in [*ids.items(), *self.special.items()]}

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made = dict.fromkeys(ids.values(), -1)
        unreachable = set()
        for rank, (left, right) in enumerate(model["merges"]):
            pair, token = (ids[left], ids[right]), ids[left + right]
            self.rank[pair] = rank
            if not self.apart(*pair, before=rank) or unreachable.intersection(pair):
                unreachable.add(token)
            self.parts[token], self.made[token] = pair, rank
        self.inside = {t: i for t, i in ids.items() if i not in unreachable and not t.endswith(self.suffix)}
        self.final = {t.removesuffix(self.suffix): i for t, i in ids.items()
                      if i not in unreachable and t.endswith(self.suffix)}
        self.length = {i: len(t) for words in (self.inside, self.final) for t, i in words.items()}
        self.longest = max(self.length.values())
        self.neighbours: dict[int, bool] = {}  # by left << 20 | right
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers, so that a text's are joined at once
        self.remembered = 0  # characters of known chunks

    def apart(self, left: int, right: int, before: int = 1 << 60) -> bool:
        """Whether BPE keeps two neighbouring tokens apart, looking at merges ranked under ``before``.

        Undoes the merges of both tokens at their common edge, latest first. The pieces
        that meet there merge across it if that pair ranks ahead of the merges that
        used them inside their tokens; of equal pairs the left one merges first.
        """
        left_used = right_used = before
        while True:
            across = self.rank.get((left, right))
            if across is not None and across < left_used and across <= right_used and across < before:
                return False
            if self.made[left] < 0 and self.made[right] < 0:
                return True
            if self.made[left] > self.made[right]:
                left_used, left = self.made[left], self.parts[left][1]
            else:
                right_used, right = self.made[right], self.parts[right][0]

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Token ids of distinct words, walking their trie depth-first."""
        found, before = {}, ""
        ends: list[int] = []  # ends[i]: the token that ends the encoding of the first i + 1 characters
        neighbours, apart, length, longest = self.neighbours, self.apart, self.length, self.longest
        inside, final, known, keep = self.inside.get, self.final.get, neighbours.get, ends.append
        if len(neighbours) > 500_000:
            neighbours.clear()
        for word in sorted(words):
            if word in self.final:
                found[word] = (self.final[word],)
                continue
            size, shared = len(word), 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del ends[min(shared, size - 1):]
            for end in range(len(ends) + 1, size + 1):
                tokens = inside if end < size else final
                start, first = end - 1, end - longest if end > longest else 0
                while start >= first:
                    token = tokens(word[start:end])
                    if token is not None:
                        if not start:
                            keep(token)
                            break
                        pair = ends[start - 1] << 20 | token
                        free = known(pair)
                        if free is None:
                            free = neighbours[pair] = apart(ends[start - 1], token)
                        if free:
                            keep(token)
                            break
                    start -= 1
            token, at, back = ends.pop(), size, []
            while True:
                back.append(token)
                at -= length[token]
                if not at:
                    break
                token = ends[at - 1]
            found[word] = tuple(reversed(back))
            before = word
        return found

    def words(self, chunks: Iterable[str]) -> dict[str, list[str]]:
        """The byte-level words of chunks without spaces or line feeds."""
        found, others = {}, []
        for chunk in chunks:
            if chunk.isascii() and chunk.isprintable():
                found[chunk] = ASCII_WORDS.findall(chunk.lower())
            elif chunk.split() == [chunk]:
                others.append(chunk)
            else:
                found[chunk] = [word for word, _ in self.cut(self.normalize(chunk))]
        # One call for all chunks without white space: there are gaps only between their words.
        groups, reached = [], -1
        for word, (start, end) in self.cut(self.normalize(" ".join(others))):
            if start > reached:
                groups.append([])
            groups[-1].append(word)
            reached = end
        if len(groups) != len(others):
            groups = [[word for word, _ in self.cut(self.normalize(chunk))] for chunk in others]
        return found | dict(zip(others, groups))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; strings of special tokens in a text become those tokens."""
        return [ids.tolist() for ids in self.encode_arrays(texts)]

    def encode_arrays(self, texts: list[str]) -> list[np.ndarray]:
        """``encode`` with an array of 32-bit numbers for each text."""
        pieces = [self.split_special.split(text) for text in texts]
        chunks = [[piece if i % 2 else piece.replace("\n", " ").split(" ") for i, piece in enumerate(text)]
                  for text in pieces]
        if self.remembered > REMEMBERED:
            self.known.clear()
            self.remembered = 0
        known, long = self.known, []
        new = set().union(*(part for text in chunks for part in text[::2])).difference(known)
        cut = self.words(new)
        ids = {word: array("i", tokens).tobytes() for word, tokens in self.encode_words(
            {word for words in cut.values() for word in words}).items()}
        for chunk, words in cut.items():
            known[chunk] = ids[words[0]] if len(words) == 1 else b"".join([ids[word] for word in words])
            self.remembered += len(chunk)
            if len(chunk) > LONGEST:
                long.append(chunk)
        out = []
        for text in chunks:
            tokens = [np.int32(self.special[part]).tobytes() if i % 2 else b"".join(map(known.__getitem__, part))
                      for i, part in enumerate(text)]
            out.append(np.frombuffer(b"".join(tokens), np.int32))
        for chunk in long:
            self.remembered -= len(chunk)
            del known[chunk]
        return out


@lru_cache(maxsize=1)
def codec_for(spec: str) -> PrefixBpe:
    """The encoder of a vocabulary; tasks that follow each other in one process share it."""
    return PrefixBpe(spec)


def encode_documents(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Each document's token ids: the columns ``keep`` (default ``doc_id``) and ``ids`` array<int>.

    A null text counts as empty and has no ids; repeated rows and null keys stay as they
    are. ``vocabulary`` is the path of the JSON file on the machine that starts the job.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))
    keep = ["doc_id"] if keep is None else keep
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def start():
        codec = codec_for(spec.value)

        def encode(text, *kept):
            gc.disable()  # nothing here makes cycles, and the collector would walk all remembered ids
            try:
                return dict(zip(keep, kept)) | {"ids": codec.encode_arrays(text)}
            finally:
                gc.enable()

        return encode

    source = docs.withColumns({"text": F.coalesce("text", F.lit(""))})
    return map_batches(source, ["text", *keep], schema, start)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``: the tokens of ``ids``, special ones too, joined by spaces.

    The vocabulary has no decoder of its own, so word ends stay visible as its suffix.
    """
    parsed = PrefixBpe(Path(vocabulary).read_text(encoding="utf-8")).names
    names = encoded.sparkSession.sparkContext.broadcast([parsed.get(i, "") for i in range(max(parsed) + 1)])
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())])

    def run(batches):
        tokens = None
        for batch in batches:
            tokens = tokens if tokens is not None else pa.array(names.value, pa.string())
            ids = batch.column("ids")
            words = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values))
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(words, " ")],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document its token count and SHA-256 digests of its ids and of their decoded text."""
    return decode_documents(encode_documents(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
