"""Encodings equal the tokenizers library's, and decoding names every token."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from tickerhouse.llm import bpe
from tickerhouse.llm.bpe import PrefixBpe, decode_documents, encode_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "  ", "it's DON'T we'll 'LL x'S", "aaaa aaaaaaa", "<|endoftext|>a<|startoftext|> b", "é ̈x \xa0y İstanbul ΣΣ. ß",
       "tab\there\r\nx\x1cy\x85z", "日本語 12345 ½ 😀👍🏽 !!??", "\x00\x01 \x7f", "x" * 500]


def test_equals_the_library():
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("abcdeinthr 'é.,1") for _ in range(draw.randint(1, 80))) for _ in range(1500)]
    texts += ["".join(draw.choice("ahe") for _ in range(draw.randint(1, 40))) for _ in range(1500)]
    expected = [e.ids for e in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]
    assert PrefixBpe(open(VOCABULARY, encoding="utf-8").read()).encode(texts) == expected


def test_documents_round_trip(odd_documents, no_documents):
    library = Tokenizer.from_file(VOCABULARY)
    encoded = encode_documents(odd_documents, VOCABULARY, keep=["doc_id", "text"])
    rows = decode_documents(encoded, VOCABULARY).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(no_documents, VOCABULARY).count() == 0


def test_memory_is_bounded_by_characters(monkeypatch):
    """Made-up texts without spaces are forgotten at once, short chunks when there are many."""
    monkeypatch.setattr(bpe, "REMEMBERED", 2_000)
    codec, draw = PrefixBpe(open(VOCABULARY, encoding="utf-8").read()), random.Random(4)
    library = Tokenizer.from_file(VOCABULARY)
    for _ in range(40):
        texts = ["".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(500)), " ".join(str(draw.random()) for _ in range(20))]
        assert codec.encode(texts) == [library.encode(text, add_special_tokens=False).ids for text in texts]
        assert sum(map(len, codec.known)) == codec.remembered <= 3_000 and max(map(len, codec.known)) <= bpe.LONGEST


def test_other_alphabets_are_cut_together():
    """Made-up text of any characters below U+3100; one library call cuts all its chunks without white space."""
    draw, calls = random.Random(5), []
    codec = PrefixBpe(open(VOCABULARY, encoding="utf-8").read())
    cut = codec.cut
    codec.cut = lambda text: calls.append(text) or cut(text)
    texts = [" ".join(f"é{draw.randint(0, 999)}ñ" for _ in range(50)) for _ in range(20)]
    odd = ["".join(draw.choice([" ", "a", chr(draw.randint(1, 0x30FF))]) for _ in range(60)) for _ in range(3000)]
    library = Tokenizer.from_file(VOCABULARY)
    assert codec.encode(texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)] and len(calls) == 1
    assert codec.encode(odd) == [e.ids for e in library.encode_batch(odd, add_special_tokens=False)]
