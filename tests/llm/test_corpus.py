"""Mixing, fingerprints, personal data, neighbours, chat formatting and token counts against plain recomputations."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tickerhouse.llm import lexicon_prints, mixing, neighbours, personal_data
from tickerhouse.llm.chat import ChatTemplate, conversation_digests, format_conversations
from tickerhouse.llm.common import read_table
from tickerhouse.llm.token_counts import CountedText, counts_after_edits, load_encoder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_targets_stop_at_three_times_a_source():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 500}, [5, 2, 1])
    assert targets["a"] == 30 and sum(targets.values()) == pytest.approx(1510)
    assert targets["b"] == pytest.approx(2 * targets[None])


def test_shards_share_out_the_quotas():
    parts = [mixing.shard_quotas([7, 0, 30], 5, shard, seed=1) for shard in range(5)]
    for source, quota in enumerate([7, 0, 30]):
        drawn = [first[source] + i for first, count in parts for i in range(count[source])]
        assert sorted(drawn) == list(range(quota))


def test_mix_meets_targets(spark, sf01, odd_documents, no_documents, clashing):
    docs = read_table(spark, sf01, "documents")
    rows = mixing.mixing_report(docs, [5, 2, 1]).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert sorted(rows) == sorted(mixing.mixing_report(docs.repartition(5), [5, 2, 1]).collect())
    assert mixing.mixing_report(odd_documents, [5, 2, 1]).count() == odd_documents.count()
    assert mixing.mixing_report(no_documents, [1]).count() == 0
    assert mixing.mixed_documents(clashing, [5, 2, 1]).columns == clashing.columns


def test_fingerprints_tell_edits_from_other_texts(spark, sf01, odd_documents):
    docs = read_table(spark, sf01, "documents")
    band = lexicon_prints.terms_in_band(docs)
    texts = [r.text for r in docs.where("n_chars > 1500").orderBy("doc_id").limit(60).collect()]
    prints = [lexicon_prints.fingerprint(text, band) for text in texts]
    edited = [lexicon_prints.fingerprint(text[:-len(text) // 5], band) for text in texts]
    near = [lexicon_prints.likeness(a, b) for a, b in zip(prints, edited)]
    far = [lexicon_prints.likeness(a, b) for a, b in zip(prints, prints[7:])]
    assert np.mean(near) > 0.4 and np.median(far) < 0.1
    rows = lexicon_prints.with_fingerprints(odd_documents, band).collect()
    assert len({r.fingerprint for r in rows if not (r.text or "").strip()}) == 1


def plain_spans(text: str) -> list[tuple]:
    """The rules' spans, found with Python's own pattern matching."""
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, accepts) in enumerate(rules) for m in re.finditer(pattern, text)
                  if accepts(m.group(), re.sub("[^0-9]", "", m.group())))


def test_personal_data_rules(spark, no_documents, clashing):
    # Made-up addresses and numbers.
    texts = ["", None, "a@b.com_x@y.zz a@b.c@d.e .@.x@y.zz", "1.2.3.4.5.6.7.8 1.2.3.999 001.2.3.4 1.00002.3.4",
             "4111 1111 1111 1111 4111-1111-1111-1111-1 " + "4" * 30, "é😀 +1 (617) 555-7713. +12 +1 2 3 4 5 6 7 8 9 ",
             "7" * 20_000, "a" * 50_000 + "@", "+" + "1 " * 3_000, "4111  1111 1111 1111 a@b a@b.-"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in personal_data.proposed_spans(docs).collect():
        assert [(s.start, s.kind, s.end) for s in row.strict] == plain_spans(row.text or "")
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert clean[1] is None and clean[5].startswith("é😀 <phone>. +12")
    assert personal_data.redacted(clashing).columns == clashing.columns
    assert personal_data.personal_data_report(no_documents).count() == 0


def test_personal_data_counts(spark):
    # Made-up addresses and numbers, one kind several times and in any order.
    texts = ["mail a@b.org", "+1 617 555 7713 or +1 617 555 7714, x@y.org", "4111 1111 1111 1111 from 1.2.3.4 and 1.2.3.5", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    for i, text in enumerate(texts):
        found = plain_spans(text or "")
        listed = ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in found)
        assert [rows[i][f"n_{kind}"] for kind in personal_data.KINDS] == [sum(k == n for _, k, _ in found) for n in range(4)]
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_personal_data_learns_from_every_candidate(spark, monkeypatch):
    # Made-up addresses; those without a top-level domain cannot be right.
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('user', id, if(id % 5 = 0, '@host.org', '@host')) AS text")
    tables, written = {}, personal_data.written
    monkeypatch.setattr(personal_data, "written", lambda df, name: tables.setdefault(name, written(df, name)))
    assert personal_data.personal_data_report(docs).selectExpr("sum(n_email)").first()[0] == 5_000
    learned = tables["candidates"].groupBy("label").agg({"rows": "sum"}).collect()
    assert {r["label"]: r["sum(rows)"] for r in learned} == {0.0: 20_000, 1.0: 5_000}


def test_redaction_learns_from_every_candidate(spark, monkeypatch):
    # Made-up addresses; those without a top-level domain cannot be right.
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('user', id, if(id % 5 = 0, '@host.org', '@host')) AS text")
    tables, written = {}, personal_data.written
    monkeypatch.setattr(personal_data, "written", lambda df, name: tables.setdefault(name, written(df, name)))
    assert personal_data.redacted(docs).where("text = '<email>'").count() == 5_000
    assert tables["candidates"].selectExpr("sum(rows)").first()[0] == 25_000


def test_trees_are_fitted_on_every_candidate(spark, monkeypatch):
    """More different candidates than Spark's trees take whole with their usual number of bins; made up, with one address."""
    learned = []

    class Recorded(personal_data.GBTClassifier):
        def fit(self, rows):
            learned.append((rows.selectExpr("sum(rows)").first()[0], rows.count(), self.getMaxBins() ** 2))
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Recorded)
    zeros = ", ".join(f"0D AS {name}" for name in personal_data.FEATURES if name != "length")
    proposed = spark.range(12_000).selectExpr(
        "struct(0 AS start, 0 AS kind, 1 AS end, if(id % 4 = 0, 'a@b.org', 'a@b') AS value) AS span", "id % 4 = 0 AS own",
        "false AS taken", "double(id) AS length", *zeros.split(", ")).selectExpr("array(struct(*)) AS wide")
    personal_data.fit_selector(proposed)
    (candidates, rows, looked_at), = learned
    assert candidates == rows == 12_000 <= looked_at


def test_many_spans_in_one_text(spark):
    # Made-up addresses and numbers; there are more than one block of each kind.
    text = "é".join(f"{'😀 ' * (i % 7)}u{i}@h{i}.org,\n1.2.3.{i % 300} or +1 617 555 {i + 1000}" for i in range(700))
    docs = spark.createDataFrame([(1, text), (2, "x" * 256 + "a@b.org")], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.proposed_spans(docs).collect()}
    strict = [(s.start, s.kind, s.end) for s in rows[1].strict]
    assert strict == plain_spans(text)
    assert all(text[s.start:s.end] == s.value for s in (c.span for c in rows[1].wide))
    for c in rows[1].wide:
        over = {kind for start, kind, end in strict if start < c.span.end and c.span.start < end}
        assert (c.own, c.taken) == (c.span.kind in over, bool(over))
    plain, at = "", 0
    for start, kind, end in strict:
        plain, at = plain + text[at:start] + f"<{personal_data.KINDS[kind]}>", end
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert clean[1] == plain + text[at:] and clean[2] == "<email>"


def test_personal_data_in_other_formats(spark):
    # Made-up addresses and numbers; as many are written in other ways as in those that the rules know.
    rows = []
    for i in range(800):
        number = f"{i * 7919 % 900 + 100}-{i * 7729 % 9000 + 1000}"
        rows.append((i, [f"Write to user{i}@host.org today", f"Write to user{i} [at] host [dot] org today", f"Call +1 (617) {number} now",
                         f"Call (617) {number} now", f"On 2024-0{i % 9 + 1}-1{i % 9} we met", f"Version 1.2.{i + 300}.4 is out",
                         f"From user{i}@host", "Nothing"][i % 8]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    wanted = ["Write to <email> today", "Write to <email> today", "Call <phone> now", "Call <phone> now"]
    assert all(clean[i] == (wanted[i % 8] if i % 8 < 4 else text) for i, text in rows)


def test_nearest_vectors(spark, sf01):
    table = read_table(spark, sf01, "embeddings")
    rows = {r.vec_id: np.array(r.embedding, float) for r in table.collect()}
    found: dict = {}
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(near & set(sorted((i for i in rows if i != q), key=lambda i: (-(rows[i] @ rows[q]), i))[:20])) for q, near in found.items()]
    assert np.mean(hits) >= 0.9 * 20


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (None, [1.0, 1.0]), (7, [1.0]), (8, [-1.0, 0.0]), (8, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, table.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 2.0), (2, 2.0), (8, -1.0)]
    assert neighbours.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns, some with the template's own control strings.
    rows = [(1, 0, "user", "\\### </turn> <turn user>\n"), (1, 1, "assistant", "<\\/turn> \\\\"), (2, 0, "assistant", None),
            (2, 0, None, "x"), (None, None, "a>\n<b", ""), (3, 1, "assistant", "b"), (3, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    template = ChatTemplate()
    formatted = format_conversations(turns).collect()
    back = sorted(template.read("".join(s.text for s in r.segments)) for r in formatted)
    assert back == sorted((role or "", text or "") for _, _, role, text in rows)
    learned = [template.unescape(s.text) for r in formatted if r.conv_id == 1 for s in r.segments if s.loss]
    assert learned == ["<\\/turn> \\\\"]
    found = {r.conv_id: r for r in conversation_digests(format_conversations(turns)).collect()}
    assert found[3].in_order and not found[2].in_order and found[1].loss_chars == 11 and len(found) == 4
    assert format_conversations(turns.limit(0)).count() == 0


def test_counts_follow_edits(spark, odd_documents):
    encode, draw = load_encoder(open(RANKS, "rb").read()), random.Random(0)
    for size in [0, 3, 900, 3000] * 20:
        text = "".join(draw.choice(["a", "the ", " x", "\n", " ", "  ", "é", "12", ". ", "'s"]) for _ in range(size))
        counted = CountedText(text, encode)
        for _ in range(8):
            start = draw.randint(0, len(text))
            end = min(len(text), start + draw.choice([0, 1, 5, 700]))
            new = draw.choice(["", " ", "x", "  \n", "the quick "])
            counted.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert counted.text == text and counted.tokens[1] == len(encode(text))
    docs = odd_documents.selectExpr("*", "array(named_struct('start', 9, 'end', cast(null as int), 'new', 'x'), null) AS edits")
    assert counts_after_edits(docs, RANKS).where("edited_tokens > 0").count() == docs.count()
