"""Personal data found by rules and by a boosted-tree model, all in Spark SQL functions.

Wide patterns propose spans that may be an e-mail address, an IP address, a card or a
phone number; they may overlap. Strict rules accept some outright. The others are judged
by gradient-boosted trees that know a candidate's format and the text around it, but not
what the strict rules look at. The trees are fitted on candidates that the rules accept
and on those that cannot be right, such as card numbers with a wrong check digit. The
rest have no label. A threshold for each kind, set so that it finds most of all accepted
spans, selects the further ones. Fitted trees become column expressions, so finding spans needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import written

KINDS = ("email", "ip", "card", "phone")

# The rules' patterns. Possessive quantifiers and the look-behinds change no match: they
# keep the search linear on long runs of letters or digits.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# What the model may add: other separators, written-out signs, no country code.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)*+",
    "ip": r"(?<![0-9])[0-9]{1,4}+(?:[.,:][0-9]{1,4}+){3}+",
    "card": r"(?<![0-9])[0-9](?:[\x20._-]?+[0-9]){11,18}+",
    "phone": r"(?<![0-9])\(?[0-9]{1,4}\)?(?:[\x20.-]{1,2}\(?[0-9]{2,4}+\)?){2,4}+",
}

# A text without these holds no match of either pattern; most texts are done after this look.
NEEDED = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9][.,:][0-9]++[.,:][0-9]", "card": r"[0-9].?[0-9].?[0-9].?[0-9]",
          "phone": r"\+[0-9]|[0-9]\)?[\x20.-]{1,2}\(?[0-9]{2}"}

# Words near a candidate that tell its kind.
HINTS = {"email": "mail|contact", "ip": "ip|host|server|address", "card": "card|visa|credit|iban|account",
         "phone": "phone|tel|call|fax|mobile"}
FEATURES = ("kind", "length", "digits", "groups", "longest", "signs", "tied_before", "tied_after", "quoted", "hinted")

FOUND = 0.95  # share of the accepted spans that a threshold selects, at least
BLOCK = 256  # characters or numbers that are handled together
ZONE = 2**31  # beyond every place in a text
SPAN = "struct<start: int, kind: int, end: int, value: string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running results of an associative ``merge`` over an array of whole numbers from 0 up.

    Works in blocks: one growing array for all values would be copied for each of them.
    """
    def extended(done: Column, value: Column) -> Column:
        return F.array_append(done, merge(F.element_at(done, -1), value))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0).cast("long")), lambda done, block: extended(done, F.element_at(block, -1)))
        return let(before, lambda before: F.flatten(F.transform(blocks, lambda block, i: F.transform(
            F.slice(block, F.lit(2), F.size(block)), lambda value: merge(F.get(before, i), value)))))

    return let(values, lambda values: let(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK)),
                    lambda first: F.aggregate(F.slice(values, first, F.lit(BLOCK)), F.array(F.lit(0).cast("long")), extended)), joined))


def blocks_of(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` characters, for ``part``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))


def part(blocks: Column, start: Column, end: Column) -> Column:
    """A text's characters from ``start`` to before ``end``, without a walk from its beginning."""
    first = F.floor(start / BLOCK).cast("int")
    near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
    return F.when(end > start, F.substring(F.array_join(near, ""), start - first * BLOCK + 1, end - start)).otherwise(F.lit(""))


def spans(text: Column, patterns: dict[str, str], kind: int) -> Column:
    """All matches of a kind's pattern, from left to right, with their places in code points."""
    pattern = patterns[KINDS[kind]]

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        ends = running(F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value)), lambda a, b: a + b)
        return F.zip_with(values, ends, lambda value, end: F.struct(
            (end - F.length(value)).cast("int").alias("start"), F.lit(kind).alias("kind"), end.cast("int").alias("end"), value.alias("value")))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(NEEDED[KINDS[kind]]), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.when(
        F.size(values) > 0, placed(values)).otherwise(none))).otherwise(none)


def possible(span: Column, kind: str) -> Column:
    """Whether a match of either pattern can be right: its domain, number range, check digit or length."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return {
        "email": span["value"].rlike(r"(@|at[)\]]).*(\.|[(\[]dot[)\]])"),
        "ip": span["value"].rlike(rf"^{part}([.,:]{part}){{3}}$"),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def strict_spans(text: Column) -> Column:
    """The spans that the rules accept, by start, then kind."""
    return F.array_sort(F.concat(*(F.filter(spans(text, STRICT, i), lambda s: possible(s, kind))
                                   for i, kind in enumerate(KINDS))))


def in_zone(span: Column, kind: Column) -> Column:
    """A span's place when each kind has a copy of the text for itself, one after the other."""
    return F.struct((span["start"] + kind * ZONE).alias("start"), (span["end"] + kind * ZONE).alias("end"))


def overlapping(found: Column, others: Column) -> Column:
    """For each place of ``found``, which are in order, whether it overlaps one of ``others``.

    All places are put in order of their starts. One overlaps another if an earlier one
    ends after its start or a later one starts before its end.
    """
    def marks(places: Column, other: bool) -> Column:
        return F.transform(places, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(other).alias("other")))

    def judged(order: Column) -> Column:
        last = len(KINDS) * ZONE
        reached = running(F.transform(order, lambda s: F.when(s["other"], s["end"]).otherwise(0)), F.greatest)
        # Later starts count down from the last place, so that their running maximum is the next start.
        ahead = F.reverse(running(F.transform(F.reverse(order), lambda s: F.when(s["other"], last - s["start"]).otherwise(0)), F.greatest))
        flags = F.zip_with(order, F.arrays_zip(reached.alias("reached"), ahead.alias("ahead")), lambda s, near: F.when(
            ~s["other"], (near["reached"] > s["start"]) | (last - near["ahead"] < s["end"])))
        return F.filter(flags, lambda flag: flag.isNotNull())

    return let(F.array_sort(F.concat(marks(found, False), marks(others, True))), judged)


def described(span: Column, blocks: Column, own: Column, taken: Column) -> Column:
    """A candidate with its features, and whether it overlaps an accepted span of its kind (``own``) or of any (``taken``)."""
    value = span["value"]
    groups = F.filter(F.split(value, r"[^0-9A-Za-z]+"), lambda g: g != "")
    after = part(blocks, span["end"], span["end"] + 1)

    def features(before: Column) -> Column:
        hinted = reduce(lambda a, b: a | b, ((span["kind"] == i) & F.lower(before).rlike(HINTS[k]) for i, k in enumerate(KINDS)))
        made = {
            "kind": span["kind"], "length": F.length(value), "digits": F.length(F.regexp_replace(value, "[^0-9]", "")),
            "groups": F.size(groups), "longest": F.array_max(F.transform(groups, F.length)),
            "signs": F.size(F.array_distinct(F.split(F.regexp_replace(value, "[0-9A-Za-z]", ""), ""))),
            "tied_before": before.rlike("[0-9A-Za-z_]$"), "tied_after": after.rlike("[0-9A-Za-z_]"),
            "quoted": before.rlike("[\"'=]"), "hinted": hinted,
        }
        return F.struct(span.alias("span"), own.alias("own"), taken.alias("taken"),
                        *(F.coalesce(made[f].cast("double"), F.lit(0.0)).alias(f) for f in FEATURES))

    return let(part(blocks, F.greatest(span["start"] - 24, F.lit(0)), span["start"]), features)


def candidates(text: Column, strict: Column) -> Column:
    """What the wide patterns propose, beside the spans that the rules accept."""
    def judged(found: Column) -> Column:
        zones = F.transform(found, lambda s: in_zone(s, s["kind"]))
        own = F.transform(strict, lambda s: in_zone(s, s["kind"]))
        every = F.flatten(F.transform(strict, lambda s: F.array(*(in_zone(s, F.lit(i)) for i in range(len(KINDS))))))
        near = F.arrays_zip(overlapping(zones, own).alias("own"), overlapping(zones, every).alias("taken"))
        return let(blocks_of(text), lambda blocks: F.zip_with(
            found, near, lambda s, n: described(s, blocks, n["own"], n["taken"])))

    return let(F.concat(*(spans(text, WIDE, i) for i in range(len(KINDS)))), lambda found: F.when(
        F.size(found) > 0, judged(found)).otherwise(F.array()))


def tree_value(node, candidate: Column) -> Column:
    """A fitted regression tree as a column expression."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    return F.when(candidate[FEATURES[split.featureIndex()]] <= split.threshold(), tree_value(node.leftChild(), candidate)
                  ).otherwise(tree_value(node.rightChild(), candidate))


def fit_selector(proposed: DataFrame, seed: int = 1):
    """Fit the trees and their thresholds; returns a function from a candidate to whether it is selected.

    Trees, their split points and thresholds all come from every labelled candidate of
    ``proposed``: equal ones become one row, weighted by their number. A few shallow trees
    cannot learn single candidates by heart, so none are kept apart for the thresholds. Candidates that the rules neither accept nor exclude are left out: they
    may be right. Without candidates of both outcomes nothing is selected.
    """
    def can_be(candidate: Column) -> Column:
        return reduce(lambda a, b: a | b, ((candidate["kind"] == i) & possible(candidate["span"], k) for i, k in enumerate(KINDS)))

    found = proposed.select(F.explode("wide").alias("c"))
    label = F.when(F.col("c.own"), 1.0).when(F.col("c.taken") | ~can_be(F.col("c")), 0.0)
    labelled = found.select(*(F.col(f"c.{f}") for f in FEATURES), label.alias("label")).where("label is not null")
    known = written(labelled.groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("rows")), "candidates")
    outcomes = [r["count"] for r in known.groupBy("label").count().collect()]
    if len(outcomes) < 2:
        return lambda candidate: F.lit(False)
    # Spark looks for split points in a sample when there are more rows than maxBins squared (and than 10,000).
    bins = max(32, isqrt(sum(outcomes)) + 1)
    fitted = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, maxBins=bins, seed=seed, weightCol="rows").fit(fitted)
    trees = [(weight, tree._java_obj.rootNode()) for weight, tree in zip(model.treeWeights, model.trees)]

    def score(candidate: Column) -> Column:
        return reduce(lambda a, b: a + b, (F.lit(weight) * tree_value(root, candidate) for weight, root in trees))

    kept = known.where("label = 1").select("kind", F.round(score(F.struct(*FEATURES)), 3).alias("score"), "rows")
    counts = kept.groupBy("kind", "score").agg(F.sum("rows").alias("rows")).collect()
    least = {}
    for kind in range(len(KINDS)):
        ranked = sorted((r for r in counts if r["kind"] == kind), key=lambda r: -r["score"])
        found, rows = 0, sum(r["rows"] for r in ranked)
        for row in ranked:
            if found < FOUND * rows and row["score"] > 0:
                least[kind] = row["score"]
            found += row["rows"]
    chosen = [(kind, threshold) for kind, threshold in least.items()]
    if not chosen:
        return lambda candidate: F.lit(False)
    return lambda candidate: reduce(lambda a, b: a | b, (
        (candidate["kind"] == kind) & possible(candidate["span"], KINDS[kind]) & (score(candidate) >= threshold - 0.0005)
        for kind, threshold in chosen))


def proposed_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``strict``, the spans that the rules accept, and ``wide``, the model's candidates."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("strict", strict_spans(text)).withColumn("wide", candidates(text, F.col("strict")))


def selected_spans(proposed: DataFrame) -> DataFrame:
    """``proposed`` with ``spans``: the rules' spans and those that the model selects, by start, then kind.

    A span has ``start``, ``kind`` (a position in ``KINDS``), ``end`` (exclusive) and
    ``value``; places count code points. The model adds no span that overlaps one of the
    rules'. Null texts have no spans; repeated rows get equal ones.
    """
    selected = fit_selector(proposed)
    added = F.filter("wide", lambda c: ~c["taken"] & selected(c))
    return proposed.withColumn("spans", F.array_sort(F.concat("strict", F.transform(added, lambda c: c["span"]))))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; ``n_chars``, if there, is the new length.

    Of overlapping spans the first counts, and the part of another that reaches beyond it goes too.
    """
    text = F.coalesce("text", F.lit(""))
    marked = selected_spans(written(proposed_spans(docs.select(F.struct("*").alias("row"), "text")), "personal_data"))

    def replaced(blocks: Column, reached: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            at = F.when(i > 0, F.get(reached, i - 1)).otherwise(0)
            mark = F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit(">"))
            return F.concat(part(blocks, at, span["start"]), F.when(span["start"] >= at, mark).otherwise(F.lit("")))

        return F.concat(F.array_join(F.transform("spans", piece), ""), part(blocks, F.element_at(reached, -1), F.length(text)))

    reached = running(F.transform("spans", lambda s: s["end"]), F.greatest)
    clean = let(blocks_of(text), lambda blocks: let(reached, lambda reached: replaced(blocks, reached)))
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    names = [c for c in docs.columns if c not in ("text", "n_chars")]
    new = marked.select("row", clean.alias("text"))
    return new.select(*(F.col("row")[c].alias(c) for c in names), "text", *(
        [F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")] if "n_chars" in docs.columns else [])
                      ).select(*docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the rules' counts and a digest of their spans, and all spans as text."""
    def listed(column: str) -> Column:
        kinds = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")

    counts = [F.size(F.filter("strict", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    proposed = written(proposed_spans(docs.select("doc_id", "text")).drop("text"), "personal_data")
    return selected_spans(proposed).select(
        "doc_id", *counts, F.sha2(listed("strict").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
