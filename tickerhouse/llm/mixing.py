"""Mix sources to target weights with exact quotas of blocks.

Documents are dealt into blocks within their source. A source's target, in words, fixes
how many blocks the mix draws from it. A splitting tree deals these quotas out to the
output shards: at each node a multivariate hypergeometric draw says how many blocks of
each source go left. Every shard can walk from the root to its own leaf alone, and the
shards' parts add up to the quotas exactly. A shard then takes its disjoint run of each
source's permuted blocks and shuffles the documents it gets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse.llm.common import WORD, written

BLOCK_WORDS = 1_000_000  # words of a block, about
BLOCK_ROWS = 20_000  # documents of a block, about, at most
SHARD_BLOCKS = 8  # blocks of a shard, about
MOST = 3  # times that the mix takes a document, at most


def source_targets(sizes: dict[str | None, int], weights: list[float], most: int = MOST) -> dict[str | None, float]:
    """Words to take from each source: all sources' words shared out by weight.

    ``weights`` repeat over the sources in code-point order, null last. No target
    exceeds ``most`` times its source; the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        share = left / (sum(weight[s] for s in order if s not in targets) or 1)
        above = [s for s in order if s not in targets and share * weight[s] > most * sizes[s]]
        if not above:
            return {s: float(targets.get(s, share * weight[s])) for s in order}
        targets |= {s: most * sizes[s] for s in above}


def shard_quotas(quotas: list[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, count): the part of each source's drawn blocks that one shard takes."""
    first, count, low, high = np.zeros(len(quotas), np.int64), np.array(quotas, np.int64), 0, shards
    while high - low > 1:
        middle, total = (low + high) // 2, int(count.sum())
        left_total = total * (middle - low) // (high - low)
        random = np.random.default_rng([seed, low, high])
        left = random.multivariate_hypergeometric(count, left_total, method="marginals" if total < 10 ** 9 else "count")
        if shard < middle:
            count, high = left, middle
        else:
            first, count, low = first + left, count - left, middle
    return first, count


def fill(rest: float, sizes: np.ndarray, tries: int = 64) -> np.ndarray:
    """Choose documents whose sizes add up to about ``rest``.

    Takes, in order, whatever still fits, then one more if that comes nearer. A block of
    few documents tries more orders, drawn from a fixed seed, and keeps the nearest sum.
    """
    random, nearest, kept = np.random.default_rng(len(sizes)), np.inf, np.zeros(len(sizes), bool)
    for turn in range(tries if len(sizes) <= 1000 else 1):
        order = random.permutation(len(sizes)) if turn else np.arange(len(sizes))
        chosen, left = np.zeros(len(sizes), bool), rest
        for i in order:
            if sizes[i] <= left:
                chosen[i], left = True, left - sizes[i]
        others = np.flatnonzero(~chosen)
        if len(others):
            best = others[np.argmin(np.abs(sizes[others] - left))]
            if abs(sizes[best] - left) < left:
                chosen[best], left = True, left - sizes[best]
        if abs(left) < nearest:
            nearest, kept = abs(left), chosen
    return kept


def mixing_plan(docs: DataFrame, weights: list[float], seed: int = 5) -> DataFrame:
    """Where the mix puts each document: ``doc_id``, ``text_hash``, ``size`` (words), ``source``,
    ``source_size``, ``target`` (words) and ``shards``, one entry for each time it is taken.

    Whole passes over a source take every block. What is left of its target takes
    permuted blocks until one does not fit, and of that one the documents that do.
    Rows that repeat both doc_id and text are one unit, taken or left together. Null
    texts have no words; a null source is a source. The driver holds one row for each
    source. Equal inputs give equal plans, whatever their partitions.
    """
    spark = docs.sparkSession
    units = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("text").alias("text_hash"))
    units = written(units, "mixing_units")
    # A null source joins like any other under a name that no source has.
    units = units.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    found = units.groupBy("source", "key").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = {r["source"]: r["size"] for r in found}
    targets = source_targets(sizes, weights)
    table = [(r["key"], i, r["size"], targets[r["source"]], max(1, -(-r["size"] // BLOCK_WORDS), -(-r["rows"] // BLOCK_ROWS)))
             for i, r in enumerate(sorted(found, key=lambda r: r["key"]))]
    sources = spark.createDataFrame(table, "key string, place int, source_size long, target double, n_blocks long")
    units = units.join(F.broadcast(sources), "key").withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), "n_blocks"))
    place = ["place", "block"]

    blocks = units.groupBy(*place).agg(F.sum("size").alias("words"), F.first("target").alias("target"),
                                       F.first("source_size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("int")
    order = Window.partitionBy("place").orderBy(F.xxhash64(F.lit(seed + 1), "block"), "block")
    so_far = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("passes", passes).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size") - F.coalesce(so_far, F.lit(0)))
    blocks = written(blocks.withColumn("whole", F.col("passes") + (F.col("rest") >= F.col("words")).cast("int")).withColumn(
        "part", (F.col("rest") > 0) & (F.col("rest") < F.col("words"))), "mixing_blocks")

    draws = blocks.select(*place, F.posexplode(F.array_repeat(F.lit(0), F.col("whole") + F.col("part").cast("int"))).alias("turn", "_"))
    mixed = Window.partitionBy("place").orderBy(F.xxhash64(F.lit(seed + 2), "block", "turn"), "block", "turn")
    draws = draws.select(*place, "turn", (F.row_number().over(mixed) - 1).cast("long").alias("draw"))
    drawn = dict(draws.groupBy("place").count().collect())
    quotas = [drawn.get(i, 0) for i in range(len(table))]
    shards = max(1, -(-sum(quotas) // SHARD_BLOCKS))

    def leaves(batches):
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_quotas(quotas, shards, int(shard), seed)
                places = np.repeat(np.arange(len(quotas)), count)
                starts = np.repeat(np.cumsum(count) - count, count)
                yield pd.DataFrame({"place": places, "draw": np.arange(count.sum()) - starts + np.repeat(first, count), "shard": shard})

    taken = draws.join(spark.range(shards).mapInPandas(leaves, "place int, draw long, shard int"), ["place", "draw"])
    taken = taken.groupBy(*place).agg(F.transform(F.array_sort(F.collect_list(F.struct("turn", "shard"))),
                                                  lambda x: x["shard"]).alias("shards"))
    blocks = written(blocks.select(*place, "whole", "part", "rest").join(taken, place), "mixing_draws")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "text_hash"])
        return rows[fill(rows["rest"].iloc[0], rows["size"].to_numpy())][["place", "order"]]

    order = F.xxhash64(F.lit(seed + 3), "doc_id", "text_hash")
    edge = units.join(blocks.where("part").select(*place, "rest"), place).groupBy("place", order.alias("order"), "rest").agg(
        F.sum("size").alias("size"), F.first("text_hash").alias("text_hash"))
    chosen = edge.groupBy("place").applyInPandas(choose, "place int, order long").withColumn("chosen", F.lit(True))
    planned = units.join(blocks.drop("rest"), place, "left").withColumn("order", order).join(chosen, ["place", "order"], "left")
    times = F.col("whole") + (F.col("part") & F.col("chosen").isNotNull()).cast("int")
    return planned.select("doc_id", "text_hash", "size", "source", "source_size", "target",
                          F.coalesce(F.slice("shards", F.lit(1), times), F.array().cast("array<int>")).alias("shards"))


def mixed_documents(docs: DataFrame, weights: list[float], seed: int = 5) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the plan takes it, by shard and shuffled within.

    Columns stay as they are. A document that the plan leaves out has no row.
    """
    plan = mixing_plan(docs, weights, seed).where(F.size("shards") > 0)
    keys = plan.select(F.struct("doc_id", "text_hash").alias("key"), "shards").dropDuplicates(["key"])
    packed = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    placed = packed.join(keys, "key").select("row", "key", F.posexplode("shards").alias("turn", "shard"))
    # Shards are dealt out in turn: by their hashes, some tasks would get several and others none.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = placed.repartitionById(tasks, "shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 4), "key", "turn"))
    return shuffled.select("row.*")


def mixing_report(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Per document its words, its source's words and target, and the words that the mix takes of it."""
    plan = mixing_plan(docs, weights)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source")
