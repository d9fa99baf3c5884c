"""Mixing sources to target weights with a splitting tree over blocks.

Every source gets a target number of words: its weight's share of the mixture, at
most :attr:`Recipe.cap` times its own size, the excess shared again among the others.
A hash deals a source's documents into blocks of about :attr:`Recipe.block_words`
words, in random order. A source is taken whole as often as its target allows; for
the rest its first blocks are taken, and documents of one last block fill the gap.

The block quotas of all sources are then split among the output shards: a tree halves
the shards again and again, and each node draws the left half's share of every
source's blocks from the multivariate hypergeometric distribution. Every node is
seeded by its place, so each shard finds its own exact quotas without the others, the
draws are disjoint, and reruns agree. Inside a shard documents are shuffled by hash.

Only one row per source reaches the driver, and one per source and block is shuffled;
texts move once, to their shards. One source may hold most rows: its blocks are equal
in size and spread over all tasks.

Null texts have no words. Documents without a source form a source that sorts last.
Empty sources get nothing. Repeated rows are taken or left together. Columns of the
input named like result columns are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ferry.llm.scratch import Scratch
from ferry.llm.words import n_words
from ferry.sources.tables import read_table

_PLAN = "src int, source string, source_size long, target double, blocks long, whole int, rest double"


@dataclass(frozen=True)
class Recipe:
    """What a mixture is made of.

    ``weights`` repeat over the sources in code point order, ``rate`` is the
    mixture's size over the corpus's, ``cap`` the most that a source is repeated.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    rate: float = 1.5
    cap: int = 2
    block_words: int = 1_000_000
    shard_blocks: int = 16
    seed: int = 1


def source_targets(sizes: dict[str | None, int], recipe: Recipe) -> dict[str | None, float]:
    """Words that each source gives to the mixture."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: recipe.weights[i % len(recipe.weights)] for i, s in enumerate(order)}
    left, free, targets = recipe.rate * sum(sizes.values()), set(order), dict.fromkeys(order, 0.0)
    while free:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > recipe.cap * sizes[s]}
        if not full:
            return targets | {s: share * weights[s] for s in free}
        for s in full:
            targets[s] = float(recipe.cap * sizes[s])
            left -= targets[s]
        free -= full
    return targets


def shard_quotas(shard: int, shards: int, draws: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First draw and number of draws of every source for one shard."""
    low, high, first, quota = 0, shards, np.zeros_like(draws), draws.copy()
    while high - low > 1:
        middle = (low + high) // 2
        random = np.random.default_rng([seed, low, high])
        left = random.multivariate_hypergeometric(quota, int(quota.sum()) * (middle - low) // (high - low))
        if shard < middle:
            high, quota = middle, left
        else:
            low, first, quota = middle, first + left, quota - left
    return first, quota


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of one block that come nearest to the words still wanted."""
    rest, chosen = float(rows["rest"].iloc[0]), []
    sizes = rows.groupby("place", sort=True)["size"].sum()
    smallest = None
    for place, size in sizes[sizes > 0].items():
        if size <= rest:
            chosen.append(place)
            rest -= size
        elif smallest is None or size < smallest[1]:
            smallest = (place, size)
    if smallest and smallest[1] - rest < rest:
        chosen.append(smallest[0])
    return pd.DataFrame({"src": rows["src"].iloc[:1], "block": rows["block"].iloc[:1], "chosen": [chosen]})


def _deal(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document's source plan and block. ``sources`` has one row per source."""
    named = sources.withColumnRenamed("source", "_source")
    dealt = sized.join(named, sized["source"].eqNullSafe(named["_source"])).drop("_source")
    return dealt.withColumn("block", F.pmod("place", F.col("blocks")))


def plan(sized: DataFrame, recipe: Recipe, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The mixture's plan: one row per source, and one per source and block with its
    draws (``epoch``, ``shard``) and, for a block taken in part, the ``chosen`` places.

    ``sized`` has ``source``, ``size`` and ``place`` (a hash of the document's id) and
    is read several times, so it should be a small written table.
    """
    spark = sized.sparkSession
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, recipe)
    rows = []
    for i, (source, size) in enumerate(sorted(sizes.items(), key=lambda s: (s[0] is None, s[0] or ""))):
        whole = int(targets[source] // size) if size else 0
        rows.append((i, source, size, targets[source], max(1, -(-size // recipe.block_words)), whole, targets[source] - whole * size))
    sources = scratch.write(spark.createDataFrame(rows, _PLAN).coalesce(1))

    dealt = _deal(sized, sources)
    before = Window.partitionBy("src").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        dealt.groupBy("src", "block")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"), F.first("whole").alias("whole"), F.first("blocks").alias("blocks"))
        .withColumn("rest", F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0)))
        .withColumn("partly", (F.col("rest") > 0) & (F.col("rest") < F.col("words")))
        .withColumn("epochs", F.col("whole") + (F.col("rest") > 0).cast("int"))
    )
    blocks = scratch.write(blocks)

    last = dealt.drop("rest").join(blocks.filter("partly").select("src", "block", "rest"), ["src", "block"])
    chosen = last.select("src", "block", "place", "size", "rest").groupBy("src").applyInPandas(_fill, "src int, block long, chosen array<long>")

    counts = {r["src"]: r["draws"] for r in blocks.groupBy("src").agg(F.sum("epochs").alias("draws")).collect()}
    draws = np.array([counts.get(i, 0) for i in range(len(rows))], dtype=np.int64)
    shards = max(1, -(-int(draws.sum()) // recipe.shard_blocks))

    def leaves(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                first, quota = shard_quotas(int(shard), shards, draws, recipe.seed)
                some = np.flatnonzero(quota)
                yield pd.DataFrame({"shard": shard, "src": some, "first": first[some], "quota": quota[some]})

    quotas = spark.range(shards).mapInPandas(leaves, "shard long, src int, first long, quota long")
    dealt_shards = quotas.select("src", "shard", F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1)).alias("draw"))
    # draws are numbered epoch by epoch, blocks in their order within each
    epoch = Window.partitionBy("src").orderBy("epoch", "block")
    numbered = blocks.select("src", "block", F.explode(F.sequence(F.lit(1), "epochs")).alias("epoch")).where("epoch > 0")
    numbered = numbered.withColumn("draw", F.row_number().over(epoch).cast("long") - 1)
    drawn = numbered.join(dealt_shards, ["src", "draw"]).groupBy("src", "block").agg(F.sort_array(F.collect_list(F.struct("epoch", "shard"))).alias("draws"))
    return sources, drawn.join(chosen, ["src", "block"], "left")


def _draws(docs: DataFrame, sized: DataFrame, recipe: Recipe, scratch: Scratch) -> DataFrame:
    """``docs`` (with ``size`` and ``place``) with source plan and the draws of each."""
    sources, blocks = plan(sized, recipe, scratch)
    dealt = _deal(docs, sources).join(scratch.write(blocks), ["src", "block"], "left")
    taken = F.filter("draws", lambda d: (d["epoch"] <= F.col("whole")) | F.col("chosen").isNull() | F.array_contains("chosen", F.col("place")))
    return dealt.withColumn("draws", F.coalesce(taken, F.expr("CAST(array() AS array<struct<epoch: int, shard: bigint>>)")))


def mix(docs: DataFrame, recipe: Recipe = Recipe(), key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixture: the documents, each as often as it is drawn, with ``shard``, dealt
    to shards and shuffled inside them. Columns are those of ``docs`` and ``shard``."""
    kept = [F.col(c) for c in docs.columns if c != "shard"]
    sized = docs.select(F.struct(*kept).alias("doc"), F.col(source).alias("source"), n_words(text).alias("size"), F.xxhash64(F.lit(recipe.seed), key).alias("place"))
    scratch = Scratch(docs.sparkSession, "mixture")
    small = scratch.write(sized.select("source", "size", "place"))
    drawn = _draws(sized, small, recipe, scratch).select("doc", "place", F.explode("draws").alias("draw"))
    placed = drawn.select("doc.*", F.col("draw.shard").alias("shard"), F.xxhash64("place", "draw.epoch").alias("_order"))
    return placed.repartition("shard").sortWithinPartitions("shard", "_order").drop("_order")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the default mixture takes of every document, beside the size of its
    source and the source's target."""
    docs = read_table(spark, root, "documents")
    scratch, recipe = Scratch(spark, "mixture"), Recipe()
    sized = scratch.write(docs.select("doc_id", "source", n_words("text").alias("size"), F.xxhash64(F.lit(recipe.seed), "doc_id").alias("place")))
    drawn = _draws(sized, sized, recipe, scratch)
    return drawn.select("doc_id", "size", "source_size", "target", (F.size("draws") * F.col("size")).cast("long").alias("taken"))
