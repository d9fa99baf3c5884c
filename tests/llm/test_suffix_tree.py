"""The suffix tree's scores against a tree that is held whole and grown context by context."""

import collections
import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import suffix_tree
from ferry.llm.scratch import Scratch


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def ending(word):
    return word.rstrip(bytes(c for c in range(33, 127) if not chr(c).isalpha()))[-2:].rjust(2, b"\0")


def scores(texts, learned, least, depth):
    """Score of every text, and the number of contexts that are kept."""
    words = collections.Counter(w for doc in learned for w in tokens(texts[doc]))
    total = sum(words.values())
    own = lambda w: words[w] >= least or w == b""
    symbol = lambda w: ("word", w) if own(w) else ("ending", ending(w))
    mass, seen = collections.defaultdict(lambda: 0.5), collections.Counter()
    for w, n in words.items():
        mass[symbol(w)] += n + (0 if own(w) else 0.5)
        seen[symbol(w)] += n
    following = collections.defaultdict(collections.Counter)
    for doc in learned:
        text = [("word", b""), *map(symbol, tokens(texts[doc]))]
        for i in range(1, len(text)):
            for length in range(1, min(i, depth) + 1):
                following[tuple(text[i - length : i])][text[i]] += 1
    totals, kept = {context: sum(found.values()) for context, found in following.items()}, {}

    def chance(context, s):
        if not context:
            return mass[s] / (total + 0.5 * len(words) + 0.5 * 2**16)
        above, n = chance(context[1:], s), totals.get(context, 0)
        if n < least:
            return above
        found = following[context]
        if context not in kept:
            gain = sum(c * math.log(c / n / chance(context[1:], x)) for x, c in found.items())
            kept[context] = gain >= suffix_tree.LEAST_GAIN * len(found)
        return (found[s] + suffix_tree.PRIOR_TOKENS * above) / (n + suffix_tree.PRIOR_TOKENS) if kept[context] else above

    result = {}
    for doc, whole in texts.items():
        text, result[doc] = [("word", b""), *map(symbol, tokens(whole))], 0.0
        for i, w in enumerate(tokens(whole), 1):
            share = (words[w] + 0.5) / mass[symbol(w)]
            result[doc] += math.log10(share * chance(tuple(text[max(0, i - depth) : i]), text[i]))
    return result, sum(kept.values())


@pytest.mark.parametrize(("least", "spread"), [(5, 10**6), (5, 40), (30, 10**6)])
def test_scores_equal_a_tree_held_whole(spark, sf001, monkeypatch, least, spread):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 3 > 0).alias("learn"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    wanted, _ = scores(texts, [d for d in texts if d % 3], least, 4)
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 100_000)  # several ranges
    found = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, "learn", least_count=least, depth=4, spread_count=spread).collect()}
    assert found == pytest.approx(wanted, rel=1e-5)


def test_contexts_are_frequent_from_the_same_count_on_in_any_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    for some in (docs.filter("doc_id % 20 = 0"), docs):
        texts = {r.doc_id: r.text for r in some.collect()}
        wanted, _ = scores(texts, list(texts), suffix_tree.LEAST_COUNT, suffix_tree.DEPTH)
        found = {r.doc_id: r.score for r in suffix_tree.score_texts(some.withColumn("learn", F.lit(True)), "learn").collect()}
        assert found == pytest.approx(wanted, rel=1e-5)


def test_more_text_gives_more_contexts(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    some = [d for d in texts if d % 10 == 0]
    kept = [scores(texts, learned, 10, 3)[1] for learned in (some, list(texts))]
    assert kept[1] > 3 * kept[0]


def test_shuffle_files_go_with_their_step(spark, sf001, monkeypatch):
    disk, write, left = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager(), Scratch.write, []

    def shuffled():
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    def watched(scratch, rows, **split):
        before = shuffled()
        table = write(scratch, rows, **split)
        end = time.monotonic() + 5  # Spark deletes them in the background
        while (found := shuffled() - before) and time.monotonic() < end:
            time.sleep(0.1)
        left.append(len(found))
        return table

    monkeypatch.setattr(Scratch, "write", watched)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.lit(True).alias("learn"))
    suffix_tree.score_texts(docs, "learn", depth=2)
    assert left == [0] * 7


@pytest.mark.parametrize("least", [1, 60, 1000])
def test_pairs_are_the_same_with_and_without_places(least):
    sizes, learned = np.array([1, 40, 1, 300, 2]), np.array([True, False, False, True, True])
    symbols = np.random.default_rng(1).integers(0, 9, sizes.sum()).astype(np.int32)
    texts = symbols, sizes, np.arange(9) * 20, np.linspace(0.1, 0.2, 9, dtype="<f4"), np.arange(9, dtype=np.uint64) * 3, least
    level, (pairs, counts) = suffix_tree._first_level(*texts), suffix_tree._first_pairs(*texts, learned)
    for name in ("context", "symbol", "chance", "totals"):
        assert getattr(pairs, name).tolist() == getattr(level, name).tolist()
    assert counts.tolist() == np.bincount(level.pair[learned[level.doc]], minlength=len(level.symbol)).tolist()


def test_contexts_take_less_than_a_hash_each(spark, sf001, monkeypatch):
    write, taken, contexts = Scratch.write, [], []

    def watched(scratch, rows, **split):
        table = write(scratch, rows, **split)
        if "contexts" in table.columns:
            for row in table.filter("contexts is not null").select("contexts", "runs").collect():
                taken.append(len(row["contexts"]))
                contexts.append(len(suffix_tree._unpack(row["runs"])))
        return table

    monkeypatch.setattr(Scratch, "write", watched)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.lit(True).alias("learn"))
    suffix_tree.score_texts(docs, "learn", least_count=5, depth=3)
    assert 0 < sum(taken) < 4 * sum(contexts)
