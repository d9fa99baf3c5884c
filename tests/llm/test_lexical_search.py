"""Ranked search against scores of all documents, computed one by one."""

import collections
import math
import re

import pytest

from ferry.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best(docs, items, k=10):
    """Every item's results in a list of its own; rows of ``docs`` may repeat an id."""
    held = [(doc, collections.Counter(terms(text))) for doc, text in docs]
    filled, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holders = collections.Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            length = 25 + (75 * sum(counts.values()) * filled) // max(total, 1)
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[t] + 1)))
                score += weight * ((10**9 * counts[t]) // (1000 * counts[t] + 8 * length))
            scores += [(-score, doc)] if score else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("bucket", [3, 4096])
def test_equals_brute_force(spark, documents, no_documents, sf001, monkeypatch, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    asked = [(1, "Alpha3 alpha4, ALPHA4! shared7 ünïcode ŒUVRE"), (2, None), (3, "--"), (4, "two words 12 34"), (5, "unknown term")]
    items = spark.createDataFrame([(*i, "clash") for i in asked], "item_id long, text string, score string")
    repeated = documents.union(documents.filter("doc_id = 6"))
    for docs in (documents, repeated):
        found = lexical_search.rank_documents(docs, items, k=3).collect()
        assert sorted(map(tuple, found)) == best([(r.doc_id, r.text) for r in docs.collect()], asked, 3)
    assert lexical_search.rank_documents(no_documents, items).count() == 0
    assert lexical_search.rank_documents(documents, items.filter("item_id < 0")).count() == 0


def test_benchmark_items_of_a_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 5000)  # several blocks of items
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    found = lexical_search.benchmark_matches(spark, sf001).collect()
    assert sorted(map(tuple, found)) == best([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])
