"""Runs against a search of every period, over texts built from repeated pieces."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ferry.llm.periodic_runs import WaveletMatrix, find_runs, periodic_runs, summary


def every_run(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not shorter:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


PIECES = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=20), st.integers(1, 7)), max_size=5)


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, min_size=1, max_size=4))
def test_runs_equal_brute_force(texts):
    texts = [[w for piece, times in text for w in piece * times] for text in texts]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    found = find_runs(np.array([w for t in texts for w in t], dtype=np.int64), bounds)
    assert found.tolist() == [[i, *run] for i, text in enumerate(texts) for run in every_run(text)]


@given(st.lists(st.integers(0, 60), min_size=1, max_size=50), st.integers(0, 49), st.integers(0, 49), st.integers(0, 70))
def test_range_successor(values, low, high, value):
    low, high = min(low, high, len(values)), min(max(low, high), len(values))
    found = WaveletMatrix(np.array(values)).successor(*(np.array([x]) for x in (low, high, value)))
    assert found.tolist() == [min((v for v in values[low:high] if v > value), default=-1)]


def test_collapsed_texts(documents, no_documents, spark):
    for row in periodic_runs(documents).collect():
        text = {r.doc_id: r.text for r in documents.collect()}[row.doc_id] or ""
        assert row.runs == [] and row.collapsed == " ".join(text.encode().split() and text.split())
    rows = [(1, "go on\tand on\nand on and on and on stop"), (1, "x " * 30), (2, "a b a b a b a b c c c c c c"), (3, "No no NO no no NO")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [([tuple(r) for r in r.runs], r.collapsed) for r in found.collect()] == [
        ([(1, 9, 2)], "go on and stop"),
        ([(0, 30, 1)], "x"),
        ([(0, 8, 2), (8, 6, 1)], "a b c"),
        ([], "No no NO no no NO"),
    ]
    best = [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in summary(found).collect()]
    assert best == [(1, 1, 9, 2, 4500), (1, 0, 30, 1, 30000), (2, 8, 6, 1, 6000), (0, None, None, None, None)]
    assert periodic_runs(no_documents).count() == 0
