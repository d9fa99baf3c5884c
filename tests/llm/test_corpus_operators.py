"""The corpus operators against brute-force versions, over odd rows and a sample table."""

import collections
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import bpe, codes, language, lines, mixture, near_duplicates, repeats, suffix_tree, urls, vectors
from tests.conftest import data_dir


def words(text):
    return (text or "").encode().lower().split()


@pytest.fixture(scope="module")
def definition():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_bpe_equals_whole_text_encoding(documents, no_documents, definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    rows = bpe.encode_and_decode(documents, definition).collect()
    apart = {r.doc_id: r for r in bpe.decode(bpe.encode(documents, definition), definition).collect()}
    assert len(rows) == documents.count()
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert (apart[row.doc_id].ids, apart[row.doc_id].decoded) == (row.ids, row.decoded)
    assert bpe.encode(no_documents, definition).count() == 0


def test_languages_of_held_out_documents(spark, documents, no_documents, sf001):
    judged = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = judged.filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)
    odd = {r.doc_id: r for r in language.identify(documents, {"en": " two words ", "fr": " un mot "}).collect()}
    assert [odd[i].lang_pred for i in (4, 5, 6, 11)] == ["und", "und", "en", "und"]
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language.sample_texts(no_documents) == {}
    assert {r.lang_pred for r in language.identify(documents, {}).collect()} == {"und"}


def components(docs):
    sets = {}
    for doc, text in docs:
        w = words(text)
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    seen = collections.defaultdict(list)
    for doc in sorted(sets):
        common = collections.Counter(other for s in sets[doc] for other in seen[s])
        for s in sets[doc]:
            seen[s].append(doc)
        for other, both in common.items():
            if 100 * both >= 80 * (len(sets[doc]) + len(sets[other]) - both):
                low, high = sorted((find(doc), find(other)))
                root[high] = low
    return {doc: (len(s), find(doc)) for doc, s in sets.items()}


def test_near_duplicates_equal_brute_force(spark, documents, no_documents, sf001):
    for docs in (documents, spark.read.parquet(f"{sf001}/documents.parquet")):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
        assert found == components(docs.select("doc_id", "text").collect())
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_rows_that_occur_twice(spark, documents):
    """Two partitions with the same rows: every row is a document of its own."""
    twice = documents.coalesce(1).union(documents.coalesce(1))
    found = collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(twice).collect())
    once = components(documents.select("doc_id", "text").collect())
    assert found == {(doc, *rest): 2 for doc, rest in once.items()}
    scores = collections.Counter(r.doc_id for r in suffix_tree.score_texts(twice.withColumn("learn", F.lit(True)), "learn").collect())
    assert scores == {doc: 2 for doc in once}


def test_repeated_passages_equal_brute_force(documents, no_documents):
    texts = {r.doc_id: words(r.text) for r in documents.collect()}
    holders = collections.defaultdict(set)
    for doc, w in texts.items():
        for i in range(len(w) - 49):
            holders[tuple(w[i : i + 50])].add(doc)
    wanted = {(doc, i + j) for doc, w in texts.items() for i in range(len(w) - 49) if len(holders[tuple(w[i : i + 50])]) > 1 for j in range(50)}
    found = repeats.repeated_passages(documents).collect()
    assert {(r.doc_id, i) for r in found for i in range(r.start, r.end)} == wanted
    assert {9, 10} <= {r.doc_id for r in found}
    assert repeats.repeated_passages(no_documents).count() == 0


def test_passages_that_one_document_repeats_often(spark):
    passage = " ".join(f"shared{i}" for i in range(60))
    often = " ".join(f"{passage} between{i}" for i in range(30))
    found = repeats.repeated_passages(spark.createDataFrame([(1, often), (2, f"start {passage} end")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.end, r.other_id) for r in found) == [(1, 61 * i, 61 * i + 60, 2) for i in range(30)] + [(2, 1, 61, 1)]


def test_suffix_tree_base_score_and_gain(spark, documents, no_documents, sf001):
    learned = documents.withColumn("learn", F.col("doc_id") % 2 == 0)
    counts = collections.Counter(w for r in learned.filter("learn").collect() for w in [*words(r.text), None])
    total, types = sum(counts.values()), len(counts)
    texts = {r.doc_id: [*words(r.text), None] for r in documents.collect()}
    for r in suffix_tree.score_texts(learned, "learn").collect():
        tokens = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in tokens), rel_tol=1e-9)
        assert r.score < 0
    assert suffix_tree.score_texts(no_documents.withColumn("learn", F.lit(True)), "learn").count() == 0
    held = suffix_tree.document_scores(spark, sf001).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_mixture_meets_its_targets(spark, documents, no_documents, sf001):
    rows = mixture.document_mixture(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source"), "doc_id").collect()
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.02 * t for s, t in target.items())
    assert math.isclose(sum(target.values()), 1.5 * sum(r["size"] for r in rows))
    one, two = (sorted((r.doc_id, r.shard) for r in mixture.mix(documents).collect()) for _ in range(2))
    assert one == two and max(collections.Counter(d for d, _ in one).values()) <= 2
    assert mixture.mix(no_documents).count() == 0


def test_shard_quotas_are_exact():
    draws = np.array([40, 3, 0, 17])
    quotas = [mixture.shard_quotas(shard, 7, draws, 1) for shard in range(7)]
    assert sum(q for _, q in quotas).tolist() == draws.tolist()
    for (first, quota), (following, _) in zip(quotas, quotas[1:], strict=False):
        assert (first + quota).tolist() == following.tolist()


def test_boilerplate_lines(spark):
    pages = [(i, "site", f"menu\npage {i}\n\n menu ") for i in range(40)] + [(90, None, "menu\nmenu"), (91, "small", "menu"), (92, "site", None)]
    kept = {r.id: r for r in lines.drop_boilerplate(spark.createDataFrame(pages, "id long, host string, text string"), "host").collect()}
    assert all(kept[i].text == f"page {i}\n" and kept[i].dropped_lines == 2 for i in range(40))
    assert [(kept[i].text, kept[i].dropped_lines) for i in (90, 91, 92)] == [("menu\nmenu", 0), ("menu", 0), (None, 0)]


def test_copies_are_not_boilerplate(spark):
    copy = "\n".join(f"sentence {i} of a copied text" for i in range(8))
    pages = [(i, f"own text of page {i}\nnotice") for i in range(100)] + [(100 + i, copy) for i in range(60)]
    pages += [(200 + i, copy.replace("copied", "nearly copied").replace(f"sentence {i % 8}", f"changed {i}")) for i in range(40)]
    kept = lines.drop_boilerplate(spark.createDataFrame([(i, "site", t) for i, t in pages], "id long, host string, text string"), "host")
    texts = {r.id: r.text for r in kept.collect()}
    assert texts == {i: t.removesuffix("\nnotice") for i, t in pages}


def test_url_verdicts(spark):
    addresses = {
        "https://WWW.Example.org/en/123?q=1": ("www.example.org", "/en/123", "example.org/en/1", "block"),
        "http://notexample.org/es/5": ("notexample.org", "/es/5", "org/", "allow"),
        "http://a.com/de/1#x": ("a.com", "/de/1", "com/de/", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(pages).collect()}
    assert found == addresses
    many = [(i, f"http://h{i % 3}.com/de/{i}") for i in range(60)] + [(100 + i, f"http://h{i}.net/de/{i}") for i in range(20)]
    learned = urls.filter_urls(spark.createDataFrame(many, "page_id long, url string")).filter("page_id >= 100").collect()
    assert {r.verdict for r in learned} == {"block"}


def test_vector_and_code_search_are_exact(spark):
    root = data_dir("odd")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    rows = [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding) and any(r.embedding)]
    ids, points = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    near, coded = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(vectors.embedding_neighbours(spark, root).collect(), key=lambda r: r["rank"]):
        near[r.query_id].append(r.vec_id)
    for r in sorted(codes.embedding_codes(spark, root).collect(), key=lambda r: r["rank"]):
        coded[r.query_id].append((r.vec_id, r.distance))
    for i in np.flatnonzero(ids % 20 == 0):
        order = [j for j in np.lexsort((ids, -(points * points[i]).sum(axis=1))) if j != i][:20]
        assert near[ids[i]] == ids[order].tolist()
        if ids[i] % 100 == 0:
            apart = ((points > 0) != (points[i] > 0)).sum(axis=1)
            order = [j for j in np.lexsort((ids, apart)) if j != i][:10]
            assert coded[ids[i]] == [(ids[j], apart[j]) for j in order]
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.nearest(empty, empty).count() == 0


def test_code_search_in_blocks_without_the_query():
    query = np.uint64(0)
    copies = np.full(20, 0x3FFFFFFF0000, dtype=np.uint64)  # agree with the query in two segments only
    block = np.append(copies, np.uint64(0x0001000100010001))
    ids = np.arange(1, 22)
    near, distances = codes.search(block, ids, query, 0, 3, codes.segment_tables(block))
    assert (near.tolist(), distances.tolist()) == ([21, 1, 2], [4, 30, 30])
