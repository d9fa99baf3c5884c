"""Ranked lexical search: the best documents for every item of a query set, exactly.

A document's score for an item is an inner product: the item's term weights with the
document's *impacts*, which grow with a term's occurrences and shrink with the document's
length. All of it is integer arithmetic, so results agree between runs and machines.

Searching for the largest inner products follows LEMP's norm buckets:

1. One pass over the texts counts the items' terms in every document; all later steps read
   these short vectors. Their impacts follow from the corpus totals.
2. Impact vectors are ordered by length and cut into buckets of :data:`BUCKET` vectors. The
   order is made by ranges of length and id, so that a large group of copies, which are all
   equally long, is dealt to many tasks.
3. The longest bucket of every task is searched first. It gives each item a score that its
   last result must reach.
4. In all buckets, an item skips those whose greatest length times its own cannot reach that
   score (Cauchy-Schwarz). Inside a bucket its heaviest terms are added up first; the lengths
   of what is left, and the greatest impact of each lighter term in the bucket, bound the
   rest. Vectors that may still reach the score are scored in whole, in integers.

Each task keeps the best results of every item, and a window over those gives the ranks.
Items are searched in blocks of :data:`BLOCK_BYTES` bytes of text; only one block's terms and
weights are sent to the tasks at a time, whatever the size of the query set.

Terms are runs of ASCII letters and digits and of all other characters that are not ASCII;
only A-Z are lower-cased. Null and empty texts have no terms: as documents they are never
found and do not count, as items they find nothing. Equal scores go to the smaller id.
Rows that occur twice are documents, or items, of their own. Only the key and text columns
of both inputs are read, so no name can clash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ferry.llm.scratch import Scratch
from ferry.llm.words import utf8
from ferry.sources.tables import read_table

#: Impact vectors per bucket.
BUCKET = 4096

#: Share of the score to reach that an item's lighter terms may be worth before its heavier ones have to be added up.
FOCUS = 0.5

#: Bytes of item texts searched in one go.
BLOCK_BYTES = 16_000_000

#: Bytes of document texts whose terms are counted together.
CHUNK_BYTES = 4_000_000

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_FOLD = bytes(i if i >= 0x80 or chr(i).isalnum() else 0x20 for i in range(256)).lower()

_VECTOR = "id long, size long, terms binary, counts binary"
_BUCKETS = "longest boolean, ids binary, norms binary, sizes binary, terms binary, impacts binary"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text, in order."""
    return text.translate(_FOLD).split()


def _count(vocabulary: dict[bytes, int]):
    """Per document: its number of terms, and which terms of the vocabulary it holds how often."""

    def chunk(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        split = [terms_of(text) for text in texts]
        sizes = np.array([len(s) for s in split], dtype=np.int64)
        known = np.concatenate([np.fromiter(map(vocabulary.get, s, repeat(-1)), np.int64, len(s)) for s in split])
        keys = (np.repeat(np.arange(len(split)), sizes) << 32) | known
        keys, counts = np.unique(keys[known >= 0], return_counts=True)
        cuts = np.searchsorted(keys >> 32, np.arange(len(split) + 1))
        cut = lambda values: [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        found = [ids, pa.array(sizes), pa.array(cut((keys & 0xFFFFFFFF).astype("<u4")), pa.binary()), pa.array(cut(counts.astype("<i8")), pa.binary())]
        return pa.RecordBatch.from_arrays(found, ["id", "size", "terms", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(total // CHUNK_BYTES)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if end > start:
                    yield chunk(batch.column(0).slice(start, end - start), texts.slice(start, end - start).to_pylist())

    return count


def _holders(terms: int):
    """Partial document frequencies of the vocabulary's terms."""

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), "<u4"), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "holders"])

    return holders


def _impacts(documents: int, occurrences: int):
    """Impact vectors with their lengths, from term counts and the corpus totals."""

    def impacts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.frombuffer(x, "<i8") for x in batch["counts"].to_pylist()]
            sizes = np.array([len(c) for c in counts])
            length = 25 + (75 * batch["size"].to_numpy(zero_copy_only=False) * documents) // occurrences
            many = np.concatenate([np.zeros(0, np.int64), *counts])
            values = (1_000_000_000 * many) // (1000 * many + 8 * np.repeat(length, sizes))
            ends = np.cumsum(sizes)
            squares = np.concatenate([[0.0], np.cumsum(values.astype(float) ** 2)])
            norms = np.sqrt(squares[ends] - squares[ends - sizes]) * (1 + 1e-6) + 1
            packed = [values[e - s : e].astype("<i4").tobytes() for s, e in zip(sizes, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(norms), batch["terms"], pa.array(packed, pa.binary())], ["id", "norm", "terms", "impacts"])

    return impacts


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors, longest first, as buckets."""

    def bucket(rows: pa.Table, longest: bool) -> pa.RecordBatch:
        terms, impacts = rows["terms"].to_pylist(), rows["impacts"].to_pylist()
        row = {
            "longest": longest,
            "ids": rows["id"].to_numpy().tobytes(),
            "norms": rows["norm"].to_numpy().tobytes(),
            "sizes": np.array([len(t) // 4 for t in terms], dtype="<i8").tobytes(),
            "terms": b"".join(terms),
            "impacts": b"".join(impacts),
        }
        return pa.RecordBatch.from_pylist([row])

    held, first = [], True
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BUCKET:
            rows = pa.Table.from_batches(held)
            whole = len(rows) // BUCKET * BUCKET
            for start in range(0, whole, BUCKET):
                yield bucket(rows.slice(start, BUCKET), first)
                first = False
            held = rows.slice(whole).to_batches()
    if sum(map(len, held)):
        yield bucket(pa.Table.from_batches(held), first)


class _Bucket:
    """Impact vectors by document and by term."""

    def __init__(self, row: dict, n_terms: int):
        self.ids, self.norms = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["norms"], "<f8")
        self.sizes = np.frombuffer(row["sizes"], "<i8")
        self.terms, self.impacts = np.frombuffer(row["terms"], "<u4"), np.frombuffer(row["impacts"], "<i4").astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        order = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(self.ids)), self.sizes)[order]
        self.by_term = self.impacts[order]
        self.starts = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, dtype=np.int64)  # greatest impact of every term
        held = np.flatnonzero(np.diff(self.starts))
        self.most[held] = np.maximum.reduceat(self.by_term, self.starts[held])

    def search(self, terms: np.ndarray, weights: np.ndarray, dense: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the vectors that reach ``least`` (and more than 0). ``terms`` and
        ``weights`` are the item's, heaviest first; ``dense`` holds its weights by term."""
        lengths = np.sqrt(np.append(np.cumsum((weights.astype(float) ** 2)[::-1])[::-1], 0.0))
        if self.norms[0] * lengths[0] < least:
            return self.ids[:0], self.ids[:0]
        # what the terms from each place on can add at most
        rest = np.append(np.cumsum((weights * self.most[terms])[::-1])[::-1], 0)
        if rest[0] < max(least, 1):
            return self.ids[:0], self.ids[:0]
        focus = int(np.argmax(rest <= least * FOCUS))
        seen = np.zeros(len(self.ids), dtype=np.int64)
        for a, b, weight in zip(self.starts[terms[:focus]].tolist(), self.starts[terms[:focus] + 1].tolist(), weights[:focus].tolist(), strict=True):
            seen[self.holders[a:b]] += weight * self.by_term[a:b]
        bound = seen + np.minimum(rest[focus], self.norms * lengths[focus])
        kept = np.flatnonzero(bound >= max(least, 1))
        scores = seen[kept]
        if rest[focus]:
            # all entries of the vectors that are left, one after the other
            sizes = self.sizes[kept]
            ends = np.cumsum(sizes)
            entries = np.arange(sizes.sum()) + np.repeat(self.ends[kept] - ends, sizes)
            sums = np.concatenate([[0], np.cumsum(dense[self.terms[entries]] * self.impacts[entries])])
            scores = sums[ends] - sums[ends - sizes]
        good = scores >= max(least, 1)
        return self.ids[kept[good]], scores[good]


def _search(items: list[tuple[np.ndarray, np.ndarray]], n_terms: int, least: np.ndarray, k: int):
    """The best ``k`` documents of every item over all buckets of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        reach, dense = least.tolist(), np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                bucket = _Bucket(row, n_terms)
                for i, (terms, weights) in enumerate(items):
                    dense[terms] = weights
                    ids, scores = bucket.search(terms, weights, dense, reach[i])
                    dense[terms] = 0
                    if len(ids):
                        ids, scores = np.append(best[i][0], ids), np.append(best[i][1], scores)
                        order = np.lexsort((ids, -scores))[:k]
                        best[i] = ids[order], scores[order]
                        if len(order) == k:
                            reach[i] = max(reach[i], int(best[i][1][-1]))
        for i, (ids, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(scores)], ["item", "id", "score"])

    return search


def _blocks(items: DataFrame) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Items in blocks of bounded size: their ids and terms."""
    ids, split, size = [], [], 0
    for item, text in items.toLocalIterator():
        value = (text or "").encode()
        ids.append(item)
        split.append(terms_of(value))
        size += len(value)
        if size >= BLOCK_BYTES:
            yield ids, split
            ids, split, size = [], [], 0
    if ids:
        yield ids, split


def _rank_block(docs: DataFrame, ids: list[int], split: list[list[bytes]], k: int, scratch: Scratch) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*split)))}
    vectors = scratch.write(docs.mapInArrow(_count(vocabulary), _VECTOR))
    documents, occurrences = vectors.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = dict(vectors.select("terms").mapInArrow(_holders(len(vocabulary)), "term long, holders long").groupBy("term").agg(F.sum("holders")).collect())
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))], dtype=np.int64)

    def item(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        own, times = np.unique(np.array([vocabulary[t] for t in terms], dtype=np.int64), return_counts=True)
        weights = weight[own] * times
        order = np.argsort(-weights, kind="stable")
        return own[order][weights[order] > 0], weights[order][weights[order] > 0]

    queries = [item(terms) for terms in split]
    impacts = vectors.filter(F.octet_length("terms") > 0).mapInArrow(_impacts(documents, max(occurrences, 1)), "id long, norm double, terms binary, impacts binary")
    by_length = impacts.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
    buckets = scratch.write(by_length.mapInArrow(_pack, _BUCKETS))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))

    def best(rows: DataFrame, least: np.ndarray) -> DataFrame:
        found = rows.mapInArrow(_search(queries, len(vocabulary), least, k), "item long, id long, score long")
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    least = np.zeros(len(queries), dtype=np.int64)
    for number, score in best(buckets.filter("longest"), least).filter(F.col("rank") == k).select("item", "score").collect():
        least[number] = score
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), "item long, item_id long")
    return scratch.write(best(buckets, least).join(F.broadcast(names), "item").select("item_id", "rank", "id", "score"))


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``item_id``, ``rank``, ``key`` and ``score`` of the ``k`` best documents of every item
    with a score above 0; fewer if there are no more."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_key).cast("long"), F.col(item_text))
    scratch, results = Scratch(spark, "lexical-search"), Scratch(spark, "lexical-search")
    found = spark.createDataFrame([], "item_id long, rank int, id long, score long")
    for ids, split in _blocks(items):
        found = found.union(results.write(_rank_block(docs, ids, split, k, scratch)))
    scratch.remove()
    return found.withColumnRenamed("id", key)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best: the first place to look for
    passages of an evaluation set in the corpus."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
