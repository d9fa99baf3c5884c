"""Passages that repeat across documents, found with a sparse suffix array.

Not every suffix is kept, only those that start at minimisers: word positions whose
run of :data:`ANCHOR_WORDS` words has the smallest hash among its neighbours. The choice
depends on the words alone, so every passage of :data:`PASSAGE_WORDS` words keeps the
same suffixes wherever it stands. Suffixes whose first words occur in a single document
are dropped early. The rest are sorted, each is compared with its neighbours, and
matches are extended to the left and to the right; those of enough words count, and
overlapping ones are joined into whole passages.

Sorting by what follows finds neighbours that go on alike. Within chunks of bounded size
suffixes are also sorted by what precedes them, which finds those whose match lies
mostly to the left. A passage in very many documents is streamed, not gathered.

A match that is not next to its suffix in either order is missed by that. So every run of
:data:`PASSAGE_WORDS` words over a kept position is hashed as well; a run outside the
matches found so far is repeated if its hash has more than one document. As every run
of that length covers a kept position, no passage is lost, however often it occurs.

Texts are lower-cased (A-Z) and compared word by word, whatever the white space. Null and
short texts have no passages. Repeated rows are not other documents: only documents
with different ids match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.scratch import Scratch
from ferry.llm.shingles import WordHashes, ngram_hashes
from ferry.llm.words import utf8
from ferry.sources.tables import read_table

#: Shortest passage that counts, and words that two suffixes must start with alike.
PASSAGE_WORDS, ANCHOR_WORDS = 50, 25

#: Suffixes sorted again by what precedes them, at once.
CHUNK = 20_000

_WINDOW = PASSAGE_WORDS - ANCHOR_WORDS + 1


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the minimisers of a text's word hashes, and the hashes of their runs."""
    runs = ngram_hashes(words, ANCHOR_WORDS)
    if len(runs) < _WINDOW:
        return np.zeros(0, dtype=np.int64), runs[:0]
    windows = np.lib.stride_tricks.sliding_window_view(runs, _WINDOW)
    positions = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return positions, runs[positions]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        ids, places, keys = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            positions, runs = anchors(hashes(text.as_py()))
            ids.append(np.full(len(positions), doc, dtype=np.int64))
            places.append(positions)
            keys.append(runs.view(np.int64))
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (ids, places, keys)], ["id", "place", "key"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words after and, backwards, before each kept position, four bytes a word."""
    hashes = WordHashes()
    for batch in batches:
        for doc, text, places in zip(batch["id"].to_pylist(), utf8(batch["text"]), batch["places"], strict=True):
            words = (hashes(text.as_py()) >> np.uint64(32)).astype(">u4")
            padded = np.concatenate([np.zeros(PASSAGE_WORDS, ">u4"), words, np.zeros(PASSAGE_WORDS, ">u4")])
            at = np.array([p["place"] for p in places.as_py()]) + PASSAGE_WORDS
            after = padded[at[:, None] + np.arange(PASSAGE_WORDS)]
            before = padded[at[:, None] - 1 - np.arange(PASSAGE_WORDS - ANCHOR_WORDS)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p["key"] for p in places.as_py()], pa.int64()),
                    pa.array(np.full(len(at), doc)),
                    pa.array(at - PASSAGE_WORDS),
                    pa.array([x.tobytes() for x in after], pa.binary()),
                    pa.array([x.tobytes() for x in before], pa.binary()),
                ],
                ["key", "id", "place", "after", "before"],
            )


def _alike(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Number of leading words that each row of both has in common (0 marks no word)."""
    same = (one == two) & (one != 0)
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of sorted suffixes with their neighbours in other documents."""
    last = None

    def matches(rows: tuple[np.ndarray, ...], order: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, ids, places, after, before = (x[order] for x in rows)
        for step in (1, 2):  # the next but one too, in case the next is the same document
            near = np.flatnonzero((keys[step:] == keys[:-step]) & (ids[step:] != ids[:-step]))
            right, left = _alike(after[near], after[near + step]), _alike(before[near], before[near + step])
            near, right, left = (x[right + left >= PASSAGE_WORDS] for x in (near, right, left))
            for own, other in ((near, near + step), (near + step, near)):
                columns = [ids[own], places[own] - left, places[own] + right, ids[other]]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["id", "start", "end", "other"])

    for batch in batches:
        for start in range(0, len(batch), CHUNK):
            some = batch.slice(start, CHUNK)
            table = lambda name: np.frombuffer(b"".join(some[name].to_pylist()), dtype=">u4").reshape(len(some), -1)
            rows = (*(some[n].to_numpy(zero_copy_only=False) for n in ("key", "id", "place")), table("after"), table("before"))
            if last is not None:
                rows = tuple(np.concatenate([a, b]) for a, b in zip(last, rows, strict=True))
            yield from matches(rows, np.arange(len(rows[0])))
            backwards = np.ascontiguousarray(rows[4]).view(f"S{rows[4].shape[1] * 4}").ravel()
            yield from matches(rows, np.lexsort((backwards, rows[0])))
            last = tuple(x[-2:] for x in rows)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the runs of words over kept positions, and whether a found match holds them."""
    hashes = WordHashes()
    for batch in batches:
        columns = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, bool)]
        for doc, text, places, starts, ends in zip(batch["id"].to_pylist(), utf8(batch["text"]), *(batch[n].to_pylist() for n in ("places", "starts", "ends")), strict=True):
            runs = ngram_hashes(hashes(text.as_py()), PASSAGE_WORDS)
            at = np.unique(np.array(places)[:, None] - np.arange(_WINDOW))
            at = at[(at >= 0) & (at < len(runs))]
            # found matches do not overlap, so only the last one that starts before can hold a run
            end = np.array([0, *(ends or [])])[np.searchsorted(np.array(starts or [], dtype=np.int64), at, side="right")]
            for column, values in zip(columns, (np.full(len(at), doc), at, runs[at].view(np.int64), at + PASSAGE_WORDS <= end), strict=True):
                column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["id", "start", "run", "held"])


def _joined(spans: str) -> Column:
    """Sorted spans with overlapping ones joined."""
    empty = F.expr("CAST(array() AS array<struct<start: bigint, end: bigint, other: bigint>>)")

    def add(done: Column, span: Column) -> Column:
        before = F.element_at(done, -1)
        wider = F.struct(before["start"].alias("start"), F.greatest(before["end"], span["end"]).alias("end"), F.least(before["other"], span["other"]).alias("other"))
        return F.when((F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, empty, add)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and repeated passage: ``key``, ``start`` and ``end`` (word
    positions, end exclusive) and ``other_id``, the smallest id seen next to it."""
    scratch = Scratch(docs.sparkSession, "repeats")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = scratch.write(docs.mapInArrow(_find, "id long, place long, key long"))
    shared = found.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least <> most").select("key")
    places = scratch.write(found.join(shared, "key").distinct().groupBy("id").agg(F.collect_list(F.struct("place", "key")).alias("places")))
    suffixes = docs.join(places, "id").mapInArrow(_suffixes, "key long, id long, place long, after binary, before binary")
    ordered = suffixes.repartition("key").sortWithinPartitions("key", "after", "before", "id")
    spans = ordered.mapInArrow(_compare, "id long, start long, end long, other long").groupBy("id", "start", "end").agg(F.min("other").alias("other"))
    whole = lambda rows: rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "other"))).alias("spans")).select("id", _joined("spans").alias("spans"))
    near = scratch.write(whole(spans))
    known = places.select("id", F.col("places.place").alias("places")).join(near.select("id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")), "id", "left")
    windows = scratch.write(docs.join(known, "id").select("id", "text", "places", "starts", "ends").mapInArrow(_windows, "id long, start long, run long, held boolean"))
    repeated = scratch.write(windows.groupBy("run").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least <> most"))
    other = F.when(F.col("id") == F.col("least"), F.col("most")).otherwise(F.col("least"))
    missed = windows.filter("not held").join(repeated, "run").select("id", "start", (F.col("start") + PASSAGE_WORDS).alias("end"), other.alias("other"))
    passages = whole(near.select("id", F.inline("spans")).unionByName(missed)).select("id", F.explode("spans").alias("span"))
    return passages.select(F.col("id").alias(key), "span.start", "span.end", F.col("span.other").alias("other_id"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with others."""
    return repeated_passages(read_table(spark, root, "documents"))
