"""Nearest vectors by inner product, with shifted space-filling curves.

Each of several curves projects the vectors to a few dimensions, shifts them and orders
them along a Hilbert curve. Spark range-partitions the rows by curve position; a query
is compared with its neighbours in a window of the order, and the best finds of all
curves are merged. That gives every query a lower bound for its last place.

The windows of the first curve are also kept as blocks with a centre and a radius. A
block is compared with a query only if a vector in it could still reach that bound, in
pieces of fixed size on both sides. So nothing nearer is missed, also where
neighbourhoods are too flat for any curve: the merged result is exact.

Vectors that are null, zero, of another length than most, or hold null or non-finite
components take no part. Equal scores go to the smaller id, also among equal vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ferry.llm.scratch import Scratch
from ferry.sources.tables import read_table

#: Curves, their dimensions and bits per dimension.
CURVES, DIMENSIONS, BITS = 4, 8, 7

#: Rows of a window's step (a query sees its own step and both neighbours), and queries per piece.
STEP, QUERIES = 1024, 512

_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points with unsigned ``bits``-bit coordinates:
    each axis' Gray-coded bits undo the curve's turns at the levels above."""
    axes = points.T.astype(np.int64).copy()
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for axis in axes:
            turned = (axis & level) != 0
            swap = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swap)
            axis ^= swap
        level >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip, level = np.zeros_like(axes[0]), 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(axes[-1] & level, level - 1, 0)
        level >>= 1
    axes ^= flip
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray | None = None) -> pa.RecordBatch:
    """The ``k`` best rows for every query; scores are summed alike for equal vectors."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    out = []
    for i, row in enumerate(rough):
        bar = -np.inf if len(row) <= k else np.partition(row, len(row) - k)[len(row) - k]
        if least is not None:
            bar = max(bar, least[i])
        some = np.flatnonzero((row >= bar - 1e-9) & np.isfinite(row))
        scores = (vectors[some] * queries[i]).sum(axis=1)
        order = np.lexsort((ids[some], -scores))[:k]
        out.append((np.full(len(order), query_ids[i]), ids[some][order], scores[order]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best finds of each query with their rank; every mapper drops the rest first."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vectors take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = vectors.filter(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    lengths = some.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return some.filter(F.size(vector) == (lengths["n"] if lengths else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows of every
    query. ``queries`` holds the ids of those rows of ``vectors`` that are queries."""
    scratch = Scratch(vectors.sparkSession, "nearest")
    marked = usable(vectors, vector).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    marked = scratch.write(marked.join(queries.select(F.col(key).alias("id"), F.lit(True).alias("asked")), "id", "left"))

    def keys(curve: int):
        @F.arrow_udf("long")
        def key_of(column: pa.Array) -> pa.Array:
            points = _matrix(column)
            random = np.random.default_rng(curve)
            turned = points @ random.standard_normal((points.shape[1], DIMENSIONS)) / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)
            placed = (turned + random.random(DIMENSIONS)) / 8 + 0.5  # most projections of unit vectors lie within 3 of 0
            return pa.array(hilbert_keys(np.clip(placed * 2**BITS, 0, 2**BITS - 1).astype(np.int64)))

        return key_of

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def answer(at: int) -> Iterator[pa.RecordBatch]:
            ids, asked, points = steps[at]
            if asked.any():
                around = steps[max(0, at - 1) : at + 2]
                yield _best(points[asked], np.concatenate([s[2] for s in around]), ids[asked], np.concatenate([s[0] for s in around]), k)

        for batch in batches:
            for start in range(0, len(batch), STEP):
                some = batch.slice(start, STEP)
                steps.append((some["id"].to_numpy(zero_copy_only=False), some["asked"].fill_null(False).to_numpy(zero_copy_only=False), _matrix(some["vector"])))
                if len(steps) >= 2:
                    yield from answer(len(steps) - 2)
                del steps[:-2]
        if steps:
            yield from answer(len(steps) - 1)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), STEP):
                some = batch.slice(start, STEP)
                yield pa.RecordBatch.from_pylist([{"ids": some["id"].to_numpy(zero_copy_only=False).tobytes(), "vectors": _matrix(some["vector"]).tobytes()}])

    found = []
    for curve in range(CURVES):
        ordered = marked.withColumn("key", keys(curve)("vector"))
        ordered = ordered.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "asked", "vector")
        if curve == 0:
            ordered = scratch.write(ordered)
            packed = scratch.write(ordered.mapInArrow(blocks, "ids binary, vectors binary"))
        found.append(scratch.write(ordered.mapInArrow(windows, _FOUND)))
    near = found[0]
    for more in found[1:]:
        near = near.union(more)
    near = scratch.write(_ranked(near, k))
    bars = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("bar"))

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERIES):
                some = batch.slice(start, QUERIES)
                bar = some["bar"].fill_null(-np.inf).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pylist([{"q_ids": some["id"].to_numpy(zero_copy_only=False).tobytes(), "q_vectors": _matrix(some["vector"]).tobytes(), "bars": bar.tobytes()}])

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids, bar = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["bars"])
                points, asked = np.frombuffer(row["vectors"]).reshape(len(ids), -1), np.frombuffer(row["q_vectors"]).reshape(len(query_ids), -1)
                centre = points.mean(axis=0)
                radius = np.linalg.norm(points - centre, axis=1).max()
                open_ = asked @ centre + radius * np.linalg.norm(asked, axis=1) >= bar - 1e-9
                if open_.any():
                    yield _best(asked[open_], points, query_ids[open_], ids, k, bar[open_])

    asked = marked.filter("asked").join(bars, F.col("id") == F.col("query_id"), "left").select("id", "vector", "bar")
    pieces = scratch.write(asked.mapInArrow(packs, "q_ids binary, q_vectors binary, bars binary"))
    # the stated queries against all rows, both in pieces of fixed size
    completed = packed.repartition(packed.sparkSession.sparkContext.defaultParallelism * 2).crossJoin(pieces).mapInArrow(rest, _FOUND)
    return _ranked(near.drop("rank").union(completed), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0").select("vec_id"))
