"""Exact nearest binary codes with incremental multi-index hashing.

A 64-bit code is cut into four segments. Two codes that differ in at most ``4 r + 3``
bits agree in one segment up to ``r`` bits, so a search that has looked up all segment
values within radius ``r`` has met every code up to that distance. Each query's radius
grows until its k-th verified distance is covered; then its result is proven complete.

Codes are searched in blocks of fixed size, each with its own segment tables, for
pieces of the stated queries; the blocks' best finds are merged. Memory depends on the
sizes of block and piece only, also if most codes are equal.

Equal distances go to the smaller id. Vectors that take no part in inner-product search
have no code either; see :func:`ferry.llm.vectors.usable`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ferry.llm.scratch import Scratch
from ferry.llm.vectors import usable
from ferry.sources.tables import read_table

SEGMENTS, SEGMENT_BITS = 4, 16

#: Codes per block and queries per piece.
BLOCK, PIECE = 50_000, 64


def search(codes: np.ndarray, ids: np.ndarray, query: np.uint64, query_id: int, k: int, tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest codes of one block, nearest first."""
    met, others = np.zeros(len(codes), dtype=bool), np.count_nonzero(ids != query_id)
    for radius in range(SEGMENT_BITS + 1):
        flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], dtype=np.int64)
        for segment, (order, starts) in enumerate(tables):
            values = flips ^ int((int(query) >> (SEGMENT_BITS * segment)) & (2**SEGMENT_BITS - 1))
            first, counts = starts[values], starts[values + 1] - starts[values]
            filled = counts > 0
            first, counts = first[filled], counts[filled]
            met[order[np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)]] = True
        found = np.flatnonzero(met & (ids != query_id))
        distances = np.bitwise_count(codes[found] ^ query).astype(np.int64)
        covered = SEGMENTS * (radius + 1) - 1
        if np.count_nonzero(distances <= covered) >= k or len(found) == others:
            break
    order = np.lexsort((ids[found], distances))[:k]
    return ids[found][order], distances[order]


def segment_tables(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per segment, the codes in order of its value, and where each value starts."""
    tables = []
    for segment in range(SEGMENTS):
        values = ((codes >> np.uint64(SEGMENT_BITS * segment)) & np.uint64(2**SEGMENT_BITS - 1)).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=2**SEGMENT_BITS))])
        tables.append((np.argsort(values, kind="stable"), starts))
    return tables


def _signs(column: pa.Array) -> pa.Array:
    """One bit for each of the first 64 components: whether it is positive."""
    points = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)[:, :64]
    bits = np.zeros((len(points), 64), dtype=np.uint8)
    bits[:, : points.shape[1]] = points > 0
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def nearest_codes(coded: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", code: str = "code") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``distance`` (differing bits) of the ``k`` nearest
    codes of every query. Both inputs have an id and a 64-bit code."""

    def packed(size: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, codes = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for batch in batches:
                ids, codes = np.append(ids, batch.column(0).to_numpy(zero_copy_only=False)), np.append(codes, batch.column(1).to_numpy(zero_copy_only=False))
                while len(ids) >= size:
                    yield pa.RecordBatch.from_pylist([{"ids": ids[:size].tobytes(), "codes": codes[:size].tobytes()}])
                    ids, codes = ids[size:], codes[size:]
            if len(ids):
                yield pa.RecordBatch.from_pylist([{"ids": ids.tobytes(), "codes": codes.tobytes()}])

        return pack

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tables = b"", []
        for batch in batches:
            for row in batch.to_pylist():
                ids, codes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["codes"], np.uint64)
                if row["ids"] != last:
                    last, tables = row["ids"], segment_tables(codes)
                for query_id, query in zip(np.frombuffer(row["q_ids"], np.int64).tolist(), np.frombuffer(row["q_codes"], np.uint64), strict=True):
                    near, distances = search(codes, ids, query, query_id, k, tables)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), query_id)), pa.array(near), pa.array(distances)], ["query_id", "vec_id", "distance"])

    scratch = Scratch(coded.sparkSession, "codes")
    blocks = scratch.write(coded.select(key, code).mapInArrow(packed(BLOCK), "ids binary, codes binary"))
    pieces = scratch.write(queries.select(key, code).mapInArrow(packed(PIECE), "ids binary, codes binary")).toDF("q_ids", "q_codes")
    parts = coded.sparkSession.sparkContext.defaultParallelism
    # the stated queries against all rows, both in pieces of fixed size
    found = pieces.repartition(parts).crossJoin(blocks).mapInArrow(compare, "query_id long, vec_id long, distance long")
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest sign codes of every hundredth embedding."""
    coded = usable(read_table(spark, root, "embeddings")).select("vec_id", F.arrow_udf(_signs, "long")("embedding").alias("code"))
    return nearest_codes(coded, coded.filter("vec_id % 100 = 0"))
