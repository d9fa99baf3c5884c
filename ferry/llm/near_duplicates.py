"""Exact n-gram Jaccard join of documents, with rare-first prefix filtering.

Two documents link when their sets of word shingles overlap by at least
:data:`PERCENT` percent of their union. Sets that similar share a shingle among the
few that come first in any common order (their prefixes), so only documents with a
common prefix shingle are ever compared. Rare shingles come first: what many documents
share, such as a notice or a quotation, falls out of the prefixes.

1. Each task hashes its documents' shingles and sends them, packed by hash range, to be
   counted. Only shingles found more than once come back; the others need no join,
   they just take up a document's prefix. Two sets can only share what came back, so from
   here on a set is that list and its whole size, and no text is read again.
2. Documents with equal sets are one node from here on. Nodes are joined on the
   remaining prefix shingles, with length and positional filters, and every surviving
   pair is verified once on its whole sets.
3. A shingle shared by many nodes is not expanded into all their pairs: its nodes are
   first compared with one of them, the one with the fewest shingles of its own, which
   among edited copies is the closest to all others. Linked nodes form components, and further
   comparisons are only made between nodes of different components, where a link would
   still change the result. The last step compares all pairs that are left between
   components, so no link that matters is missed.

The suffix filter divides the sets by hash and adds up by how much the parts differ in
size, which bounds the overlap before the sets are compared.

Documents without words (null, empty) have an empty set and link with nothing; shorter
texts than a shingle are one shingle. Repeated rows are documents with equal sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.components import components
from ferry.llm.memory import releasing
from ferry.llm.scratch import Scratch, block_numbers
from ferry.llm.shingles import WordHashes, mixed, shingle_set
from ferry.llm.words import utf8
from ferry.sources.tables import read_table

#: Least overlap of linked sets, in percent of their union.
PERCENT = 80

#: Text bytes per block of documents, and per range of shingle hashes.
BLOCK_BYTES, RANGE_BYTES = 6_000_000, 12_000_000

#: Most hash ranges, as a power of two. A range keeps 32 more bits of each hash, so hashes grow with the input.
MOST_RANGE_BITS = 14

#: Rounds that compare a shingle's nodes with a single one before all remaining pairs are.
STAR_ROUNDS = 2

_BLOCK = "part long, block long, ids binary, sizes binary, sets binary"


def _pack(values: np.ndarray) -> bytes:
    """Sorted integers as byte planes of their differences, which compress well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _blocks(bits: int):
    """Turns documents (id, text) into blocks: one row of set sizes and set hashes, and a
    row per hash range with the block's shingles there and the documents they are in.
    ``bits`` bits of a hash tell its range."""
    hashed = ~np.uint64(2 ** (32 - bits) - 1)

    def write(number: int, ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets], dtype="<u4")
        whole = mixed(np.array([s.sum(dtype=np.uint64) for s in sets], dtype="<u8") + sizes)
        keys = np.sort(np.concatenate(sets) & hashed | np.repeat(np.arange(len(sets), dtype=np.uint64), sizes))
        cuts = np.searchsorted(keys, np.arange(1, 2**bits, dtype=np.uint64) << np.uint64(64 - bits))
        rows = [(-1, number, np.array(ids, dtype="<i8").tobytes(), sizes.tobytes(), whole.tobytes())]
        for part, some in enumerate(np.split(keys, cuts)):
            if len(some):
                rows.append((part, number, some.astype("<u2").tobytes(), None, _pack(((some << np.uint64(bits)) >> np.uint64(32)).astype("<u4"))))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), *[pa.binary()] * 3), strict=True)], ["part", "block", "ids", "sizes", "sets"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, numbers, ids, sets, size = WordHashes(), block_numbers(), [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                value = text.as_py()
                ids.append(doc)
                sets.append(shingle_set(hashes(value)))
                size += len(value)
                if size >= BLOCK_BYTES or len(ids) == 2**16:
                    yield write(next(numbers), ids, sets)
                    ids, sets, size = [], [], 0
        if ids:
            yield write(next(numbers), ids, sets)

    return blocks


def _repeated(rows: pa.Table) -> pa.Table:
    """Of one hash range: each block's shingles that occur more than once, with a rank of
    how frequent they are."""
    blocks, owners = rows["block"].to_pylist(), [np.frombuffer(x, "<u2") for x in rows["ids"].to_pylist()]
    hashes = [_unpack(x, "<u4") for x in rows["sets"].to_pylist()]
    found, counts = np.unique(np.concatenate(hashes), return_counts=True)
    found, counts = found[counts > 1], counts[counts > 1]
    rank = np.minimum(np.log2(counts) * 8, 255).astype(np.uint8)
    out: dict[str, list] = {"block": [], "ids": [], "sizes": [], "sets": []}
    for block, owner, own in zip(blocks, owners, hashes, strict=True):
        at = np.searchsorted(found, own)
        at[at == len(found)] = 0
        some = found[at] == own if len(found) else np.zeros(len(own), dtype=bool)
        if some.any():
            for name, value in (("block", block), ("ids", owner[some].tobytes()), ("sizes", rank[at[some]].tobytes()), ("sets", _pack(own[some]))):
                out[name].append(value)
    part = pa.array(np.full(len(out["block"]), rows["part"][0].as_py()), pa.int64())
    return pa.table({"part": part, "block": pa.array(out["block"], pa.int64()), **{n: pa.array(out[n], pa.binary()) for n in ("ids", "sizes", "sets")}})


_PREFIXES = "token long, node long, size int, place int, own float, shared binary"


def _prefixes(rows: pa.Table) -> pa.Table:
    """Of one block: the repeated shingles in each set's prefix, with their place, and a row
    with all repeated shingles of the set (``shared``). Equal sets are given once."""
    head = rows.filter(pc.equal(rows["part"], -1)).to_pylist()[0]
    parts = rows.filter(pc.not_equal(rows["part"], -1))
    sizes, nodes = np.frombuffer(head["sizes"], "<u4").astype(np.int64), np.frombuffer(head["sets"], "<i8")
    one = np.zeros(len(nodes), dtype=bool)
    one[np.unique(nodes, return_index=True)[1]] = True
    docs, ranks, tokens = [np.zeros(0, np.uint16)], [np.zeros(0, np.uint8)], [np.zeros(0, np.uint64)]
    for part in parts.to_pylist():
        docs.append(np.frombuffer(part["ids"], "<u2"))
        ranks.append(np.frombuffer(part["sizes"], np.uint8))
        tokens.append(_unpack(part["sets"], "<u4") | np.uint64(part["part"] << 32))
    docs, ranks, tokens = np.concatenate(docs), np.concatenate(ranks), np.concatenate(tokens)
    docs, ranks, tokens = (x[one[docs]] for x in (docs, ranks, tokens))

    by_token = np.argsort(tokens)
    by_doc = by_token[np.argsort(docs[by_token], kind="stable")]
    counts = np.bincount(docs, minlength=len(sizes))
    ends = np.cumsum(counts)
    held = np.flatnonzero(counts)
    lists = pa.array([_pack(tokens[by_doc[e - c : e]]) for e, c in zip(ends[held].tolist(), counts[held].tolist(), strict=True)], pa.binary())

    order = np.argsort((ranks.astype(np.uint64) << np.uint64(48)) | tokens)
    order = order[np.argsort(docs[order], kind="stable")]
    docs, tokens = docs[order].astype(np.int64), tokens[order]
    place = np.arange(len(docs)) - (ends - counts)[docs] + (sizes - counts)[docs]
    kept = place < (sizes - -(-sizes * PERCENT // 100) + 1)[docs]
    docs, tokens, place = docs[kept], tokens[kept], place[kept]
    own = ((sizes - counts) / np.maximum(sizes, 1)).astype(np.float32)

    both = np.append(docs, held)
    nothing = lambda kind: pa.nulls(len(held), kind)
    columns = {
        "token": pa.chunked_array([pa.array(tokens.astype(np.int64)), nothing(pa.int64())]),
        "node": nodes[both],
        "size": sizes[both].astype(np.int32),
        "place": pa.chunked_array([pa.array(place.astype(np.int32)), nothing(pa.int32())]),
        "own": own[both],
        "shared": pa.chunked_array([pa.nulls(len(docs), pa.binary()), lists]),
    }
    return pa.table(columns)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets overlap enough, from their sizes and repeated shingles; keeps the last
    set of ``a``, by which the pairs are sorted."""
    last, left, left_parts = None, np.zeros(0, dtype=np.uint64), None
    count = lambda tokens: np.bincount((tokens & np.uint64(255)).astype(np.int64), minlength=256)
    for batch in batches:
        kept = []
        for i, (a, b_shared, size) in enumerate(zip(batch["a"].to_pylist(), batch["b_shared"], batch["sizes"].to_pylist(), strict=True)):
            if a != last:
                last, left = a, _unpack(batch["a_shared"][i].as_py(), "<u8")
                left_parts = count(left)
            right = _unpack(b_shared.as_py(), "<u8")
            most = np.minimum(left_parts, count(right)).sum()
            if (100 + PERCENT) * most < PERCENT * size:
                continue
            both = len(np.intersect1d(left, right, assume_unique=True))
            if (100 + PERCENT) * both >= PERCENT * size:
                kept.append(i)
        yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set hash and size, from the blocks' first rows."""
    for batch in batches:
        for row in batch.to_pylist():
            columns = [np.frombuffer(row[name], kind).astype(np.int64) for name, kind in (("ids", "<i8"), ("sets", "<i8"), ("sizes", "<u4"))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "node", "n"])


class _Join:
    """Candidate pairs, verified links and components of one join."""

    def __init__(self, sets: DataFrame, prefixes: DataFrame, scratch: Scratch):
        self.sets, self.prefixes, self.scratch = sets, prefixes, scratch
        self.links: DataFrame | None = None
        self.checked: DataFrame | None = None

    def compare(self, pairs: DataFrame, all_tokens: bool) -> None:
        """Verify the pairs that were not compared before. ``all_tokens`` tells that the
        pairs come from every prefix shingle that they share, so also from the first."""
        fits = 100 * F.least("a_size", "b_size") >= PERCENT * F.greatest("a_size", "b_size")
        if all_tokens:
            # from the first common shingle on, the sets share at most what follows its places
            after = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
            fits &= (100 + PERCENT) * after >= PERCENT * (F.col("a_size") + F.col("b_size"))
        new = pairs.filter(fits).select("a", "b").distinct()
        if self.checked is not None:
            new = new.join(self.checked, ["a", "b"], "left_anti")
        new = self.scratch.write(new)
        if new.isEmpty():
            return
        joined = new.join(self.sets.toDF("b", "b_size", "b_shared"), "b").join(self.sets.toDF("a", "a_size", "a_shared"), "a").sortWithinPartitions("a")
        whole = (F.col("a_size") + F.col("b_size")).cast("long").alias("sizes")
        links = self.scratch.write(joined.select("a", "b", "a_shared", "b_shared", whole).mapInArrow(releasing(_verify), "a long, b long"))
        self.links = links if self.links is None else self.links.union(links)
        self.checked = new if self.checked is None else self.checked.union(new)

    def labelled(self) -> DataFrame:
        """Prefix shingles that nodes of different components share, with the components."""
        rows = self.prefixes.withColumn("root", F.col("node"))
        if self.links is not None:
            roots = self.scratch.write(components(self.links, self.scratch))
            rows = self.prefixes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        open_tokens = rows.groupBy("token").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least <> most")
        return self.scratch.write(rows.join(open_tokens.select("token"), "token"))

    def run(self) -> DataFrame | None:
        """Links that connect all similar nodes."""
        side = lambda rows, name: rows.select("token", *[F.col(c).alias(f"{name}_{c}") for c in ("node", "root", "size", "place")])
        pairs = lambda rows: rows.select(
            F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"), "a_size", "b_size", "a_place", "b_place"
        )
        used = None
        for turn in range(STAR_ROUNDS + 1):
            rows = self.labelled()
            others = rows
            if turn < STAR_ROUNDS:
                unused = rows if used is None else rows.join(used, ["token", "node"], "left_anti")
                first = F.min(F.struct("own", "node", "root", "size", "place")).alias("first")
                others = self.scratch.write(unused.groupBy("token").agg(first).select("token", "first.*"))
                used = others.select("token", "node") if used is None else used.union(others.select("token", "node"))
            crossing = side(others, "a").join(side(rows, "b"), "token").filter("a_root <> b_root")
            last = turn == STAR_ROUNDS
            self.compare(pairs(crossing.filter("a_node < b_node") if last else crossing), all_tokens=last)
        return self.links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links)
    of every document. ``key`` is an integer id."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_RANGE_BITS, max(1, int(total // RANGE_BYTES).bit_length()))

    scratch = Scratch(spark, "near-duplicates")
    blocks = scratch.write(docs.mapInArrow(releasing(_blocks(bits)), _BLOCK))
    heads = blocks.filter("part = -1")
    repeated = blocks.filter("part >= 0").groupBy("part").applyInArrow(_repeated, _BLOCK)
    found = scratch.write(heads.unionByName(repeated).groupBy("block").applyInArrow(_prefixes, _PREFIXES))
    prefixes = scratch.write(found.filter("shared IS NULL").drop("shared").distinct())
    sets = scratch.write(heads.select("ids", "sets", "sizes").mapInArrow(_members, "id long, node long, n long"))

    nodes = sets.filter("n > 0").groupBy("node").agg(F.min("id").alias("id"))
    shared = prefixes.groupBy("token").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least <> most")
    compared = scratch.write(prefixes.join(shared, "token").select("node").distinct())
    lists = found.filter("shared IS NOT NULL").select("node", "size", "shared").join(compared, "node", "left_semi").dropDuplicates(["node"])

    links = _Join(scratch.write(lists), prefixes, scratch).run()
    named = nodes.withColumn("root", F.col("node"))
    if links is not None:
        named = nodes.join(components(links, scratch), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("id").alias("component"))
    found = sets.join(named.join(least, "root").select("node", "component"), "node", "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    result = Scratch(spark, "near-duplicates").write(found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id")))
    scratch.remove()
    return result


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
