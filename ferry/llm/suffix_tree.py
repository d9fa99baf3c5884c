"""Language-model scores from a probabilistic suffix tree.

The model reads a text as symbols: each frequent word is one, rarer words share one per
ending. States of the tree are contexts of up to :data:`DEPTH` symbols. A context is kept
if it is frequent and its next-symbol distribution diverges from that of its suffix by more
than chance; the distributions are smoothed towards the suffix's. Each token is scored in the state of
the longest kept suffix of what precedes it: the probability of its symbol there, times
the word's share of the symbol.

Frequent means :data:`LEAST_COUNT` training tokens, whatever the size of the corpus. So
more text gives more symbols and contexts.

The tree grows with the corpus, so no task and no driver ever holds it. Documents are
packed into blocks. A block sends its distinct words, and then for each depth its distinct
pairs of context and next symbol, to ranges of hashes, where they are summed over all
blocks and judged; it gets back what concerns its own. Only places whose context is
frequent go one symbol deeper: a frequent pair is a context of the next depth and gets a number
there, which takes less storage and traffic than a hash as contexts get many. The next symbols of a very frequent context are dealt over
all ranges (:data:`SPREAD_COUNT`), whose parts of the test are added up.

Each step goes over the ranges or blocks in waves (:data:`WAVES`). What a wave has read and
shuffled is deleted when its result is written, so storage holds the blocks about once.

Words are lower-cased (A-Z only); every text, also a null or empty one, ends with an end
token. Words that training lacks are scored as one unseen word of their symbol. Repeated
rows are scored, and learned from, each for itself; an empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.memory import release, releasing
from ferry.llm.scratch import Scratch, block_numbers
from ferry.llm.words import fold, utf8
from ferry.sources.tables import read_table

#: Training tokens that a word needs at least for a symbol of its own, and a context to be judged.
LEAST_COUNT = 50

#: Symbols of the longest context.
DEPTH = 5

#: Tokens of the suffix's distribution added to a context's, and log-likelihood gain that
#: a context must bring for each of its next symbols.
PRIOR_TOKENS, LEAST_GAIN = 20.0, 2.0

#: Training tokens of a context from which its next symbols are dealt over all ranges.
SPREAD_COUNT = 1_000_000

#: Text bytes per block of documents and per range of word hashes. In a block, a word counts
#: as :data:`WORD_BYTES` at least.
BLOCK_BYTES, WORD_BYTES = 8_000_000, 6

#: Waves in which a step is done, if each has :data:`WAVES` blocks or more.
WAVES = 4

#: Hash of the end token, which no word has.
END = 1

_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalpha())
_REPLY, _TYPES, _RARE_TOKENS, _RARE_TYPES = 0, 1, 2, 3  # kinds of rows with word counts

#: What is known of a document.
DOCUMENT = np.dtype([("id", "<i8"), ("size", "<i8"), ("known", "<i8"), ("base", "<f8"), ("score", "<f8"), ("train", "?")])


def _pack(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers, compressed: all first bytes first, since high ones are mostly alike."""
    values = np.ascontiguousarray(values, kind)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: str = "<u4") -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_rising(values: np.ndarray) -> bytes:
    """Numbers that mostly rise, as steps from one to the next, which are small."""
    return _pack(np.diff(values, prepend=0), "<i8")


def _unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "<i8"))


def _unpack_all(column: pa.ChunkedArray, kind: str = "<u4") -> list[np.ndarray]:
    return [_unpack(data, kind) for data in column.to_pylist()]


def _mix(start: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Hashes that go on with a number."""
    mixed = (start ^ (start >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + number
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _range_cuts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where sorted hashes go over from one range to the next."""
    return np.searchsorted(hashes, np.arange(1, ranges, dtype=np.uint64) * np.uint64(2**64 // ranges))


def _blocks(ranges: int):
    """Turns documents (id, training flag, text) into blocks: a row with the documents as
    positions in the block's sorted word table, and a row of words for each hash range."""

    def write(number: int, ids: list[int], train: list[bool], docs: list[np.ndarray], table: dict[bytes, int]) -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh3_64_intdigest(w) | 2 if w else END for w in table], dtype=np.uint64)
        endings = np.array([int.from_bytes(w.rstrip(_MARKS)[-2:]) for w in table], dtype="<u2")
        order = np.argsort(hashes)
        position = np.empty(len(order), dtype="<u4")
        position[order] = np.arange(len(order))
        tokens, sizes = position[np.concatenate(docs)], np.array([len(d) for d in docs], dtype="<u4")
        counts = np.bincount(tokens[np.repeat(np.array(train), sizes)], minlength=len(order)).astype("<u4")
        hashes, endings = hashes[order], endings[order]
        rows = [(-1, number, np.array(ids, "<i8").tobytes(), _pack(sizes), _pack(tokens), _pack(endings, "<u2"), np.array(train, np.uint8).tobytes())]
        for part, some in enumerate(np.split(np.arange(len(order)), _range_cuts(hashes, ranges))):
            if len(some):
                rows.append((part, number, hashes[some].tobytes(), _pack(counts[some]), None, _pack(endings[some], "<u2"), None))
        names = ("part", "block", "ids", "sizes", "tokens", "endings", "train")
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), *[pa.binary()] * 5), strict=True)], names)

    def fresh() -> tuple[list, list, list, dict, int]:
        table: defaultdict[bytes, int] = defaultdict()
        table.default_factory = table.__len__
        return [], [], [], table, 0

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = block_numbers()
        ids, train, docs, table, size = fresh()
        for batch in batches:
            for doc, learn, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), strict=True):
                data = text.as_py()
                words = data.lower().split()
                words.append(b"")  # the end token
                ids.append(doc)
                train.append(bool(learn))
                docs.append(np.fromiter(map(table.__getitem__, words), dtype=np.int64, count=len(words)))
                size += max(len(data), WORD_BYTES * len(words))
                if size >= BLOCK_BYTES:
                    yield write(next(numbers), ids, train, docs, table)
                    ids, train, docs, table, size = fresh()
        if ids:
            yield write(next(numbers), ids, train, docs, table)

    return blocks


def _count_words(least: int, ranges: int):
    """Of one hash range: the blocks' words with their counts over all blocks, and sums.
    Frequent words get even numbers as symbols, low ones if they are very frequent."""

    def count(rows: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, np.uint64) for x in rows["ids"].to_pylist()]
        found, first, back = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        endings = np.concatenate(_unpack_all(rows["endings"], "<u2"))[first]
        totals = np.bincount(back, weights=np.concatenate(_unpack_all(rows["sizes"]))).astype(np.int64)
        often = (totals >= least) | (found == END)
        rare = (totals > 0) & ~often
        part = rows["part"][0].as_py()
        numbers = np.zeros(len(found), dtype=np.int64)
        ranked = np.flatnonzero(often)[np.lexsort((-totals[often], found[often] != END))]
        numbers[ranked] = 2 * (np.arange(len(ranked)) * ranges + part)  # 0 for the end token, in the first range
        tokens, types = np.bincount(endings[rare], weights=totals[rare]), np.bincount(endings[rare])
        out = [(None, None, None, None, _TYPES, 0, np.count_nonzero(totals))]
        for ending in np.flatnonzero(types).tolist():
            out.append((None, None, None, None, _RARE_TOKENS, ending, int(tokens[ending])))
            out.append((None, None, None, None, _RARE_TYPES, ending, int(types[ending])))
        for block, own in zip(rows["block"].to_pylist(), np.split(back, np.cumsum([len(h) for h in hashes])[:-1]), strict=True):
            # frequent words are numbered, the others only counted
            out.append((block, part, _pack(totals[own], "<i8"), _pack(numbers[own][often[own]], "<i8"), _REPLY, None, None))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int64())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("block", "part", "counts", "numbers", "kind", "item", "value"), zip(*out), kinds, strict=True)})

    return count


def _schema(names: str) -> pa.Schema:
    return pa.schema([("part", pa.int64()), ("block", pa.int64())] + [(n, pa.binary()) for n in names.split()])


def _sql(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in schema)


#: A block (part -1): its documents, the places still followed and their distinct pairs of
#: context and next symbol. Contexts stand once for a run of pairs. For contexts of one symbol
#: it has the symbols in place of the pairs, which follow from them.
STATE = _schema("docs table places sizes follows symbols contexts runs totals chances")

#: A block's pairs for one hash range.
SENT = _schema("contexts runs totals logs symbols counts")


@dataclass
class Pairs:
    """Contexts of one length in a block: their distinct pairs of context and next symbol, in order."""

    context: np.ndarray  # of a pair: position of the context
    symbol: np.ndarray  # number of the next symbol in the block's table
    chance: np.ndarray  # its probability in the longest kept shorter context
    numbers: np.ndarray  # of a context, the same in all blocks
    totals: np.ndarray  # training tokens in this context

    def dealt(self, table: np.ndarray, ranges: int, spread: int) -> list[np.ndarray]:
        """The pairs that each hash range gets."""
        hashes = _mix(np.zeros(len(self.numbers), np.uint64), self.numbers.astype(np.uint64))
        home, hot = hashes[self.context], self.totals[self.context] >= spread
        home[hot] = _mix(home[hot], table[self.symbol[hot]])
        part = np.minimum(home // np.uint64(2**64 // ranges), np.uint64(ranges - 1)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        return np.split(order, np.searchsorted(part[order], np.arange(1, ranges)))


@dataclass
class Level(Pairs):
    """The pairs, and the places in the block's texts whose context is frequent, in order."""

    doc: np.ndarray  # of a place: number of the document in the block
    follows: np.ndarray  # whether the place before is the one listed before
    pair: np.ndarray  # number of its pair


def _level(doc: np.ndarray, follows: np.ndarray, context: np.ndarray, symbol: np.ndarray, chance: np.ndarray, numbers: np.ndarray, totals: np.ndarray) -> Level:
    """Contexts from what is known of each place; ``chance`` is that of the places' symbols."""
    base = int(symbol.max(initial=0)) + 1
    pairs, pair = np.unique(context.astype(np.int64) * base + symbol, return_inverse=True)
    chances = np.empty(len(pairs), dtype="<f4")
    chances[pair] = chance
    return Level((pairs // base).astype(np.int32), (pairs % base).astype(np.int32), chances, numbers, totals, doc, follows, pair.astype(np.int32))


def _symbols_before(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    before = np.roll(symbols, 1)
    before[np.cumsum(sizes) - sizes] = 0  # a text starts after an end token
    return before


def _first_level(symbols: np.ndarray, sizes: np.ndarray, seen: np.ndarray, chance: np.ndarray, table: np.ndarray, least: int) -> Level:
    """Contexts of one symbol, from all symbols of the texts."""
    before = _symbols_before(symbols, sizes)
    follows = np.ones(len(symbols), dtype=bool)
    follows[np.cumsum(sizes) - sizes] = False
    on = seen[before] >= least
    follows[1:] &= on[:-1]
    doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return _level(doc[on], follows[on], before[on], symbols[on], chance[symbols[on]], table.astype(np.int64), seen)


def _first_pairs(symbols: np.ndarray, sizes: np.ndarray, seen: np.ndarray, chance: np.ndarray, table: np.ndarray, least: int, learned: np.ndarray) -> tuple[Pairs, np.ndarray]:
    """The pairs of :func:`_first_level` and how often training has them. Without the places,
    sorting plain numbers is enough, which takes a fraction of the time."""
    before = _symbols_before(symbols, sizes)
    on = seen[before] >= least
    places = np.sort(2 * (before[on].astype(np.int64) * len(table) + symbols[on]) + np.repeat(learned, sizes)[on])
    starts = np.flatnonzero(np.diff(places >> 1, prepend=-1))
    context, symbol = np.divmod(places[starts] >> 1, len(table))
    pairs = Pairs(context.astype(np.int32), symbol.astype(np.int32), chance[symbol], table.astype(np.int64), seen)
    return pairs, np.add.reduceat(places & 1, starts)


def _read_level(head: dict, table: np.ndarray, least: int) -> Level:
    """The contexts that a block's row has."""
    places, sizes, chances, totals = _unpack(head["places"]).astype(np.int32), _unpack(head["sizes"]), _unpack(head["chances"], "<f4"), _unpack(head["totals"], "<i8")
    if head["contexts"] is None:
        return _first_level(places, sizes.astype(np.int64), totals, chances, table, least)
    runs, follows = _unpack(head["runs"]), np.unpackbits(np.frombuffer(head["follows"], np.uint8), count=len(places)).astype(bool)
    context = np.repeat(np.arange(len(runs), dtype=np.int32), runs)
    doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return Level(context, _unpack(head["symbols"]).astype(np.int32), chances, _unpack_rising(head["contexts"]), totals, doc, follows, places)


def _read_pairs(head: dict, table: np.ndarray, least: int) -> tuple[Pairs, np.ndarray]:
    """The pairs that a block's row has, and how often training has them in this block."""
    learned = np.frombuffer(head["docs"], DOCUMENT)["train"]
    if head["contexts"] is None:
        symbols, sizes = _unpack(head["places"]).astype(np.int32), _unpack(head["sizes"]).astype(np.int64)
        return _first_pairs(symbols, sizes, _unpack(head["totals"], "<i8"), _unpack(head["chances"], "<f4"), table, least, learned)
    level = _read_level(head, table, least)
    return level, np.bincount(level.pair[learned[level.doc]], minlength=len(level.symbol))


def _send_pairs(least: int, ranges: int, spread: int, wave: int, waves: int):
    """Of each block, a row for each hash range of this wave with its pairs: how often training has
    them in this block, and for each context the sum of their logarithms of probability."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                head = batch.slice(i, 1).to_pylist()[0]
                table = _unpack(head["table"], "<u8")
                pairs, counts = _read_pairs(head, table, least)
                logs = counts * np.log(pairs.chance.astype(float))
                rows = []
                for part, some in enumerate(pairs.dealt(table, ranges, spread)):
                    if len(some) and part % waves == wave:
                        context = pairs.context[some]
                        starts = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
                        own = context[starts]
                        row = {"contexts": _pack_rising(pairs.numbers[own]), "runs": _pack(np.diff(np.append(starts, len(some)))), "totals": _pack(pairs.totals[own], "<i8")}
                        row |= {"logs": _pack(np.add.reduceat(logs[some], starts), "<f8"), "symbols": _pack(table[pairs.symbol[some]], "<u8"), "counts": _pack(counts[some])}
                        rows.append({"part": part, "block": head["block"]} | row)
                del pairs, counts, logs
                yield pa.RecordBatch.from_pylist(rows, SENT)

    return releasing(send)


def _first_state(least: int, total: int, types: int, rare_tokens: np.ndarray, rare_types: np.ndarray):
    """Of one block and its words' counts: base scores and symbols."""

    def read(rows: pa.Table) -> pa.Table:
        head = rows.filter(pc.equal(rows["part"], -1)).to_pylist()[0]
        parts = rows.filter(pc.not_equal(rows["part"], -1)).select(["part", "counts", "numbers"]).sort_by("part")
        counts = np.concatenate(_unpack_all(parts["counts"], "<i8"))
        endings = _unpack(head["endings"], "<u2")
        often = counts >= least
        often[0] = True  # the end token, which has the smallest hash, is numbered even if it is rare
        numbers = 2 * endings.astype(np.int64) + 1
        numbers[often] = np.concatenate(_unpack_all(parts["numbers"], "<i8"))
        seen = np.where(often, counts, rare_tokens[endings])
        # an ending also stands for one word that training lacks
        mass = np.where(often, counts + 0.5, seen + 0.5 * rare_types[endings] + 0.5)
        table, first, symbol = np.unique(numbers, return_index=True, return_inverse=True)
        table = table.astype(np.uint64) + np.uint64(1)
        chance = mass[first] / (total + 0.5 * types + 0.5 * 2**16)

        tokens, sizes = _unpack(head["tokens"]), _unpack(head["sizes"]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        add = lambda values: np.add.reduceat(values[tokens], starts)
        docs = np.zeros(len(sizes), DOCUMENT)
        docs["id"], docs["size"], docs["train"] = np.frombuffer(head["ids"], "<i8"), sizes, np.frombuffer(head["train"], np.uint8)
        docs["known"] = add((counts > 0).astype(np.int64))
        docs["base"] = add(np.log10(counts + 0.5)) - sizes * np.log10(total + 0.5 * (types + 1))
        docs["score"] = add(np.log10((counts + 0.5) / mass) + np.log10(chance)[symbol])

        symbols, seen, chance = symbol.astype(np.int32)[tokens], seen[first], chance.astype("<f4")
        del tokens, add
        state = {"part": -1, "block": head["block"], "docs": docs.tobytes(), "table": _pack(table, "<u8"), "places": _pack(symbols), "sizes": _pack(sizes)}
        state |= {"totals": _pack(seen, "<i8"), "chances": _pack(chance, "<f4")}
        return pa.Table.from_pylist([state], STATE)

    return _releasing(read)


def _judge_contexts(least: int, ranges: int, spread: int):
    """Of one hash range: for the blocks' pairs, twice their count in training, plus one if
    their context is kept, and numbers for the frequent ones, which are the contexts of the
    next depth. Of very frequent contexts, the range's part of the test."""

    def judge(rows: pa.Table) -> pa.Table:
        runs = _unpack_all(rows["runs"])
        found, first, context = np.unique(np.concatenate([_unpack_rising(c) for c in rows["contexts"].to_pylist()]), return_index=True, return_inverse=True)
        total = np.concatenate(_unpack_all(rows["totals"], "<i8"))[first]
        logs = np.bincount(context, weights=np.concatenate(_unpack_all(rows["logs"], "<f8")))
        symbols, symbol = np.unique(np.concatenate(_unpack_all(rows["symbols"], "<u8")), return_inverse=True)
        pairs, back = np.unique(np.repeat(context, np.concatenate(runs)) * len(symbols) + symbol, return_inverse=True)
        seen = np.bincount(back, weights=np.concatenate(_unpack_all(rows["counts"]))).astype(np.int64)
        owner = pairs // len(symbols)
        some = seen > 0
        gains = seen[some] * np.log(seen[some] / total[owner[some]])
        gain, following = (np.bincount(owner[some], weights=w, minlength=len(found)) for w in (gains, None))
        gain -= logs
        hot = total >= spread
        kept = (gain >= LEAST_GAIN * following) & ~hot
        answers, often = 2 * seen + kept[owner], seen >= least
        numbers = (np.cumsum(often) - 1) * ranges + rows["part"][0].as_py()
        own = np.split(back, np.cumsum([n.sum() for n in runs])[:-1])
        replies = {"counts": [_pack(answers[o], "<i8") for o in own], "numbers": [_pack_rising(numbers[o[often[o]]]) for o in own]}
        replies = pa.table({"block": rows["block"], "part": rows["part"]} | {n: pa.array(r, pa.binary()) for n, r in replies.items()})
        parts = pa.table({"context": found[hot], "gain": gain[hot] - LEAST_GAIN * following[hot]})
        return pa.concat_tables([replies, parts], promote_options="default").select(["block", "part", "counts", "numbers", "context", "gain"])

    return _releasing(judge)


def _next_state(least: int, ranges: int, spread: int, hot: np.ndarray, last: bool):
    """Of one block and the answers about its pairs: better scores, and the places whose
    context is frequent with one more symbol. ``hot`` are the very frequent contexts kept."""

    def read(rows: pa.Table) -> pa.Table:
        head = rows.filter(pc.equal(rows["part"], -1)).to_pylist()[0]
        if head["places"] is None:  # no place is followed any more
            return pa.Table.from_pylist([{n: head[n] for n in ("part", "block", "docs")}], STATE)
        parts = rows.filter(pc.not_equal(rows["part"], -1)).select(["part", "counts", "numbers"]).sort_by("part")
        docs, table = np.frombuffer(head["docs"], DOCUMENT).copy(), _unpack(head["table"], "<u8")
        level = _read_level(head, table, least)
        answers = np.zeros(len(level.symbol), dtype=np.int64)
        sent = np.concatenate(level.dealt(table, ranges, spread))
        answers[sent] = np.concatenate([answers[:0], *_unpack_all(parts["counts"], "<i8")])
        seen, kept = answers >> 1, ((answers & 1) > 0) | np.isin(level.numbers, hot)[level.context]
        former = level.chance.astype(float)
        chance = np.where(kept, (seen + PRIOR_TOKENS * former) / (level.totals[level.context] + PRIOR_TOKENS), former)
        docs["score"] += np.bincount(level.doc, weights=np.log10(chance / former)[level.pair], minlength=len(docs))
        state = {"part": -1, "block": head["block"], "docs": docs.tobytes()}
        on = level.follows.copy()
        on[1:] &= seen[level.pair[:-1]] >= least
        if last or not on.any():
            return pa.Table.from_pylist([state], STATE)

        follows = level.follows
        follows[1:] &= on[:-1]
        before = level.pair[np.flatnonzero(on) - 1]
        numbers, used = np.full(len(seen), -1), np.zeros(len(seen), dtype=bool)
        numbers[sent[seen[sent] >= least]] = np.concatenate([_unpack_rising(n) for n in parts["numbers"].to_pylist()])
        used[before] = True
        contexts = np.flatnonzero(used)
        contexts = contexts[np.argsort(numbers[contexts])]
        position = np.empty(len(seen), dtype=np.int32)
        position[contexts] = np.arange(len(contexts))
        pair = level.pair[on]
        deeper = _level(level.doc[on], follows[on], position[before], level.symbol[pair], chance[pair], numbers[contexts], seen[contexts])
        state |= {"table": head["table"], "places": _pack(deeper.pair), "sizes": _pack(np.bincount(deeper.doc, minlength=len(docs)))}
        state |= {"follows": np.packbits(deeper.follows).tobytes(), "symbols": _pack(deeper.symbol), "chances": _pack(deeper.chance, "<f4")}
        state |= {"contexts": _pack_rising(deeper.numbers), "runs": _pack(np.bincount(deeper.context, minlength=len(contexts))), "totals": _pack(deeper.totals, "<i8")}
        return pa.Table.from_pylist([state], STATE)

    return _releasing(read)


def _releasing(task):
    """The same task on a group's rows, which hands its memory back to the system."""

    def run(rows: pa.Table) -> pa.Table:
        try:
            return task(rows)
        finally:
            release()

    return run


def score_texts(
    docs: DataFrame, train: str, key: str = "doc_id", text: str = "text", least_count: int = LEAST_COUNT, depth: int = DEPTH, spread_count: int = SPREAD_COUNT
) -> DataFrame:
    """Scores of all ``docs``, learned from those whose ``train`` column is true: ``key``,
    ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``, ``base_score``
    (log10 probability under smoothed word frequencies) and ``score`` (under the tree).
    Words and contexts are frequent from ``least_count`` training tokens on. ``spread_count``
    only says how the work is dealt out."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(train), F.lit(False)).alias("train"), F.col(text).alias("text"))
    sums = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = int(max(2, -(-sums // BLOCK_BYTES)))
    waves = min(WAVES, max(1, ranges // WAVES))
    wave = F.pmod(F.xxhash64("block"), F.lit(waves)).cast("int")
    union = lambda tables: reduce(DataFrame.unionByName, tables)

    names = "part long, block long, ids binary, sizes binary, tokens binary, endings binary, train binary"
    texts, scratch = Scratch(spark, "suffix-tree-texts"), Scratch(spark, "suffix-tree-words")
    blocks = docs.mapInArrow(releasing(_blocks(ranges)), names).withColumn("wave", F.when(F.col("part") < 0, wave).otherwise(-1))
    blocks = texts.write(blocks, split="wave")
    words = blocks.filter("wave = -1").drop("wave")

    def train_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [int(_unpack(s).sum(dtype=np.int64)) for s in batch["sizes"].to_pylist()]}, pa.schema([("n", pa.int64())]))

    total = words.select("sizes").mapInArrow(train_sizes, "n long").agg(F.sum("n")).first()[0] or 0
    counted = "block long, part long, counts binary, numbers binary, kind int, item long, value long"
    count = _releasing(_count_words(least_count, ranges))
    counts = union([scratch.write_last(words.filter(F.col("part") % waves == i).groupBy("part").applyInArrow(count, counted)) for i in range(waves)])
    texts.remove_split("wave", -1)
    types, rare = 0, {_RARE_TOKENS: np.zeros(2**16, np.int64), _RARE_TYPES: np.zeros(2**16, np.int64)}
    # two sums for each of the 65,536 endings at most
    for row in counts.filter(F.col("kind") != _REPLY).groupBy("kind", "item").agg(F.sum("value").alias("value")).collect():
        if row["kind"] == _TYPES:
            types = row["value"]
        else:
            rare[row["kind"]][row["item"]] = row["value"]

    def answered(heads: DataFrame, answers: DataFrame, i: int, task) -> tuple[Scratch, DataFrame]:
        """The blocks of a wave after a step, in a folder of their own."""
        own = Scratch(spark, "suffix-tree")
        return own, own.write_last(heads.unionByName(answers.filter(wave == i), allowMissingColumns=True).groupBy("block").applyInArrow(task, _sql(STATE)))

    replies = counts.filter(F.col("kind") == _REPLY).select("block", "part", "counts", "numbers")
    first = _first_state(least_count, total, types, rare[_RARE_TOKENS], rare[_RARE_TYPES])
    states = []
    for i in range(waves):
        states.append(answered(blocks.filter(F.col("wave") == i).drop("wave"), replies, i, first))
        texts.remove_split("wave", i)
    texts.remove()
    scratch.remove()
    for length in range(1, depth + 1):
        followed = union([state for _, state in states]).filter("places is not null")
        if followed.select("block").isEmpty():
            break
        scratch, judge = Scratch(spark, "suffix-tree-contexts"), _judge_contexts(least_count, ranges, spread_count)
        sent = [followed.mapInArrow(_send_pairs(least_count, ranges, spread_count, i, waves), _sql(SENT)) for i in range(waves)]
        judged = union([scratch.write_last(s.groupBy("part").applyInArrow(judge, "block long, part long, counts binary, numbers binary, context long, gain double")) for s in sent])
        # one context for each spread_count training tokens at most
        hot = judged.filter("context is not null").groupBy("context").agg(F.sum("gain").alias("gain")).filter("gain >= 0").collect()
        hot = np.array([row["context"] for row in hot], dtype=np.int64)
        answers = judged.filter("block is not null").select("block", "part", "counts", "numbers")
        deeper = _next_state(least_count, ranges, spread_count, hot, length == depth)
        for i, (used, state) in enumerate(states):
            states[i] = answered(state, answers, i, deeper)
            used.remove()
        scratch.remove()
    state = union([state for _, state in states])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                found = np.frombuffer(packed, DOCUMENT)
                values = [found["id"], found["size"], found["known"], np.full(len(found), total, np.int64), found["base"], found["score"]]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(v)) for v in values], ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = state.select("docs").mapInArrow(unpack, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", key)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document, learned from four fifths of them; the last fifth
    (``held_out``) shows what the tree gains over word frequencies."""
    held_out = fold("doc_id", 5) == 1
    scored = score_texts(read_table(spark, root, "documents").withColumn("learn", ~held_out), "learn")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
