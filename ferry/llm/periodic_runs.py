"""Stretches of a text that repeat themselves: the same words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal), at
least :data:`LEAST_TURNS` periods and :data:`LEAST_WORDS` words long, that cannot be
extended on either side. Every run of a text is found, by internal pattern matching:

1. A suffix array of the text is built by doubling: suffixes are grouped by their first 4,
   8, 16, ... words. A suffix whose first words occur nowhere else in its text cannot lie in
   a run and leaves the array at once, so ordinary prose costs one sort.
2. On every level, blocks of ``L`` words start at each multiple of ``L / 2``. A run with a
   period between ``L / 2`` and ``L`` is long enough to hold such a block and its next
   occurrence, which is exactly one period away, because a shorter distance would be a
   shorter period. The next occurrence is the range successor of the block's position among
   the positions in its group, answered by a wavelet matrix over the suffix array.
3. Neighbouring blocks with the same distance form a progression, and with it one candidate
   run, whose ends are at most half a block further out. Every candidate is compared word by
   word before it is reported.

Texts are joined into chunks of bounded size, each text with groups of its own, so that the
arrays are worked on as a whole; one very long text is a chunk by itself. There is no
shuffle: copies and frequent words have no influence on how rows are dealt.

Words are runs of characters other than ASCII white space and are compared exactly. Null
and empty texts have no words and no runs; repeated rows are searched like all others; an
empty table gives an empty result. Only the key column is passed on, so no name can clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.shingles import mixed, ngram_hashes
from ferry.llm.words import utf8

#: Periods and words that a run must have.
LEAST_TURNS, LEAST_WORDS = 4, 6

#: Words in the shortest blocks. A run of :data:`LEAST_WORDS` words or more holds one of them and its next occurrence.
SHORTEST = 4

#: Bytes of text whose words are searched together.
CHUNK_BYTES = 4_000_000

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class WaveletMatrix:
    """Answers range successor queries over an array of integers, many at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit) & 1 == 1
            before = np.concatenate([[0], np.cumsum(~ones)])  # zeros before each place
            self.levels.append((bit, before))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest value above ``value`` at the places ``low`` to ``high``, or -1."""
        smaller, (a, b), bound = np.zeros_like(low), (low, high), value + 1
        for bit, before in self.levels:
            zeros_a, zeros_b = before[a], before[b]
            one = (bound >> bit) & 1 == 1
            smaller += np.where(one, zeros_b - zeros_a, 0)
            a, b = (np.where(one, before[-1] + x - zeros, zeros) for x, zeros in ((a, zeros_a), (b, zeros_b)))
        none = (smaller >= high - low) | (bound >> len(self.levels) > 0)
        nth, (a, b), found = np.where(none, 0, smaller), (low, high), np.zeros_like(low)
        for bit, before in self.levels:
            zeros_a, zeros_b = before[a], before[b]
            one = nth >= zeros_b - zeros_a
            nth = np.where(one, nth - (zeros_b - zeros_a), nth)
            found |= one.astype(np.int64) << bit
            a, b = (np.where(one, before[-1] + x - zeros, zeros) for x, zeros in ((a, zeros_a), (b, zeros_b)))
        return np.where(none, -1, found)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: where each one's group starts, and its size."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(first, len(keys)))
    return np.repeat(first, sizes), np.repeat(sizes, sizes)


def _next_occurrences(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per level, the block length, the blocks that occur again and the distance to their
    next occurrence. ``starts`` and ``ends`` are those of each word's text."""
    grams = ngram_hashes(words.astype(np.uint64), SHORTEST)
    at = np.flatnonzero(np.arange(len(grams)) + SHORTEST <= ends[: len(grams)])
    keys = mixed(grams[at] + starts[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    by_key = np.argsort(keys)
    _, sizes = _groups(keys[by_key])
    array = at[by_key[sizes > 1]]  # the suffix array, of suffixes that can matter
    group, sizes = _groups(keys[by_key[sizes > 1]])
    rank = np.full(len(words), -1)
    rank[array] = group
    slots, length, asked = np.arange(len(array)), SHORTEST, []
    while len(slots):
        held = array[slots]
        blocks = (held - starts[held]) % (length // 2) == 0
        asked.append((length, held[blocks], group[blocks], group[blocks] + sizes[blocks]))
        # groups of twice the length: those of the first half, by the group of the second half
        fits = held + 2 * length <= ends[held]
        second = np.where(fits, rank[np.minimum(held + length, len(words) - 1)], -1)
        keys = group * (len(array) + 1) + second + 1
        order = np.argsort(keys, kind="stable")
        array[slots], second = held[order], second[order]
        first, sizes = _groups(keys[order])
        alive = (sizes > 1) & (second >= 0)
        rank[held] = -1
        group, sizes, slots = slots[first[alive]], sizes[alive], slots[alive]
        rank[array[slots]] = group
        length *= 2
    tree = WaveletMatrix(array)
    for length, blocks, low, high in asked:
        near = tree.successor(low, high, blocks)
        yield length, blocks[near >= 0], (near - blocks)[near >= 0]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The runs of several texts: rows of text number, start, length and period, in order.

    ``words`` holds equal integers for equal words; text ``i`` lies from ``bounds[i]`` to
    ``bounds[i + 1]``.
    """
    sizes = np.diff(bounds)
    starts, ends = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
    runs = []
    for length, blocks, periods in _next_occurrences(words, starts, ends):
        half = length // 2
        fit = (periods <= length) & ((periods > half) | (length == SHORTEST))
        order = np.lexsort((blocks[fit], periods[fit]))
        blocks, periods = blocks[fit][order], periods[fit][order]
        breaks = np.flatnonzero((np.diff(blocks) != half) | (np.diff(periods) != 0)) + 1
        for first, last in zip(np.append(0, breaks).tolist(), np.append(breaks, len(blocks)).tolist(), strict=True):
            if first == last:
                continue
            low, period = int(blocks[first]), int(periods[first])
            high = int(blocks[last - 1]) + length + period
            least = max(LEAST_WORDS, LEAST_TURNS * period)
            if high - low + 2 * half < least:
                continue
            # half a block more on both sides, then back to where the period ends
            left, right = max(int(starts[low]), low - half), min(int(ends[low]), high + half)
            same = words[left : right - period] == words[left + period : right]
            wrong = np.flatnonzero(~same)
            left_end, right_end = np.searchsorted(wrong, [low - left, high - period - left])
            if left_end != right_end:
                continue
            start = left + (int(wrong[left_end - 1]) + 1 if left_end else 0)
            end = left + period + (int(wrong[right_end]) if right_end < len(wrong) else len(same))
            if end - start >= least:
                runs.append((start, end - start, period))
    found = np.array(sorted(set(runs)), dtype=np.int64).reshape(-1, 3)
    text = np.searchsorted(bounds, found[:, 0], side="right") - 1
    return np.column_stack([text, found[:, 0] - bounds[text], found[:, 1:]])


def _search(ids: list, texts: list[bytes]) -> pa.RecordBatch:
    """Runs and collapsed text of each text."""
    split = [text.split() for text in texts]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in split])]).astype(np.int64)
    numbers = {word: i for i, word in enumerate(set().union(*split))}
    words = np.concatenate([np.fromiter(map(numbers.__getitem__, s), np.int64, len(s)) for s in split])
    runs = find_runs(words, bounds)
    offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    for text in np.flatnonzero(np.diff(offsets)).tolist():
        kept = np.ones(len(split[text]), dtype=bool)
        for _, start, length, period in runs[offsets[text] : offsets[text + 1]].tolist():
            kept[start + period : start + length] = False
        split[text] = [split[text][i] for i in np.flatnonzero(kept).tolist()]
    parts = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(_RUNS.value_type))
    collapsed = pa.array([b" ".join(s) for s in split], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts, type=_RUNS), collapsed], ["id", "runs", "collapsed"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8(batch.column(1))
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            if end > start:
                yield _search(batch.column(0).slice(start, end - start), texts.slice(start, end - start).to_pylist())


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` (``start``, ``length`` and ``period`` in words, in order) and
    ``collapsed`` of every text: its words joined by single spaces, without those that lie
    in a run after the run's first period."""
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = rows.mapInArrow(_chunks, "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", key)


def strongest(runs: str) -> Column:
    """The run with most periods, by exact comparison; equal ones by start, then period."""

    def order(one: Column, two: Column) -> Column:
        more = two["length"] * one["period"] - one["length"] * two["period"]
        tied = F.when(one["start"] != two["start"], one["start"] - two["start"]).otherwise(one["period"] - two["period"])
        return F.signum(F.when(more != 0, more).otherwise(tied)).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def summary(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text the number of runs, the strongest one and digests of all runs and of the
    collapsed text."""
    best = F.col("_best")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("_best", strongest("runs")).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(F.expr("1000 * _best.length div _best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
