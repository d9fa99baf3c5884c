"""Word splitting and folds shared by the corpus operators.

A word is a run of bytes other than ASCII white space (space and ``\\t`` to ``\\r``).
Texts reach Python as UTF-8 bytes, whose ``lower()`` and ``split()`` follow exactly
that rule: only A-Z are lower-cased, and no other character separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.memory import releasing

#: The same rule for SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def utf8(texts: pa.Array) -> pa.Array:
    """Texts as an array of their UTF-8 bytes, nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text (0 for null), counted over the whole column buffer."""
    data = utf8(texts)
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    ends = np.frombuffer(data.buffers()[1], dtype=np.int64)[data.offset : data.offset + len(data) + 1]
    if ends[0] == ends[-1]:
        return np.zeros(len(data), dtype=np.int64)
    space = _SPACE[np.frombuffer(data.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    starts = ~space
    starts[1:] &= space[:-1]
    filled = np.flatnonzero(np.diff(ends))
    starts[ends[filled]] = ~space[ends[filled]]  # a text's first byte follows no other
    counts = np.zeros(len(data), dtype=np.int64)
    counts[filled] = np.add.reduceat(starts, ends[filled], dtype=np.int64)
    return counts


@F.arrow_udf(T.LongType())
@releasing
def n_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number of words of a text; 0 for null."""
    for texts in batches:
        yield pa.array(word_counts(texts))


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(folds))
