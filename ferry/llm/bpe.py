"""BPE encoding and decoding of whole corpora through a table of distinct words.

BPE never merges across white space, so the ids of a text are the ids of its words
put one after another. Each task keeps a table of the distinct words that it has met
(bounded by :data:`TABLE_WORDS`; a full table starts anew, which costs time but
changes no result), hands only words that are new to it to the tokenizer, and joins
the ids back to every text by word position. Decoding joins each id with its piece;
the pieces are the tokenizer's vocabulary, whose size is fixed, so every task holds
them. Texts are neither shuffled nor cut, and a lost task only redoes its own texts.

Ids travel packed: a binary column of little-endian unsigned 32-bit integers
(``numpy.frombuffer(ids, "<u4")``), as token shards for training store them.

Null and empty texts, and texts of white space only, have no ids and decode to the
empty text. Repeated rows are encoded alike. A column already named like a result
column is replaced; all others are kept.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.memory import releasing
from ferry.llm.words import utf8
from ferry.sources.tables import read_table

#: Distinct words that one task's table holds at most.
TABLE_WORDS = 300_000

#: Words given to the tokenizer at once.
BATCH_WORDS = 5_000

#: Texts turned into Python objects at once.
SLICE_ROWS = 250


def read_vocabulary(path: str) -> str:
    """The tokenizer's definition (JSON); only the driver opens the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Encoder:
    """Packed ids of texts, through a table of distinct words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.table: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        words = text.split()
        if new := set(words).difference(self.table):
            if len(self.table) + len(new) > TABLE_WORDS:
                self.table.clear()
                new = set(words)
            rest = iter(new)
            while part := list(islice(rest, BATCH_WORDS)):
                found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
                self.table.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(part, found, strict=True))
        return b"".join(map(self.table.__getitem__, words))


class _Decoder:
    """Texts of packed ids, through the table of pieces."""

    def __init__(self, pieces: list[str]):
        self.pieces = pieces

    def __call__(self, ids: bytes) -> str:
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _slices(column: pa.Array) -> Iterator[list[bytes]]:
    """A column's values, few at a time, so that a batch is held once and not three times."""
    values = utf8(column)
    for start in range(0, max(1, len(values)), SLICE_ROWS):
        yield values.slice(start, SLICE_ROWS).to_pylist()


def _with_counts(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)"))


def _pieces(definition: str) -> list[str]:
    """The vocabulary by id. The driver reads it, so that no task has to parse the definition."""
    parsed = json.loads(definition)
    if parsed["decoder"] is not None:
        raise ValueError("only tokenizers without a decoder are supported")
    by_id = {i: piece for piece, i in parsed["model"]["vocab"].items()}
    by_id |= {added["id"]: added["content"] for added in parsed["added_tokens"]}
    return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def encode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (packed token ids of the whole text) and ``n_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    @releasing
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(shared.value)
        for texts in batches:
            yield pa.concat_arrays([pa.array(map(encoder, some), pa.binary()) for some in _slices(texts)])

    return _with_counts(docs.withColumn("ids", ids_of.asNondeterministic()(F.col(text))))  # never run twice for two uses


def decode(encoded: DataFrame, definition: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the pieces of the packed ids, special tokens
    included, separated by spaces as a tokenizer without a decoder joins them."""
    shared = encoded.sparkSession.sparkContext.broadcast(_pieces(definition))

    @F.arrow_udf("string")
    @releasing
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(shared.value)
        for packed in batches:
            yield pa.concat_arrays([pa.array(map(decoder, some), pa.string()) for some in _slices(packed)])

    return encoded.withColumn("decoded", text_of.asNondeterministic()(F.col(ids)))


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Both steps in one pass over the texts: ``docs`` with ``ids``, ``n_tokens`` and
    ``decoded``, which replace columns of these names. Without ``keep_text`` the texts are
    left out. Results leave the task :data:`SLICE_ROWS` rows at a time."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, _pieces(definition)))
    kept = [c for c in docs.columns if c not in ("ids", "decoded", "n_tokens") and (keep_text or c != text)]
    schema = docs.select(*kept).schema.add("ids", "binary").add("decoded", "string")
    texts = docs.select(*kept, F.col(text).alias("_text"))

    def both_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _Encoder(shared.value[0]), _Decoder(shared.value[1])
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                ids = [encoder(value) for value in utf8(rows.column(len(kept))).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], pa.array(ids, pa.binary()), pa.array(map(decoder, ids), pa.string())], schema.names)

    return _with_counts(texts.mapInArrow(releasing(both_of), schema))


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of ids and decoded text show that
    two runs, or two tokenizer versions, gave the same tokens.

    ``vocabulary`` is the tokenizer's file, by default ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    definition = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    both = encode_and_decode(docs, definition, keep_text=False)
    return both.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
