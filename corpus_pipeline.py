"""From raw documents to a tokenised training mixture, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage
before kept; its result is written as Parquet and read again by the next one, so a lost
executor never costs more than the stage it ran. All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import bpe, language, lines, mixture, near_duplicates
from ferry.llm.scratch import Scratch
from ferry.session import new_run_folder
from ferry.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _rows_to_python(rows: int) -> Callable[[Stage], Stage]:
    """Sets how many rows the stage's Python workers get at once. Spark's default of 10,000
    suits short values; as many whole documents take tens of megabytes, several times over."""

    def decorate(stage: Stage) -> Stage:
        @functools.wraps(stage)
        def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
            return stage(spark, docs, sf_dir)

        return run_stage

    return decorate


@_rows_to_python(1_000)
def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in any language; fills in languages that are missing."""
    judged = language.identify(docs, language.sample_texts(docs))
    known = judged.filter(F.col("lang_pred") != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes the lines that a source repeats on many of its documents."""
    cleaned = lines.drop_boilerplate(docs, "source")
    changed = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@_rows_to_python(10_000)
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near copies."""
    found = near_duplicates.near_duplicates(docs)
    # the ids to drop are few and written by themselves: while their measured size allows it
    # they are broadcast, and no text is moved
    dropped = Scratch(spark, "near-duplicates").write(found.filter("doc_id <> component_id").select("doc_id"))
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = found.groupBy("doc_id").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id"])


@_rows_to_python(1_000)
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws every source to its target weight, in shards that are shuffled inside."""
    return mixture.mix(docs).select(docs.columns)


@_rows_to_python(1_000)
def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they stand for."""
    definition = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), definition, keep_text=False)


STAGES = [
    ("language", keep_languages),
    ("lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
