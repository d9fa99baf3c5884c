"""Language identification by cross-parsing entropy.

For every language a suffix automaton holds labelled sample text. An unknown text is
cut greedily into phrases, each the longest match that the automaton can follow; the
fewer phrases a text needs, the closer it is to the language. The counts are
normalised to bits per character (phrases times the bits that point into the sample,
over the text's length), and the language with the lowest value wins.

Only letters are parsed, and phrases end at word boundaries, so a text's count is the sum over its words and a
task parses each distinct word once, whatever its length, the text's or the punctuation around it.

The automata come from a bounded sample: per language the texts with the smallest
hash in each of :data:`SAMPLE_TEXTS` hash ranges, from which words are taken up to
:data:`SAMPLE_CHARS` characters. Copies of one text share a hash and count once. The
sample is small enough to send to every task; all texts are then judged in place,
without a shuffle.

Null texts and texts without a letter have the language ``und`` and score 0. With no
labelled text at all every language is ``und``. Equal values go to the language that
sorts first. A column already named like a result column is replaced.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.memory import releasing
from ferry.llm.words import fold
from ferry.sources.tables import read_table

#: Texts sampled per language at most.
SAMPLE_TEXTS = 128

#: Characters of sample text per language at most.
SAMPLE_CHARS = 60_000

#: Distinct words whose phrase counts one task keeps; a full table starts anew.
TABLE_WORDS = 250_000

UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")


class SuffixAutomaton:
    """All substrings of a text, as the smallest automaton that accepts them."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            state = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and c not in self.next[at]:
                self.next[at][c] = state
                at = link[at]
            if at >= 0:
                target = self.next[at][c]
                if length[target] == length[at] + 1:
                    link[state] = target
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at >= 0 and self.next[at].get(c) == target:
                        self.next[at][c] = copy
                        at = link[at]
                    link[target] = link[state] = copy
            last = state

    def phrases(self, text: str) -> int:
        """Longest matches that cover the text one after another; a character that
        the automaton lacks is a phrase of its own."""
        count, state, steps = 0, 0, self.next
        for c in text:
            following = steps[state].get(c)
            if following is None:
                count += state != 0
                following = steps[0].get(c)
                if following is None:
                    count, following = count + 1, 0
            state = following
        return count + (state != 0)


class PhraseTable(dict[str, int]):
    """Rows of ``counts`` by word: its phrases in each language, counted when it is first asked for."""

    def __init__(self, automata: list[SuffixAutomaton]):
        super().__init__()
        self._automata, self._phrases = automata, array("q")

    def __missing__(self, word: str) -> int:
        self._phrases.extend([a.phrases(f" {word} ") for a in self._automata])
        self[word] = row = len(self)
        return row

    @property
    def counts(self) -> np.ndarray:
        return np.asarray(self._phrases).reshape(-1, len(self._automata))


def sample_texts(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, str]:
    """Sample text per language: lower-cased words separated by single spaces."""
    known = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash")
    )
    chosen = known.groupBy("lang", F.pmod("hash", F.lit(SAMPLE_TEXTS)).alias("range")).agg(F.min("hash").alias("hash"))
    texts = known.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"])
    # copies of a chosen text are reduced on each mapper; long texts lend only some of their words
    words = F.slice(F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " ")), " "), 1, SAMPLE_CHARS // SAMPLE_TEXTS // 2)
    rows = texts.select("lang", "hash", F.array_join(words, " ").alias("text")).dropDuplicates(["lang", "hash", "text"]).collect()
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["hash"], r["text"])):
        so_far = samples.get(row["lang"], " ")
        samples[row["lang"]] = (so_far + row["text"].strip() + " ")[:SAMPLE_CHARS]
    return samples


def identify(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``score`` compares the two best languages: the runner-up's bits per character over
    the sum of both, so 0.5 says that they fit equally well; 1 if there is only one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    @releasing
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [name for name, _ in shared.value]
        bits = np.array([np.log2(len(sample) + 1) for _, sample in shared.value])
        automata = [SuffixAutomaton(sample) for _, sample in shared.value]
        table = PhraseTable(automata)
        for texts in batches:
            langs, scores = [], []
            for value in texts:
                whole = (value.as_py() or "").lower()
                words = _LETTERS.findall(whole)
                if not names or not words:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                if len(table) + len(words) > TABLE_WORDS and len(table) + len(set(words).difference(table)) > TABLE_WORDS:
                    table = PhraseTable(automata)
                used = np.fromiter(map(table.__getitem__, words), dtype=np.int64, count=len(words))
                cost = bits * table.counts[used].sum(axis=0) / len(whole)
                best, *rest = np.argsort(cost, kind="stable").tolist()
                langs.append(names[best])
                scores.append(float(cost[rest[0]] / (cost[best] + cost[rest[0]])) if rest else 1.0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    judged = docs.withColumn("_judged", judge.asNondeterministic()(F.col(text)))  # never run twice for two uses
    return judged.withColumns({"lang_pred": F.col("_judged.lang_pred"), "score": F.col("_judged.score")}).drop("_judged")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels; the
    fourth quarter (``held_out``) measures the accuracy."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    samples = sample_texts(docs.filter(~held_out).select("text", "lang"))
    judged = identify(docs.select("doc_id", "text", held_out.alias("held_out")), samples)
    return judged.select("doc_id", "held_out", "lang_pred", "score")
