"""Credentials in texts, by pattern and by sliding-window entropy.

Three kinds of credential have a fixed form: a value assigned to a telling name
(``assign``), a cloud access key (``access``) and a long hexadecimal string (``hex``).
Others only show by their randomness: a run of characters of one class (``hex_entropy``:
hexadecimal digits, ``base64_entropy``: letters, digits and ``+/_-``) is a candidate, and a
window of :data:`WINDOW` characters slides over it. The window's symbol counts change by
the character that enters and the one that leaves, and its Shannon entropy by the same two
terms. Where windows reach the class's threshold, their characters are a span.

Candidates on the allow-list are left out: runs of letters only or digits only, UUIDs,
placeholders and alphabets, and what ``hex`` reports anyway. The list never touches the
kinds with a fixed form. An entropy span may lie inside an ``assign`` span.

All work is done by DataFrame functions inside each row, without any shuffle, so neither a
frequent secret nor a large group of copies gathers in one task. Only texts that hold a
kind's pattern are searched for its positions.

Null and empty texts have no spans; repeated rows are searched like all others; an empty
table gives an empty result. Only the key column is passed on, so no name can clash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.sources.tables import read_table

#: Kinds with a fixed form, in output order: pattern, group that holds the secret, its least length.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
}

#: Characters per window, and in the shortest candidate.
WINDOW = 20

_BASE64 = "[A-Za-z0-9+/_-]"

#: Character classes: pattern of a candidate, its symbols and the least entropy in bits.
#: Strings of hexadecimal digits only are candidates of their own class alone.
CLASSES = {
    "hex_entropy": (rf"(?<![0-9A-Za-z])[0-9A-Fa-f]{{{WINDOW},}}+(?![0-9A-Za-z])", "0123456789abcdef", 3.0),
    "base64_entropy": (rf"(?<!{_BASE64})(?![0-9A-Fa-f]++(?!{_BASE64})){_BASE64}{{{WINDOW},}}+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.8),
}

KINDS = [*FORMS, *CLASSES]

#: Candidates that are no secrets, however random they look, or that ``hex`` reports.
ALLOWED = (
    r"^[^0-9]+$",
    r"^[^A-Za-z]+$",
    r"^[0-9a-f]{32,}$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|placeholder|change_?me|your_|xxxx",
    r"(?i)abcdefghij|0123456789|1234567890",
)


def _matches(text: Column, pattern: str, group: int) -> Column:
    """The matches of a pattern in order: ``start`` and ``end`` (characters, end exclusive)
    and ``value``, the group's text. Positions add up from the text between the matches."""
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda whole, value: F.struct(F.length(whole).alias("size"), value.alias("value")),
    )
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    none = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string>>)")

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + piece["match"]["size"]
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"]["value"].alias("value"))
        spans = F.when(piece["match"].isNull(), done["spans"]).otherwise(F.array_append(done["spans"], span))
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def _random_part(value: Column, symbols: str, least: float) -> Column:
    """From the first to the last window of ``value`` with ``least`` bits or more: ``first``
    (null if there is none) and ``last``, its end.

    With counts ``n`` of a window's symbols, the entropy is ``log2(WINDOW) - sum(n log2 n) /
    WINDOW``. The sum is kept, and a step changes it by two symbols' terms.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    most = WINDOW * (math.log2(WINDOW) - least)

    def slide(now: Column, i: Column) -> Column:
        enters = F.get(now["places"], i)
        leaves = F.when(i >= WINDOW, F.get(now["places"], i - WINDOW)).otherwise(-1)
        n_in, n_out = F.get(now["counts"], enters), F.get(now["counts"], leaves)
        gained = F.get(terms, n_in + 1) - F.get(terms, n_in)
        lost = F.when(leaves >= 0, F.get(terms, n_out) - F.get(terms, n_out - 1)).otherwise(0.0)
        total = now["sum"] + F.when(enters == leaves, 0.0).otherwise(gained - lost)
        random = (i >= WINDOW - 1) & (total <= most)
        return F.struct(
            now["places"].alias("places"),
            F.transform(now["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int")).alias("counts"),
            total.alias("sum"),
            F.when(random & now["first"].isNull(), i - (WINDOW - 1)).otherwise(now["first"]).alias("first"),
            F.when(random, i + 1).otherwise(now["last"]).alias("last"),
        )

    start = F.struct(
        F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(symbols)) - 1).alias("places"),
        F.array_repeat(F.lit(0), len(symbols)).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(None).cast("int").alias("first"),
        F.lit(0).alias("last"),
    )
    return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), start, slide, lambda now: F.struct(now["first"], now["last"]))


def _form_spans(text: Column, kind: str) -> Column:
    pattern, group, least = FORMS[kind]
    return F.filter(_matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)


def _entropy_spans(text: Column, kind: str, allowed: Sequence[str]) -> Column:
    pattern, symbols, least = CLASSES[kind]

    def suspicious(match: Column) -> Column:
        fine = F.lit(False)
        for some in allowed:
            fine |= match["value"].rlike(some)
        return ~fine

    def narrowed(match: Column) -> Column:
        value = match["value"] if symbols != symbols.lower() else F.lower(match["value"])
        part = _random_part(value, symbols, least)
        return F.struct((match["start"] + part["first"]).alias("start"), (match["start"] + part["last"]).alias("end"), match["value"].alias("value"))

    candidates = F.filter(_matches(text, pattern, 0), suspicious)
    return F.filter(F.transform(candidates, narrowed), lambda m: m["start"].isNotNull())


def _named(spans: Column, number: int) -> Column:
    return F.transform(
        spans, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind_no"), F.lit(KINDS[number]).alias("kind"), m["end"].alias("end"))
    )


def _count(spans: str, number: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind_no"] == number)).cast("long")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``key`` and ``spans``, the secrets of every text: ``start``, ``kind_no`` (place in
    :data:`KINDS`), ``kind`` and ``end``, in this order. ``allowed`` are patterns of harmless
    candidates. Columns of ``docs`` called like neither input are ignored."""
    texts = docs.select(F.col(key).alias(key), F.coalesce(text, F.lit("")).alias("_text"))
    none = F.expr("CAST(array() AS array<struct<start: int, kind_no: int, kind: string, end: int>>)")
    found = []
    for number, kind in enumerate(KINDS):
        pattern = (FORMS | CLASSES)[kind][0]
        spans = _form_spans(F.col("_text"), kind) if kind in FORMS else _entropy_spans(F.col("_text"), kind, allowed)
        found.append(F.when(F.col("_text").rlike(pattern), _named(spans, number)).otherwise(none))
    return texts.select(key, F.array_sort(F.concat(*found)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of a fixed form every document holds, a digest of their spans, and
    the spans of all kinds."""
    found = find_secrets(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind_no"] < len(FORMS))
    counts = [_count("spans", number).alias(f"n_{kind}") for number, kind in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
