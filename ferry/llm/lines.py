"""Removing boilerplate lines by their frequency within a site.

A line that stands on a large share of a site's pages is navigation, a footer or a
notice, not content. Pages are grouped by host; the pages that hold a line, over all
pages of the host, give its ratio, and lines above it are dropped from every page.

Copies of a page are one page in both numbers: a text that was copied many times is
content, not boilerplate. Near copies cannot be told apart by a hash; a page that would
lose nearly all of its text is taken for one of them and stays whole.

Lines are counted by hash, once per page and with a partial count on every mapper, so
a host with most of the pages costs no more per task than others. A host keeps at most
(lines per page / ratio) hashes; they are written first, so that the join back to the
pages is planned by their measured size. All steps are DataFrame functions.

Lines are compared without surrounding white space; empty lines stay. Pages without
a host, with a null text, or of hosts with too few pages to judge stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.scratch import Scratch
from ferry.llm.urls import host_of
from ferry.sources.tables import read_table

#: Share of a host's pages above which a line is boilerplate.
MAX_RATIO = 0.08

#: Pages that must hold a line before it can be boilerplate.
MIN_PAGES = 8

#: Share of a page's characters that must be left; a page that would keep less stays whole.
LEAST_LEFT = 0.25

_HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
_BLOCK = r"(?i)</?(?:p|div|li|ul|ol|nav|article|section|header|footer|main|aside|h[1-6]|br|tr|td|th|table|title|body|html|pre|blockquote)\b[^>]*>"


def page_text(html: str | Column) -> Column:
    """Visible text of a page, a line for every block element."""
    shown = F.regexp_replace(F.regexp_replace(html, _HIDDEN, ""), _BLOCK, "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(shown, r"<[^>]*>", ""), r"\s*\n\s*", "\n"), F.lit("\n "))


def _hashed(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_boilerplate(
    pages: DataFrame, host: str, text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text`` and ``dropped_lines``, their number."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    hashes = F.array_distinct(F.transform(lines, _hashed))
    texts = pages.filter(F.col(host).isNotNull()).select(F.col(host).alias("_host"), F.xxhash64(text).alias("_copy"), hashes.alias("_lines"))
    different = texts.dropDuplicates(["_host", "_copy"])
    held = different.select("_host", F.explode_outer(F.array_append("_lines", F.lit(None).cast("long"))).alias("line"))
    # the row without a line, one per page, counts the pages of the host
    counts = held.groupBy("_host", "line").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("line").isNull() | (F.col("pages") >= min_pages))
    scratch = Scratch(pages.sparkSession, "boilerplate")
    counts = scratch.write(counts)
    totals = counts.filter(F.col("line").isNull()).select("_host", F.col("pages").alias("total"))
    # the ratio comes first, so that a host's list is short whatever its number of lines
    repeated = counts.filter(F.col("line").isNotNull()).join(totals, "_host").filter(F.col("pages") > max_ratio * F.col("total"))
    boilerplate = scratch.write(repeated.groupBy("_host").agg(F.collect_list("line").alias("_boilerplate")))

    joined = pages.join(boilerplate, F.col(host) == F.col("_host"), "left")
    parts = F.split(text, "\n")
    kept = F.filter(parts, lambda line: (F.trim(line) == "") | ~F.array_contains("_boilerplate", _hashed(line)))
    judged = joined.withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    enough = F.length(F.array_join("_kept", "")) >= LEAST_LEFT * F.length(F.array_join(parts, ""))
    judged = judged.withColumn("_kept", F.when(enough, F.col("_kept")))
    return judged.withColumns(
        {
            "dropped_lines": F.coalesce(F.size(parts) - F.size("_kept"), F.lit(0)),
            text: F.when(F.col("_kept").isNotNull(), F.array_join("_kept", "\n")).otherwise(F.col(text)),
        }
    ).drop("_host", "_boilerplate", "_kept")


def page_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text of every page without the lines that its host repeats."""
    pages = read_table(spark, root, "pages")
    texts = pages.select("page_id", F.nullif(host_of("url"), F.lit("")).alias("host"), page_text("html").alias("text"))
    return drop_boilerplate(texts, "host").select("page_id", "host", "dropped_lines", "text")
