"""URL filtering with a tree of path templates.

Rules judge some addresses; what they say about labelled pages is generalised to the
rest. Path segments that few pages share (numbers, slugs) become the
wildcard ``*``, which leaves a small tree of templates such as ``/en/*``. Each node
counts its labelled and its blocked pages, for its host and for all hosts together.

A template is judged from the root down: the blocked share of each node is smoothed
towards that of the nodes above it, and a branch whose share does not differ
statistically from theirs is merged with them. Templates whose smoothed share of
blocked pages reaches one half are rejected.

Everything is expressed with DataFrame functions and counted with partial aggregation,
so a host with most of the pages is not gathered anywhere. Only the address column is
read. An address that is null or has no ``://`` has an empty host and path, matches no
rule and is judged by the root. Without any labelled page everything is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.scratch import Scratch
from ferry.sources.tables import read_table

#: Path segments that the tree tells apart; deeper ones share the last node's verdict.
MAX_DEPTH = 4

#: A segment is kept if it has this share of its host's pages or of all pages, and this many.
MIN_SHARE, MIN_PAGES = 0.01, 5

#: Labelled pages that the nodes above weigh, and the standard errors a branch must differ by.
PRIOR_PAGES, MIN_DEVIATION = 5.0, 2.0


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the pages of a host and its subdomains whose path starts so."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: str | Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; empty if absent."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host, up to the query or fragment; empty if absent."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _templates(judged: DataFrame, scratch: Scratch) -> DataFrame:
    """``judged`` with ``template``, its path's segments with rare ones as wildcards."""
    segments = F.slice(F.filter(F.split("path", "/"), lambda s: s != ""), 1, MAX_DEPTH)
    paths = judged.withColumn("_segments", segments)
    placed = F.transform("_segments", lambda s, i: F.concat(i.cast("string"), F.lit("/"), s))
    # one row without a segment per page counts the pages of the host
    counts = paths.select("host", F.explode(F.array_append(placed, F.lit(None).cast("string"))).alias("segment")).groupBy("host", "segment").agg(F.count(F.lit(1)).alias("pages"))
    found = scratch.write(counts.filter(F.col("segment").isNull() | (F.col("pages") >= MIN_PAGES)))
    totals = found.filter(F.col("segment").isNull()).select("host", F.col("pages").alias("total"))
    # the share comes first: a host keeps at most MAX_DEPTH / MIN_SHARE segments
    frequent = found.filter(F.col("segment").isNotNull()).join(totals, "host").filter(F.col("pages") >= MIN_SHARE * F.col("total"))
    everywhere = counts.groupBy("segment").agg(F.sum("pages").alias("pages")).filter(F.col("segment").isNull() | (F.col("pages") >= MIN_PAGES))
    # at most MAX_DEPTH / MIN_SHARE segments reach the share, and so the driver
    total = everywhere.filter(F.col("segment").isNull()).select(F.col("pages").alias("total"))
    overall = [r["segment"] for r in everywhere.join(F.broadcast(total), F.col("pages") >= MIN_SHARE * F.col("total")).filter(F.col("segment").isNotNull()).collect()]
    common = scratch.write(frequent.groupBy("host").agg(F.collect_list("segment").alias("_common")))
    shared = F.array(*map(F.lit, sorted(overall))).cast("array<string>")
    joined = paths.join(common, "host", "left").withColumn("_common", F.array_union(F.coalesce("_common", F.array().cast("array<string>")), shared))
    kept = F.transform("_segments", lambda s, i: F.when(F.array_contains("_common", F.concat(i.cast("string"), F.lit("/"), s)), s).otherwise("*"))
    return joined.withColumn("template", F.array_join(kept, "/")).drop("_segments", "_common")


def _judge_templates(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """The smoothed share of blocked pages (``blocked``) of every host and template."""
    counted = pages.groupBy("host", "template").agg(
        F.count("ruled").alias("labelled"), F.count(F.when(F.col("ruled.verdict") == "block", 1)).alias("bad")
    )
    counted = scratch.write(counted)
    parts = F.split("template", "/")
    depths = F.when(F.col("template") == "", F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.size(parts)))
    nodes = counted.withColumn("depth", F.explode(depths)).withColumn("node", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
    sums = [F.sum("labelled").alias("n"), F.sum("bad").alias("bad")]
    everywhere = nodes.groupBy("depth", "node").agg(*sums).withColumn("scope", F.lit(0))
    own = nodes.groupBy("host", "depth", "node").agg(*sums).withColumn("scope", F.lit(1))
    chain = nodes.select("host", "template", "depth", "node")
    found = chain.join(everywhere, ["depth", "node"]).unionByName(chain.join(own, ["host", "depth", "node"]))
    steps = found.groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("depth", "scope", "n", "bad"))).alias("steps"))

    def narrow(above: Column, step: Column) -> Column:
        share = step["bad"] / F.greatest(step["n"], F.lit(1))
        error = F.sqrt(F.greatest(above * (1 - above), F.lit(0.01)) / F.greatest(step["n"], F.lit(1)))
        smoothed = (step["bad"] + PRIOR_PAGES * above) / (step["n"] + PRIOR_PAGES)
        return F.when((step["n"] > 0) & (F.abs(share - above) > MIN_DEVIATION * error), smoothed).otherwise(above)

    return steps.select("host", "template", F.aggregate("steps", F.lit(0.0), narrow).alias("blocked"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the fitting ``rule``, ``template``, the share of
    blocked pages among its like (``blocked``) and the ``verdict``."""
    scratch = Scratch(pages.sparkSession, "urls")
    split = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    judged = _templates(split.withColumn("ruled", match_rules(F.col("host"), F.col("path"), rules)), scratch)
    verdicts = scratch.write(_judge_templates(judged, scratch))
    learned = F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")
    joined = judged.join(verdicts, ["host", "template"], "left")
    return joined.withColumns({"rule": F.col("ruled.rule"), "verdict": F.coalesce(F.col("ruled.verdict"), learned)}).drop("ruled")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by rule or by the pages like it."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "blocked")
