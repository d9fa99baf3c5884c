"""Whole XML documents in text columns: strict parsing and how deep elements nest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ``from_xml`` stops after the first element, so a document is parsed inside an element of
# its own: whatever else the text holds then shows beside the root.
_OUTER = "whole-document"

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_ASIDE = r"(?:\s|<!--.*?-->|<\?(?!xml\s).*?\?>)"

# What may only stand before the root element: byte order mark, declaration (at the very
# start), then white space, comments and instructions around a doctype, which may hold
# declarations of its own.
_PROLOG = (
    rf"(?s)^\x{{FEFF}}?(?:<\?xml\s[^>]*\?>)?{_ASIDE}*+"
    rf"(?:<!DOCTYPE(?:{_QUOTED}|[^>\['\"])*+(?:\[(?:<!--.*?-->|{_QUOTED}|[^\]'\"])*+\]\s*)?>)?"
)

_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "wildcardColName": "_others",
    # text is kept exactly as sent, surrounding spaces included
    "ignoreSurroundingSpaces": "false",
}


def parse_whole(body: Column, root: str, schema: T.StructType) -> Column:
    """The parsed text, to be read with :func:`well_formed` and :func:`root_element`."""
    text = T.StringType()
    whole = T.StructType(
        [
            T.StructField(root, T.ArrayType(schema)),
            T.StructField("_VALUE", text),
            T.StructField("_others", T.ArrayType(text)),
            T.StructField("_corrupt_record", text),
        ]
    )
    return F.from_xml(F.concat(F.lit(f"<{_OUTER}>"), F.regexp_replace(body, _PROLOG, ""), F.lit(f"</{_OUTER}>")), whole, _OPTIONS)


def well_formed(whole: Column, root: str) -> Column:
    """True when the text was well-formed XML: one root element of any name and no text around it."""
    elements = F.size(F.coalesce(whole[root], F.array())) + F.size(F.coalesce(whole["_others"], F.array()))
    return whole["_corrupt_record"].isNull() & ~F.coalesce(whole["_VALUE"], F.lit("")).rlike(r"\S") & (elements == 1)


def root_element(whole: Column, root: str) -> Column:
    """The root element if it is called ``root``, else null."""
    return F.try_element_at(whole[root], F.lit(1))


def nesting(body: Column, element: str) -> Column:
    """How many levels deep elements of this name lie within each other; 0 when there are
    none or when their tags do not pair up."""
    markup = F.regexp_replace(body, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>", "")
    tag = rf"""<{element}(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|</{element}\s*>"""

    def step(seen: Column, t: Column) -> Column:
        opened = seen["now"] + F.when(t.startswith("</"), 0).otherwise(1)
        closed = F.when(t.startswith("</") | t.endswith("/>"), 1).otherwise(0)
        return F.struct((opened - closed).alias("now"), F.greatest(seen["deepest"], opened).alias("deepest"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("deepest"))
    levels = F.aggregate(
        F.regexp_extract_all(markup, F.lit(tag), F.lit(0)), start, step, lambda seen: F.when(seen["now"] == 0, seen["deepest"]).otherwise(0)
    )
    return F.when(body.contains(f"<{element}"), levels).otherwise(0)
