"""Whole JSON documents in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(body: Column, schema: str) -> Column:
    """The text as ``schema`` (a struct or map) if it is one JSON object and nothing else, or null.

    ``from_json`` stops after the first value and would overlook what follows, so the text
    is parsed as the first of two elements of an array. Repeated keys are allowed.
    """
    elements = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), f"array<{schema}>", _STRICT)
    # bound by a one-element array, so that the text is parsed once
    return F.get(F.transform(F.array(elements), lambda e: F.when(F.size(e) == 2, F.get(e, F.lit(0)))), F.lit(0))


def last_entry(entries: Column, key: str) -> Column:
    """Value of the last entry called ``key`` of a map's entries, or null."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(-1))["value"]
