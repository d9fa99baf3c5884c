"""Codes and labels packed into ``'<code> - <label>'`` texts.

Business lines look like ``'07 - Residencial'`` and products like
``'068 - Crédito - Básico'``. The code is the integer before the first hyphen
(outer white space ignored), so leading zeros are lost; the label is only the second
hyphen-separated piece with its leading white space removed, so a label holding a
hyphen is cut there. Both rules define what the archive receives and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"(?U)^\s+|\s+$"
_LEADING_SPACE = r"(?U)^\s+"


def leading_code(text: Column) -> Column:
    """Integer before the first ``-`` (the whole text without one), else null."""
    head = F.regexp_replace(F.substring_index(text, "-", 1), _OUTER_SPACE, "")
    return F.when(head.rlike(r"^[+-]?[0-9]+$"), head.try_cast("int"))


def second_label(text: Column) -> Column:
    """The second ``-`` piece without leading white space, else null."""
    return F.regexp_replace(F.get(F.split(text, "-"), 1), _LEADING_SPACE, "")
