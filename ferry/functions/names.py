"""Archive file-name forms.

The archive stores each file as ``<file_id>_<STEM>.<ext>``. The stem is derived
from the uploaded name by a fixed recipe that defines the archived names, so it is
kept exactly: drop the last four characters of the name (whatever the extension),
upper-case, decompose by Unicode NFKD and drop non-ASCII characters, then keep only
ASCII letters and digits. Because upper-casing comes first, ``'º'`` ends up as a
lower-case ``'o'`` and ``'ß'`` as ``'SS'``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

#: Package names keep this many characters of ``<file_id>_<stem>`` (the manifest
#: applies the same cut to the stem alone).
NAME_CUT = 54


def _make_fold_udf():
    # Built in a closure so the function ships to Python workers by value and
    # needs no installed package there.
    def fold_series(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def fold(value):
            return ud.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")

        return values.map(fold, na_action="ignore")

    return pandas_udf(fold_series, T.StringType())


_fold_ascii_udf = _make_fold_udf()


def fold_ascii(col: Column) -> Column:
    """NFKD decomposition, then every non-ASCII character dropped.

    Spark SQL has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF on the executors. Text that is already ASCII is sent
    to it as a null, so only names with other characters are folded in Python.
    """
    col = F.col(col) if isinstance(col, str) else col
    ascii_only = col.rlike(r"^[\x00-\x7F]*$")
    return F.when(ascii_only, col).otherwise(_fold_ascii_udf(F.when(~ascii_only, col)))


def file_extension(name: Column) -> Column:
    """Text after the last dot, case kept; the whole name when there is no dot."""
    return F.substring_index(name, ".", -1)


def clean_stem(name: Column) -> Column:
    """Name minus its last four characters, upper-cased, folded to ASCII letters and digits."""
    head = F.left(name, F.greatest(F.length(name) - F.lit(4), F.lit(0)))
    return F.regexp_replace(fold_ascii(F.upper(head)), r"[^A-Za-z0-9]", "")


def package_name(file_id: Column, name: Column) -> Column:
    """First 54 characters of ``<file_id>_<stem>``, then ``.<ext>``; null without a name."""
    base = F.substring(F.concat(file_id.cast("string"), F.lit("_"), clean_stem(name)), 1, NAME_CUT)
    return F.concat(base, F.lit("."), file_extension(name))


def sidecar_name(file_id: Column, name: Column) -> Column:
    """Name of the metadata sidecar: the package name's cut base with ``.xml``."""
    base = F.substring(F.concat(file_id.cast("string"), F.lit("_"), clean_stem(name)), 1, NAME_CUT)
    return F.concat(base, F.lit(".xml"))


def manifest_name(file_id: Column, name: Column) -> Column:
    """``<file_id>_``, the first 54 characters of the stem, then ``.<ext>``.

    This differs from :func:`package_name` for long names, as the deletion manifest
    has always cut only the stem.
    """
    return F.concat(
        file_id.cast("string"), F.lit("_"), F.substring(clean_stem(name), 1, NAME_CUT), F.lit("."), file_extension(name)
    )


def file_id_prefix(name: Column) -> Column:
    """Text before the first ``_`` (the whole name when there is none)."""
    return F.substring_index(name, "_", 1)


def sql_clean_stem(name: str) -> str:
    """The stem recipe as a DuckDB expression, for reference queries.

    DuckDB upper-cases ``'ß'`` to ``'ẞ'`` and its ``strip_accents`` keeps ``'º'``
    and ``'ª'``, so those three are replaced explicitly.
    """
    head = f"left({name}, greatest(length({name}) - 4, 0))"
    upper = f"upper(replace({head}, 'ß', 'SS'))"
    folded = f"strip_accents(replace(replace({upper}, 'º', 'o'), 'ª', 'a'))"
    return f"regexp_replace({folded}, '[^A-Za-z0-9]', '', 'g')"


def sql_extension(name: str) -> str:
    return f"list_extract(string_split({name}, '.'), -1)"


def sql_package_name(file_id: str, name: str) -> str:
    return f"(left(CAST({file_id} AS VARCHAR) || '_' || {sql_clean_stem(name)}, 54) || '.' || {sql_extension(name)})"


def sql_manifest_name(file_id: str, name: str) -> str:
    return f"(CAST({file_id} AS VARCHAR) || '_' || left({sql_clean_stem(name)}, 54) || '.' || {sql_extension(name)})"
