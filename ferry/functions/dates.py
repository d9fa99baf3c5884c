"""Platform date texts.

The platform prints times day-first as ``d/M/yyyy HH:mm:ss`` in naive local time.
They are read into ``timestamp_ntz`` by rearranging the text into ISO order and
casting, so no session time zone or daylight-saving rule can move them; a text that
does not match, or names an impossible date, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def parse_day_first(text: Column) -> Column:
    """``d/M/yyyy HH:mm:ss`` text as ``timestamp_ntz``; null when it does not parse."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, _DAY_FIRST, i)

    iso = F.concat(part(3), F.lit("-"), F.lpad(part(2), 2, "0"), F.lit("-"), F.lpad(part(1), 2, "0"), F.lit(" "), part(4), F.lit(":"), part(5), F.lit(":"), part(6))
    return F.when(text.rlike(_DAY_FIRST), iso.try_cast("timestamp_ntz"))


def _month_first(ts: Column) -> Column:
    """``MM/dd/yyyy`` of a naive time, from its text: formatting would apply the session's zone."""
    iso = ts.cast("string")
    return F.concat(F.substring(iso, 6, 2), F.lit("/"), F.substring(iso, 9, 2), F.lit("/"), F.substring(iso, 1, 4))


def month_first_date(text: Column) -> Column:
    """Day-first time text printed as ``MM/dd/yyyy``."""
    return _month_first(parse_day_first(text))


def shifted(text: Column, hours: int = 3) -> Column:
    """Day-first time text plus a fixed number of hours (not a zone conversion),
    printed as ``MM/dd/yyyy HH:mm``."""
    moved = parse_day_first(text) + F.make_dt_interval(hours=F.lit(hours))
    return F.concat(_month_first(moved), F.lit(" "), F.substring(moved.cast("string"), 12, 5))


def audit_stamp(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a naive time, fractions of a second cut off."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def folder_stamp(ts: Column) -> Column:
    """``yyyy-MM-dd_HH-mm-ss``, as run folders are named."""
    return F.translate(audit_stamp(ts), " :", "_-")


def day_stamp(ts: Column) -> Column:
    """``yyyy_MM_dd``, as dated output files are named."""
    return F.translate(F.substring(audit_stamp(ts), 1, 10), "-", "_")


def after_midnight(ts: Column, as_of: str, days: int = 0) -> Column:
    """True when ``ts`` is strictly after midnight of ``as_of``'s day minus ``days``
    (``days=0``: since midnight today; ``days=7``: since midnight a week ago).

    Both sides are compared as wall-clock times, so a time at exactly midnight is out.
    """
    start = F.date_sub(F.to_date(F.lit(as_of)), days).cast("timestamp_ntz")
    return ts.cast("timestamp_ntz") > start
