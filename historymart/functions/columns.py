"""Column expressions shared by the operators. All are built-in Spark expressions, so
they stay inside whole-stage code generation and never call into Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the version start inside the surrogate key: always six fractional digits.
VERSION_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Label of the current-tier group whose loans have no current version.
UNRESOLVED_LABEL = "Deleted / Unresolved"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (``F.lit(datetime)`` would give a zoned timestamp)."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def version_key(key: str | Column, valid_from: str | Column) -> Column:
    """Surrogate key of one version: lower-case hex MD5 of ``key|valid_from``.

    The key is rendered as its decimal text and the start as
    ``yyyy-MM-dd HH:mm:ss.SSSSSS``; the timestamp is formatted explicitly because a plain
    cast to string drops trailing fractional zeros.
    """
    return F.md5(F.concat_ws(
        "|", col(key).cast("string"), F.date_format(col(valid_from), VERSION_TS_FORMAT)))


def in_force_on_day(day: str | Column, valid_from: str | Column,
                    valid_to: str | Column) -> Column:
    """Day-grain validity test: the version covers ``day`` when the calendar date of its
    start is on or before the day and the calendar date of its end (if any) is after it.

    Both bounds are truncated to dates, so a fact dated on the day of a change gets the
    new version, and a version opened and closed on the same day covers no day.
    """
    d = col(day)
    return (d >= F.to_date(col(valid_from))) & (
        col(valid_to).isNull() | (d < F.to_date(col(valid_to))))


def in_force_at(instant: str | Column, valid_from: str | Column,
                valid_to: str | Column) -> Column:
    """Instant-grain validity test on the half-open interval ``[valid_from, valid_to)``."""
    t = col(instant)
    return (col(valid_from) <= t) & (col(valid_to).isNull() | (t < col(valid_to)))


def differs(a: str | Column, b: str | Column) -> Column:
    """Null-safe inequality: NULL equals only NULL and differs from any value."""
    return ~col(a).eqNullSafe(col(b))



def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def trim_whitespace(text: str | Column) -> Column:
    """Text without leading and trailing white space of any kind (spaces, tabs, line
    breaks); ``trim`` alone removes only spaces."""
    return F.regexp_replace(col(text), r"^\s+|\s+$", "")
