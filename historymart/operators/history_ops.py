"""Generic analytics over a versioned history (one row per version with a half-open
validity interval ``[valid_from, valid_to)``; NULL ``valid_to`` means open).

Sequence logic (previous version, runs of equal versions) uses windows partitioned by
the business key and ordered by ``valid_from, version_key``; counting overlaps uses a
sweep over start and end events, so no operator pairs up the versions of a key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from historymart.functions.columns import (
    differs,
    in_force_at,
    in_force_on_day,
    seconds_between,
    ts_literal,
    version_key,
)

ORDER = ("valid_from", "version_key")


def _seq(key: str) -> Window:
    return Window.partitionBy(key).orderBy(*ORDER)


def with_previous(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each column: the value on the key's previous version."""
    w = _seq(key)
    return history.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in columns],
                          F.row_number().over(w).alias("_pos"))


def audit_trail(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Each version numbered 1, 2, ... within its key, ordered by key then number. Versions
    that start together are numbered by version key, end (open ones last) and ``columns``."""
    rest = [F.col(c).asc_nulls_first() for c in columns if c not in (*ORDER, "valid_to")]
    order = Window.partitionBy(key).orderBy(*ORDER, F.col("valid_to").asc_nulls_last(), *rest)
    out = history.select(key, F.row_number().over(order).cast("int").alias("version_no"), *columns)
    return out.orderBy(key, "version_no")


def attribute_changes(history: DataFrame, key: str, attr: str) -> DataFrame:
    """Consecutive versions (gaps included) whose ``attr`` differs, null-safely:
    version_key of the later one, key, changed_at (its start), from and to values."""
    prev = with_previous(history, key, [attr])
    return (prev.where((F.col("_pos") > 1) & differs(f"prev_{attr}", attr))
            .select("version_key", key, F.col("valid_from").alias("changed_at"),
                    F.col(f"prev_{attr}").alias(f"from_{attr}"),
                    F.col(attr).alias(f"to_{attr}")))


def transitions_by_year(history: DataFrame, key: str, attr: str) -> DataFrame:
    """Counts of (year of the later version's start, previous value, value) over
    consecutive versions; equal values count too."""
    prev = with_previous(history, key, [attr])
    return (prev.where(F.col("_pos") > 1)
            .groupBy(F.year("valid_from").cast("int").alias("year"),
                     F.col(f"prev_{attr}").alias("from_tier"), F.col(attr).alias("to_tier"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def as_of(history: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """Versions in force at an instant: ``valid_from <= t < valid_to`` (open: no end)."""
    return history.where(in_force_at(ts_literal(instant), "valid_from", "valid_to"))


def tenure(history: DataFrame, key: str, attr: str, end: dt.datetime | str) -> DataFrame:
    """Per (key, value): number of versions and total whole seconds in force, open
    versions counted up to ``end``, negative durations as 0; overlaps counted twice."""
    stop = F.coalesce(F.col("valid_to"), ts_literal(end))
    secs = F.greatest(seconds_between("valid_from", stop), F.lit(0))
    return history.groupBy(key, attr).agg(
        F.count(F.lit(1)).alias("versions"), F.sum(secs).cast("bigint").alias("seconds"))


def compact(history: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Merge back-to-back versions (previous ``valid_to`` equals ``valid_from``) with equal
    attributes into one version: the first row's key, attributes and start, the last
    row's end, and ``versions`` merged."""
    prev = with_previous(history, key, ["valid_to", *attrs])
    same = F.col("prev_valid_to").eqNullSafe(F.col("valid_from")) & F.col("prev_valid_to").isNotNull()
    for a in attrs:
        same = same & F.col(f"prev_{a}").eqNullSafe(F.col(a))
    starts = F.when((F.col("_pos") == 1) | ~same, 1).otherwise(0)
    grouped = prev.withColumn(
        "_grp", F.sum(starts).over(_seq(key).rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct(*[F.col(c) for c in ORDER], *[F.col(a) for a in attrs])
    last = F.struct(*[F.col(c) for c in ORDER], F.col("valid_to"))
    out = grouped.groupBy(key, "_grp").agg(F.min(first).alias("_f"), F.max(last).alias("_l"),
                                            F.count(F.lit(1)).alias("versions"))
    return out.select(F.col("_f.version_key").alias("version_key"), key,
                      *[F.col(f"_f.{a}").alias(a) for a in attrs],
                      F.col("_f.valid_from").alias("valid_from"),
                      F.col("_l.valid_to").alias("valid_to"), "versions")


def overlapping_pairs(history: DataFrame, key: str) -> DataFrame:
    """Per key, the number of unordered pairs of versions whose intervals intersect.

    Sweep: every non-empty interval contributes a start (+1) and, unless open, an end
    (-1) event; at equal instants ends come first, since ``[a, b)`` and ``[b, c)`` do not
    meet. The number of intervals already open when a start is processed is the number
    of earlier intervals it overlaps; summing that over all starts counts each pair once.
    """
    nonempty = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    rid = F.concat_ws("|", F.col("version_key"), F.col("valid_from").cast("string"),
                      F.xxhash64(*[F.col(c) for c in history.columns]).cast("string"))
    events = nonempty.select(key, F.explode(F.array(
        F.struct(F.col("valid_from").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("delta"),
                 rid.alias("rid")),
        F.when(F.col("valid_to").isNotNull(),
               F.struct(F.col("valid_to").alias("t"), F.lit(0).alias("kind"),
                        F.lit(-1).alias("delta"), rid.alias("rid"))))).alias("e")
    ).where(F.col("e").isNotNull()).select(key, "e.*")
    w = (Window.partitionBy(key).orderBy("t", "kind", "rid")
         .rowsBetween(Window.unboundedPreceding, -1))
    active = events.withColumn("_open_before", F.coalesce(F.sum("delta").over(w), F.lit(0)))
    return (active.where(F.col("kind") == 1).groupBy(key)
            .agg(F.sum("_open_before").cast("bigint").alias("violations")))


def integrity_violations(history: DataFrame, key: str) -> DataFrame:
    """(check, key, violations) for: duplicate_key, several_open, overlap, inverted,
    key_mismatch; only positive counts are returned."""
    per_key_row = history.groupBy(key, "version_key").agg(F.count(F.lit(1)).alias("_n"))
    duplicate = (per_key_row.where(F.col("_n") > 1).groupBy(key)
                 .agg(F.count(F.lit(1)).alias("violations"))
                 .select(F.lit("duplicate_key").alias("check"), key, "violations"))
    expected = version_key(key, "valid_from")
    simple = history.groupBy(key).agg(
        (F.count_if(F.col("valid_to").isNull()) - 1).alias("several_open"),
        F.count_if(F.col("valid_to") <= F.col("valid_from")).alias("inverted"),
        F.count_if(~F.coalesce(F.col("version_key") == expected, F.lit(False))).alias("key_mismatch"))
    stacked = simple.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations"))
        for c in ("several_open", "inverted", "key_mismatch")])).alias("_s")
    ).select("_s.check", key, "_s.violations")
    overlap = overlapping_pairs(history, key).select(F.lit("overlap").alias("check"), key,
                                                     "violations")
    out = duplicate.unionByName(stacked).unionByName(overlap)
    return out.where(F.col("violations") > 0)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def panel_at_month_ends(history: DataFrame, key: str, attr: str, first: dt.date,
                        last: dt.date) -> DataFrame:
    """Per (key, month end D) for month ends from ``first``'s month to ``last``'s month:
    ``attr`` of the version in force on D (day grain) with the latest start, then the
    greatest version key. Each version is expanded only over the month ends it covers."""
    lo = F.lit(month_ends(first, first)[0].isoformat()).cast("date")
    hi = F.lit(month_ends(last, last)[0].isoformat()).cast("date")
    start_day = F.to_date("valid_from")
    first_me = F.greatest(F.last_day(start_day), lo)
    before_end = F.date_sub(F.to_date("valid_to"), 1)
    end_me = F.when(F.col("valid_to").isNull(), hi).otherwise(F.least(
        F.when(before_end == F.last_day(before_end), before_end)
        .otherwise(F.last_day(F.add_months(before_end, -1))), hi))
    months = F.when(first_me <= end_me, F.transform(
        F.sequence(F.trunc(first_me, "month"), F.trunc(end_me, "month"),
                   F.expr("INTERVAL 1 MONTH")), lambda x: F.last_day(x))
    ).otherwise(F.array().cast("array<date>"))
    expanded = history.select(key, attr, "valid_from", "valid_to", "version_key",
                              F.explode(months).alias("month_end"))
    expanded = expanded.where(in_force_on_day("month_end", "valid_from", "valid_to"))
    packed = F.struct("valid_from", "version_key", F.col(attr).alias("_v"))
    return (expanded.groupBy(key, "month_end").agg(F.max(packed).alias("_m"))
            .select(key, "month_end", F.col("_m._v").alias(attr)))


def attribute_on_day(history: DataFrame, key: str, attr: str, day: Column) -> DataFrame:
    """Per key with a version in force on ``day``: ``attr`` of the one with the latest
    start, then the greatest version key."""
    packed = F.struct("valid_from", "version_key", F.col(attr).alias("_v"))
    return (history.where(in_force_on_day(day, "valid_from", "valid_to"))
            .groupBy(key).agg(F.max(packed).alias("_m"))
            .select(key, F.col("_m._v").alias(attr)))
