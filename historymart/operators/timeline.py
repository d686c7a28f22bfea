"""Timelines: which values hold from when on, from versions and records that may overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_changes(rows: DataFrame, key: str, start: str, values: Sequence[str], end: str) -> DataFrame:
    """The rows at which one of ``values`` differs from the key's row before (NULL equals NULL),
    with the start of the next such row as ``end``."""
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first(start))
    changed = ~F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(in_order))
    return (rows.withColumn("_changed", changed).where("_changed").drop("_changed")
            .withColumn(end, F.lead(start).over(in_order)))


def value_timeline(versions: DataFrame, key: str, value: str, columns: Sequence[str]) -> DataFrame:
    """Per ``key``, ``value`` of the version in force, from ``start`` to ``end`` (exclusive).

    Of several versions in force, the one with the latest ``valid_from`` counts, then the greatest
    in ``columns``. Periods without a version have a NULL value; a key's first period starts
    at NULL and its last one ends at NULL, so they cover all time.

    Only versions that overlap, directly or through others, are compared with each other; in a
    sound history each version meets none but itself."""
    until = F.coalesce("valid_to", F.lit("9999-12-31").cast("timestamp_ntz"))
    rows = versions.where(F.col(key).isNotNull() & (until > F.col("valid_from"))).select(
        key, F.col("valid_from").alias("from"), until.alias("until"),
        F.struct("valid_from", *columns, F.col(value).alias("value")).alias("row"))
    by_start = Window.partitionBy(key).orderBy("from")
    apart = F.col("from") >= F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("group", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    bounds = F.explode(F.array(F.lit(None).cast("timestamp_ntz"), "from", "until"))
    points = rows.select(key, "group", bounds.alias("start")).distinct()
    held = (points.join(rows, [key, "group"]).where("start is null or (from <= start and start <= until)")
            .groupBy(key, "start").agg(F.max(F.when(F.col("start") < F.col("until"), F.col("row"))).alias("row"))
            .where("start is null or start < '9999-12-31'").select(key, "start", F.col("row.value").alias(value)))
    return keep_changes(held, key, "start", [value], "end")


def record_periods(records: DataFrame, timeline: DataFrame, *, record: str, since: str, key: str,
                   values: Sequence[str], value: str) -> DataFrame:
    """Cut each record's life into the longest periods in which ``values`` and the ``value`` that
    ``timeline`` gives its ``key`` stay the same.

    ``records`` has one row per change of a record, from ``since`` on. A record may change its key.
    Its periods, from ``period_start`` to ``period_end``, leave no gap; the last one has no end."""
    states = keep_changes(records.select(record, since, *values), record, since, values, "_until")
    other = timeline.select(F.col(key).alias("_key"), "start", "end", value)
    meets = ((F.col("start").isNull() | F.col("_until").isNull() | (F.col("start") < F.col("_until")))
             & (F.col("end").isNull() | (F.col("end") > F.col(since))))
    parts = states.join(other, (F.col(key) == F.col("_key")) & meets, "left").select(
        record, F.greatest(since, "start").alias("period_start"), *values, value)
    return keep_changes(parts, record, "period_start", [*values, value], "period_end").select(
        record, "period_start", "period_end", *values, value)
