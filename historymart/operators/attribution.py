"""Attaching dimension versions to facts.

* ``join_current``        facts LEFT JOIN the current (open) versions on the key.
* ``join_point_in_time``  facts joined to the version in force on the fact's date, at day
                           grain: ``date >= date(valid_from)`` and
                           ``(valid_to IS NULL OR date < date(valid_to))``.
* ``join_version``        facts joined to the history through a stored version key.

Every join keeps the key equality as a top-level conjunct, so Spark plans a hash or
sort-merge join on the key with the interval test as a residual filter, never a nested
loop. Both sides are shuffled by the join itself, which lets adaptive execution split the
partitions of keys that hold many facts, at any size of the input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from historymart.functions.columns import in_force_on_day

_HK = "_dim_key"
_VF = "_dim_valid_from"
_VT = "_dim_valid_to"


def distinct_history(history: DataFrame) -> DataFrame:
    """Byte-identical history rows once. They are not partitioned by key here: a join that
    reused such a partitioning could not be split where a key has many facts."""
    return history.dropDuplicates()


def open_versions(history: DataFrame) -> DataFrame:
    """Open versions (``valid_to IS NULL``) among distinct history rows."""
    return distinct_history(history.where(F.col("valid_to").isNull()))


def _dim_side(dim: DataFrame, key: str, attrs: Mapping[str, str],
              with_interval: bool) -> DataFrame:
    cols = [F.col(key).alias(_HK)]
    if with_interval:
        cols += [F.col("valid_from").alias(_VF), F.col("valid_to").alias(_VT)]
    cols += [F.col(src).alias(out) for out, src in attrs.items()]
    return dim.select(*cols)


def join_current(facts: DataFrame, current: DataFrame, *, key: str,
                 attrs: Mapping[str, str], how: str = "left") -> DataFrame:
    """Attach attributes of the current dimension rows (``attrs``: output name -> dimension
    column). One row per (fact, matching current row); with ``how='left'`` a fact with no
    match keeps one row with NULL attributes. A key with two current rows doubles its facts."""
    dim = _dim_side(current, key, attrs, with_interval=False)
    out = facts.join(dim, F.col(key) == F.col(_HK), how)
    return out.select(*facts.columns, *attrs.keys())


def join_point_in_time(facts: DataFrame, history: DataFrame, *, key: str, event_date: str,
                       attrs: Mapping[str, str], how: str = "left",
                       backfill_first: bool = False) -> DataFrame:
    """Attach the version(s) in force on each fact's date, at day grain.

    ``backfill_first`` lets each key's earliest versions (those with the key's least
    ``valid_from``) also cover dates before they began.
    """
    if backfill_first:
        # The key's least valid_from, from a window on the key (history is small per key).
        first = Window.partitionBy(key)
        dim = history.withColumn(
            "_is_first", F.col("valid_from") == F.min("valid_from").over(first))
        side = dim.select(F.col(key).alias(_HK), F.col("valid_from").alias(_VF),
                          F.col("valid_to").alias(_VT), "_is_first",
                          *[F.col(src).alias(out) for out, src in attrs.items()])
        d = F.col(event_date)
        cond = ((F.col("_is_first") | (d >= F.to_date(F.col(_VF))))
                & (F.col(_VT).isNull() | (d < F.to_date(F.col(_VT)))))
    else:
        side = _dim_side(history, key, attrs, with_interval=True)
        cond = in_force_on_day(event_date, _VF, _VT)
    out = facts.join(side, (F.col(key) == F.col(_HK)) & cond, how)
    return out.select(*facts.columns, *attrs.keys())


def join_version(facts: DataFrame, history: DataFrame, *, fact_version_key: str,
                 history_version_key: str = "version_key",
                 attrs: Mapping[str, str], how: str = "inner") -> DataFrame:
    """Fetch historical attributes through a stored version key, with no date test."""
    dim = _dim_side(history, history_version_key, attrs, with_interval=False)
    out = facts.join(dim, F.col(fact_version_key) == F.col(_HK), how)
    return out.select(*facts.columns, *attrs.keys())


def latest_open_attribute(history: DataFrame, *, key: str, attr: str,
                          alias: str | None = None) -> DataFrame:
    """Per key, ``attr`` of its open version with the latest ``valid_from`` (then the
    greatest version key). One aggregation, partial before the shuffle."""
    packed = F.struct(F.col("valid_from"), F.col("version_key"), F.col(attr).alias("_v"))
    return (history.where(F.col("valid_to").isNull())
            .groupBy(key).agg(F.max(packed).alias("_m"))
            .select(key, F.col("_m._v").alias(alias or attr)))
