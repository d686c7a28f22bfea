"""Keyed changes to a current-state table, expressed as new DataFrames (Parquet tables
have no row-level UPDATE or DELETE): overwrite attributes of chosen keys, remove keys,
and pick keys by a predicate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from historymart.functions.columns import ts_literal


def apply_updates(table: DataFrame, changes: DataFrame, *, key: str,
                  updated_at: str = "updated_at",
                  run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Overwrite, for the keys in ``changes``, the columns ``changes`` carries, and set
    ``updated_at`` to ``run_ts`` (when given) on those rows; other columns and rows are
    untouched. ``changes`` must hold at most one row per key."""
    cols = [c for c in changes.columns if c != key]
    c = changes.select(F.col(key).alias("_ck"), *[F.col(x).alias(f"_new_{x}") for x in cols],
                       F.lit(True).alias("_hit"))
    j = table.join(c, F.col(key) == F.col("_ck"), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = []
    for x in table.columns:
        if x in cols:
            out.append(F.when(hit, F.col(f"_new_{x}")).otherwise(F.col(x)).alias(x))
        elif x == updated_at and run_ts is not None:
            out.append(F.when(hit, ts_literal(run_ts)).otherwise(F.col(x)).alias(x))
        else:
            out.append(F.col(x))
    return j.select(*out)


def apply_deletes(table: DataFrame, keys: DataFrame, *, key: str) -> DataFrame:
    """``table`` without the rows whose key is in ``keys``."""
    return table.join(keys.select(key).distinct(), key, "left_anti")


def pick_keys(table: DataFrame, *, key: str, predicate: Column, n: int) -> DataFrame:
    """Up to ``n`` distinct keys of rows matching ``predicate``, smallest keys first, so
    the choice is repeatable (a top-n over one column, merged per partition)."""
    return table.where(predicate).select(key).distinct().orderBy(key).limit(n)


def change_attribute(table: DataFrame, *, key: str, keys: DataFrame,
                     column: str, value, updated_at: str = "updated_at",
                     run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Set ``column`` to ``value`` for the chosen keys (a common single-column update)."""
    changes = keys.select(key).distinct().withColumn(column, F.lit(value))
    return apply_updates(table, changes, key=key, updated_at=updated_at, run_ts=run_ts)
