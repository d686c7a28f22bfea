"""Slowly changing dimension (SCD Type 2) snapshots from full extracts.

``snapshot`` folds one complete extract of a source table into the versioned history.
Each key's *open version* (its open row with the latest start) is compared with the key's
row in the extract:

timestamp strategy
  * key never seen                 -> new version from ``updated_at``
  * key with only closed versions  -> new version from the later of ``updated_at`` and the
                                      key's latest ``valid_to`` (a returning key never
                                      overlaps its old versions)
  * ``updated_at`` after the open start -> close it at ``updated_at``, new version from there
  * otherwise                      -> no change, even if attributes differ
check strategy
  * a tracked column differs (null-safely) -> close at the run time, new version from it
  * key with no open version       -> new version from the run time

Keys missing from the extract have all their open rows closed at the run time when hard
deletes are invalidated (no tombstone row); keys present only in quarantined rows are
left alone. Closed versions never change. A run that would close a version at or before
its start is rejected: the job fails while writing rather than storing an inverted
interval.

Execution: closed versions never change, so they flow from the scan to the output with
no shuffle. Only open rows (about one per key) are hash-partitioned on the key,
ranked to find each key's open version, and joined with the key-grouped extract and a
per-key aggregate of the latest close; each key emits its closed and new rows from a
single ``explode``, so the join is evaluated once. De-duplicating the input costs one
shuffle and is skipped for histories this library wrote itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from historymart.functions.columns import differs, ts_literal, version_key
from historymart.sources.schemas import CUSTOMER_COLUMNS

TIMESTAMP = "timestamp"
CHECK = "check"


def history_columns(columns: Sequence[str]) -> list[str]:
    return ["version_key", *columns, "valid_from", "valid_to"]


def initial_snapshot(extract_rows: DataFrame, *, key: str = "customer_id",
                     updated_at: str = "updated_at",
                     columns: Sequence[str] = CUSTOMER_COLUMNS) -> DataFrame:
    """First run with no stored history: each valid extract row becomes an open version
    starting at its ``updated_at``. ``extract_rows`` must already be valid rows (one per key)."""
    start = F.col(updated_at)
    return extract_rows.select(
        version_key(key, start).alias("version_key"), *columns,
        start.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def mark_open_versions(history: DataFrame, *, key: str = "customer_id",
                       columns: Sequence[str] = CUSTOMER_COLUMNS,
                       distinct_input: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the (distinct) history for a merge: ``(closed, open_rows, last_to)``.

    * ``closed``: rows with a ``valid_to``; they never change, so they are passed on as
      they are, with no shuffle.
    * ``open_rows``: rows without ``valid_to``, with ``_head`` marking each key's open
      version (the latest ``valid_from``, then the greatest version key, then the other
      columns, so the choice never depends on row order). Only these rows (about one per
      key) are shuffled and sorted.
    * ``last_to``: per key, its latest ``valid_to`` (a partial aggregation).

    ``distinct_input`` skips de-duplication when the history is known to hold no
    repeated rows (for example one this library wrote).
    """
    cols = history_columns(columns)
    h = history.select(*cols)
    if not distinct_input:
        # Equal rows share the key, so partitioning on it lets de-duplication and the
        # open-version window below share one exchange.
        h = h.repartition(key).dropDuplicates()
    closed = h.where(F.col("valid_to").isNotNull())
    rest = [c for c in cols if c not in ("valid_to", "valid_from", "version_key")]
    order = ([F.col("valid_from").desc(), F.col("version_key").desc()]
             + [F.col(c).desc() for c in rest])
    open_rows = h.where(F.col("valid_to").isNull()).withColumn(
        "_head", F.row_number().over(Window.partitionBy(key).orderBy(*order)) == 1)
    last_to = closed.groupBy(key).agg(F.max("valid_to").alias("_last_to"))
    return closed, open_rows, last_to


def snapshot(history: DataFrame, extract_state: DataFrame, run_ts: dt.datetime | str, *,
             key: str = "customer_id", updated_at: str = "updated_at",
             columns: Sequence[str] = CUSTOMER_COLUMNS, strategy: str = TIMESTAMP,
             check_cols: Sequence[str] = ("risk_tier",),
             invalidate_hard_deletes: bool = True, distinct_input: bool = False) -> DataFrame:
    """Apply one full extract to ``history`` and return the whole new history.

    ``extract_state`` has one row per key present in the extract, with ``is_valid`` and
    the key's row (see ``sources.validation.classify_extract``). The extract must be
    complete: with hard deletes on, every key missing from it is closed. Only open
    versions take part in the join; closed versions are copied through untouched.
    """
    closed, open_rows, last_to = mark_open_versions(history, key=key, columns=columns,
                                                    distinct_input=distinct_input)
    return closed.unionByName(advance_open_versions(
        open_rows, last_to, extract_state, run_ts, key=key, updated_at=updated_at, columns=columns,
        strategy=strategy, check_cols=check_cols, invalidate_hard_deletes=invalidate_hard_deletes))


def advance_open_versions(open_rows: DataFrame, last_to: DataFrame, extract_state: DataFrame,
                          run_ts: dt.datetime | str, *, key: str = "customer_id",
                          updated_at: str = "updated_at", columns: Sequence[str] = CUSTOMER_COLUMNS,
                          strategy: str = TIMESTAMP, check_cols: Sequence[str] = ("risk_tier",),
                          invalidate_hard_deletes: bool = True) -> DataFrame:
    """What a run makes of the open rows: each of them, still open or closed by the run, and
    the versions it opens. ``open_rows`` and ``last_to`` are those of ``mark_open_versions``;
    ``last_to`` matters only for keys of the extract that have no open row."""
    if strategy not in (TIMESTAMP, CHECK):
        raise ValueError(f"unknown snapshot strategy {strategy!r}")
    run = ts_literal(run_ts) if not isinstance(run_ts, Column) else run_ts
    cols = history_columns(columns)
    payload = [c for c in columns if c != key]

    open_rows = open_rows.select(
        key, F.col("_head").alias("h_head"), *[F.col(c).alias(f"h_{c}") for c in cols if c != key])
    ext = extract_state.select(key, F.col("is_valid").alias("e_valid"),
                               *[F.col(c).alias(f"e_{c}") for c in payload])
    ext = ext.join(last_to, key, "left")
    joined = open_rows.join(ext, key, "full")

    # A key with several open rows meets its extract row several times; only its open version
    # (the head) follows the extract.
    has_row = F.col("h_head").isNotNull()
    has_head = F.coalesce(F.col("h_head"), F.lit(False))
    present = F.col("e_valid").isNotNull()
    valid = F.coalesce(F.col("e_valid"), F.lit(False))
    e_updated = F.col(f"e_{updated_at}")
    h_from = F.col("h_valid_from")

    if strategy == TIMESTAMP:
        advanced = has_head & valid & (e_updated > h_from)
        close_at = F.when(advanced, e_updated)
        # With no open version, start at the later of the stamp and the key's last close
        # (NULL for a key never seen, so the stamp itself).
        new_from = (F.when(advanced, e_updated)
                    .when(~has_row & valid, F.greatest(e_updated, F.col("_last_to"))))
    else:
        changed = F.lit(False)
        for c in check_cols:
            changed = changed | differs(f"e_{c}", f"h_{c}")
        changed = has_head & valid & changed
        close_at = F.when(changed, run)
        new_from = F.when(changed, run).when(~has_row & valid, run)
    if invalidate_hard_deletes:
        close_at = F.when(has_row & ~present, run).otherwise(close_at)

    rejected = close_at.isNotNull() & (close_at <= h_from)
    checked_close = F.when(
        rejected,
        F.raise_error(F.concat(
            F.lit("snapshot run rejected: a version of key "), F.col(key).cast("string"),
            F.lit(" would close at or before its start ")
            , h_from.cast("string")))
    ).otherwise(close_at)

    kept_row = F.struct(*[
        F.col(key).alias(key) if c == key else
        F.coalesce(checked_close, F.col("h_valid_to")).alias("valid_to") if c == "valid_to" else
        F.col(f"h_{c}").alias(c)
        for c in cols])
    new_row = F.struct(*[
        version_key(key, new_from).alias("version_key") if c == "version_key" else
        F.col(key).alias(key) if c == key else
        new_from.alias("valid_from") if c == "valid_from" else
        F.lit(None).cast("timestamp_ntz").alias("valid_to") if c == "valid_to" else
        F.col(f"e_{c}").alias(c)
        for c in cols])
    emitted = F.array_compact(F.array(F.when(has_row, kept_row),
                                      F.when(new_from.isNotNull(), new_row)))
    return joined.select(F.explode(emitted).alias("_v")).select("_v.*")


def hard_deleted_versions(history: DataFrame, extract_rows: DataFrame,
                          run_ts: dt.datetime | str, *, key: str = "customer_id",
                          columns: Sequence[str] = CUSTOMER_COLUMNS) -> DataFrame:
    """The open rows a run closes because their key has no row at all in the extract
    (rows with a NULL key aside; a key present only in quarantined rows is not absent),
    with ``valid_to`` set to the run time."""
    open_rows = history.select(*history_columns(columns)).where(F.col("valid_to").isNull()).dropDuplicates()
    present = extract_rows.where(F.col(key).isNotNull()).select(key)
    return (open_rows.join(present, key, "left_anti")
            .withColumn("valid_to", ts_literal(run_ts)))
