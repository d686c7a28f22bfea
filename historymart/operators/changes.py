"""Applying a change feed (inserts, updates, deletes in commit order) to a history or a
current replica.

``apply_changes`` folds each key's changes, in ``change_id`` order, into the versioned
history with the timestamp rules of a snapshot run:

* insert/update with an open version: if ``updated_at`` is after the open start, close
  it at ``updated_at`` and open a new version there; otherwise nothing;
* insert/update with no open version: open one at ``updated_at``, or at the later of
  ``updated_at`` and the key's latest ``valid_to`` when it has closed versions;
* delete: close the open version (if any) at ``changed_at``.

The fold is sequential per key, but its state is small, so it has an exact closed form
that Spark evaluates with windows over the key (no per-key Python, no pairing):

* deletes split a key's changes into *segments*; only the first segment can start with
  an open version (the stored one);
* inside a segment an upsert applies exactly when its stamp beats the running maximum of
  the segment's start and earlier stamps, and the first upsert of a segment that starts
  closed always applies (from the later of its stamp and the latest close so far);
* the latest close before a segment is a running maximum over earlier segments of
  ``greatest(delete time, largest later stamp that beat the segment's first stamp)``;
* every applied upsert's version ends at the next *event* of its key (next applied
  upsert or effective delete), and the stored open version ends at the key's first event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from historymart.functions.columns import version_key
from historymart.operators.snapshot import history_columns
from historymart.sources.schemas import CUSTOMER_COLUMNS

UPSERT_OPS = ("insert", "update")
DELETE_OP = "delete"


def apply_changes(history: DataFrame, changes: DataFrame, *, key: str = "customer_id",
                  columns: Sequence[str] = CUSTOMER_COLUMNS, order: str = "change_id",
                  op: str = "op", changed_at: str = "changed_at",
                  updated_at: str = "updated_at", synced_from: str = "received_at",
                  synced_at: str = "synced_at", distinct_input: bool = False) -> DataFrame:
    """The history after applying every change (one row per change, already de-duplicated)
    in ``order`` per key. New versions take the change's image; their ``synced_at`` is
    the change's arrival time. Keys without changes are copied unchanged.

    Closed versions pass straight through. Open versions enter the same key partitions as
    the changes, as *state rows* ordered before every change of their key, so one pass of
    windows finds each key's open version, folds its changes and dates every version's
    end (the first event after it) without joining the events back."""
    cols = history_columns(columns)
    image = [c for c in columns if c not in (key, synced_at)]
    h = history.select(*cols)
    if not distinct_input:
        h = h.repartition(key).dropDuplicates()
    closed = h.where(F.col("valid_to").isNotNull())
    last_to = closed.groupBy(key).agg(F.max("valid_to").alias("_l0"))

    ts, nothing = "timestamp_ntz", F.lit(None)
    state = h.where(F.col("valid_to").isNull()).select(
        key, nothing.cast("bigint").alias(order), nothing.cast("string").alias(op),
        nothing.cast(ts).alias(changed_at), nothing.cast(ts).alias(synced_from),
        *image, F.col("version_key").alias("_s_vk"), F.col(synced_at).alias("_s_synced"),
        F.col("valid_from").alias("_s_vf"), F.lit(True).alias("_state"))
    events_in = changes.select(
        key, F.col(order).cast("bigint").alias(order), op, changed_at, synced_from, *image,
        nothing.cast("string").alias("_s_vk"), nothing.cast(ts).alias("_s_synced"),
        nothing.cast(ts).alias("_s_vf"), F.lit(False).alias("_state"))
    ch = state.unionByName(events_in).join(last_to, key, "left")

    # A delete closes the open version with the latest start (then version key, then the
    # other columns), as in a snapshot run, and leaves the next one open. So the n-th open
    # version belongs to the changes that follow n - 1 deletes: its segment.
    # All windows share two sort orders, since each sort holds its rows in memory: this one
    # until segments are known, and (key, segment, order) from then on.
    arrival = Window.partitionBy(key).orderBy(
        F.col("_state").desc(), F.col(order).asc_nulls_first(), F.col("_s_vf").desc(), F.col("_s_vk").desc(),
        *[F.col(c).desc() for c in image], F.col("_s_synced").desc())
    deletes_before = F.sum(F.col("_del").cast("int")).over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    is_del = F.coalesce(F.col(op) == F.lit(DELETE_OP), F.lit(False))
    is_up = F.coalesce(F.col(op).isin(*UPSERT_OPS) & F.col(updated_at).isNotNull(), F.lit(False))
    u = F.col(updated_at)
    ch = ch.select("*", is_del.alias("_del"), is_up.alias("_up"))
    ch = ch.select("*", F.when(F.col("_state"), F.row_number().over(arrival) - 1)
                   .otherwise(F.coalesce(deletes_before, F.lit(0))).alias("_seg"))

    seg = Window.partitionBy(key, "_seg").orderBy(F.col(order).asc_nulls_first())
    seg_all = seg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seg_before = seg.rowsBetween(Window.unboundedPreceding, -1)
    open_seg = F.max("_state").over(seg_all)
    up_idx = F.sum(F.col("_up").cast("int")).over(seg.rowsBetween(Window.unboundedPreceding, 0))
    ch = ch.select("*", open_seg.alias("_open_seg"),
                   F.max("_s_vf").over(seg_all).alias("_vf0"), up_idx.alias("_up_idx"))
    first_u = F.first(F.when(F.col("_up") & (F.col("_up_idx") == 1), u), ignorenulls=True) \
        .over(seg_all)
    later_u = F.max(F.when(F.col("_up") & (F.col("_up_idx") >= 2), u)).over(seg_all)
    all_u = F.max(F.when(F.col("_up"), u)).over(seg_all)
    ch = ch.select("*", first_u.alias("_u1"), later_u.alias("_m2"), all_u.alias("_m1"))

    # Latest close contributed by a segment (placed on its closing delete row).
    eff_del = F.col("_del") & (F.col("_open_seg") | (F.col("_up_idx") >= 1))
    seg_close = F.when(eff_del, F.greatest(
        F.col(changed_at),
        F.when(F.col("_open_seg") & (F.col("_m1") > F.col("_vf0")), F.col("_m1")),
        F.when(~F.col("_open_seg") & (F.col("_m2") > F.col("_u1")), F.col("_m2"))))
    ch = ch.select("*", eff_del.alias("_eff_del"), seg_close.alias("_g"))
    before = (Window.partitionBy(key).orderBy("_seg", F.col(order).asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    last_close = F.greatest(F.col("_l0"), F.max("_g").over(before))
    ch = ch.select("*", last_close.alias("_ls"))

    base = F.when(F.col("_open_seg"), F.col("_vf0")) \
        .otherwise(F.greatest(F.col("_u1"), F.first("_ls").over(seg_all)))
    counted = F.col("_up") & (F.col("_open_seg") | (F.col("_up_idx") >= 2))
    prev_max = F.max(F.when(counted, u)).over(seg_before)
    first_closed = F.col("_up") & ~F.col("_open_seg") & (F.col("_up_idx") == 1)
    applied = first_closed | (F.col("_up") & (u > F.greatest(base, prev_max)))
    start = F.when(first_closed, base).otherwise(u)
    ch = ch.select("*", applied.alias("_applied"), start.alias("_e"))

    # Every version ends at the first event (applied upsert or effective delete) after it.
    event_time = F.when(F.col("_applied"), F.col("_e")).when(F.col("_eff_del"), F.col(changed_at))
    ch = ch.select("*", event_time.alias("_t"))
    ch = ch.select("*", F.first("_t", ignorenulls=True).over(
        seg.rowsBetween(1, Window.unboundedFollowing)).alias("_next"))

    kept_open = F.struct(*[
        F.col("_s_vk").alias("version_key") if c == "version_key" else
        F.col("_s_synced").alias(c) if c == synced_at else
        F.col("_s_vf").alias("valid_from") if c == "valid_from" else
        F.col("_next").alias("valid_to") if c == "valid_to" else
        F.col(c).alias(c) for c in cols])
    new_version = F.struct(*[
        version_key(key, F.col("_e")).alias("version_key") if c == "version_key" else
        F.col(synced_from).alias(c) if c == synced_at else
        F.col("_e").alias("valid_from") if c == "valid_from" else
        F.col("_next").alias("valid_to") if c == "valid_to" else
        F.col(c).alias(c) for c in cols])
    emitted = F.when(F.col("_state"), kept_open).when(F.col("_applied"), new_version)
    out = ch.where(F.col("_state") | F.col("_applied")).select(emitted.alias("_v")).select("_v.*")
    return closed.unionByName(out)


def replica_after_changes(current: DataFrame, changes: DataFrame, *, key: str = "customer_id",
                          columns: Sequence[str], order: str = "change_id",
                          op: str = "op", tombstones: bool = False) -> DataFrame:
    """A current replica (one row per key) after applying changes in ``order``: the last
    change of a key decides: an upsert sets the row to its image, a delete removes it.
    Keys without changes keep their row. Applying the same changes again changes nothing.
    With ``tombstones``, removed keys stay as rows with ``_live`` false."""
    payload = [c for c in columns if c != key]
    last = (changes.groupBy(key)
            .agg(F.max(F.struct(F.col(order).alias("_o"), F.col(op).alias("_op"),
                                *[F.col(c) for c in payload])).alias("_c")))
    j = current.select(key, F.struct(*payload).alias("_r")).join(last, key, "full")
    deleted = F.col("_c._op") == F.lit(DELETE_OP)
    upserted = F.col("_c._op").isin(*UPSERT_OPS)
    live = ~F.coalesce(deleted, F.lit(False)) & (
        F.col("_r").isNotNull() | F.coalesce(upserted, F.lit(False)))
    out = j if tombstones else j.where(live)
    cols = [key, *[F.when(upserted, F.col(f"_c.{c}")).otherwise(F.col(f"_r.{c}")).alias(c)
                   for c in payload]]
    if tombstones:
        cols.append(live.alias("_live"))
    return out.select(*cols)
