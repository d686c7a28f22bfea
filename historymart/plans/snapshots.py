"""Snapshot jobs: loading extracts, advancing the stored history, replaying runs.

A snapshot run reads the stored history and one complete customer extract, quarantines
invalid extract rows, and writes the whole new history to a new folder (never over its
input). ``replay_extracts`` applies many extracts in order, logs every completed run, and
resumes after the last logged run when restarted with the same store.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.functions.columns import ts_literal, version_key
from historymart.operators.attribution import distinct_history
from historymart.operators.snapshot import (
    CHECK,
    TIMESTAMP,
    hard_deleted_versions,
    initial_snapshot,
    snapshot,
)
from historymart.plans import marts
from historymart.session import job_dir
from historymart.sources.history_store import HistoryStore, run_values, write_history
from historymart.sources.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_EXTRACTS_SCHEMA,
    HISTORY_COLUMNS,
    LOAN_COLUMNS,
    LOANS_SCHEMA,
)
from historymart.sources.tables import load_table, publish, read_table
from historymart.sources.validation import (
    classify_extract,
    current_loans,
    doubtful_keys,
    quarantine_reasons,
    quarantined_rows,
    valid_extract_rows,
)

EXTRACT_COLUMNS = [*CUSTOMER_COLUMNS, "extracted_at"]


# ---------------------------------------------------------------- source loads

def load_customer_extracts(spark: SparkSession, extracts: DataFrame, root: str) -> DataFrame:
    """Conform delivered extract rows, keep the valid rows per run and quarantine the rest.

    Publishes ``<root>/customer_extracts`` (valid rows, partitioned by extracted_at; a rerun
    replaces them, never appends twice) and ``<root>/quarantine`` (the
    quarantined rows' keys with reason and count). Returns the valid rows read back.
    """
    valid = valid_extract_rows(extracts, by=["extracted_at"]).select(*EXTRACT_COLUMNS)
    publish(quarantined_rows(extracts), f"{root}/quarantine")
    return load_table(valid, CUSTOMER_EXTRACTS_SCHEMA, f"{root}/customer_extracts", ["extracted_at"])


def source_load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid customer extract rows, one per (extracted_at, customer_id), ten columns as
    delivered; invalid rows are quarantined with their reason."""
    return load_customer_extracts(spark, read_table(spark, tables_dir, "customer_extracts"),
                                  job_dir(spark, "source_load_customers"))


def extract_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarantined extract row by run, key and reason (null_key, null_updated_at,
    conflicting, repeated) with the number of rows concerned; also stored."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    root = job_dir(spark, "extract_validation")
    quarantined_rows(extracts).write.parquet(f"{root}/quarantined_rows")
    quarantine_reasons(extracts).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def source_load_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current loans table: per loan_id the latest delivery, stored and read back."""
    return load_table(current_loans(read_table(spark, tables_dir, "loans")), LOANS_SCHEMA,
                      f"{job_dir(spark, 'source_load_loans')}/loans_current").select(*LOAN_COLUMNS)


# ---------------------------------------------------------------- single runs

def extract_at(extracts: DataFrame, run_ts) -> DataFrame:
    """The customer rows of one extract."""
    return extracts.where(F.col("extracted_at") == ts_literal(run_ts)).select(*CUSTOMER_COLUMNS)


def _earliest_run(extracts: DataFrame) -> dt.datetime:
    return extracts.agg(F.min("extracted_at")).first()[0]


def run_snapshot(history: DataFrame | None, extract_rows: DataFrame, run_ts, *,
                 strategy: str = TIMESTAMP, invalidate_hard_deletes: bool = True,
                 distinct_input: bool = False) -> DataFrame:
    """One snapshot run on raw extract rows (validated here). With no history, the run is
    an initial load."""
    if history is None:
        return initial_snapshot(valid_extract_rows(extract_rows))
    return snapshot(history, classify_extract(extract_rows), run_ts, strategy=strategy,
                    invalidate_hard_deletes=invalidate_hard_deletes,
                    distinct_input=distinct_input)


def store_quarantine(extracts: DataFrame, run_ts, root: str) -> None:
    """Store the invalid rows of one run with their reasons, once per attempt at the run.

    Most customers have one row with a stamp, which nothing can be wrong with. The others are found
    first, by their keys alone; they are kept while the rows are chosen, so that Spark knows how
    few they are and leaves the rows where they are."""
    rows = extracts.where(F.col("extracted_at") == ts_literal(run_ts))
    doubtful = doubtful_keys(rows).persist()
    try:
        doubtful.count()
        chosen = rows.join(doubtful, rows["customer_id"].eqNullSafe(doubtful["_key"]), "left_semi")
        publish(quarantined_rows(chosen), f"{root}/quarantine/{run_ts:%Y-%m-%dT%H%M%S}")
    finally:
        doubtful.unpersist()


def _store_new_history(spark: SparkSession, df: DataFrame, job: str, extracts: DataFrame,
                       run_ts) -> DataFrame:
    store = HistoryStore(spark, job_dir(spark, job))
    store_quarantine(extracts, run_ts, store.root)
    location = store.new_location(run_ts)
    write_history(df, location)
    store.commit(run_ts, location)
    return store.read(location)


def snapshot_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the earliest extract into the stored history (timestamp strategy, hard deletes
    closed at the run time) and store the whole new history in a new folder."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    run_ts = _earliest_run(extracts)
    history = read_table(spark, tables_dir, "customer_history")
    new = run_snapshot(history, extract_at(extracts, run_ts), run_ts)
    return _store_new_history(spark, new, "snapshot_run", extracts, run_ts)


def scd2_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial load: every valid row of the earliest extract becomes an open version."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    run_ts = _earliest_run(extracts)
    return run_snapshot(None, extract_at(extracts, run_ts), run_ts)


def scd2_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamp-strategy run on the earliest extract with hard deletes switched off."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    run_ts = _earliest_run(extracts)
    return run_snapshot(read_table(spark, tables_dir, "customer_history"),
                        extract_at(extracts, run_ts), run_ts, invalidate_hard_deletes=False)


def scd2_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-strategy run on the earliest extract, tracking risk_tier, stamped with the run
    time; keys missing from the extract stay open. Stored in a new folder."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    run_ts = _earliest_run(extracts)
    new = run_snapshot(read_table(spark, tables_dir, "customer_history"),
                       extract_at(extracts, run_ts), run_ts, strategy=CHECK,
                       invalidate_hard_deletes=False)
    return _store_new_history(spark, new, "scd2_check", extracts, run_ts)


def scd2_hard_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions the earliest run closes because their customer has no row in the extract."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    run_ts = _earliest_run(extracts)
    closed = hard_deleted_versions(read_table(spark, tables_dir, "customer_history"),
                                   extract_at(extracts, run_ts), run_ts)
    return closed.select("version_key", "customer_id", "risk_tier", "valid_from", "valid_to")


def scd2_version_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored version with its recomputed surrogate key and whether the
    stored key matches."""
    h = distinct_history(read_table(spark, tables_dir, "customer_history"))
    computed = version_key("customer_id", "valid_from")
    return h.select("customer_id", "valid_from", "version_key",
                    computed.alias("computed_key"),
                    F.coalesce(F.col("version_key") == computed, F.lit(False)).alias("matches"))


# ---------------------------------------------------------------- replay

def replay_extracts(spark: SparkSession, history: DataFrame | None, extracts: DataFrame,
                    store_root: str, *, strategy: str = TIMESTAMP,
                    invalidate_hard_deletes: bool = True) -> DataFrame:
    """Apply every extract run (distinct extracted_at, increasing) to ``history``.

    After each run the whole history is written to a new folder under ``store_root`` and
    the run is logged; the folder also cuts the plan's lineage, so run *n* reads run
    *n-1*'s files rather than re-deriving them. Called again with the same ``store_root``
    (after a stop), it resumes after the last logged run and gives the same final result.
    With ``history`` None the first run is an initial load. A rejected run fails the job
    with a message naming the key.
    """
    store = HistoryStore(spark, store_root)
    runs = run_values(extracts, "extracted_at")
    done = store.completed()
    current = None if history is None else history
    own = False  # whether ``current`` is a history this job wrote (hence distinct)
    if done:
        last = done[-1]
        current = store.read(last["location"])
        own = True
        runs = [r for r in runs if r.isoformat(sep=" ") > last["run_ts"]]
    with ThreadPoolExecutor(max_workers=1) as pool:
        for run_ts in runs:
            # Independent of the run, so written alongside it, but before the run is logged.
            quarantine = pool.submit(store_quarantine, extracts, run_ts, store.root)
            new = run_snapshot(current, extract_at(extracts, run_ts), run_ts,
                               strategy=strategy,
                               invalidate_hard_deletes=invalidate_hard_deletes,
                               distinct_input=own)
            location = store.new_location(run_ts)
            try:
                write_history(new, location)
            except Exception as exc:
                raise RuntimeError(f"snapshot run {run_ts} failed: {exc}") from exc
            quarantine.result()
            store.commit(run_ts, location)
            current = store.read(location)
            own = True
    if current is None:
        raise ValueError("no extract to apply and no stored history")
    return current.select(*HISTORY_COLUMNS)


def replayed_history(spark: SparkSession, tables_dir: str, job: str = "snapshot_replay") -> DataFrame:
    return replay_extracts(spark, read_table(spark, tables_dir, "customer_history"),
                           read_table(spark, tables_dir, "customer_extracts"),
                           job_dir(spark, job))


def snapshot_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six extracts applied in order to the stored history, one logged run each."""
    return replayed_history(spark, tables_dir)


def rebuilt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history rebuilt from the extracts alone: initial load of the earliest, then one
    run per later extract; the stored history is never read."""
    return replay_extracts(spark, None, read_table(spark, tables_dir, "customer_extracts"),
                           job_dir(spark, "rebuild_history"))


def rebuild_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At-origination facts on the stored history whose version key does not exist in the
    history rebuilt from the extracts alone."""
    old = marts.type2_facts(marts.loans_current(spark, tables_dir),
                            marts.stored_history(spark, tables_dir))
    rebuilt = rebuilt_history(spark, tables_dir).select(
        F.col("version_key").alias("customer_snapshot_key"))
    return (old.where(F.col("customer_snapshot_key").isNotNull())
            .join(rebuilt, "customer_snapshot_key", "left_anti")
            .select("loan_id", "customer_id", "customer_snapshot_key"))


def changed_customers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers whose set of distinct versions differs between two histories."""
    sides = old.select(*HISTORY_COLUMNS, F.lit(0).alias("_side")).unionByName(
        new.select(*HISTORY_COLUMNS, F.lit(1).alias("_side")))
    return (sides.groupBy(*HISTORY_COLUMNS).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"))
            .where("_first = _last").select("customer_id").distinct())


def refresh_point_in_time_facts(stored_facts: DataFrame, loans: DataFrame,
                                changed: DataFrame, new_history: DataFrame) -> DataFrame:
    """Incremental refresh of the at-origination fact: only loans of the ``changed`` customers
    are re-attributed; other loans' stored rows are kept untouched. Equal to rebuilding the
    fact on ``new_history`` when ``stored_facts`` was built from the same loans and a history
    that differs from it in no other customer."""
    keep = stored_facts.join(changed, "customer_id", "left_anti").select(*stored_facts.columns)
    affected = loans.join(changed, "customer_id", "left_semi")
    redo = marts.type2_facts(affected, new_history)
    return keep.unionByName(redo.select(*stored_facts.columns))


def fct_type2_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored at-origination fact after applying all extracts, recomputing
    only the loans of customers whose versions changed, and store the merged fact.

    The history is kept as an archive: versions closed before the first run are in it once, so
    only the others are compared to find the changed customers."""
    from historymart.plans.incremental import apply_missing, open_archive  # it builds on this module

    root = job_dir(spark, "fct_type2_upsert")
    archive = open_archive(spark, f"{root}/history", read_table(spark, tables_dir, "customer_history"))
    loans = marts.loans_current(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = publish(marts.type2_facts(loans, archive.both_parts()), f"{root}/fct_loans_type2_before")
        apply_missing(archive, read_table(spark, tables_dir, "customer_extracts"))
        _, later = archive.split_at(1)
        changed = changed_customers(archive.open_after(archive.completed()[0]), later)
        return publish(refresh_point_in_time_facts(
            stored, loans, changed, distinct_history(archive.both_parts().select(*HISTORY_COLUMNS))),
            f"{root}/fct_loans_type2")
    finally:
        loans.unpersist()


# ---------------------------------------------------------------- extract comparison

DIFF_COLUMNS = ["full_name", "email", "city", "risk_tier", "member_since", "updated_at",
                "is_deleted"]


def extract_changes(extracts: DataFrame) -> DataFrame:
    """Per extract after the first and customer: inserted, deleted or changed against the
    extract at the next smaller extracted_at; valid rows only (quarantined keys count as
    absent), exact null-safe comparison, synced_at ignored.

    Each extract's valid rows are also keyed by the following run, so one full outer join
    on (run, customer) pairs every row with its predecessor."""
    runs = run_values(extracts, "extracted_at")
    valid = classify_extract(extracts, by=["extracted_at"]).where("is_valid") \
        .select("extracted_at", "customer_id", *DIFF_COLUMNS)
    if len(runs) < 2:
        return valid.select("extracted_at", "customer_id", F.lit(None).cast("string")
                            .alias("change")).where(F.lit(False))
    next_run = F.create_map(*[x for a, b in zip(runs, runs[1:])
                              for x in (ts_literal(a), ts_literal(b))])
    later = valid.where(F.col("extracted_at") > ts_literal(runs[0]))
    earlier = valid.where(F.col("extracted_at") < ts_literal(runs[-1])).select(
        next_run[F.col("extracted_at")].alias("extracted_at"), "customer_id",
        *[F.col(c).alias(f"prev_{c}") for c in DIFF_COLUMNS], F.lit(True).alias("_was"))
    j = later.withColumn("_is", F.lit(True)).join(earlier, ["extracted_at", "customer_id"], "full")
    changed = F.lit(False)
    for c in DIFF_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    change = (F.when(F.col("_was").isNull(), F.lit("inserted"))
              .when(F.col("_is").isNull(), F.lit("deleted"))
              .when(changed, F.lit("changed")))
    return j.select("extracted_at", "customer_id", change.alias("change")) \
        .where(F.col("change").isNotNull())


def extract_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, deleted and changed customers between consecutive customer extracts."""
    return extract_changes(read_table(spark, tables_dir, "customer_extracts"))
