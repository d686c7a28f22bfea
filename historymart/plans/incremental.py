"""Snapshot runs on a history that stays where it is stored, and the refreshes built on them.

Each job goes on from the state that it finds under its root: runs that the state's log has are
skipped, so a job that stopped is simply started again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.operators.attribution import distinct_history
from historymart.operators.snapshot import advance_open_versions, mark_open_versions, snapshot
from historymart.plans import marts
from historymart.plans.snapshots import extract_at, store_quarantine
from historymart.session import job_dir
from historymart.sources.history_archive import START, BucketedHistory, HistoryArchive, bucket_of_customer
from historymart.sources.history_store import HistoryStore, run_values
from historymart.sources.schemas import HISTORY_COLUMNS
from historymart.sources.tables import publish, read_published, read_table, released
from historymart.sources.validation import classify_extract

KEY = "customer_id"
REPORT = "report_revenue_misattribution"


def run_missing(store: HistoryStore, extracts: DataFrame,
                advance: Callable[[dt.datetime, DataFrame], None]) -> None:
    """Call ``advance`` with the time and the rows of every extract later than the last
    completed run, in order, but for withdrawn ones. The run's quarantined rows are stored before it."""
    last = max(r["run_ts"] or START for r in store.completed())
    for run_ts in run_values(extracts, "extracted_at"):
        if run_ts.isoformat(sep=" ") > last and run_ts.isoformat(sep=" ") not in store.withdrawn:
            store_quarantine(extracts, run_ts, store.root)
            advance(run_ts, extract_at(extracts, run_ts))


# ---------------------------------------------------------------- archive and current part

def open_archive(spark: SparkSession, root: str, history: DataFrame) -> HistoryArchive:
    """The archive below ``root``, begun with ``history`` if there is none yet."""
    archive = HistoryArchive(spark, root)
    if not archive.completed():
        archive.add(START, distinct_history(history.select(*HISTORY_COLUMNS)))
    return archive


def run_on_archive(archive: HistoryArchive, run_ts: dt.datetime, extract_rows: DataFrame) -> DataFrame:
    """The open versions after a run, and those it closes. Of the archive, the run reads only when
    customers without an open version were last closed, for those who come back."""
    current, state = archive.current(), classify_extract(extract_rows)
    _, open_rows, _ = mark_open_versions(current, distinct_input=True)
    back = state.where("is_valid").select(KEY).join(current.select(KEY), KEY, "left_anti")
    last_to = (archive.archived().select(KEY, "valid_to").join(back, KEY, "left_semi")
               .groupBy(KEY).agg(F.max("valid_to").alias("_last_to")))
    return advance_open_versions(open_rows, last_to, state, run_ts)


def apply_missing(archive: HistoryArchive, extracts: DataFrame) -> None:
    """Apply every extract that the archive lacks, one run each."""
    run_missing(archive, extracts, lambda run_ts, rows: archive.add(run_ts, run_on_archive(archive, run_ts, rows)))


def history_closed_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All extracts applied to a history whose closed versions are archived once and for all;
    both parts, with the run that archived each version."""
    archive = open_archive(spark, root or job_dir(spark, "history_closed_archive"),
                           read_table(spark, tables_dir, "customer_history"))
    apply_missing(archive, read_table(spark, tables_dir, "customer_extracts"))
    return archive.both_parts()


# ---------------------------------------------------------------- buckets of customers

def history_bucketed_layout(spark: SparkSession, tables_dir: str, root: str | None = None,
                            buckets: int = 16) -> DataFrame:
    """All extracts applied to a history stored in buckets of customers, which no run regroups;
    the last run's history with each row's bucket. Choose ``buckets`` so that one bucket of
    the whole history fits a task."""
    store = BucketedHistory(spark, root or job_dir(spark, "history_bucketed_layout"), buckets)

    def keep(run_ts: dt.datetime | str, rows: DataFrame) -> None:
        location = store.new_location(run_ts)
        store.write(rows, location)
        store.commit(run_ts, location)

    def advance(run_ts: dt.datetime, extract_rows: DataFrame) -> None:
        stored = store.read(store.latest()["location"])
        keep(run_ts, snapshot(stored, classify_extract(extract_rows), run_ts, distinct_input=True))

    if not store.completed():
        keep(START, distinct_history(read_table(spark, tables_dir, "customer_history")))
    run_missing(store, read_table(spark, tables_dir, "customer_extracts"), advance)
    last = store.latest()["location"]
    return store.read(last).select(*HISTORY_COLUMNS, bucket_of_customer(store._table(last)[1]).alias("bucket"))


# ---------------------------------------------------------------- monthly refresh

def refresh_month(spark: SparkSession, archive: HistoryArchive, loans: DataFrame, root: str) -> None:
    """Build the five marts from the stored history and put them in place of the last ones in one
    step, labelled with the history's last run."""
    history = archive.both_parts().drop("archived_run")
    marts.build_marts_from(spark, history, loans, root, label=archive.completed()[-1]["run_ts"])


def monthly_refresh_cycle(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One refresh per extract on one stored state: the history advances, all five marts are
    replaced together, and the report is published. Returns the report of every refresh.

    A refresh that stopped while it built the marts has left the earlier ones in place; the next
    call builds them before it goes on to the next extract."""
    root = root or job_dir(spark, "monthly_refresh_cycle")
    archive = open_archive(spark, f"{root}/history", read_table(spark, tables_dir, "customer_history"))
    # Stored once: every refresh joins the same current loans.
    loans = publish(marts.loans_current(spark, tables_dir), f"{root}/loans_current")
    done = {r.label for r in released(spark, f"{root}/marts")}
    if (last := archive.completed()[-1]["run_ts"]) and last not in done:
        refresh_month(spark, archive, loans, root)

    def refresh(run_ts: dt.datetime, extract_rows: DataFrame) -> None:
        archive.add(run_ts, run_on_archive(archive, run_ts, extract_rows))
        refresh_month(spark, archive, loans, root)

    run_missing(archive, read_table(spark, tables_dir, "customer_extracts"), refresh)
    reports = {r.label: r.tables[REPORT] for r in released(spark, f"{root}/marts")}
    newest = read_published(spark, f"{root}/marts/{REPORT}")
    rows = newest.limit(0).select(F.lit(None).cast("timestamp_ntz").alias("extracted_at"), "*")
    for label, location in sorted(reports.items()):
        report = spark.read.schema(newest.schema).parquet(location)
        rows = rows.unionByName(report.select(F.lit(label).cast("timestamp_ntz").alias("extracted_at"), "*"))
    return rows
