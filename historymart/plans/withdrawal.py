"""Withdrawing a snapshot run whose extract proved faulty after later runs have built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.plans import marts
from historymart.plans.incremental import apply_missing, open_archive, refresh_month
from historymart.session import job_dir
from historymart.sources.history_archive import HistoryArchive
from historymart.sources.history_store import run_values
from historymart.sources.schemas import HISTORY_COLUMNS
from historymart.sources.tables import read_table


def withdraw(archive: HistoryArchive, extracts: DataFrame, run_ts: dt.datetime) -> HistoryArchive:
    """The archive as if the extract of ``run_ts`` had never come. Only the runs after it are
    made again. They are stored beside the old ones, which stay readable through ``archive``;
    later runs go on from the new state. A withdrawal that stopped goes on when called again."""
    corrected = archive.without(run_ts)
    apply_missing(corrected, extracts)
    corrected.confirm_withdrawal(run_ts)
    return corrected


def changes_between(old: HistoryArchive, new: HistoryArchive) -> DataFrame:
    """Rows that only one of two archives holds, with ``change`` 'removed' (only in ``old``) or
    'added' (only in ``new``). Of the parts that both share, no row is compared but those equal
    to a changed one."""
    places = [[r["location"] for r in archive.completed()] for archive in (old, new)]
    shared = next((n for n, (a, b) in enumerate(zip(*places)) if a != b), min(map(len, places)))
    both, removed = old.split_at(shared)
    _, added = new.split_at(shared)
    sides = removed.withColumn("change", F.lit("removed")).unionByName(added.withColumn("change", F.lit("added")))
    changed = (sides.groupBy(*HISTORY_COLUMNS).agg(F.min("change").alias("change"), F.max("change").alias("_other"))
               .where("change = _other").drop("_other"))
    same = F.lit(True)
    for c in HISTORY_COLUMNS:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"b.{c}"))
    return changed.alias("c").join(both.alias("b"), same, "left_anti")


def snapshot_run_withdrawal(spark: SparkSession, tables_dir: str, run: int = 3) -> DataFrame:
    """Apply all extracts, withdraw the ``run``-th, build the marts from the corrected history,
    and return how the history changed."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    root = job_dir(spark, "snapshot_run_withdrawal")
    archive = open_archive(spark, f"{root}/history", read_table(spark, tables_dir, "customer_history"))
    apply_missing(archive, extracts)
    corrected = withdraw(archive, extracts, run_values(extracts, "extracted_at")[run - 1])
    refresh_month(spark, corrected, marts.loans_current(spark, tables_dir), root)
    return changes_between(archive, corrected)
