"""Snapshot runs that several jobs start at the same time on one stored history.

What a run writes depends only on its extract and on the runs before it. So nothing is lost or
doubled if two jobs make the same run: the first result counts and the other is equal. Claims
merely save that work. A job makes every run up to its own that is missing and that nobody works
on; the claim of a job that died lapses.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.plans.incremental import open_archive, run_on_archive
from historymart.plans.snapshots import extract_at, store_quarantine
from historymart.session import job_dir
from historymart.sources.history_archive import HistoryArchive
from historymart.sources.history_store import run_values, ts_text
from historymart.sources.logs import add_entry, read_entries
from historymart.sources.tables import read_table


def take_part(archive: HistoryArchive, extracts: DataFrame, run_ts: dt.datetime, runs: list[dt.datetime], *,
              lease: float = 3600, wait: float = 1.0) -> None:
    """Return once the extract of ``run_ts`` and all earlier ones of ``runs`` have taken effect.

    ``lease`` is how many seconds a claim holds: longer than a run takes, or work is done twice.
    ``wait`` is the time between two looks at the log while another job works."""
    spark, claims, me = archive.spark, f"{archive.root}/_claims", uuid.uuid4().hex
    while True:
        done = {r["run_ts"] for r in archive.completed()} | archive.withdrawn
        run = next((r for r in runs if r <= run_ts and ts_text(r) not in done), None)
        if run is None:
            return
        held = sorted((c.claimed_at, c.job) for c in read_entries(spark, claims, "run_ts string, job string, claimed_at double")
                      if c.run_ts == ts_text(run) and c.claimed_at > time.time() - lease)
        if not held:
            add_entry(spark, claims, run_ts=F.lit(ts_text(run)), job=F.lit(me), claimed_at=F.lit(time.time()))
        elif held[0][1] == me:
            store_quarantine(extracts, run, archive.root)
            archive.add(run, run_on_archive(archive.before(run), run, extract_at(extracts, run)))
        else:
            time.sleep(wait)


def run_effects(archive: HistoryArchive, extracts: DataFrame) -> DataFrame:
    """Per run: versions opened, closed because their customer changed or vanished, and open after it."""
    runs = archive.completed()
    open_after = [archive.open_after(r).count() for r in runs]
    counts = archive.spark.createDataFrame(
        [(r["run_ts"], before, after) for r, before, after in zip(runs[1:], open_after, open_after[1:])],
        "run_ts string, open_before bigint, open_after bigint").withColumn("extracted_at", F.col("run_ts").cast("timestamp_ntz"))
    present = extracts.select("extracted_at", "customer_id", F.lit(1).alias("present")).distinct()
    closed = (archive.archived().where("archived_run is not null")
              .select(F.col("archived_run").alias("extracted_at"), "customer_id")
              .join(present, ["extracted_at", "customer_id"], "left").groupBy("extracted_at")
              .agg(F.count("present").alias("changed"), F.count_if(F.col("present").isNull()).alias("vanished")))
    changed, vanished = (F.coalesce(c, F.lit(0)) for c in ("changed", "vanished"))
    return counts.join(closed, "extracted_at", "left").select(
        "extracted_at", (F.col("open_after") - F.col("open_before") + changed + vanished).alias("opened"),
        changed.alias("closed_changed"), vanished.alias("closed_vanished"), "open_after")


def concurrent_snapshot_runs(spark: SparkSession, tables_dir: str, root: str | None = None, jobs: int = 2) -> DataFrame:
    """Start ``jobs`` runs per extract at the same time, and report what each extract did."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    archive = open_archive(spark, root or job_dir(spark, "concurrent_snapshot_runs"),
                           read_table(spark, tables_dir, "customer_history"))
    runs = run_values(extracts, "extracted_at")
    with ThreadPoolExecutor(max_workers=max(1, jobs * len(runs))) as pool:
        for started in [pool.submit(take_part, archive, extracts, run, runs) for run in reversed(runs) for _ in range(jobs)]:
            started.result()
    return run_effects(archive, extracts)
