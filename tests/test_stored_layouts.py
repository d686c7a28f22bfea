"""Histories that stay where they are stored: archive, buckets, and the refreshes on them.

All customers and loans are made up for the tests."""

import os
import re

import pytest
from pyspark.sql import functions as F

from historymart.operators.snapshot import snapshot
from historymart.plans import incremental, marts, snapshots
from historymart.sources.history_archive import BucketedHistory, HistoryArchive
from historymart.sources.tables import read_published
from historymart.sources.validation import classify_extract
from tests.builders import (
    EXTRACT1, EXTRACT2, EXTRACT3, GOLDEN_HISTORY, GOLDEN_LOANS, GOLDEN_REPORT, RUN1, RUN2, RUN3, customer,
    extract_df, history_df, interval_set, loans_df, ts)
from tests.oracle import norm_rows

RUN4 = "2024-05-01 00:00:00"
BACK = [*EXTRACT3, customer(3, "Premium", "2024-01-10 09:00:00")]
EXTRACTS = [(EXTRACT1, RUN1), (EXTRACT2, RUN2), (EXTRACT3, RUN3)]


def tables_of(spark, folder, extracts, history=()):
    """A folder of source tables."""
    rows = [r + (ts(run),) for of_run, run in extracts for r in of_run]
    extract_df(spark, [], RUN1).unionByName(spark.createDataFrame(rows, extract_df(spark, [], RUN1).schema)).write.parquet(
        f"{folder}/customer_extracts.parquet")
    history_df(spark, list(history)).write.parquet(f"{folder}/customer_history.parquet")
    loans_df(spark, GOLDEN_LOANS).write.parquet(f"{folder}/loans.parquet")
    return str(folder)


def files_of(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names}


def test_closed_versions_are_archived_once(spark, tmp_path):
    few = tables_of(spark, tmp_path / "two", EXTRACTS[:2])
    all_ = tables_of(spark, tmp_path / "four", [*EXTRACTS, (BACK, RUN4)])
    root = str(tmp_path / "state")
    incremental.history_closed_archive(spark, few, root)
    before = files_of(f"{root}/parts")
    found = incremental.history_closed_archive(spark, all_, root)
    after = files_of(f"{root}/parts")
    assert before and before.items() <= after.items() and len(after) > len(before)
    came_back = (3, "Premium", "2024-04-01 06:00:00", None)
    assert interval_set(found) == GOLDEN_HISTORY | {came_back}
    assert {(r.customer_id, str(r.archived_run)) for r in found.where("archived_run is not null").collect()} == {
        (1, RUN2), (2, RUN2), (3, RUN3), (6, RUN3)}
    again = incremental.run_on_archive(HistoryArchive(spark, root), ts(RUN4), extract_df(spark, BACK))
    assert again.where("valid_to is not null").count() == 0
    assert norm_rows(again.collect()) == norm_rows(found.where("valid_to is null").drop("archived_run").collect())


def test_a_run_that_stops_leaves_the_last_complete_history(spark, tmp_path, monkeypatch):
    tables = tables_of(spark, tmp_path / "tables", EXTRACTS)
    root, commit = str(tmp_path / "state"), HistoryArchive.commit

    def stop(self, run_ts, location):
        if str(run_ts) == RUN3:
            raise RuntimeError("stopped")
        return commit(self, run_ts, location)

    monkeypatch.setattr(HistoryArchive, "commit", stop)
    with pytest.raises(RuntimeError):
        incremental.history_closed_archive(spark, tables, root)
    assert HistoryArchive(spark, root).both_parts().count() == 8
    monkeypatch.setattr(HistoryArchive, "commit", commit)
    assert interval_set(incremental.history_closed_archive(spark, tables, root)) == GOLDEN_HISTORY


def test_vanished_customers_keep_no_open_row(spark, tmp_path):
    # Customer 7 has two open rows and vanishes; customer 1 has two and stays.
    rows = [("k", *customer(i, "Standard", start), ts(start), None)
            for i in (7, 1) for start in ("2023-01-01 00:00:00", "2023-05-01 00:00:00")]
    history = history_df(spark, rows)
    state = classify_extract(extract_df(spark, EXTRACT1))
    found = snapshot(history, state, RUN1).checkpoint()
    assert found.where("customer_id = 7 and valid_to is null").count() == 0
    assert interval_set(found.where("customer_id = 1")) == {
        (1, "Standard", "2023-01-01 00:00:00", None), (1, "Standard", "2023-05-01 00:00:00", "2024-01-10 09:00:00"),
        (1, "High-Risk", "2024-01-10 09:00:00", None)}
    assert norm_rows(snapshot(found, state, RUN1).collect()) == norm_rows(found.collect())


def ancestors(plan, wanted):
    """The operators above every line of a plan that ``wanted`` matches."""
    above, found = [], []
    for line in plan.splitlines():
        at = re.search(r"[A-Za-z*]", line)
        if at:
            above = [(depth, name) for depth, name in above if depth < at.start()]
            if re.search(wanted, line):
                found.append([name for _, name in above])
            above.append((at.start(), line[at.start():]))
    return found


def test_runs_do_not_regroup_a_bucketed_history(spark, tables, tmp_path):
    found = incremental.history_bucketed_layout(spark, tables, str(tmp_path / "eight"), 8)
    replayed = norm_rows(snapshots.snapshot_replay(spark, tables).collect())
    assert norm_rows(found.drop("bucket").collect()) == replayed
    in_file = F.regexp_extract(F.input_file_name(), r"_(\d+)\.c\d+", 1).cast("int")
    assert found.where(in_file != F.col("bucket")).count() == 0
    assert found.select("bucket").distinct().count() == 8
    # A new session knows nothing of the stored table; another number of buckets is for new runs.
    fresh = spark.newSession()
    spark.sql(f"drop table {BucketedHistory(spark, '', 8)._table(os.path.dirname(found.inputFiles()[0]))[0]}")
    again = incremental.history_bucketed_layout(fresh, tables, str(tmp_path / "eight"), 3)
    assert norm_rows(again.collect()) == norm_rows(found.collect())
    store = BucketedHistory(spark, str(tmp_path / "eight"), 8)
    extract = spark.read.parquet(f"{tables}/customer_extracts.parquet").where("extracted_at = '2024-12-01 02:00:00'")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a history of any size
    run = snapshot(store.read(store.latest()["location"]), classify_extract(extract), RUN4, distinct_input=True)
    paths = ancestors(run._jdf.queryExecution().executedPlan().toString(), "FileScan.*history_")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(paths) >= 3 and not [p for path in paths for p in path if "Exchange" in p]


def test_each_month_replaces_all_marts_in_one_step(spark, tmp_path, monkeypatch):
    tables = tables_of(spark, tmp_path / "tables", EXTRACTS)
    root, names = str(tmp_path / "state"), ["dim_customers", "dim_customers_history", "fct_loans_type1",
                                            "fct_loans_type2", "report_revenue_misattribution"]
    build = marts.type2_facts

    def stop(loans, history):
        if history.where(f"valid_to = '{RUN3}'").count():
            raise RuntimeError("stopped")
        return build(loans, history)

    monkeypatch.setattr(marts, "type2_facts", stop)
    with pytest.raises(RuntimeError):
        incremental.monthly_refresh_cycle(spark, tables, root)
    second = {n: norm_rows(read_published(spark, f"{root}/marts/{n}").collect()) for n in names}
    assert sum(second["dim_customers"].values()) == 6 and sum(second["dim_customers_history"].values()) == 8
    monkeypatch.setattr(marts, "type2_facts", build)
    found = incremental.monthly_refresh_cycle(spark, tables, root)
    assert [tuple(r)[1:] for r in found.where(f"extracted_at = '{RUN3}'").orderBy("risk_tier").collect()] == GOLDEN_REPORT
    assert {str(r[0]) for r in found.select("extracted_at").distinct().collect()} == {RUN1, RUN2, RUN3}
    assert read_published(spark, f"{root}/marts/dim_customers").count() == 5
    assert read_published(spark, f"{root}/loans_current").count() == len(GOLDEN_LOANS)  # chosen once, for all months
    assert norm_rows(incremental.monthly_refresh_cycle(spark, tables, root).collect()) == norm_rows(found.collect())
