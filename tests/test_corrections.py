"""Concurrent and withdrawn snapshot runs, the tier review, and loan timelines.

All customers and loans are made up for the tests."""

import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from historymart.operators.timeline import value_timeline
from historymart.plans import incremental, marts, shared_runs, snapshots, tier_review, withdrawal
from historymart.plans.reference_sql import load_sql
from historymart.sources.history_archive import HistoryArchive
from historymart.sources.history_store import run_values
from historymart.sources.logs import add_entry
from historymart.sources.schemas import HISTORY_COLUMNS
from historymart.sources.tables import read_published, read_table
from historymart.sources.validation import valid_extract_rows
from tests.builders import (
    GOLDEN_HISTORY, GOLDEN_LOANS, RUN1, RUN2, RUN3, customer, history_df, interval_set, ts)
from tests.oracle import assert_same, norm_rows
from tests.test_restatement import version
from tests.test_stored_layouts import BACK, EXTRACTS, RUN4, tables_of


def test_runs_started_together_take_effect_once_and_in_order(spark, tmp_path):
    tables, root = tables_of(spark, tmp_path / "tables", EXTRACTS), str(tmp_path / "state")
    found = shared_runs.concurrent_snapshot_runs(spark, tables, root)
    expected = {(RUN1, 5, 0, 0, 5), (RUN2, 3, 2, 0, 6), (RUN3, 1, 1, 1, 5)}
    assert {(str(r[0]), *r[1:]) for r in found.collect()} == expected
    assert interval_set(HistoryArchive(spark, root).both_parts()) == GOLDEN_HISTORY
    again = shared_runs.concurrent_snapshot_runs(spark, tables, root)
    assert {(str(r[0]), *r[1:]) for r in again.collect()} == expected


def test_a_run_that_died_or_came_late_changes_nothing(spark, tmp_path, monkeypatch):
    tables, root = tables_of(spark, tmp_path / "tables", EXTRACTS), str(tmp_path / "state")
    extracts = read_table(spark, tables, "customer_extracts")
    runs = run_values(extracts, "extracted_at")
    archive = incremental.open_archive(spark, root, read_table(spark, tables, "customer_history"))
    with monkeypatch.context() as broken:
        broken.setattr(HistoryArchive, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            shared_runs.take_part(archive, extracts, runs[0], runs)
    assert archive.both_parts().count() == 0
    add_entry(spark, f"{root}/_claims", run_ts=F.lit(RUN2), job=F.lit("dead"), claimed_at=F.lit(time.time() - 50))
    shared_runs.take_part(archive, extracts, runs[2], runs, lease=1, wait=0.1)
    assert interval_set(archive.both_parts()) == GOLDEN_HISTORY
    # A job that made the second run, too, and ends only now.
    late = incremental.run_on_archive(archive.before(runs[1]), runs[1], snapshots.extract_at(extracts, runs[1]))
    archive.add(runs[1], late)
    assert interval_set(archive.both_parts()) == GOLDEN_HISTORY


def test_a_withdrawn_run_leaves_no_trace_in_the_new_history(spark, tmp_path):
    few = tables_of(spark, tmp_path / "three", EXTRACTS)
    tables = tables_of(spark, tmp_path / "four", [*EXTRACTS, (BACK, RUN4)])
    root = str(tmp_path / "state")
    incremental.history_closed_archive(spark, few, root)
    archive, extracts = HistoryArchive(spark, root), read_table(spark, few, "customer_extracts")
    corrected = withdrawal.withdraw(archive, extracts, ts(RUN2))
    others = snapshots.replay_extracts(spark, read_table(spark, few, "customer_history"),
                                       extracts.where(F.col("extracted_at") != F.lit(RUN2).cast("timestamp_ntz")), f"{root}/plain")
    new = norm_rows(corrected.both_parts().select(*HISTORY_COLUMNS).collect())
    assert new == norm_rows(others.collect()) and interval_set(archive.both_parts()) == GOLDEN_HISTORY
    old = norm_rows(archive.both_parts().select(*HISTORY_COLUMNS).collect())
    expected = {(*r, "removed") for r in old - new} | {(*r, "added") for r in new - old}
    assert expected and set(norm_rows(withdrawal.changes_between(archive, corrected).collect())) == expected
    # Later runs go on from the corrected history, also when the last run is the one withdrawn.
    withdrawal.withdraw(HistoryArchive(spark, root), extracts, ts(RUN3))
    incremental.history_closed_archive(spark, tables, root)
    assert [r["run_ts"] or "" for r in HistoryArchive(spark, root).completed()] == ["", RUN1, RUN4]


def test_a_withdrawal_changes_the_history_as_a_replay_without_it_would(spark, data_root):
    folder = f"{data_root}/odd"
    extracts, history = read_table(spark, folder, "customer_extracts"), read_table(spark, folder, "customer_history")
    faulty = run_values(extracts, "extracted_at")[2]
    kept = extracts.where(F.col("extracted_at") != F.lit(str(faulty)).cast("timestamp_ntz"))
    old = set(norm_rows(snapshots.snapshot_replay(spark, folder).collect()))
    new = set(norm_rows(snapshots.replay_extracts(spark, history, kept, snapshots.job_dir(spark, "without")).collect()))
    found = norm_rows(withdrawal.snapshot_run_withdrawal(spark, folder).collect())
    assert found == dict.fromkeys({(*r, "removed") for r in old - new} | {(*r, "added") for r in new - old}, 1)


def test_a_review_reaches_source_history_and_marts(spark, tmp_path):
    tables = tables_of(spark, tmp_path / "tables", EXTRACTS)
    root = str(tmp_path / "state")
    before = marts.type2_facts(marts.loans_current(spark, tables), snapshots.snapshot_replay(spark, tables))
    found = tier_review.tier_review_cycle(spark, tables, root, at="2027-03-15 00:00:00")
    # Three years before is 2024-03-15, so all but customer 3, who is gone, have repaid long enough; 5 is at the top.
    assert {tuple(r) for r in found.collect()} == {
        (1, "Standard", "Premium", 4, Decimal("1500.00")), (2, "Standard", "Premium", 1, Decimal("1600.00")),
        (4, "High-Risk", "Standard", 1, Decimal("12800.00")), (6, "Standard", "Premium", 1, Decimal("51200.00"))}
    open_now = {(c, t) for c, t, _, end in interval_set(HistoryArchive(spark, f"{root}/history").both_parts()) if end is None}
    assert open_now == {(1, "Premium"), (2, "Premium"), (4, "Standard"), (5, "Premium"), (6, "Premium")}
    assert read_published(spark, f"{root}/loans_current").count() == len(GOLDEN_LOANS)  # chosen once, for review and marts
    after = read_published(spark, f"{root}/marts/fct_loans_type2").select("loan_id", "risk_tier_at_origination")
    assert norm_rows(after.collect()) == norm_rows(before.select("loan_id", "risk_tier_at_origination").collect())


def test_review_equals_its_sql(spark, small_tables):
    extracts = read_table(spark, small_tables, "customer_extracts")
    latest = snapshots.extract_at(extracts, run_values(extracts, "extracted_at")[-1])
    found = tier_review.review(valid_extract_rows(latest), marts.loans_current(spark, small_tables), tier_review.REVIEW_AT)
    assert_same(found, small_tables, load_sql("customers_due_for_a_better_tier"))


def test_the_latest_version_in_force_counts(spark):
    rows = [version(1, "Standard", "2024-01-01 00:00:00"), version(1, "Premium", "2024-02-01 00:00:00", "2024-03-01 00:00:00"),
            version(1, "High-Risk", "2024-02-15 00:00:00", "2024-02-20 00:00:00"),
            version(1, "Gold", "2024-05-01 00:00:00", "2024-05-01 00:00:00"),
            version(2, "Premium", "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
            version(2, "Premium", "2024-02-01 00:00:00", "2024-03-01 00:00:00")]
    found = value_timeline(history_df(spark, rows), "customer_id", "risk_tier", HISTORY_COLUMNS)
    assert {(r.customer_id, r.start and f"{r.start:%m-%d}", r.end and f"{r.end:%m-%d}", r.risk_tier) for r in found.collect()} == {
        (1, None, "01-01", None), (1, "01-01", "02-01", "Standard"), (1, "02-01", "02-15", "Premium"),
        (1, "02-15", "02-20", "High-Risk"), (1, "02-20", "03-01", "Premium"), (1, "03-01", None, "Standard"),
        (2, None, "01-01", None), (2, "01-01", "03-01", "Premium"), (2, "03-01", None, None)}
