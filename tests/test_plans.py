"""Physical plan properties of the core jobs."""

import pytest

from historymart.operators.reconcile import misattribution_report
from historymart.plans import history_reports, marts

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_in_time_join_is_keyed_and_pruned(spark, small_tables):
    df = marts.type2_facts(marts.loans_current(spark, small_tables),
                           marts.stored_history(spark, small_tables))
    text = plan_text(df)
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text
    assert "NestedLoop" not in text


def test_report_reads_only_needed_columns(spark, small_tables):
    df = misattribution_report(
        marts.loans_current(spark, small_tables, marts.SUMMARY_COLUMNS),
        marts.stored_history(spark, small_tables))
    text = plan_text(df)
    loan_scans = [line for line in text.splitlines() if "loans.parquet" in line]
    assert loan_scans and all("loan_type" not in s and "status" not in s for s in loan_scans)


def test_filters_reach_the_scan(spark, small_tables):
    df = history_reports.soft_deleted_current(spark, small_tables)
    text = plan_text(df)
    assert "PushedFilters: [IsNull(valid_to), IsNotNull(is_deleted), EqualTo(is_deleted,true)]" in text \
        or ("IsNull(valid_to)" in text and "EqualTo(is_deleted,true)" in text)
