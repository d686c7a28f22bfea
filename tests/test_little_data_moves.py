"""What the large jobs exchange, sort and store (all rows are made up for the tests)."""

import re

from historymart.operators.attribution import distinct_history
from historymart.operators.changes import apply_changes
from historymart.operators.reconcile import misattribution_report
from historymart.operators.snapshot import initial_snapshot
from historymart.plans import marts, snapshots
from historymart.plans.incremental import open_archive
from historymart.sources.history_store import read_history, write_history
from historymart.sources.tables import read_published
from historymart.sources.validation import doubtful_keys, quarantined_rows
from tests.builders import EXTRACT1, EXTRACT2, GOLDEN_LOANS, RUN1, cdc_df, customer, extract_df, loans_df, ts
from tests.oracle import norm_rows
from tests.test_plans import plan_text


def history(spark, rows):
    return initial_snapshot(extract_df(spark, rows))


def test_the_report_of_a_build_is_summed_from_its_facts(spark, tmp_path):
    loans, versions = loans_df(spark, GOLDEN_LOANS), history(spark, [*EXTRACT1, customer(1, None, "2024-01-12 09:00:00")])
    built = marts.build_marts_from(spark, versions, loans, str(tmp_path))
    report = marts.report_on_facts(built)["report_revenue_misattribution"]
    assert "customer_id" not in plan_text(report)
    expected = norm_rows(misattribution_report(loans, versions).collect())
    assert norm_rows(report.collect()) == expected
    assert norm_rows(read_published(spark, f"{tmp_path}/marts/report_revenue_misattribution").collect()) == expected


def test_changed_customers_take_one_comparison_of_rows(spark):
    old, new = history(spark, [*EXTRACT1, EXTRACT1[0]]), history(spark, [*EXTRACT2, EXTRACT2[2]])
    changed = snapshots.changed_customers(old, new)
    assert {r[0] for r in changed.collect()} == {1, 2, 4, 6}
    assert plan_text(snapshots.changed_customers(old, new)).count("Exchange hashpartitioning") <= 2


def test_quarantine_looks_only_at_doubtful_customers(spark, tmp_path):
    same = customer(7, "Standard", "2024-01-10 09:00:00")
    rows = extract_df(spark, [*EXTRACT1, customer(1, "Premium", "2024-01-11 09:00:00"), customer(8, "Premium", None),
                              customer(None, "Premium", "2024-01-11 09:00:00"), same, same], RUN1)
    assert {r[0] for r in doubtful_keys(rows).collect()} == {None, 1, 7, 8}
    snapshots.store_quarantine(rows, ts(RUN1), str(tmp_path))
    stored = read_published(spark, f"{tmp_path}/quarantine/2024-02-01T000000").collect()
    assert norm_rows(stored) == norm_rows(quarantined_rows(rows).collect())
    assert {r.customer_id for r in stored} == {None, 1, 8}


def test_the_change_fold_sorts_twice(spark):
    changes = cdc_df(spark, [(1, 1, "update", "2024-02-01 00:00:00", "2024-02-01 00:00:00", "Premium", "2024-02-01 00:00:00")])
    text = plan_text(apply_changes(history(spark, EXTRACT1), changes))
    assert len(re.findall(r"Sort \[customer_id#\d+L? ASC NULLS FIRST, ", text)) == 2


def test_stored_histories_are_packed_tightly(spark, tmp_path):
    versions = distinct_history(history(spark, EXTRACT1))
    whole = read_history(spark, write_history(versions, f"{tmp_path}/whole"))
    archive = open_archive(spark, f"{tmp_path}/archive", versions)
    assert all(".zstd." in name for df in (whole, archive.current()) for name in df.inputFiles())
