import pytest
from pyspark.sql import functions as F

from historymart.operators.attribution import distinct_history
from historymart.operators.reconcile import misattribution_report
from historymart.plans import marts, snapshots
from historymart.plans.refresh import refresh
from historymart.sources.history_store import HistoryStore
from historymart.sources.tables import read_table
from tests.oracle import norm_rows

CASES = [
    (snapshots.snapshot_run, "history_after_first_extract"),
    (snapshots.scd2_timestamp, "history_after_first_extract_keeping_missing_keys"),
    (snapshots.scd2_check, "history_after_first_extract_by_tier_check"),
    (snapshots.scd2_hard_delete, "versions_closed_by_first_extract"),
    (snapshots.scd2_initial, "initial_versions_from_first_extract"),
    (snapshots.scd2_version_key, "recomputed_version_keys"),
    (snapshots.source_load_customers, "valid_extract_rows"),
    (snapshots.extract_validation, "quarantined_extract_rows"),
    (snapshots.source_load_loans, "current_loans"),
    (snapshots.extract_diff, "changes_between_consecutive_extracts"),
]


def test_replay_resumes_after_a_stop(spark, small_tables, tmp_path):
    history = read_table(spark, small_tables, "customer_history")
    extracts = read_table(spark, small_tables, "customer_extracts")
    full = snapshots.replay_extracts(spark, history, extracts, str(tmp_path / "full"))
    runs = sorted(r[0] for r in extracts.select("extracted_at").distinct().collect())
    # A stop after three runs: the first three extracts only, then a restart on all six.
    part = str(tmp_path / "part")
    snapshots.replay_extracts(spark, history, extracts.where(F.col("extracted_at") <= runs[2]), part)
    assert len(HistoryStore(spark, part).completed()) == 3
    resumed = snapshots.replay_extracts(spark, history, extracts, part)
    assert len(HistoryStore(spark, part).completed()) == 6
    assert norm_rows(resumed.collect()) == norm_rows(full.collect())
    again = snapshots.replay_extracts(spark, resumed, extracts.where(F.col("extracted_at") == runs[-1]),
                                      str(tmp_path / "again"))
    assert norm_rows(again.collect()) == norm_rows(resumed.collect())


def test_replay_laws(spark, small_tables, tmp_path):
    history = distinct_history(read_table(spark, small_tables, "customer_history"))
    extracts = read_table(spark, small_tables, "customer_extracts")
    out = snapshots.replay_extracts(spark, history, extracts, str(tmp_path / "laws"))
    stored_multi_open = {r[0] for r in history.where("valid_to is null").groupBy("customer_id")
                         .count().where("count > 1").collect()}
    multi_open = {r[0] for r in out.where("valid_to is null").groupBy("customer_id")
                  .count().where("count > 1").collect()}
    assert multi_open <= stored_multi_open
    closed_before = norm_rows(history.where("valid_to is not null").collect())
    after = norm_rows(out.collect())
    assert not (closed_before - after)


def test_incremental_fact_refresh_equals_rebuild(spark, small_tables):
    merged = snapshots.fct_type2_upsert(spark, small_tables)
    new_history = snapshots.replayed_history(spark, small_tables, job="check_replay")
    rebuilt = marts.type2_facts(marts.loans_current(spark, small_tables),
                                distinct_history(new_history))
    assert norm_rows(merged.collect()) == norm_rows(rebuilt.select(*merged.columns).collect())


def test_refresh_report_is_the_report_on_the_replayed_history(spark, small_tables, tmp_path):
    built = refresh(spark, small_tables, str(tmp_path / "refresh"))
    history = HistoryStore(spark, str(tmp_path / "refresh" / "history")).latest()["location"]
    expected = misattribution_report(marts.loans_current(spark, small_tables),
                                     distinct_history(spark.read.parquet(history)))
    got = built["report_revenue_misattribution"].orderBy("risk_tier")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]
    assert built["dq_results"].count() == 20


def test_quarantined_rows_carry_reasons(spark, tables):
    from historymart.sources.validation import quarantined_rows
    rows = quarantined_rows(read_table(spark, tables, "customer_extracts"))
    reasons = {r for rs in rows.select("reasons").collect() for r in rs[0]}
    assert reasons <= {"null_key", "null_updated_at", "conflicting"} and reasons
    assert rows.where("customer_id is null").count() > 0


def test_clustered_write_gives_disjoint_key_ranges(spark, tables):
    from historymart.plans.history_reports import clustered_history_write
    out = clustered_history_write(spark, tables)
    ranges = sorted(tuple(r[1:]) for r in out.groupBy(F.input_file_name()).agg(
        F.min("customer_id"), F.max("customer_id")).collect())
    assert len(ranges) > 1
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 < lo2
    probe = ranges[len(ranges) // 2][0]
    hit = out.where(F.col("customer_id") == probe).select(F.input_file_name()).distinct().count()
    assert hit == 1
