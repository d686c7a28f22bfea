import pytest

from historymart.plans import changes
from historymart.plans.reference_sql import load_sql
from tests.oracle import assert_same, duck_rows
from tests.test_changes import sequential

CASES = [
    (changes.cdc_dedupe, "first_delivery_per_change"),
    (changes.cdc_upsert_current, "customer_replica_after_feed"),
    (changes.lost_intermediate_changes, "changes_overwritten_between_runs"),
    (changes.late_change_report, "feed_delivery_health_by_day"),
    (changes.extract_vs_cdc_reconcile, "extract_against_feed_state"),
    (changes.gdpr_history_purge, "history_without_erased_customers"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, load_sql(sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_from_cdc_equals_sequential_fold(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, history = duck_rows(tables, "SELECT DISTINCT * FROM customer_history")
    _, feed = duck_rows(tables, load_sql("first_delivery_per_change"))
    expected = sequential(history, feed)
    got = sorted(tuple(r) for r in changes.history_from_cdc(spark, tables).collect())
    assert got == expected
