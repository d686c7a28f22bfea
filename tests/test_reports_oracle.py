import pytest

from historymart.plans import checks, history_reports as hr
from historymart.plans.reference_sql import load_sql
from tests.oracle import assert_same

CASES = [
    (hr.history_audit, "customer_versions_numbered"),
    (hr.history_integrity_check, "history_integrity_violations"),
    (hr.history_compaction, "compacted_customer_versions"),
    (hr.tier_change_log, "risk_tier_changes"),
    (hr.tier_transition_matrix, "yearly_tier_transitions"),
    (hr.dim_as_of, "customer_dimension_at_2024_01_01"),
    (hr.tier_tenure, "seconds_per_customer_tier"),
    (hr.monthly_tier_panel, "month_end_tiers_2022_2024"),
    (hr.customers_changed_between, "tier_changed_2024_01_01_to_05_31"),
    (hr.soft_deleted_current, "soft_deleted_open_versions"),
    (hr.clustered_history_write, "distinct_customer_history"),
    (checks.dq_unique, "repeated_version_keys"),
    (checks.dq_not_null, "extract_rows_without_tier"),
    (checks.dq_accepted_values, "unexpected_tier_texts"),
    (checks.source_freshness, "customer_source_freshness"),
    (checks.loan_validation, "loan_rule_breaks"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, load_sql(sql))


@pytest.mark.parametrize("job,sql", CASES[:11], ids=[c[0].__name__ for c in CASES[:11]])
def test_odd_tables(spark, data_root, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    odd = data_root + "/odd"
    assert_same(job(spark, odd), odd, load_sql(sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_suite_matches_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(checks.dq_suite(spark, tables), tables, load_sql("declared_check_results"))
