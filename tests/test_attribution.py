from decimal import Decimal

from pyspark.sql import functions as F

from historymart.operators.attribution import join_point_in_time
import pytest

from historymart.operators.reconcile import compare_summaries, misattribution_report, summarize
from historymart.plans.marts import TYPE2_ATTRS, build_marts_from, type1_facts, type2_facts
from tests.builders import GOLDEN_LOANS, GOLDEN_REPORT, loans_df
from tests.test_snapshot import run_all


def golden(spark):
    history, _ = run_all(spark)
    return history, loans_df(spark, GOLDEN_LOANS)


def test_type1_and_type2_attribution(spark):
    history, loans = golden(spark)
    t1 = {r.loan_id: r.risk_tier_current for r in type1_facts(loans, history).collect()}
    t2 = {r.loan_id: r.risk_tier_at_origination for r in type2_facts(loans, history).collect()}
    assert t1 == {101: "Standard", 102: "Standard", 103: "Standard", 104: "Standard",
                  105: "Standard", 106: None, 107: None, 108: "Standard", 109: "Premium",
                  110: "Standard", 111: None}
    assert t2 == {101: None, 102: "High-Risk", 103: "High-Risk", 104: "Standard",
                  105: "Standard", 106: "Premium", 107: None, 108: "Standard",
                  109: "Premium", 110: "Standard", 111: None}


def test_golden_report(spark):
    history, loans = golden(spark)
    rows = [tuple(r) for r in misattribution_report(loans, history).collect()]
    assert rows == GOLDEN_REPORT
    assert sum(r[3] for r in rows) == Decimal("-6500.25")


def test_report_from_stored_facts_matches(spark, tmp_path):
    history, loans = golden(spark)
    marts = build_marts_from(spark, history, loans, str(tmp_path))
    rows = [tuple(r) for r in marts["report_revenue_misattribution"].orderBy("risk_tier").collect()]
    assert rows == GOLDEN_REPORT
    assert marts["fct_loans_type2"].count() == len(GOLDEN_LOANS)


def row_level_report(f1, f2):
    """The report summed from row-level facts, as a plain reading of its definition."""
    t1 = summarize(f1, by=[F.col("risk_tier_current").alias("risk_tier")],
                   amount="principal_amount", total_name="total_principal_type1",
                   count_name="loan_count_type1")
    t2 = summarize(f2.where(F.col("risk_tier_at_origination").isNotNull()),
                   by=[F.col("risk_tier_at_origination").alias("risk_tier")],
                   amount="principal_amount", total_name="total_principal_type2",
                   count_name="loan_count_type2")
    return compare_summaries(t1, t2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_row_level_facts_on_real_tables(spark, data_root, folder):
    from historymart.plans.marts import loans_current, stored_history
    tables = f"{data_root}/{folder}"
    history = stored_history(spark, tables)
    loans = loans_current(spark, tables)
    marts_dir = f"{spark.conf.get('spark.historymart.work.dir')}/report-check-{folder}"
    built = build_marts_from(spark, history, loans, marts_dir)
    slow = row_level_report(built["fct_loans_type1"], built["fct_loans_type2"]).collect()
    fast = built["report_revenue_misattribution"].orderBy("risk_tier").collect()
    assert [tuple(r) for r in fast] == [tuple(r) for r in slow]


@pytest.fixture()
def low_thresholds(spark):
    """Settings under which a few thousand rows of one key count as a skewed partition."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_loans_of_one_borrower_are_split_over_tasks(spark, low_thresholds):
    from historymart.operators.attribution import distinct_history
    from historymart.plans.checks import invalid_loans
    from historymart.plans.marts import type1_facts, type2_facts
    history = golden(spark)[0]
    loans = spark.range(0, 40_000, 1, 8).selectExpr(
        "id as loan_id", "if(id % 2 = 0, 1, id) as customer_id", "string(uuid()) as loan_type",
        "cast(100 as decimal(14,2)) as principal_amount", "date'2024-02-01' as origination_date",
        "'active' as status", "timestamp_ntz'2024-02-02 00:00:00' as synced_at")
    history = distinct_history(history)
    for joined in (type1_facts(loans, history), type2_facts(loans, history),
                   invalid_loans(loans, history)):
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
