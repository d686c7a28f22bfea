"""Each check passes on clean input and fails on bad input (values made up for the tests)."""

import datetime as dt

from historymart.operators.quality import (
    check_accepted_values,
    check_freshness,
    check_not_null,
    check_unique,
    failing_rows,
    grade_rules,
)
from historymart.plans.marts import stage_customers


def values(spark, vals):
    return spark.createDataFrame([(v,) for v in vals], "v int")


def test_unique(spark):
    out = check_unique(values(spark, [1, 1, 2, None, None]), "v").collect()
    assert [(r.v, r.occurrences) for r in out] == [(1, 2)]
    assert check_unique(values(spark, [1, 2, None]), "v").count() == 0


def test_not_null(spark):
    assert check_not_null(values(spark, [1, 1, 2, None, None]), "v").count() == 2
    assert check_not_null(values(spark, [1, 2]), "v").count() == 0


def test_accepted_values_exact_text(spark):
    df = spark.createDataFrame([("Standard",), ("standard",), (None,), ("Standard ",)], "t string")
    out = {r.value: r.rows for r in check_accepted_values(df, "t", ["Standard"]).collect()}
    assert out == {"standard": 1, "Standard ": 1}


def test_freshness_grades(spark):
    as_of = dt.datetime(2024, 12, 2, 12, 0)
    def grade(age_seconds):
        df = spark.createDataFrame([(as_of - dt.timedelta(seconds=age_seconds),)],
                                   "loaded timestamp_ntz")
        return check_freshness(df, "loaded", warn_after=dt.timedelta(hours=24),
                               error_after=dt.timedelta(hours=48), as_of=as_of).first().status
    assert [grade(s) for s in (86400, 86401, 172800, 172801)] == ["pass", "warn", "warn", "error"]
    empty = spark.createDataFrame([], "loaded timestamp_ntz")
    row = check_freshness(empty, "loaded", warn_after=dt.timedelta(hours=24),
                          error_after=dt.timedelta(hours=48), as_of=as_of).first()
    assert row.status == "error" and row.max_loaded_at is None and row.age_seconds is None


def test_rule_table_reports_failures(spark):
    df = spark.createDataFrame([(1, "Standard"), (1, "bad"), (None, None)], "k int, t string")
    rules = [
        {"rule_id": 1, "model": "m", "column_name": "k", "check_name": "unique"},
        {"rule_id": 2, "model": "m", "column_name": "k", "check_name": "not_null"},
        {"rule_id": 3, "model": "m", "column_name": "t", "check_name": "accepted_values",
         "accepted_values": ["Standard"]},
        {"rule_id": 4, "model": "m", "column_name": "t", "check_name": "not_null"},
    ]
    loads = spark.createDataFrame([(dt.datetime(2024, 12, 1),)], "loaded timestamp_ntz")
    rules += [{"rule_id": i, "model": "loads", "column_name": "loaded", "check_name": "freshness",
               "warn_after_hours": warn, "error_after_hours": error}
              for i, warn, error in ((5, 24, 48), (6, 24, 30), (7, 48, 72))]
    failing = failing_rows({"m": df, "loads": loads}, rules, "2024-12-02 12:00:00")
    got = [(r.rule_id, r.failures, r.status) for r in grade_rules(rules, failing).collect()]
    assert got == [(1, 1, "fail"), (2, 1, "fail"), (3, 1, "fail"), (4, 1, "fail"),
                   (5, 1, "warn"), (6, 1, "error"), (7, 0, "pass")]
    assert {r.rows for r in failing.where("rule_id = 1").collect()} == {2}


def test_staging_drops_true_and_null_flags(spark, tmp_path):
    from tests.builders import customer, extract_df
    rows = [customer(1, "Standard", "2024-01-01 00:00:00", deleted=False),
            customer(2, "Standard", "2024-01-01 00:00:00", deleted=True),
            customer(3, "Standard", "2024-01-01 00:00:00", deleted=None)]
    extract_df(spark, rows, run="2024-02-01 00:00:00").write.parquet(
        str(tmp_path / "customer_extracts.parquet"))
    out = stage_customers(spark, str(tmp_path))
    assert [r.customer_id for r in out.collect()] == [1]
    assert spark.table("stg_customers").count() == 1
