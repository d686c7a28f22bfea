"""Laws relating the attribution joins to each other, on the real tables."""

from pyspark.sql import functions as F

from historymart.plans import marts


def test_facts_keep_one_row_per_loan_unless_versions_repeat(spark, tables):
    history = marts.stored_history(spark, tables)
    loans = marts.loans_current(spark, tables)
    n = loans.count()
    f1 = marts.type1_facts(loans, history)
    f2 = marts.type2_facts(loans, history)
    multi_open = history.where("valid_to is null").groupBy("customer_id").count() \
        .where("count > 1").select("customer_id")
    extra1 = loans.join(multi_open, "customer_id", "left_semi").count()
    assert f1.count() >= n and (f1.count() == n) == (extra1 == 0)
    assert f2.select("loan_id").distinct().count() == n
    dup2 = f2.groupBy("loan_id").count().where("count > 1").count()
    assert f2.count() - n >= dup2


def test_version_key_join_returns_the_tier_at_origination(spark, tables):
    history = marts.stored_history(spark, tables)
    f2 = marts.type2_facts(marts.loans_current(spark, tables), history)
    unique_keys = history.groupBy("version_key").count().where("count = 1").select("version_key")
    keyed = f2.where(F.col("customer_snapshot_key").isNotNull()) \
        .join(unique_keys.withColumnRenamed("version_key", "customer_snapshot_key"),
              "customer_snapshot_key", "left_semi")
    via_key = keyed.join(history.select(F.col("version_key").alias("customer_snapshot_key"),
                                        F.col("risk_tier").alias("tier_by_key")),
                         "customer_snapshot_key")
    assert via_key.count() == keyed.count()
    assert via_key.where(~F.col("tier_by_key").eqNullSafe(
        F.col("risk_tier_at_origination"))).count() == 0


def test_report_misses_exactly_the_unplaced_principal(spark, tables):
    history = marts.stored_history(spark, tables)
    loans = marts.loans_current(spark, tables)
    f1 = marts.type1_facts(loans, history)
    f2 = marts.type2_facts(loans, history)
    report = marts.report(spark, tables)
    total_diff = report.agg(F.sum("misattribution_amount")).first()[0]
    placed = f2.where(F.col("risk_tier_at_origination").isNotNull()) \
        .agg(F.sum("principal_amount")).first()[0]
    all_t1 = f1.agg(F.sum("principal_amount")).first()[0]
    assert total_diff == placed - all_t1
