"""Data-check jobs on the lending sources and marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.operators.quality import (
    check_accepted_values,
    check_freshness,
    check_not_null,
    check_unique,
    failing_rows,
    grade_rules,
)
from historymart.plans import marts
from historymart.session import job_dir
from historymart.sources.schemas import LOAN_STATUSES, LOAN_TYPES, RISK_TIERS
from historymart.sources.tables import publish, read_table

# The instant the checks are graded at.
CHECKS_AS_OF = "2024-12-02 12:00:00"


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys occurring on two or more stored history rows (repeats included)."""
    return check_unique(read_table(spark, tables_dir, "customer_history"), "version_key")


def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows with no risk tier (an empty or blank text is not NULL)."""
    return check_not_null(read_table(spark, tables_dir, "customer_extracts"),
                          "risk_tier").select("extracted_at", "customer_id")


def dq_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk tier texts in the extracts other than exactly Standard, Premium, High-Risk."""
    return check_accepted_values(read_table(spark, tables_dir, "customer_extracts"),
                                 "risk_tier", RISK_TIERS)


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the newest customer load: warn after 24 h, error after 48 h."""
    return check_freshness(read_table(spark, tables_dir, "customer_extracts"), "synced_at",
                           warn_after=dt.timedelta(hours=24), error_after=dt.timedelta(hours=48),
                           as_of=CHECKS_AS_OF)


def suite_on(spark: SparkSession, marts_tables: dict[str, DataFrame],
             extracts: DataFrame, rules: DataFrame, root: str) -> DataFrame:
    """Run every declared rule on built marts and the customer source; store the failing
    rows per rule and the results below ``root``; return the stored results."""
    tables = dict(marts_tables)
    tables["customer_extracts"] = extracts
    rule_list = [r.asDict() for r in rules.orderBy("rule_id").collect()]
    failing = publish(failing_rows(tables, rule_list, CHECKS_AS_OF), f"{root}/dq_failures", ["rule_id"])
    return publish(grade_rules(rule_list, failing), f"{root}/dq_results").orderBy("rule_id")


def dq_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the marts, then run every rule of quality_rules; one result row per rule."""
    root = job_dir(spark, "dq_suite")
    built = marts.build_marts_from(spark, marts.stored_history(spark, tables_dir),
                                   marts.loans_current(spark, tables_dir), root)
    return suite_on(spark, built, read_table(spark, tables_dir, "customer_extracts"),
                    read_table(spark, tables_dir, "quality_rules"), root)


def invalid_loans(loans: DataFrame, known_customers: DataFrame) -> DataFrame:
    """(loan_id, reason) for every domain rule a loan breaks; exact text comparisons."""
    # Dealt anew after the distinct, so that the join shuffles both sides and can be split.
    known = known_customers.select(F.col("customer_id").alias("_known")).distinct().hint("rebalance")
    j = loans.join(known, F.col("customer_id") == F.col("_known"), "left")
    cid, amount = F.col("customer_id"), F.col("principal_amount")
    reasons = F.array(
        F.when(cid.isNull(), F.lit("null_customer")),
        F.when(cid.isNotNull() & F.col("_known").isNull(), F.lit("unknown_customer")),
        F.when(amount.isNull(), F.lit("null_principal")),
        F.when(amount <= 0, F.lit("non_positive_principal")),
        F.when(F.col("origination_date").isNull(), F.lit("null_origination_date")),
        F.when(F.col("loan_type").isNull() | ~F.col("loan_type").isin(LOAN_TYPES),
               F.lit("bad_loan_type")),
        F.when(F.col("status").isNull() | ~F.col("status").isin(LOAN_STATUSES),
               F.lit("bad_status")),
    )
    return j.select("loan_id", F.explode(F.array_compact(reasons)).alias("reason"))


def loan_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current loans breaking basic domain rules, one row per (loan, reason); the failing
    loans are also written to a quarantine table."""
    known = (read_table(spark, tables_dir, "customer_history").select("customer_id")
             .unionByName(read_table(spark, tables_dir, "customer_extracts").select("customer_id"))
             .unionByName(read_table(spark, tables_dir, "customer_cdc").select("customer_id"))
             .where(F.col("customer_id").isNotNull()))
    bad = invalid_loans(marts.loans_current(spark, tables_dir), known)
    path = f"{job_dir(spark, 'loan_validation')}/loan_quarantine"
    bad.write.parquet(path)
    return spark.read.parquet(path)
