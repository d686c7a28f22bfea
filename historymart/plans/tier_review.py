"""The periodic review of risk tiers, from the loans to the customer source, history and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.functions.columns import ts_literal, trim_whitespace
from historymart.operators.keyed import apply_updates
from historymart.operators.reconcile import AMOUNT_TYPE
from historymart.plans import marts
from historymart.plans.incremental import apply_missing, open_archive, refresh_month
from historymart.session import job_dir
from historymart.sources.schemas import CUSTOMER_COLUMNS
from historymart.sources.tables import publish, read_table
from historymart.sources.validation import valid_extract_rows

KEY = "customer_id"
REVIEW_AT = "2025-07-01 02:00:00"
# Tier before and after, and the months of repayment that it takes.
STEPS = [("High-Risk", "Standard", 18), ("Standard", "Premium", 36)]


def review(customers: DataFrame, loans: DataFrame, at: str) -> DataFrame:
    """Customers who rise by one tier at the review of ``at``, with their loans and principal.

    A customer repays since the first dated loan, but not at all while any loan is in default."""
    in_default = F.coalesce(F.lower(trim_whitespace("status")) == "defaulted", F.lit(False))
    held = loans.groupBy(KEY).agg(
        F.min("origination_date").alias("since"), F.max(in_default).alias("in_default"), F.count("*").alias("loans"),
        F.coalesce(F.sum("principal_amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("principal"))
    after = F.lit(None).cast("string")
    for tier, next_tier, months in STEPS:
        long_enough = F.col("since") <= F.add_months(F.to_date(ts_literal(at)), -months)
        after = F.when((F.col("risk_tier") == tier) & long_enough, F.lit(next_tier)).otherwise(after)
    return (customers.select(KEY, "risk_tier").join(held.where("not in_default"), KEY)
            .select(KEY, F.col("risk_tier").alias("tier_before"), after.alias("tier_after"), "loans", "principal")
            .where("tier_after is not null"))


def tier_review_cycle(spark: SparkSession, tables_dir: str, root: str | None = None, at: str = REVIEW_AT) -> DataFrame:
    """Review all customers, store the reviewed customer source, fold it into the history, build
    the marts from it, and return the customers whose loans current-tier reports relabel."""
    root = root or job_dir(spark, "tier_review_cycle")
    extracts = read_table(spark, tables_dir, "customer_extracts")
    loans = publish(marts.loans_current(spark, tables_dir), f"{root}/loans_current")
    archive = open_archive(spark, f"{root}/history", read_table(spark, tables_dir, "customer_history"))
    apply_missing(archive, extracts)
    latest = extracts.where(F.col("extracted_at") == extracts.select(F.max("extracted_at")).scalar()).select(*CUSTOMER_COLUMNS)
    changed = publish(review(valid_extract_rows(latest), loans, at), f"{root}/reviewed")
    source = apply_updates(latest, changed.select(KEY, F.col("tier_after").alias("risk_tier")), key=KEY, run_ts=at)
    apply_missing(archive, publish(source.withColumn("extracted_at", ts_literal(at)), f"{root}/customer_extracts"))
    refresh_month(spark, archive, loans, root)
    return changed
