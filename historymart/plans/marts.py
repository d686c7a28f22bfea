"""The lending marts: staging views, customer dimensions, loan facts and the report.

Every public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
lending tables as ``<name>.parquet``, and returns a DataFrame. Functions whose job is to
store a mart write it below the session's shared folder (see ``historymart.session``)
and return the stored rows read back.

Loans are always the *current* loans: per loan_id the delivery with the greatest
synced_at. The history is always taken as its distinct rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.operators.attribution import (
    distinct_history,
    join_current,
    join_point_in_time,
    join_version,
    open_versions,
)
from historymart.operators.reconcile import (
    attribution_summaries,
    compare_summaries,
    misattribution_report as reconcile_report,
    resolved,
    summarize,
)
from historymart.session import job_dir
from historymart.sources.schemas import CUSTOMER_COLUMNS, LOAN_COLUMNS
from historymart.sources.tables import publish, publish_tables, publish_view, read_table
from historymart.sources.validation import current_loans

FACT_COLUMNS = ["loan_id", "customer_id", "loan_type", "principal_amount",
                "origination_date", "status"]
TYPE1_ATTRS = {"risk_tier_current": "risk_tier", "full_name": "full_name"}
TYPE2_ATTRS = {"customer_snapshot_key": "version_key", "risk_tier_at_origination": "risk_tier",
               "full_name": "full_name", "valid_from": "valid_from", "valid_to": "valid_to"}
DIM_CURRENT_COLUMNS = ["customer_id", "full_name", "email", "city", "risk_tier",
                       "member_since", "updated_at", "valid_from"]
DIM_HISTORY_COLUMNS = ["customer_snapshot_key", "customer_id", "full_name", "email", "city",
                       "risk_tier", "member_since", "updated_at", "valid_from", "valid_to"]


# ---------------------------------------------------------------- inputs

def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the stored customer history."""
    return distinct_history(read_table(spark, tables_dir, "customer_history"))


def loans_current(spark: SparkSession, tables_dir: str,
                  columns: list[str] | None = None) -> DataFrame:
    """Current loans (all seven columns, or ``columns``)."""
    return current_loans(read_table(spark, tables_dir, "loans"), columns or LOAN_COLUMNS)


SUMMARY_COLUMNS = ["customer_id", "principal_amount", "origination_date"]


# ---------------------------------------------------------------- staging

def stage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest extract without soft-deleted rows (a NULL flag is dropped too); published as
    the ``stg_customers`` view, nothing stored."""
    ext = read_table(spark, tables_dir, "customer_extracts")
    newest = ext.select(F.max("extracted_at")).scalar()
    staged = (ext.where(F.col("extracted_at") == newest)
              .where(F.col("is_deleted") == F.lit(False))
              .select(*CUSTOMER_COLUMNS))
    return publish_view(staged, "stg_customers")


def stage_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw loan rows, seven columns, published as the ``stg_loans`` view."""
    return publish_view(read_table(spark, tables_dir, "loans").select(*LOAN_COLUMNS),
                        "stg_loans")


# ---------------------------------------------------------------- dimensions and facts

def current_dimension(history: DataFrame) -> DataFrame:
    return open_versions(history).select(*DIM_CURRENT_COLUMNS)


def history_dimension(history: DataFrame) -> DataFrame:
    return history.select(F.col("version_key").alias("customer_snapshot_key"),
                          *DIM_HISTORY_COLUMNS[1:])


def type1_facts(loans: DataFrame, history: DataFrame) -> DataFrame:
    return join_current(loans.select(*FACT_COLUMNS), open_versions(history),
                        key="customer_id", attrs=TYPE1_ATTRS)


def type2_facts(loans: DataFrame, history: DataFrame,
                backfill_first: bool = False) -> DataFrame:
    return join_point_in_time(loans.select(*FACT_COLUMNS), history, key="customer_id",
                              event_date="origination_date", attrs=TYPE2_ATTRS,
                              backfill_first=backfill_first)


def _stored(spark: SparkSession, df: DataFrame, job: str, name: str,
            layer: str = "marts") -> DataFrame:
    return publish(df, f"{job_dir(spark, job)}/{layer}/{name}")


def dim_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer dimension (open versions), stored as ``dim_customers``."""
    dim = current_dimension(stored_history(spark, tables_dir))
    return _stored(spark, dim, "dim_current", "dim_customers")


def dim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-history dimension with the surrogate key, stored as ``dim_customers_history``."""
    dim = history_dimension(stored_history(spark, tables_dir))
    return _stored(spark, dim, "dim_history", "dim_customers_history")


def fct_type1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current loan with its customer's current tier, stored as ``fct_loans_type1``."""
    facts = type1_facts(loans_current(spark, tables_dir), stored_history(spark, tables_dir))
    return _stored(spark, facts, "fct_type1", "fct_loans_type1")


def fct_type2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current loan with the tier in force on its origination date (day grain),
    stored as ``fct_loans_type2``."""
    facts = type2_facts(loans_current(spark, tables_dir), stored_history(spark, tables_dir))
    return _stored(spark, facts, "fct_type2", "fct_loans_type2")


def pit_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner point-in-time join of every raw loan row (repeats included) to the history:
    loan_id, principal_amount, risk_tier, valid_from, valid_to."""
    raw = read_table(spark, tables_dir, "loans").select(
        "loan_id", "customer_id", "principal_amount", "origination_date")
    out = join_point_in_time(raw, stored_history(spark, tables_dir), key="customer_id",
                             event_date="origination_date", how="inner",
                             attrs={"risk_tier": "risk_tier", "valid_from": "valid_from",
                                    "valid_to": "valid_to"})
    return out.select("loan_id", "principal_amount", "risk_tier", "valid_from", "valid_to")


def version_key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical attributes fetched through each fact's stored version key (no date test)."""
    history = stored_history(spark, tables_dir)
    facts = type2_facts(loans_current(spark, tables_dir), history)
    keyed = facts.where(F.col("customer_snapshot_key").isNotNull()).select(
        "loan_id", "customer_snapshot_key")
    out = join_version(keyed, history_dimension(history),
                       fact_version_key="customer_snapshot_key",
                       history_version_key="customer_snapshot_key",
                       attrs={"risk_tier": "risk_tier", "city": "city",
                              "valid_from": "valid_from"})
    return out.select("loan_id", "customer_snapshot_key", "risk_tier", "city", "valid_from")


def denormalized_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier at origination kept on each loan, plus today's name, email and city."""
    history = stored_history(spark, tables_dir)
    facts = type2_facts(loans_current(spark, tables_dir), history).select(
        "loan_id", "customer_id", "principal_amount", "risk_tier_at_origination")
    out = join_current(facts, open_versions(history), key="customer_id",
                       attrs={"current_full_name": "full_name", "current_email": "email",
                              "current_city": "city"})
    return out


def fact_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` at-origination fact rows by loan_id, then version key (NULL first).

    The first n fact rows belong to the n smallest loan ids, so those ids are found with
    a top-n (n values reach the driver) and only their loans are joined, with only their
    customers' versions."""
    loans = loans_current(spark, tables_dir)
    first_ids = [r[0] for r in loans.select("loan_id").orderBy("loan_id").limit(n).collect()]
    few = loans.where(F.col("loan_id").isin(first_ids))
    customers = [r[0] for r in few.select("customer_id").distinct().collect()
                 if r[0] is not None]
    history = stored_history(spark, tables_dir).where(F.col("customer_id").isin(customers))
    facts = type2_facts(few, history)
    return (facts.orderBy(F.col("loan_id").asc(), F.col("customer_snapshot_key").asc_nulls_first())
            .limit(n)
            .select("customer_id", "customer_snapshot_key", "risk_tier_at_origination",
                    "principal_amount", "loan_id"))


# ---------------------------------------------------------------- summaries and report

def type1_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal and loan count per current tier; the NULL group holds unresolved loans."""
    t1, _ = attribution_summaries(loans_current(spark, tables_dir, SUMMARY_COLUMNS),
                                  stored_history(spark, tables_dir))
    return t1.select("risk_tier", "total_principal_type1", "loan_count_type1")


def type2_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal and loan count per tier at origination; unresolved loans left out."""
    _, t2 = attribution_summaries(loans_current(spark, tables_dir, SUMMARY_COLUMNS),
                                  stored_history(spark, tables_dir))
    return t2.select("risk_tier", "total_principal_type2", "loan_count_type2")


def report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The misattribution report, computed (not stored)."""
    return reconcile_report(loans_current(spark, tables_dir, SUMMARY_COLUMNS),
                            stored_history(spark, tables_dir))


def misattribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: principal per tier under current-tier and at-origination attribution,
    side by side with the difference; stored as ``report_revenue_misattribution``."""
    stored = _stored(spark, report(spark, tables_dir), "misattribution_report",
                     "report_revenue_misattribution")
    return stored.orderBy("risk_tier")


def misattribution_by_loan_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report per (loan_type, tier); loan_type text exact, NULL its own group."""
    return reconcile_report(loans_current(spark, tables_dir, [*SUMMARY_COLUMNS, "loan_type"]),
                            stored_history(spark, tables_dir), by=["loan_type"])


def misattribution_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report per (first day of the origination month, tier)."""
    loans = loans_current(spark, tables_dir, SUMMARY_COLUMNS).withColumn(
        "origination_month", F.trunc("origination_date", "month"))
    return reconcile_report(loans, stored_history(spark, tables_dir), by=["origination_month"])


def report_on_facts(marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The misattribution report, summed from both stored loan facts: they are joined already, so
    only the sums of each tier are exchanged."""
    type1, type2 = (
        summarize(facts, by=[F.col(tier).alias("risk_tier")], amount="principal_amount",
                  total_name=f"total_principal_{kind}", count_name=f"loan_count_{kind}")
        for kind, tier, facts in (
            ("type1", "risk_tier_current", marts["fct_loans_type1"]),
            ("type2", "risk_tier_at_origination", resolved(marts["fct_loans_type2"], "risk_tier_at_origination"))))
    return {"report_revenue_misattribution": compare_summaries(type1, type2)}


def build_marts_from(spark: SparkSession, history: DataFrame, loans: DataFrame, root: str,
                     label: str | None = None) -> dict[str, DataFrame]:
    """Publish the staging view and publish the five marts below ``root``, all replaced in full
    and in one step; ``read_published(spark, f"{root}/marts/<name>")`` reads one by name.

    The de-duplicated loans and history feed all five marts, so they are persisted
    (memory and disk; rebuilt from their inputs if an executor is lost) and computed
    once rather than once per mart. The dimensions and facts are independent Spark jobs and
    run concurrently; the report is summed from the stored facts. Returns the stored marts
    read back."""
    loans = loans.persist(StorageLevel.MEMORY_AND_DISK)
    history = history.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_view(loans, "stg_loans_current")
        out = {
            "dim_customers": current_dimension(history),
            "dim_customers_history": history_dimension(history),
            "fct_loans_type1": type1_facts(loans, history),
            "fct_loans_type2": type2_facts(loans, history),
        }
        return publish_tables(out, f"{root}/marts", label=label, derive=report_on_facts)
    finally:
        loans.unpersist()
        history.unpersist()


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store both dimensions, both facts and the report; return the report."""
    stage_customers(spark, tables_dir)
    stage_loans(spark, tables_dir)
    marts = build_marts_from(spark, stored_history(spark, tables_dir),
                             loans_current(spark, tables_dir), job_dir(spark, "build_marts"))
    return marts["report_revenue_misattribution"].orderBy("risk_tier")
