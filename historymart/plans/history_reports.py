"""Reports on the stored customer history (always its distinct rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.functions.columns import date_literal, differs
from historymart.operators import history_ops
from historymart.plans.marts import DIM_CURRENT_COLUMNS, stored_history
from historymart.session import job_dir
from historymart.sources.schemas import CUSTOMER_ATTRIBUTES, HISTORY_COLUMNS
from historymart.sources.tables import write_clustered

KEY = "customer_id"
# End of the stored history (its last snapshot run), used to measure open versions.
HISTORY_END = "2024-06-01 02:00:00"
# Instant of the dimension time-travel report.
AS_OF_INSTANT = "2024-01-01 00:00:00"
# Days compared by customers_changed_between.
TIER_DAY_A, TIER_DAY_B = "2024-01-01", "2024-05-31"
# Month ends of the tier panel: January 2022 to May 2024.
PANEL_FIRST, PANEL_LAST = dt.date(2022, 1, 31), dt.date(2024, 5, 31)


def history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's versions in time order with their position."""
    return history_ops.audit_trail(stored_history(spark, tables_dir), KEY,
                                   ["risk_tier", "valid_from", "valid_to"])


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken history per customer: duplicate keys, several open versions, overlapping
    or inverted intervals, and keys that do not match their recipe."""
    return history_ops.integrity_violations(stored_history(spark, tables_dir), KEY)


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-to-back versions with no attribute change merged into one version each."""
    return history_ops.compact(stored_history(spark, tables_dir), KEY, CUSTOMER_ATTRIBUTES)


def tier_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded risk-tier change: later version's key, customer, start, from, to."""
    out = history_ops.attribute_changes(stored_history(spark, tables_dir), KEY, "risk_tier")
    return out.withColumnRenamed("from_risk_tier", "from_tier") \
              .withColumnRenamed("to_risk_tier", "to_tier")


def tier_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly counts of moves between tiers over consecutive versions."""
    return history_ops.transitions_by_year(stored_history(spark, tables_dir), KEY, "risk_tier")


def dim_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension as it stood at 2024-01-01 00:00."""
    return history_ops.as_of(stored_history(spark, tables_dir), AS_OF_INSTANT) \
        .select(*DIM_CURRENT_COLUMNS)


def tier_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and seconds each customer has spent in each tier up to the history end."""
    return history_ops.tenure(stored_history(spark, tables_dir), KEY, "risk_tier", HISTORY_END)


def monthly_tier_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end panel of every customer's tier in force, January 2022 to May 2024."""
    return history_ops.panel_at_month_ends(stored_history(spark, tables_dir), KEY,
                                           "risk_tier", PANEL_FIRST, PANEL_LAST)


def customers_changed_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose tier on 2024-01-01 differs from their tier on 2024-05-31."""
    h = stored_history(spark, tables_dir)
    a = history_ops.attribute_on_day(h, KEY, "risk_tier", date_literal(TIER_DAY_A)) \
        .select(KEY, F.col("risk_tier").alias("tier_a"), F.lit(True).alias("_a"))
    b = history_ops.attribute_on_day(h, KEY, "risk_tier", date_literal(TIER_DAY_B)) \
        .select(KEY, F.col("risk_tier").alias("tier_b"), F.lit(True).alias("_b"))
    j = a.join(b, KEY, "full")
    return j.where(differs("tier_a", "tier_b")).select(KEY, "tier_a", "tier_b")


def soft_deleted_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open versions of customers flagged deleted in the source (they stay current)."""
    h = stored_history(spark, tables_dir)
    return (h.where(F.col("valid_to").isNull() & (F.col("is_deleted") == F.lit(True)))
            .select(KEY, "version_key", "risk_tier", "valid_from"))


def clustered_history_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the distinct history range-partitioned and sorted by customer_id into a new
    folder, so a lookup of one customer reads one or two files; returns the rows read
    back from it."""
    target = f"{job_dir(spark, 'clustered_history')}/customer_history"
    write_clustered(stored_history(spark, tables_dir).select(*HISTORY_COLUMNS), [KEY], target)
    return spark.read.parquet(target)
