"""The full refresh: advance the history with every extract, rebuild the marts on it,
run the declared checks, and return the misattribution report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from historymart.operators.attribution import distinct_history
from historymart.plans import marts
from historymart.plans.checks import suite_on
from historymart.plans.snapshots import replay_extracts
from historymart.session import job_dir
from historymart.sources.tables import read_table


def refresh(spark: SparkSession, tables_dir: str, root: str) -> dict[str, DataFrame]:
    """Run the refresh with all state under ``root``; calling it again with the same
    ``root``, after a stop or with newer extracts, goes on after the last completed snapshot
    run and replaces the marts. Returns the stored marts and the check results."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    history = replay_extracts(spark, read_table(spark, tables_dir, "customer_history"),
                              extracts, f"{root}/history")
    built = marts.build_marts_from(spark, distinct_history(history),
                                   marts.loans_current(spark, tables_dir), root)
    built["dq_results"] = suite_on(spark, built, extracts,
                                   read_table(spark, tables_dir, "quality_rules"), root)
    return built


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all extracts onto the stored history, rebuild and check the marts, and
    return the misattribution report on the refreshed history."""
    built = refresh(spark, tables_dir, job_dir(spark, "end_to_end_refresh"))
    return built["report_revenue_misattribution"].orderBy("risk_tier")
