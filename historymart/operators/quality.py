"""Data checks. Each check returns its violations as a DataFrame and passes when that is
empty; ``failing_rows`` evaluates a table of declared rules, and ``grade_rules`` counts what
it found into one result row per rule. The rule list itself is small and fixed.

NULL handling: ``unique`` and ``accepted_values`` ignore NULLs (a separate ``not_null``
rule covers them); comparisons are exact, so case and white space count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from historymart.functions.columns import seconds_between, ts_literal

PASS, WARN, ERROR, FAIL = "pass", "warn", "error", "fail"


def check_unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values occurring on two or more rows, with their number of rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def _not_accepted(column: str, values: Sequence[str]) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(list(values))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str],
                          value_name: str = "value", count_name: str = "rows") -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact text), with their row counts."""
    return (df.where(_not_accepted(column, values))
            .groupBy(F.col(column).alias(value_name))
            .agg(F.count(F.lit(1)).alias(count_name)))


def freshness_status(max_loaded: Column, as_of: Column, warn_after_s: Column,
                     error_after_s: Column) -> tuple[Column, Column]:
    """(age in whole seconds, status) for a newest load time; limits trip only when
    strictly exceeded, and a table with no load (NULL) is an error."""
    age = seconds_between(max_loaded, as_of)
    status = (F.when(max_loaded.isNull() | (age > error_after_s), F.lit(ERROR))
              .when(age > warn_after_s, F.lit(WARN))
              .otherwise(F.lit(PASS)))
    return age, status


def check_freshness(df: DataFrame, loaded_at: str, *, warn_after: dt.timedelta,
                    error_after: dt.timedelta, as_of: dt.datetime | str) -> DataFrame:
    """One row: newest ``loaded_at``, its age at ``as_of`` in seconds, and the grade."""
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age, status = freshness_status(F.col("max_loaded_at"), ts_literal(as_of),
                                   F.lit(int(warn_after.total_seconds())),
                                   F.lit(int(error_after.total_seconds())))
    return newest.select("max_loaded_at", age.cast("bigint").alias("age_seconds"),
                         status.alias("status"))


def failing_rows(tables: Mapping[str, DataFrame], rules: Sequence[Mapping],
                 as_of: dt.datetime | str) -> DataFrame:
    """What breaks each declared rule on named tables: rule_id, detail (JSON), rows, status.

    ``rules`` rows carry rule_id, model, column_name, check_name and, by check,
    accepted_values or warn_after_hours / error_after_hours. A ``not_null`` rule gives the
    rows themselves, ``unique`` and ``accepted_values`` one row per offending value with
    its number of rows, ``freshness`` one row unless the table is fresh.
    """
    found: list[DataFrame] = []
    for r in rules:
        df, c, check = tables[r["model"]], r["column_name"], r["check_name"]
        rows, status = F.lit(1), F.lit(FAIL)
        if check == "not_null":
            bad, detail = check_not_null(df, c), F.struct(*df.columns)
        elif check == "accepted_values":
            bad = check_accepted_values(df, c, list(r["accepted_values"] or []))
            detail, rows = F.struct("value"), F.col("rows")
        elif check == "unique":
            bad = check_unique(df, c)
            detail, rows = F.struct(F.col(c).alias("value")), F.col("occurrences")
        elif check == "freshness":
            bad = check_freshness(df, c, warn_after=dt.timedelta(hours=r["warn_after_hours"]),
                                  error_after=dt.timedelta(hours=r["error_after_hours"]),
                                  as_of=as_of).where(F.col("status") != PASS)
            detail, status = F.struct("max_loaded_at", "age_seconds", "status"), F.col("status")
        else:
            raise ValueError(f"unknown check {check!r} in rule {r['rule_id']}")
        found.append(bad.select(
            F.lit(int(r["rule_id"])).cast("bigint").alias("rule_id"), F.to_json(detail).alias("detail"),
            rows.cast("bigint").alias("rows"), status.alias("status")))
    return reduce(DataFrame.unionByName, found)


def grade_rules(rules: Sequence[Mapping], failing: DataFrame) -> DataFrame:
    """One result row per rule (rule_id, model, column_name, check_name, failures, status),
    counted from its failing rows. Store those first, so that each check runs once."""
    listed = failing.sparkSession.createDataFrame(
        [(int(r["rule_id"]), r["model"], r["column_name"], r["check_name"]) for r in rules],
        "rule_id bigint, model string, column_name string, check_name string")
    counts = failing.groupBy("rule_id").agg(F.count("*").alias("failures"), F.max("status").alias("status"))
    return listed.join(counts, "rule_id", "left").select(
        *listed.columns, F.coalesce("failures", F.lit(0)).alias("failures"),
        F.coalesce("status", F.lit(PASS)).alias("status")).orderBy("rule_id")
