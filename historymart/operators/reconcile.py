"""Reconciling two attributions of the same facts.

The misattribution report puts, per category, the amount and count of facts attributed
by the *current* attribute (Type 1) beside those attributed by the attribute *in force
when the fact happened* (Type 2), with the difference. Type 1 keeps its NULL group
(facts whose key has no current version) under a label; Type 2 drops facts it could not
place, so the difference column sums to minus the amount Type 2 left unplaced: the
report does not net to zero, by design.

``attribution_summaries`` computes both summaries without materialising the row-level
facts: facts are first aggregated per (key, date, extra groups) — a partial aggregation
that collapses a hot key's rows before any shuffle — and the much smaller aggregates are
joined to the versions. Every fact of one key on one day matches the same versions, so
the totals equal those of the row-level joins exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from historymart.functions.columns import UNRESOLVED_LABEL, in_force_on_day

AMOUNT_TYPE = "decimal(24,2)"
DIFF_TYPE = "decimal(25,2)"


def summarize(facts: DataFrame, *, by: Sequence[str | Column], amount: str,
              total_name: str, count_name: str, weight: str | None = None) -> DataFrame:
    """Sum of ``amount`` (NULLs ignored; NULL when all are NULL) and row count per group;
    NULL group values form their own group. With ``weight``, rows are partial aggregates
    and the count is the sum of ``weight``."""
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return facts.groupBy(*by).agg(F.sum(amount).cast(AMOUNT_TYPE).alias(total_name),
                                  n.cast("bigint").alias(count_name))


def resolved(facts: DataFrame, attribute: str) -> DataFrame:
    """Facts whose point-in-time attribute was found (is not NULL)."""
    return facts.where(F.col(attribute).isNotNull())


def compare_summaries(type1: DataFrame, type2: DataFrame, *, by: Sequence[str] = (),
                      tier: str = "risk_tier", label: str = UNRESOLVED_LABEL) -> DataFrame:
    """Full outer join of the two summaries on ``by`` (NULL-safe) and the tier (NULL never
    matches); zero-filled, with ``misattribution_amount = type2 - type1`` and Type 1's NULL
    tier shown as ``label``. Ordered by ``by`` then the tier label."""
    t1 = type1.select(*[F.col(c).alias(f"_a_{c}") for c in by], F.col(tier).alias("_t1"),
                      "total_principal_type1", "loan_count_type1")
    t2 = type2.select(*[F.col(c).alias(f"_b_{c}") for c in by], F.col(tier).alias("_t2"),
                      "total_principal_type2", "loan_count_type2")
    cond = F.col("_t1") == F.col("_t2")
    for c in by:
        cond = cond & F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}"))
    j = t1.join(t2, cond, "full")
    p1 = F.coalesce(F.col("total_principal_type1"), F.lit(0)).cast(AMOUNT_TYPE)
    p2 = F.coalesce(F.col("total_principal_type2"), F.lit(0)).cast(AMOUNT_TYPE)
    out = j.select(
        *[F.coalesce(F.col(f"_a_{c}"), F.col(f"_b_{c}")).alias(c) for c in by],
        F.coalesce(F.col("_t1"), F.col("_t2"), F.lit(label)).alias(tier),
        p1.alias("total_principal_type1"),
        p2.alias("total_principal_type2"),
        (p2 - p1).cast(DIFF_TYPE).alias("misattribution_amount"),
        F.coalesce(F.col("loan_count_type1"), F.lit(0)).cast("bigint").alias("loan_count_type1"),
        F.coalesce(F.col("loan_count_type2"), F.lit(0)).cast("bigint").alias("loan_count_type2"),
    )
    return out.orderBy(*by, tier)


def attribution_summaries(facts: DataFrame, history: DataFrame, *, key: str = "customer_id",
                          event_date: str = "origination_date",
                          amount: str = "principal_amount", tier: str = "risk_tier",
                          by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Type 1 and Type 2 summaries of ``facts`` (one row per fact) against the distinct
    ``history``, grouped by ``by`` (fact columns) and the tier.

    Returns ``(type1, type2)`` with columns ``*by, risk_tier, total_principal_typeN,
    loan_count_typeN``. Type 1 keeps the NULL tier group; Type 2 drops it.
    """
    daily = facts.groupBy(key, event_date, *by).agg(
        F.sum(amount).alias("_amount"), F.count(F.lit(1)).alias("_n"))
    versions = history.select(key, tier, "valid_from", "valid_to")

    per_key = daily.groupBy(key, *by).agg(F.sum("_amount").alias("_amount"),
                                          F.sum("_n").alias("_n"))
    current = versions.where(F.col("valid_to").isNull()).select(
        F.col(key).alias("_ck"), F.col(tier).alias("_tier"))
    t1 = per_key.join(current, F.col(key) == F.col("_ck"), "left")
    type1 = summarize(t1, by=[*by, F.col("_tier").alias("risk_tier")], amount="_amount",
                      total_name="total_principal_type1", count_name="loan_count_type1",
                      weight="_n")

    hist = versions.select(F.col(key).alias("_hk"), F.col(tier).alias("_tier"),
                           F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"))
    t2 = daily.join(hist, (F.col(key) == F.col("_hk"))
                    & in_force_on_day(event_date, "_vf", "_vt"), "inner")
    type2 = summarize(resolved(t2, "_tier"),
                      by=[*by, F.col("_tier").alias("risk_tier")], amount="_amount",
                      total_name="total_principal_type2", count_name="loan_count_type2",
                      weight="_n")
    return type1, type2


def misattribution_report(facts: DataFrame, history: DataFrame, *, by: Sequence[str] = (),
                          key: str = "customer_id", event_date: str = "origination_date",
                          amount: str = "principal_amount", tier: str = "risk_tier",
                          label: str = UNRESOLVED_LABEL) -> DataFrame:
    """Both attributions side by side per (``by``, tier), with the difference.

    Equal to comparing the two summaries, but the history is read and joined once: a key's facts
    of a day meet its open versions and those in force that day together. Facts without an open
    version are what is left of all facts after those that have one."""
    daily = facts.groupBy(key, event_date, *by).agg(
        F.sum(amount).alias("_amount"), F.count(F.lit(1)).alias("_n"))
    is_open = F.col("_vt").isNull()
    order = Window.partitionBy("_hk").orderBy(is_open.desc(), "_vf")
    versions = history.select(F.col(key).alias("_hk"), F.col(tier).alias("_tier"), F.col("valid_from").alias("_vf"),
                              F.col("valid_to").alias("_vt")).withColumn("_one", is_open & (F.row_number().over(order) == 1))
    in_force = F.coalesce(in_force_on_day(event_date, "_vf", "_vt"), F.lit(False))
    dated = in_force & F.col("_tier").isNotNull()

    def total(when: Column, names: Sequence[str]) -> list[Column]:
        return [F.sum(F.when(when, F.col(c))).alias(name) for c, name in zip(("_amount", "_n"), names)]

    parts = (daily.join(versions, (F.col(key) == F.col("_hk")) & (is_open | in_force))
             .groupBy(*by, F.col("_tier").alias(tier))
             .agg(*total(is_open, ["_a1", "_n1"]), *total(dated, ["_a2", "_n2"]), *total(F.col("_one"), ["_a0", "_n0"])))
    # Few rows from here on: the facts with an open version leave the group of all facts.
    zero = [F.lit(None).alias(c) for c in ("_a2", "_n2")]
    found = parts.select(*by, tier, "_a1", "_n1", "_a2", "_n2").unionByName(
        parts.select(*by, F.lit(None).alias(tier), (-F.col("_a0")).alias("_a1"), (-F.col("_n0")).alias("_n1"), *zero)).unionByName(
        daily.groupBy(*by).agg(F.sum("_amount").alias("_a1"), F.sum("_n").alias("_n1")).select(
            *by, F.lit(None).alias(tier), "_a1", "_n1", *zero))
    sums = (found.groupBy(*by, tier).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_a1", "_n1", "_a2", "_n2")])
            .where("_n1 > 0 or _n2 > 0"))
    p1, p2 = (F.coalesce(F.col(c), F.lit(0)).cast(AMOUNT_TYPE) for c in ("_a1", "_a2"))
    return sums.select(
        *by, F.coalesce(F.col(tier), F.lit(label)).alias(tier), p1.alias("total_principal_type1"),
        p2.alias("total_principal_type2"), (p2 - p1).cast(DIFF_TYPE).alias("misattribution_amount"),
        F.col("_n1").cast("bigint").alias("loan_count_type1"), F.col("_n2").cast("bigint").alias("loan_count_type2"),
    ).orderBy(*by, tier)
