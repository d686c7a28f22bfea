"""Erasing customers from every stored table while their loans keep the tier held at origination.

Erasure puts new tables in place of the old ones in one step: history, extracts and change feed
without the customers, loans without their ids, both dimensions and both facts. The tiers that
their loans had are kept by loan (``kept_tiers``), since no later refresh could find them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.operators.keyed import apply_deletes
from historymart.plans import marts
from historymart.plans.changes import copies_holding, erased_customers
from historymart.session import job_dir
from historymart.sources.tables import publish_tables, read_table
from historymart.sources.validation import current_loans

KEY, LOAN, TIER = "customer_id", "loan_id", "risk_tier_at_origination"
OF_CUSTOMER = [KEY, "customer_snapshot_key", "full_name", "valid_from", "valid_to"]


def without_names(rows: DataFrame, erased: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with NULL in ``columns`` where the customer is erased, and ``_erased`` telling so."""
    marked = rows.join(erased.select(KEY, F.lit(True).alias("_erased")), KEY, "left")
    gone = F.coalesce("_erased", F.lit(False))
    return marked.select(*[F.when(~gone, F.col(c)).alias(c) if c in columns else c for c in rows.columns],
                         gone.alias("_erased"))


def facts_with_kept_tiers(loans: DataFrame, history: DataFrame, kept: DataFrame) -> DataFrame:
    """The at-origination fact after an erasure: loans of erased customers take their tiers
    from ``kept`` (loan and tier), all others from the history."""
    facts = marts.type2_facts(apply_deletes(loans, kept, key=LOAN), history)
    types = dict(facts.dtypes)
    nameless = loans.select(*marts.FACT_COLUMNS).join(kept, LOAN).select(
        *[F.lit(None).cast(types[c]).alias(c) if c in OF_CUSTOMER else F.col(c) for c in facts.columns])
    return facts.unionByName(nameless)


def erase(spark: SparkSession, tables: dict[str, DataFrame], erased: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish all tables without the ``erased`` customers below ``root`` and return them.

    ``tables`` holds the source tables by name; ``kept_tiers`` of an earlier erasure may be among
    them. ``erased_rows`` records how many rows each table lost, or for loans how many lost their
    customer; ids are not recorded. ``copies_to_retire`` lists the copies that jobs stored in
    the shared folder before and that still hold erased customers, for their owner to remove."""
    history, loans = tables["customer_history"].dropDuplicates(), tables["loans"]
    marked = without_names(marts.type2_facts(current_loans(loans), history), erased, OF_CUSTOMER)
    kept = marked.where("_erased").select(LOAN, TIER)
    if "kept_tiers" in tables:
        kept = kept.unionByName(tables["kept_tiers"])
    fewer = {name: apply_deletes(tables[name], erased, key=KEY)
             for name in ("customer_history", "customer_extracts", "customer_cdc")}
    nameless = without_names(loans, erased, [KEY])
    inputs = publish_tables(fewer | {"loans": nameless.drop("_erased"), "kept_tiers": kept}, f"{root}/tables")
    left, current = inputs["customer_history"].dropDuplicates(), current_loans(inputs["loans"])
    counts = [tables[name].join(erased, KEY, "left_semi").agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("table"), "rows") for name in (*fewer, "loans")]
    built = publish_tables({
        "dim_customers": marts.current_dimension(left), "dim_customers_history": marts.history_dimension(left),
        "fct_loans_type1": marts.type1_facts(current, left),
        "fct_loans_type2": facts_with_kept_tiers(current, left, inputs["kept_tiers"]),
        "erased_rows": counts[0].union(counts[1]).union(counts[2]).union(counts[3]),
        "copies_to_retire": copies_holding(spark, erased)}, f"{root}/marts")
    return inputs | built


def gdpr_full_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose latest source change is a delete, erased from every stored table; returns
    the at-origination fact after it."""
    tables = {name: read_table(spark, tables_dir, name)
              for name in ("customer_history", "customer_extracts", "customer_cdc", "loans")}
    return erase(spark, tables, erased_customers(tables["customer_cdc"]),
                 job_dir(spark, "gdpr_full_erasure"))["fct_loans_type2"]
