"""Streaming jobs: the change feed and loan deliveries consumed as streams.

Each job keeps its state in a folder (maintained tables, received deliveries and the
stream checkpoint); running it again on the same folder continues where it stopped,
without losing or repeating a delivery. The final tables equal the batch jobs' results
on the same input, whatever the arrival order (see ``maintained``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.operators.attribution import distinct_history
from historymart.operators.changes import apply_changes, replica_after_changes
from historymart.operators.reconcile import attribution_summaries, compare_summaries, summarize
from historymart.plans.changes import REPLICA_COLUMNS, latest_extract_rows
from historymart.plans.marts import type2_facts
from historymart.session import job_dir
from historymart.sources.schemas import (
    CDC_COLUMNS,
    CUSTOMER_CDC_SCHEMA,
    LOAN_COLUMNS,
    LOANS_SCHEMA,
)
from historymart.sources.tables import read_table
from historymart.sources.validation import current_loans, dedupe_changes
from historymart.streaming.maintained import (
    BUCKET,
    BucketedState,
    bucket_of,
    read_stream,
    run_stream,
    stream_path,
)

DEFAULT_BUCKETS = 64


def stream_history_from_changes(spark: SparkSession, history: DataFrame, source: DataFrame,
                                root: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Maintain the versioned history from a stream of change deliveries.

    Each micro-batch's changes are stored, and every touched bucket of customers is
    rebuilt from the starting history plus all its changes received so far (de-duplicated
    by change_id, applied in change_id order). Returns the maintained history."""
    state = BucketedState(spark, root, "customer_id", buckets)
    state.initialise(distinct_history(history))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state.store_batch(batch, batch_id)
        touched = state.touched(batch)
        if touched:
            changes = dedupe_changes(state.received(CDC_COLUMNS, touched))
            state.replace(apply_changes(state.base(touched), changes, distinct_input=True))
        batch.unpersist()

    run_stream(source, handle, f"{root}/_checkpoint")
    return state.read()


def stream_current_replica(spark: SparkSession, seed: DataFrame, after, source: DataFrame,
                           root: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Maintain a current replica seeded with ``seed`` from a stream of changes committed
    after ``after`` (a timestamp Column); deleted customers are kept as tombstones in the
    maintained table and left out of the result."""
    state = BucketedState(spark, root, "customer_id", buckets)
    state.initialise(seed.select(*REPLICA_COLUMNS).withColumn("_live", F.lit(True)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state.store_batch(batch, batch_id)
        touched = state.touched(batch)
        if touched:
            changes = dedupe_changes(state.received(CDC_COLUMNS, touched)) \
                .where(F.col("changed_at") > after)
            start = state.base(touched).where("_live").drop("_live")
            state.replace(replica_after_changes(start, changes, columns=REPLICA_COLUMNS,
                                                tombstones=True))
        batch.unpersist()

    run_stream(source, handle, f"{root}/_checkpoint")
    return state.read().where("_live").select(*REPLICA_COLUMNS)


def stream_loan_attribution(spark: SparkSession, history: DataFrame, source: DataFrame,
                            root: str, buckets: int = DEFAULT_BUCKETS) -> dict[str, DataFrame]:
    """Maintain the at-origination fact, per-bucket summaries and the misattribution
    report from a stream of loan deliveries; a later delivery of a loan replaces the
    earlier one. Returns the maintained fact and report tables."""
    history = distinct_history(history)
    facts = BucketedState(spark, f"{root}/facts", "loan_id", buckets)
    summaries = BucketedState(spark, f"{root}/summaries", BUCKET, buckets)
    report_path = f"{root}/report_revenue_misattribution"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        facts.store_batch(batch, batch_id)
        touched = facts.touched(batch)
        if not touched:
            batch.unpersist()
            return
        loans = current_loans(facts.received(LOAN_COLUMNS, touched))
        # Only the versions of these loans' customers can match.
        versions = history.join(loans.select("customer_id").distinct(), "customer_id",
                                "left_semi")
        facts.replace(type2_facts(loans, versions))
        t1, t2 = attribution_summaries(loans.withColumn(BUCKET, bucket_of("loan_id", buckets)),
                                       versions, by=[BUCKET])
        per_bucket = (t1.select(BUCKET, "risk_tier", F.lit("type1").alias("basis"),
                                F.col("total_principal_type1").alias("principal"),
                                F.col("loan_count_type1").alias("loans"))
                      .unionByName(t2.select(BUCKET, "risk_tier", F.lit("type2").alias("basis"),
                                             F.col("total_principal_type2").alias("principal"),
                                             F.col("loan_count_type2").alias("loans"))))
        (per_bucket.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET).parquet(summaries.table_path))
        stored = spark.read.parquet(summaries.table_path)

        def side(basis: str, n: str):
            rows = stored.where(F.col("basis") == basis)
            return summarize(rows, by=["risk_tier"], amount="principal",
                             total_name=f"total_principal_{n}", count_name=f"loan_count_{n}",
                             weight="loans")

        report = compare_summaries(side("type1", "type1"), side("type2", "type2"))
        report.write.mode("overwrite").parquet(f"{report_path}/batch={batch_id}")
        batch.unpersist()

    run_stream(source, handle, f"{root}/_checkpoint")
    last = spark.read.parquet(report_path).agg(F.max("batch")).first()[0]
    report = spark.read.parquet(f"{report_path}/batch={last}").orderBy("risk_tier")
    return {"facts": facts.read(), "report": report}


# ---------------------------------------------------------------- lending jobs

def cdc_stream_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer history maintained from customer_cdc read as a stream."""
    source = read_stream(spark, stream_path(tables_dir, "customer_cdc"), CUSTOMER_CDC_SCHEMA)
    return stream_history_from_changes(spark, read_table(spark, tables_dir, "customer_history"),
                                       source, job_dir(spark, "cdc_stream_history"))


def cdc_stream_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current customer replica maintained from customer_cdc read as a stream."""
    seed, newest = latest_extract_rows(read_table(spark, tables_dir, "customer_extracts"))
    source = read_stream(spark, stream_path(tables_dir, "customer_cdc"), CUSTOMER_CDC_SCHEMA)
    return stream_current_replica(spark, seed, newest, source,
                                  job_dir(spark, "cdc_stream_current"))


def loan_stream_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The at-origination fact maintained from loans read as a stream."""
    source = read_stream(spark, stream_path(tables_dir, "loans"), LOANS_SCHEMA)
    out = stream_loan_attribution(spark, read_table(spark, tables_dir, "customer_history"),
                                  source, job_dir(spark, "loan_stream_attribution"))
    return out["facts"]


def streaming_misattribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The misattribution report kept current while loan deliveries stream in."""
    source = read_stream(spark, stream_path(tables_dir, "loans"), LOANS_SCHEMA)
    out = stream_loan_attribution(spark, read_table(spark, tables_dir, "customer_history"),
                                  source, job_dir(spark, "streaming_misattribution_report"))
    return out["report"]
