"""Loans and customer changes joined live: each corrects what the other wrote before.

Both sources arrive in one stream, so a micro-batch may hold deliveries of either kind, in any
order. What must be looked up again is stored by batch and in buckets: changes by customer, loan
deliveries by loan, and an index from customers to all loans that ever named them.

A batch concerns the loans it delivers and, through the index, the loans of customers it changes.
Just these are attributed anew, from all that was received of them and their customers, and
written as the batch's part of the fact table; of each loan, the newest part counts. So a
batch writes in proportion to the loans it concerns, a repeated batch replaces its own parts,
and the result does not depend on how deliveries are interleaved or cut into batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from historymart.operators.attribution import distinct_history
from historymart.operators.changes import apply_changes
from historymart.plans.marts import type2_facts
from historymart.session import job_dir
from historymart.sources.schemas import (
    CDC_COLUMNS,
    CUSTOMER_CDC_SCHEMA,
    CUSTOMER_HISTORY_SCHEMA,
    HISTORY_COLUMNS,
    LOAN_COLUMNS,
    LOANS_SCHEMA,
)
from historymart.sources.tables import is_published, publish, read_table
from historymart.sources.validation import current_loans, dedupe_changes
from historymart.streaming.maintained import BATCH, BUCKET, bucket_of, read_stream, run_stream, stream_path

CUSTOMER, LOAN = "customer_id", "loan_id"
FACT_SCHEMA = T.StructType([
    *(f for f in LOANS_SCHEMA if f.name != "synced_at"),
    T.StructField("customer_snapshot_key", T.StringType()), T.StructField("risk_tier_at_origination", T.StringType()),
    T.StructField("full_name", T.StringType()), T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType())])


class KeyedLog:
    """Rows stored under the number of the batch that wrote them, in buckets of a key."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType, buckets: int):
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets
        self.schema = T.StructType([*schema, T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())])

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Store the part of a batch, in place of an earlier attempt at it."""
        (rows.select(*self.schema.names[:-2], bucket_of(self.key, self.buckets).alias(BUCKET))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BUCKET)
         .parquet(f"{self.path}/{BATCH}={batch_id}"))

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # no batch had such rows yet
                return self.spark.createDataFrame([], self.schema)
            raise

    def of(self, keys: DataFrame) -> DataFrame:
        """The rows of some keys (distinct), read from the keys' buckets alone."""
        touched = [r[0] for r in keys.select(bucket_of(self.key, self.buckets)).distinct().collect()]
        return self.read().where(F.col(BUCKET).isin(touched)).join(keys, self.key, "left_semi").drop(BATCH, BUCKET)


def stream_live_attribution(spark: SparkSession, history: DataFrame, loans: DataFrame, changes: DataFrame,
                            root: str, buckets: int = 64) -> DataFrame:
    """Consume both streams and return the fact table: one row per current loan and version in
    force on its day, under ``history`` with all changes applied. A call with the same ``root``
    goes on where the last one stopped; it then ignores ``history``."""
    def log(name: str, key: str, schema: T.StructType) -> KeyedLog:
        return KeyedLog(spark, f"{root}/{name}", key, schema, buckets)

    delivered, changed = log("loans", LOAN, LOANS_SCHEMA), log("changes", CUSTOMER, CUSTOMER_CDC_SCHEMA)
    named = log("loans_by_customer", CUSTOMER, T.StructType([LOANS_SCHEMA[CUSTOMER], LOANS_SCHEMA[LOAN]]))
    start, facts = log("history", CUSTOMER, CUSTOMER_HISTORY_SCHEMA), log("fct_loans_type2", LOAN, FACT_SCHEMA)
    if not is_published(spark, f"{root}/started"):
        start.put(distinct_history(history.select(*HISTORY_COLUMNS)), 0)
        publish(spark.range(1), f"{root}/started")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_loans = batch.where("loan is not null").select("loan.*")
        new_changes = batch.where("change is not null").select("change.*")
        delivered.put(new_loans, batch_id)
        changed.put(new_changes, batch_id)
        named.put(new_loans.select(CUSTOMER, LOAN).where(f"{CUSTOMER} is not null").distinct(), batch_id)
        corrected = named.of(new_changes.select(CUSTOMER).distinct()).select(LOAN)
        concerned = new_loans.select(LOAN).union(corrected).distinct().persist()
        current = current_loans(delivered.of(concerned)).persist()
        borrowers = current.select(CUSTOMER).where(f"{CUSTOMER} is not null").distinct().persist()
        versions = apply_changes(start.of(borrowers), dedupe_changes(changed.of(borrowers)), distinct_input=True)
        facts.put(type2_facts(current, versions), batch_id)
        for used in (batch, concerned, current, borrowers):
            used.unpersist()

    both = loans.select(F.struct(*LOAN_COLUMNS).alias("loan")).unionByName(
        changes.select(F.struct(*CDC_COLUMNS).alias("change")), allowMissingColumns=True)
    run_stream(both, handle, f"{root}/_checkpoint")
    newest = F.max(BATCH).over(Window.partitionBy(LOAN))
    return facts.read().withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")).select(*FACT_SCHEMA.names)


def live_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan's tier at origination, kept right while loans and customer_cdc stream in."""
    loans = read_stream(spark, stream_path(tables_dir, "loans"), LOANS_SCHEMA)
    changes = read_stream(spark, stream_path(tables_dir, "customer_cdc"), CUSTOMER_CDC_SCHEMA)
    return stream_live_attribution(spark, read_table(spark, tables_dir, "customer_history"), loans, changes,
                                   job_dir(spark, "live_attribution"))
