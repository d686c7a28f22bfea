"""Jobs over the customer change feed (customer_cdc).

The feed is delivered at least once: a change can arrive again, byte-identical or with a
later ``received_at``, and late or out of order. Every job first keeps one delivery per
change_id (the earliest arrival) and orders a customer's changes by change_id (commit
order), never by arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from historymart.functions.columns import differs, seconds_between, ts_literal
from historymart.operators.attribution import distinct_history, latest_open_attribute
from historymart.operators.changes import apply_changes
from historymart.session import job_dir, shared_dir
from historymart.sources.history_store import HistoryStore, run_values, write_history
from historymart.sources.schemas import HISTORY_COLUMNS
from historymart.sources.tables import is_published, publish, read_published, read_table
from historymart.sources.validation import classify_extract, dedupe_changes

KEY = "customer_id"
REPLICA_COLUMNS = ["customer_id", "full_name", "email", "city", "risk_tier", "member_since",
                   "updated_at", "is_deleted"]
# The run that produced the stored history; feed windows start here.
HISTORY_RUN = "2024-06-01 02:00:00"
# A change is late when it arrives more than this many seconds after its commit.
LATE_AFTER_SECONDS = 3600


def cdc_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per change_id: the first delivery, twelve columns unchanged."""
    return dedupe_changes(read_table(spark, tables_dir, "customer_cdc"))


def history_with_changes(history: DataFrame, cdc: DataFrame) -> DataFrame:
    return apply_changes(distinct_history(history), dedupe_changes(cdc))


def history_from_cdc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history with every change of the feed applied in commit order, written
    to a new folder."""
    new = history_with_changes(read_table(spark, tables_dir, "customer_history"),
                               read_table(spark, tables_dir, "customer_cdc"))
    store = HistoryStore(spark, job_dir(spark, "history_from_cdc"))
    location = store.new_location("feed")
    write_history(new, location)
    store.commit("feed", location)
    return store.read(location)


def latest_extract_rows(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows of the newest extract, its extracted_at as a scalar Column)."""
    newest = extracts.select(F.max("extracted_at")).scalar()
    rows = extracts.where(F.col("extracted_at") == newest)
    valid = classify_extract(rows).where("is_valid").drop("is_valid")
    return valid, newest


def merge_changes(start: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Merge changes into the replica stored below ``root``, which begins as ``start``, and
    return the customers present in it.

    Each stored row keeps the last change_id applied to its customer, also after a delete.
    So a restart applies no change twice, and a change that arrives late still counts unless
    a later one of the same customer has been applied.
    """
    spark, table = start.sparkSession, f"{root}/customer_replica"
    image = F.struct(*[c for c in REPLICA_COLUMNS if c != KEY]).alias("image")
    if is_published(spark, table):
        stored = read_published(spark, table)
    else:
        stored = start.select(KEY, F.lit(None).cast("bigint").alias("change_id"),
                              F.lit(True).alias("is_present"), image)
    changed = changes.select(KEY, "change_id", (F.col("op") != "delete").alias("is_present"), image)
    last = F.max(F.struct("change_id", "is_present", "image")).alias("last")
    merged = publish(stored.unionByName(changed).groupBy(KEY).agg(last).select(KEY, "last.*"), table)
    return merged.where("is_present").select(KEY, "image.*")


def cdc_upsert_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current replica: the newest extract's valid rows with later feed changes merged in
    (upserts set the row, deletes remove it)."""
    start, newest = latest_extract_rows(read_table(spark, tables_dir, "customer_extracts"))
    changes = dedupe_changes(read_table(spark, tables_dir, "customer_cdc")).where(F.col("changed_at") > newest)
    return merge_changes(start, changes, job_dir(spark, "cdc_upsert_current"))


def _window_start(changed_at, runs: list[dt.datetime]):
    """The run opening the window (run, next run] that holds ``changed_at``; NULL before
    the first run or after the last."""
    expr = None
    for lo, hi in zip(runs, runs[1:]):
        cond = (changed_at > ts_literal(lo)) & (changed_at <= ts_literal(hi))
        expr = F.when(cond, ts_literal(lo)) if expr is None else expr.when(cond, ts_literal(lo))
    return expr if expr is not None else F.lit(None).cast("timestamp_ntz")


def lost_intermediate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts and updates overwritten by a later change of the same customer before the
    next snapshot run, with the change_id that superseded them."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    runs = sorted({dt.datetime.fromisoformat(HISTORY_RUN), *run_values(extracts, "extracted_at")})
    ch = dedupe_changes(read_table(spark, tables_dir, "customer_cdc")).select(
        "change_id", KEY, "op", "changed_at", "risk_tier",
        _window_start(F.col("changed_at"), runs).alias("_window"))
    ch = ch.where(F.col("_window").isNotNull())
    w = Window.partitionBy(KEY, "_window").orderBy("change_id")
    nxt = ch.select("*", F.lead("change_id").over(w).alias("superseded_by"))
    return (nxt.where(F.col("op").isin("insert", "update") & F.col("superseded_by").isNotNull())
            .select("change_id", KEY, "changed_at", "risk_tier", "superseded_by"))


def late_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of commit: changes, late arrivals (lag over an hour), worst lag in seconds,
    and redeliveries (raw rows beyond the first per change)."""
    raw = read_table(spark, tables_dir, "customer_cdc")
    per_change = raw.groupBy("change_id").agg(
        F.min(F.struct("received_at", "changed_at")).alias("_first"),
        F.count(F.lit(1)).alias("_deliveries"))
    lag = seconds_between(F.col("_first.changed_at"), F.col("_first.received_at"))
    daily = per_change.select(F.to_date("_first.changed_at").alias("day"), lag.alias("_lag"),
                              "_deliveries")
    return daily.groupBy("day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("_lag") > LATE_AFTER_SECONDS).alias("late"),
        F.max("_lag").cast("bigint").alias("max_lag_seconds"),
        F.sum(F.col("_deliveries") - 1).cast("bigint").alias("redelivered"))


def extract_vs_cdc_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract run and customer: missing_in_extract, missing_in_feed or different
    (tier or updated_at), comparing the extract's valid row with the state implied by the
    stored history plus the feed up to the run. Quarantined keys are skipped."""
    extracts = read_table(spark, tables_dir, "customer_extracts")
    runs = run_values(extracts, "extracted_at")
    run_array = F.array(*[ts_literal(r) for r in runs])
    state = classify_extract(extracts, by=["extracted_at"])
    ext = state.where("is_valid").select("extracted_at", KEY, "risk_tier", "updated_at")
    quarantined = state.where(~F.col("is_valid")).select("extracted_at", KEY)

    changes = dedupe_changes(read_table(spark, tables_dir, "customer_cdc"))
    # Each change is relevant to every run at or after its commit (a handful of runs).
    per_run = changes.select(
        F.explode(F.filter(run_array, lambda t: t >= F.col("changed_at"))).alias("extracted_at"),
        KEY, "change_id", "op", "risk_tier", "updated_at")
    last = per_run.groupBy("extracted_at", KEY).agg(
        F.max(F.struct("change_id", "op", "risk_tier", "updated_at")).alias("_c"))
    from_changes = last.where(F.col("_c.op") != F.lit("delete")).select(
        "extracted_at", KEY, F.col("_c.risk_tier").alias("risk_tier"),
        F.col("_c.updated_at").alias("updated_at"))
    history = distinct_history(read_table(spark, tables_dir, "customer_history"))
    open_state = latest_open_attribute(
        history.withColumn("_s", F.struct("risk_tier", "updated_at")), key=KEY, attr="_s")
    from_history = (open_state.select(F.explode(run_array).alias("extracted_at"), KEY, "_s")
                    .join(last.select("extracted_at", KEY), ["extracted_at", KEY], "left_anti")
                    .select("extracted_at", KEY, "_s.risk_tier", "_s.updated_at"))
    feed = from_changes.unionByName(from_history)

    j = (ext.withColumn("_e_present", F.lit(True)).alias("e")
         .join(feed.withColumn("_f_present", F.lit(True)).alias("f"), ["extracted_at", KEY], "full")
         .join(quarantined, ["extracted_at", KEY], "left_anti")
         .select("extracted_at", KEY,
                 F.coalesce(F.col("_e_present"), F.lit(False)).alias("_e_present"),
                 F.coalesce(F.col("_f_present"), F.lit(False)).alias("_f_present"),
                 F.col("e.risk_tier"), F.col("e.updated_at"),
                 F.col("f.risk_tier").alias("f_risk_tier"),
                 F.col("f.updated_at").alias("f_updated_at")))
    kind = (F.when(F.col("_e_present") & ~F.col("_f_present"), F.lit("missing_in_feed"))
            .when(~F.col("_e_present") & F.col("_f_present"), F.lit("missing_in_extract"))
            .when(differs("risk_tier", "f_risk_tier") | differs("updated_at", "f_updated_at"),
                  F.lit("different")))
    return j.select("extracted_at", KEY, kind.alias("kind")).where(F.col("kind").isNotNull())


def erased_customers(cdc: DataFrame) -> DataFrame:
    """Customers whose change with the greatest change_id is a delete."""
    last = cdc.groupBy(KEY).agg(F.max(F.struct("change_id", "op")).alias("_c"))
    return last.where(F.col("_c.op") == F.lit("delete")).select(KEY)


def copies_holding(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Tables of any kind that jobs stored in the shared folder and that still hold rows of
    ``customers``: the table's folder (without folders of partitions) and how many such rows it
    has. Of all files, only this column is read."""
    try:
        copies = (spark.read.schema(f"{KEY} bigint").option("recursiveFileLookup", "true")
                  .option("pathGlobFilter", "*.parquet").parquet(f"{shared_dir(spark)}/historymart"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":  # no job has stored anything
            return spark.createDataFrame([], "folder string, rows bigint")
        raise
    folder = F.regexp_extract("_metadata.file_path", "^(.*?)(/[^/=]+=[^/]*)*/[^/]+$", 1)
    return (copies.where(F.col(KEY).isNotNull()).select(KEY, folder.alias("folder")).join(customers, KEY, "left_semi")
            .groupBy("folder").agg(F.count(F.lit(1)).alias("rows")))


def gdpr_history_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct history without any version of customers whose latest source change is
    a delete, written to a new folder together with an erasure record (erased ids, rows
    removed, and the history copy the purge supersedes) and ``copies_to_retire``, the list of
    all earlier copies that still hold erased rows, for their owner to retire."""
    history = distinct_history(read_table(spark, tables_dir, "customer_history"))
    erased = erased_customers(read_table(spark, tables_dir, "customer_cdc"))
    purged = history.join(erased, KEY, "left_anti")
    store = HistoryStore(spark, job_dir(spark, "gdpr_history_purge"))
    location = store.new_location("purge")
    write_history(purged.select(*HISTORY_COLUMNS), location)
    removed = history.join(erased, KEY, "left_semi").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows_removed"))
    (removed.withColumn("superseded_history", F.lit(f"{tables_dir}/customer_history.parquet"))
        .write.parquet(f"{store.root}/erasure_record"))
    copies_holding(spark, erased).write.parquet(f"{store.root}/copies_to_retire")
    store.commit("purge", location)
    return store.read(location)
