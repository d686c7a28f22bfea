"""Why figures for past quarters change: tiers that moved, and statuses that came later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from historymart.functions.columns import UNRESOLVED_LABEL, in_force_on_day, ts_literal, trim_whitespace
from historymart.operators.reconcile import AMOUNT_TYPE
from historymart.operators.repair import repair
from historymart.plans.incremental import open_archive, run_missing, run_on_archive
from historymart.plans.marts import loans_current, stored_history
from historymart.session import job_dir
from historymart.sources.history_archive import HistoryArchive
from historymart.sources.history_store import HistoryStore, write_history
from historymart.sources.schemas import HISTORY_COLUMNS, RISK_TIERS
from historymart.sources.tables import read_table

KEY = "customer_id"


def history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history without overlaps, with right keys and one spelling per tier, in a new
    folder; dropped and changed rows are logged beside it with their reasons."""
    mended, log = repair(stored_history(spark, tables_dir).select(*HISTORY_COLUMNS), spellings=RISK_TIERS)
    store = HistoryStore(spark, job_dir(spark, "history_repair"))
    location = store.new_location("repair")
    write_history(mended, location)
    log.write.parquet(f"{store.root}/repair_log")
    store.commit("repair", location)
    return store.read(location)


def moves_between_runs(archive: HistoryArchive) -> DataFrame:
    """Customers whose current tier's label differs from the one after the run before:
    ``extracted_at``, customer, ``label_before`` and ``label_after``. Each run's open versions are
    read once; customers who stay as they are go no further."""
    runs = archive.completed()
    label = F.coalesce("risk_tier", F.lit(UNRESOLVED_LABEL))
    states = None
    for number, run in enumerate(runs):
        rows = archive.open_after(run)
        one = (rows.groupBy(KEY).agg(F.max_by(label, F.struct("valid_from", *HISTORY_COLUMNS)).alias("label"))
               .select(KEY, F.lit(number).alias("number"), "label"))
        states = one if states is None else states.unionByName(one)
    of_run = [F.max(F.when(F.col("number") == n, F.col("label"))) for n in range(len(runs))]
    by_run = states.groupBy(KEY).agg(*[F.coalesce(x, F.lit(UNRESOLVED_LABEL)).alias(f"label_{n}") for n, x in enumerate(of_run)])
    at = [F.col(f"label_{n}") for n in range(len(runs))]
    moves = [F.struct(ts_literal(run["run_ts"]).alias("extracted_at"), before.alias("label_before"), after.alias("label_after"))
             for run, before, after in zip(runs[1:], at, at[1:])]
    if not moves:
        return by_run.select(F.lit(None).cast("timestamp_ntz").alias("extracted_at"), KEY, F.lit("").alias("label_before"),
                             F.lit("").alias("label_after")).limit(0)
    return (by_run.select(KEY, F.explode(F.array(*moves)).alias("move")).select("move.extracted_at", KEY,
                                                                               "move.label_before", "move.label_after")
            .where("label_before != label_after"))


def restatement_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal and loans that each snapshot run moved from one current tier to another, per
    quarter of origination."""
    archive = open_archive(spark, job_dir(spark, "restatement_bridge"), read_table(spark, tables_dir, "customer_history"))
    run_missing(archive, read_table(spark, tables_dir, "customer_extracts"),
                lambda run_ts, rows: archive.add(run_ts, run_on_archive(archive, run_ts, rows)))
    loans = loans_current(spark, tables_dir, [KEY, "principal_amount", "origination_date"])
    held = (loans.groupBy(KEY, F.trunc("origination_date", "quarter").alias("quarter"))
            .agg(F.count("*").alias("n"), F.sum(F.coalesce("principal_amount", F.lit(0))).alias("amount")))
    return (moves_between_runs(archive).join(held, KEY)
            .groupBy("extracted_at", "quarter", "label_before", "label_after")
            .agg(F.sum("n").alias("loans"), F.sum("amount").cast(AMOUNT_TYPE).alias("principal")))


def quarterly_quality(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Loans, principal and defaults per quarter end and tier at origination, each loan as its last
    delivery up to that day tells it.

    A delivery counts from the end of its quarter until that of the loan's next delivery. So rows
    are added up by these two quarters before they meet the versions, and only the sums
    are repeated for the quarter ends between."""
    def quarter_end(day):
        return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))

    loans = deliveries.dropDuplicates(["loan_id", "synced_at"])
    following = F.lead("synced_at").over(Window.partitionBy("loan_id").orderBy("synced_at"))
    loans = loans.select("*", quarter_end("synced_at").alias("first"), quarter_end(following).alias("until"))
    defaulted = F.lower(trim_whitespace("status")) == "defaulted"
    sums = [F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.sum("defaults").alias("defaults")]
    daily = loans.where("until is null or until > first").select(
        KEY, "origination_date", "first", "until", F.lit(1).alias("n"), F.coalesce("principal_amount", F.lit(0)).alias("amount"),
        F.coalesce(defaulted, F.lit(False)).cast("int").alias("defaults")).groupBy(
        KEY, "origination_date", "first", "until").agg(*sums)
    versions = history.select(F.col(KEY).alias("_key"), "risk_tier", "valid_from", "valid_to")
    tiers = daily.join(versions, (F.col(KEY) == F.col("_key")) & in_force_on_day("origination_date", "valid_from", "valid_to"), "left")
    periods = tiers.groupBy("risk_tier", "first", "until").agg(*sums)
    ends = deliveries.select(quarter_end("synced_at").alias("quarter_end")).distinct()
    counted = periods.join(F.broadcast(ends), (F.col("quarter_end") >= F.col("first")) & (
        F.col("until").isNull() | (F.col("quarter_end") < F.col("until"))))
    return counted.groupBy("quarter_end", "risk_tier").agg(
        F.sum("n").alias("loans"), F.sum("amount").cast(AMOUNT_TYPE).alias("principal"), F.sum("defaults").alias("defaults")
    ).withColumn("default_rate", F.col("defaults") / F.col("loans"))


def portfolio_quality_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each tier's default rate developed, with statuses as known at every quarter's end."""
    return quarterly_quality(read_table(spark, tables_dir, "loans"), stored_history(spark, tables_dir))
