"""Streaming jobs against their batch counterparts, over deliveries split into files."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from historymart.operators.reconcile import misattribution_report
from historymart.plans import changes, marts
from historymart.sources.schemas import CUSTOMER_CDC_SCHEMA, LOANS_SCHEMA
from historymart.sources.tables import read_table
from historymart.streaming.jobs import (
    stream_current_replica,
    stream_history_from_changes,
    stream_loan_attribution,
)
from historymart.streaming.maintained import read_stream
from tests.oracle import norm_rows


def land_in_chunks(df, order_col, folder, chunks):
    """Write ``df`` as ``chunks`` delivery files in arrival order; returns their paths."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, chunks + 1):
        path = f"{folder}/delivery-{i:03d}"
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def copy_files(spark, paths, landing, schema):
    for p in paths:
        name = p.rsplit("/", 1)[1]
        spark.read.schema(schema).parquet(p).coalesce(1).write.parquet(f"{landing}/{name}")


def test_cdc_stream_history_equals_batch_with_restart(spark, small_tables, tmp_path):
    cdc = read_table(spark, small_tables, "customer_cdc")
    staged = land_in_chunks(cdc, "received_at", str(tmp_path / "staged"), 4)
    landing = str(tmp_path / "landing")
    history = read_table(spark, small_tables, "customer_history")
    root = str(tmp_path / "state")
    copy_files(spark, staged[:2], landing, CUSTOMER_CDC_SCHEMA)
    stream_history_from_changes(
        spark, history, read_stream(spark, landing + "/*", CUSTOMER_CDC_SCHEMA, 1), root, 8)
    copy_files(spark, staged[2:], landing, CUSTOMER_CDC_SCHEMA)
    out = stream_history_from_changes(
        spark, history, read_stream(spark, landing + "/*", CUSTOMER_CDC_SCHEMA, 1), root, 8)
    batch = changes.history_with_changes(history, cdc)
    assert norm_rows(out.collect()) == norm_rows(batch.collect())


def test_cdc_stream_current_equals_batch(spark, small_tables, tmp_path):
    cdc = read_table(spark, small_tables, "customer_cdc")
    landing = str(tmp_path / "landing")
    land_in_chunks(cdc, "received_at", landing, 3)
    seed, newest = changes.latest_extract_rows(read_table(spark, small_tables, "customer_extracts"))
    out = stream_current_replica(spark, seed, newest,
                                 read_stream(spark, landing + "/*", CUSTOMER_CDC_SCHEMA, 1),
                                 str(tmp_path / "state"), 8)
    batch = changes.cdc_upsert_current(spark, small_tables)
    assert norm_rows(out.collect()) == norm_rows(batch.collect())


def test_loan_stream_equals_batch(spark, small_tables, tmp_path):
    loans = read_table(spark, small_tables, "loans")
    landing = str(tmp_path / "landing")
    land_in_chunks(loans, "synced_at", landing, 3)
    history = read_table(spark, small_tables, "customer_history")
    out = stream_loan_attribution(spark, history,
                                  read_stream(spark, landing + "/*", LOANS_SCHEMA, 1),
                                  str(tmp_path / "state"), 8)
    current = marts.loans_current(spark, small_tables)
    hist = marts.stored_history(spark, small_tables)
    facts = marts.type2_facts(current, hist)
    assert norm_rows(out["facts"].select(*facts.columns).collect()) == norm_rows(facts.collect())
    report = misattribution_report(current, hist)
    assert [tuple(r) for r in out["report"].collect()] == [tuple(r) for r in report.collect()]


def test_registered_stream_history_equals_batch_history(spark, tables):
    from historymart.streaming.jobs import cdc_stream_history
    streamed = cdc_stream_history(spark, tables)
    batch = changes.history_from_cdc(spark, tables)
    assert norm_rows(streamed.collect()) == norm_rows(batch.collect())
