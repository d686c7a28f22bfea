"""Loans and changes streamed together, in several orders and with stops, against the batch jobs.

All customers, changes and loans are made up for the tests."""

import os

import pytest

from historymart.plans import changes, marts
from historymart.sources.schemas import CUSTOMER_CDC_SCHEMA, LOANS_SCHEMA
from historymart.sources.tables import read_table
from historymart.sources.validation import current_loans
from historymart.streaming import live
from historymart.streaming.maintained import read_stream
from tests.builders import cdc_df, customer, history_df, loans_df, ts
from tests.oracle import norm_rows

HISTORY = [("a", *customer(1, "Standard", "2023-01-01 00:00:00"), ts("2023-01-01 00:00:00"), None),
           ("b", *customer(2, "Premium", "2023-01-01 00:00:00"), ts("2023-01-01 00:00:00"), None)]
CHANGES = [
    [(3, 1, "update", "2024-03-01 00:00:00", "2024-03-01 01:00:00", "Premium", "2024-03-01 00:00:00"),
     (4, 2, "delete", "2024-03-05 00:00:00", "2024-03-05 01:00:00", None, None)],
    # A change that arrives late, one that arrives again, and a new customer.
    [(2, 1, "update", "2024-02-01 00:00:00", "2024-03-09 00:00:00", "High-Risk", "2024-02-01 00:00:00"),
     (3, 1, "update", "2024-03-01 00:00:00", "2024-03-09 01:00:00", "Premium", "2024-03-01 00:00:00"),
     (5, 9, "insert", "2024-03-06 00:00:00", "2024-03-06 01:00:00", "Standard", "2024-03-06 00:00:00")]]
LOANS = [
    [(11, 1, "10.00", "2024-02-10"), (12, 1, "20.00", "2024-03-02"), (13, 2, "40.00", "2024-03-06"),
     (14, 9, "80.00", "2024-03-07"), (15, None, "1.00", "2024-03-07"), (16, 2, "2.00", None)],
    # Loan 11 is delivered again, now with another customer, and loan 13 with another status.
    [(11, 2, "10.00", "2024-02-10", "Personal", "active", "2024-07-01 00:00:00"),
     (13, 2, "40.00", "2024-03-06", "Personal", "defaulted", "2024-07-01 00:00:00"), (17, 9, "5.00", "2024-03-05")]]


def expected(spark):
    history = changes.history_with_changes(history_df(spark, HISTORY), cdc_df(spark, sum(CHANGES, [])))
    return norm_rows(marts.type2_facts(current_loans(loans_df(spark, sum(LOANS, []))), history).collect())


@pytest.mark.parametrize("order", [["l0", "l1", "c0", "c1"], ["c1", "c0", "l1", "l0"], ["l0 c0", "l1 c1"], ["l1 c1 l0 c0"]])
def test_every_order_of_deliveries_gives_the_same_facts(spark, tmp_path, order):
    deliveries = {"l": ("loans", loans_df, LOANS), "c": ("changes", cdc_df, CHANGES)}
    for folder in ("loans", "changes"):
        os.makedirs(tmp_path / folder)
    for step in order:  # the job stops after every step
        for delivery in step.split():
            folder, build, rows = deliveries[delivery[0]]
            build(spark, rows[int(delivery[1])]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{folder}")
        streams = (read_stream(spark, f"{tmp_path}/{folder}", schema, 1)
                   for folder, schema in (("loans", LOANS_SCHEMA), ("changes", CUSTOMER_CDC_SCHEMA)))
        facts = live.stream_live_attribution(spark, history_df(spark, HISTORY), *streams, f"{tmp_path}/state", 4)
    assert norm_rows(facts.collect()) == expected(spark)


def test_a_small_batch_writes_only_the_loans_it_concerns(spark, tmp_path):
    os.makedirs(tmp_path / "changes")
    loans_df(spark, sum(LOANS, [])).coalesce(1).write.parquet(f"{tmp_path}/loans")

    def run():
        live.stream_live_attribution(
            spark, history_df(spark, HISTORY), read_stream(spark, f"{tmp_path}/loans", LOANS_SCHEMA),
            read_stream(spark, f"{tmp_path}/changes", CUSTOMER_CDC_SCHEMA), f"{tmp_path}/state", 4)

    run()
    cdc_df(spark, CHANGES[0][:1]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/changes")
    run()
    parts = spark.read.parquet(f"{tmp_path}/state/fct_loans_type2")
    assert {r.loan_id for r in parts.where("batch_id = 1").collect()} == {11, 12}
    assert parts.where("batch_id = 0").count() == 7


def test_the_job_equals_the_batch_jobs(spark, small_tables):
    history = changes.history_from_cdc(spark, small_tables)
    facts = marts.type2_facts(current_loans(read_table(spark, small_tables, "loans")), history)
    assert norm_rows(live.live_attribution(spark, small_tables).collect()) == norm_rows(facts.collect())
