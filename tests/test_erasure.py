"""Erasure of customers from all stored tables. All customers and loans are made up."""

from historymart.plans import changes, erasure, marts
from historymart.plans.history_reports import clustered_history_write
from historymart.sources.tables import read_published, read_table
from historymart.sources.validation import current_loans
from historymart.streaming.jobs import cdc_stream_history
from tests.builders import EXTRACT3, GOLDEN_LOANS, RUN3, cdc_df, customer, extract_df, history_df, loans_df, ts
from tests.oracle import norm_rows


def test_no_stored_table_holds_an_erased_customer(spark, tmp_path):
    history = history_df(spark, [(f"k{i}", *customer(i, tier, "2024-01-01 00:00:00"), ts("2023-01-01 00:00:00"), None)
                                 for i, tier in ((1, "Standard"), (3, "Premium"), (4, "High-Risk"))])
    tables = {"customer_history": history, "customer_extracts": extract_df(spark, EXTRACT3, RUN3),
              "customer_cdc": cdc_df(spark, [(1, 3, "delete", RUN3, RUN3, None, None), (2, 4, "delete", RUN3, RUN3, None, None),
                                             (3, 4, "insert", RUN3, RUN3, "Standard", RUN3), (4, 6, "delete", RUN3, RUN3, None, None)]),
              "loans": loans_df(spark, GOLDEN_LOANS)}
    before = {r.loan_id: r for r in marts.type2_facts(current_loans(tables["loans"]), history).collect()}
    erased = changes.erased_customers(tables["customer_cdc"]).checkpoint()
    assert sorted(r[0] for r in erased.collect()) == [3, 6]
    out = erasure.erase(spark, tables, erased, str(tmp_path))
    for name, rows in out.items():
        if "customer_id" in rows.columns:
            assert rows.join(erased, "customer_id", "left_semi").count() == 0, name
    after = {r.loan_id: r for r in out["fct_loans_type2"].collect()}
    assert after.keys() == before.keys() and len(after) == len(GOLDEN_LOANS)
    for loan, old in before.items():
        hidden = {c: None for c in erasure.OF_CUSTOMER} if old.customer_id in (3, 6) else {}
        assert after[loan].asDict() == old.asDict() | hidden
    assert after[106].risk_tier_at_origination == "Premium"
    assert {r.table: r.rows for r in out["erased_rows"].collect()} == {
        "customer_history": 1, "customer_extracts": 1, "customer_cdc": 2, "loans": 3}
    # A second erasure goes on from the first one's tables.
    names = ["customer_history", "customer_extracts", "customer_cdc", "loans", "kept_tiers"]
    stored = {n: read_published(spark, f"{tmp_path}/tables/{n}") for n in names}
    again = erasure.erase(spark, stored, spark.createDataFrame([(1,)], "customer_id long"), str(tmp_path))["fct_loans_type2"]
    assert {(r.loan_id, r.risk_tier_at_origination) for r in again.collect()} == {
        (r.loan_id, r.risk_tier_at_origination) for r in before.values()}


def test_every_kind_of_stored_copy_is_listed(spark, small_tables):
    erased = changes.erased_customers(read_table(spark, small_tables, "customer_cdc")).checkpoint()
    copies = [clustered_history_write(spark, small_tables), cdc_stream_history(spark, small_tables)]
    found = {r.folder.rpartition("historymart/")[2]: r.rows for r in changes.copies_holding(spark, erased).collect()}
    for copy in copies:
        rows = copy.join(erased, "customer_id", "left_semi").count()
        folder = copy.inputFiles()[0].rpartition("historymart/")[2]
        assert rows > 0 and rows in [n for f, n in found.items() if folder.startswith(f + "/")]


def test_the_job_changes_only_what_names_the_customer(spark, small_tables):
    history, loans = marts.stored_history(spark, small_tables), marts.loans_current(spark, small_tables)
    erased = changes.erased_customers(read_table(spark, small_tables, "customer_cdc"))
    wanted = erasure.without_names(marts.type2_facts(loans, history), erased, erasure.OF_CUSTOMER).drop("_erased")
    found = erasure.gdpr_full_erasure(spark, small_tables)
    assert norm_rows(found.select(*wanted.columns).collect()) == norm_rows(wanted.collect())
