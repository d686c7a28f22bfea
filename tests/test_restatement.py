"""Repair of damaged histories and the reports on restated figures.

All customers and loans are made up for the tests."""

from decimal import Decimal

from historymart.functions.columns import version_key
from historymart.operators.history_ops import integrity_violations
from historymart.operators.repair import repair
from historymart.plans import restatement
from historymart.plans.marts import stored_history
from historymart.plans.reference_sql import load_sql
from historymart.sources.schemas import RISK_TIERS
from tests.builders import (
    EXTRACT1, EXTRACT2, EXTRACT3, RUN1, RUN2, RUN3, customer, history_df, interval_set, loans_df, ts)
from tests.oracle import assert_same, norm_rows
from tests.test_stored_layouts import tables_of


def version(cid, tier, start, end=None, key="wrong"):
    return (key, *customer(cid, tier, "2024-01-01 00:00:00"), ts(start), ts(end) if end else None)


def test_a_repaired_history_has_one_version_at_a_time(spark):
    rows = [version(1, " high risk", "2024-01-01 00:00:00"), version(1, "Premium", "2024-02-01 00:00:00", "2024-02-01 00:00:00"),
            version(1, "STANDARD\t", "2024-03-01 00:00:00", "2024-05-01 00:00:00"),
            version(1, "Premium", "2024-03-01 00:00:00", "2024-04-01 00:00:00"), version(1, "Gold", "2024-06-01 00:00:00"),
            version(1, "Premium", "2024-06-01 00:00:00"), version(2, None, "2024-01-01 00:00:00")]
    mended, log = repair(history_df(spark, rows), spellings=RISK_TIERS)
    assert interval_set(mended) == {
        (1, "High-Risk", "2024-01-01 00:00:00", "2024-03-01 00:00:00"), (1, "Premium", "2024-03-01 00:00:00", "2024-04-01 00:00:00"),
        (1, "Premium", "2024-06-01 00:00:00", None), (2, None, "2024-01-01 00:00:00", None)}
    assert mended.where(version_key("customer_id", "valid_from") != mended.version_key).count() == 0
    reasons = {(r.risk_tier, str(r.valid_from)[:7]): (r.dropped, set(r.reasons)) for r in log.collect()}
    assert reasons[(" high risk", "2024-01")] == (False, {"overlap", "version_key", "spelling"})
    assert reasons[("Premium", "2024-02")] == (True, {"empty_interval"})
    assert reasons[("STANDARD\t", "2024-03")] == reasons[("Gold", "2024-06")] == (True, {"same_start"})


def test_a_second_repair_changes_nothing(spark, tables, data_root):
    for folder in (tables, f"{data_root}/odd"):
        history = stored_history(spark, folder)
        mended = repair(history, spellings=RISK_TIERS)[0].checkpoint()
        assert mended.count() > 0.9 * history.count() and integrity_violations(mended, "customer_id").count() == 0
        again, log = repair(mended, spellings=RISK_TIERS)
        assert log.count() == 0 and norm_rows(again.collect()) == norm_rows(mended.collect())


def test_the_bridge_explains_every_moved_loan(spark, tmp_path):
    tables = tables_of(spark, tmp_path / "tables", [(EXTRACT1, RUN1), (EXTRACT2, RUN2), (EXTRACT3, RUN3)])
    found = {(str(r.extracted_at), r.label_before, r.label_after): (r.loans, r.principal) for r in
             restatement.restatement_bridge(spark, tables).where("quarter = '2024-01-01'").collect()}
    none = "Deleted / Unresolved"
    assert found == {
        (RUN1, none, "High-Risk"): (4, Decimal("1500.00")), (RUN1, none, "Standard"): (2, Decimal("14400.00")),
        (RUN1, none, "Premium"): (2, Decimal("28800.00")), (RUN2, "High-Risk", "Standard"): (4, Decimal("1500.00")),
        (RUN2, none, "High-Risk"): (1, Decimal("51200.00")), (RUN3, "High-Risk", "Standard"): (1, Decimal("51200.00")),
        (RUN3, "Premium", none): (1, Decimal("3200.00"))}


def test_a_late_status_leaves_earlier_quarters_alone(spark):
    history = history_df(spark, [version(1, "Standard", "2023-01-01 00:00:00")])
    rows = [(1, 1, "10.00", "2024-01-05", "Auto", "active", "2024-01-06 00:00:00"),
            (2, 1, None, "2024-01-05", "Auto", " Defaulted\t", "2024-03-31 23:00:00"),
            (3, 9, "5.00", "2024-01-05", "Auto", None, "2024-07-01 00:00:00")]
    late = (1, 1, "10.00", "2024-01-05", "Auto", "defaulted", "2024-09-30 12:00:00")

    def quality(rows):
        return {(str(r[0]), r[1]): tuple(r)[2:] for r in
                restatement.quarterly_quality(loans_df(spark, rows), history).collect()}

    before, after = quality(rows), quality([*rows, late, late])
    assert before == {("2024-03-31", "Standard"): (2, Decimal("10.00"), 1, 0.5), ("2024-09-30", "Standard"): (2, Decimal("10.00"), 1, 0.5),
                      ("2024-09-30", None): (1, Decimal("5.00"), 0, 0.0)}
    assert after == before | {("2024-09-30", "Standard"): (2, Decimal("10.00"), 2, 1.0)}


def test_quarterly_quality_equals_its_sql(spark, small_tables, data_root):
    for folder in (small_tables, f"{data_root}/odd"):
        assert_same(restatement.portfolio_quality_by_quarter(spark, folder), folder, load_sql("default_rates_by_quarter_end"))
