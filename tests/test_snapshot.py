import pytest
from pyspark.sql import functions as F

from historymart.operators.snapshot import (
    CHECK,
    hard_deleted_versions,
    initial_snapshot,
    snapshot,
)
from historymart.sources.validation import classify_extract, valid_extract_rows
from tests.builders import (
    EXTRACT1,
    EXTRACT2,
    EXTRACT3,
    GOLDEN_HISTORY,
    RUN2,
    RUN3,
    customer,
    extract_df,
    interval_set,
)


def run_all(spark, **kw):
    h = initial_snapshot(valid_extract_rows(extract_df(spark, EXTRACT1)))
    sizes = [(h.count(), h.where("valid_to is null").count())]
    for rows, run in ((EXTRACT2, RUN2), (EXTRACT3, RUN3)):
        h = snapshot(h, classify_extract(extract_df(spark, rows)), run, **kw).checkpoint()
        sizes.append((h.count(), h.where("valid_to is null").count()))
    return h, sizes


def test_golden_history(spark):
    h, sizes = run_all(spark)
    assert sizes == [(5, 5), (8, 6), (9, 5)]
    assert interval_set(h) == GOLDEN_HISTORY
    first = h.where("customer_id = 1 and risk_tier = 'High-Risk'").first()
    assert first.version_key == "78a075bcea8005c5051379f5dac0fc4c"
    assert h.select("version_key").distinct().count() == 9


def test_rerun_changes_nothing(spark):
    h, _ = run_all(spark)
    again = snapshot(h, classify_extract(extract_df(spark, EXTRACT3)), RUN3)
    assert sorted(again.collect()) == sorted(h.collect())


def test_hard_deletes_off_keeps_key_open(spark):
    h, _ = run_all(spark, invalidate_hard_deletes=False)
    assert interval_set(h.where("customer_id = 3")) == {(3, "Premium", "2024-01-10 09:00:00", None)}


def test_returning_key_starts_after_its_close(spark):
    h, _ = run_all(spark)
    run4 = "2024-05-01 00:00:00"
    h4 = snapshot(h, classify_extract(extract_df(spark, EXTRACT3 + [
        customer(3, "Premium", "2024-01-10 09:00:00")])), run4)
    rows = interval_set(h4.where("customer_id = 3"))
    assert rows == {(3, "Premium", "2024-01-10 09:00:00", "2024-04-01 06:00:00"),
                    (3, "Premium", "2024-04-01 06:00:00", None)}
    assert h4.select("version_key").distinct().count() == h4.count()


def test_run_closing_before_start_is_rejected(spark):
    h = initial_snapshot(valid_extract_rows(extract_df(spark, EXTRACT1)))
    with pytest.raises(Exception, match="rejected"):
        snapshot(h, classify_extract(extract_df(spark, EXTRACT1[:2])), "2024-01-01 00:00:00").collect()


def test_invalid_keys_are_quarantined_and_left_alone(spark):
    h = initial_snapshot(valid_extract_rows(extract_df(spark, EXTRACT1)))
    dirty = [
        customer(1, "Standard", "2024-02-15 14:00:00"),
        customer(1, "Premium", "2024-02-15 14:00:00"),       # conflicting rows of key 1
        customer(2, "Premium", None),                          # NULL updated_at
        customer(None, "Premium", "2024-02-15 14:00:00"),     # NULL key
        customer(3, "Premium", "2024-01-10 09:00:00"),
        customer(3, "Premium", "2024-01-10 09:00:00"),        # byte-identical repeat
        customer(4, "Standard", "2024-01-10 09:00:00"),
        customer(5, "Premium", "2024-01-10 09:00:00", deleted=True),
    ]
    out = snapshot(h, classify_extract(extract_df(spark, dirty)), RUN2)
    assert interval_set(out) == interval_set(h)


def test_check_strategy(spark):
    h = initial_snapshot(valid_extract_rows(extract_df(spark, EXTRACT1)))
    out = snapshot(h, classify_extract(extract_df(spark, EXTRACT2)), RUN2, strategy=CHECK,
                   invalidate_hard_deletes=False)
    new = out.where("valid_from = timestamp_ntz'2024-03-01 12:00:00'")
    assert sorted(r.customer_id for r in new.collect()) == [1, 4, 6]
    assert out.where("customer_id = 2").count() == 1


def test_hard_deleted_versions(spark):
    h2 = snapshot(initial_snapshot(valid_extract_rows(extract_df(spark, EXTRACT1))),
                  classify_extract(extract_df(spark, EXTRACT2)), RUN2)
    closed = hard_deleted_versions(h2, extract_df(spark, EXTRACT3), RUN3)
    rows = closed.select("customer_id", F.col("valid_to").cast("string")).collect()
    assert [(r[0], r[1]) for r in rows] == [(3, "2024-04-01 06:00:00")]
