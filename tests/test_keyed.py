from pyspark.sql import functions as F

from historymart.operators.keyed import apply_deletes, apply_updates, change_attribute, pick_keys
from tests.builders import EXTRACT1, extract_df


def test_update_touches_only_chosen_keys(spark):
    table = extract_df(spark, EXTRACT1)
    keys = pick_keys(table, key="customer_id", predicate=F.col("risk_tier") == "Standard", n=5)
    assert [r[0] for r in keys.collect()] == [2, 4]
    out = change_attribute(table, key="customer_id", keys=keys, column="risk_tier",
                           value="Premium", run_ts="2024-03-01 00:00:00")
    got = {r.customer_id: (r.risk_tier, str(r.updated_at)) for r in out.collect()}
    assert got[2] == ("Premium", "2024-03-01 00:00:00")
    assert got[1] == ("High-Risk", "2024-01-10 09:00:00")
    assert out.count() == table.count()
    untouched = [c for c in table.columns if c not in ("risk_tier", "updated_at")]
    assert sorted(out.select(untouched).collect()) == sorted(table.select(untouched).collect())


def test_update_without_stamp_keeps_updated_at(spark):
    table = extract_df(spark, EXTRACT1)
    changes = spark.createDataFrame([(3, "Standard")], "customer_id bigint, risk_tier string")
    out = apply_updates(table, changes, key="customer_id")
    row = out.where("customer_id = 3").first()
    assert row.risk_tier == "Standard" and str(row.updated_at) == "2024-01-10 09:00:00"


def test_delete_removes_keys(spark):
    table = extract_df(spark, EXTRACT1)
    keys = spark.createDataFrame([(4,), (5,), (99,)], "customer_id bigint")
    out = apply_deletes(table, keys, key="customer_id")
    assert sorted(r.customer_id for r in out.collect()) == [1, 2, 3]
