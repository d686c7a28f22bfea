"""Jobs that are run again on the state they left behind."""

import pytest

from historymart.plans import changes, refresh, snapshots
from historymart.sources.tables import read_published, read_table
from historymart.streaming.maintained import BucketedState


def test_refresh_replaces_the_marts_under_their_names(spark, small_tables, tmp_path):
    first = refresh.refresh(spark, small_tables, str(tmp_path))
    again = refresh.refresh(spark, small_tables, str(tmp_path))
    assert len(first) == 6
    for name in set(first) - {"dq_results"}:
        stored = read_published(spark, f"{tmp_path}/marts/{name}")
        assert stored.inputFiles() == again[name].inputFiles() != first[name].inputFiles()
        assert stored.count() == first[name].count()


def test_a_second_load_replaces_the_first(spark, small_tables, tmp_path):
    extracts = read_table(spark, small_tables, "customer_extracts")
    counts = [snapshots.load_customer_extracts(spark, extracts, str(tmp_path)).count() for _ in range(2)]
    assert counts[0] == counts[1] == read_published(spark, f"{tmp_path}/customer_extracts").count()


def test_every_month_has_its_quarantine(spark, tables, tmp_path):
    extracts = read_table(spark, tables, "customer_extracts")
    history = read_table(spark, tables, "customer_history")
    months = sorted(r[0] for r in extracts.select("extracted_at").distinct().collect())[:3]
    for upto in (months[0], months[2]):
        snapshots.replay_extracts(spark, history, extracts.where(extracts.extracted_at <= upto), str(tmp_path))
    for month in months:
        stored = read_published(spark, f"{tmp_path}/quarantine/{month:%Y-%m-%dT%H%M%S}")
        wanted = snapshots.quarantined_rows(extracts.where(extracts.extracted_at == month))
        assert stored.count() == wanted.count() > 0


def run_of(folder):
    """The name of a stored copy, whatever form its address has."""
    return folder.rpartition("/runs/")[2]


def test_a_purge_lists_the_earlier_copies_to_retire(spark, tables):
    earlier = [snapshots.snapshot_run(spark, tables), changes.history_from_cdc(spark, tables),
               snapshots.rebuilt_history(spark, tables)]
    purged = changes.gdpr_history_purge(spark, tables)
    erased = changes.erased_customers(read_table(spark, tables, "customer_cdc"))
    root = purged.inputFiles()[0].rpartition("/runs/")[0]
    found = {run_of(r.folder): r.rows for r in spark.read.parquet(f"{root}/copies_to_retire").collect()}
    for copy in earlier:
        rows = copy.join(erased, "customer_id", "left_semi").count()
        assert rows > 0 and found.get(run_of(copy.inputFiles()[0].rpartition("/")[0])) == rows, found
    assert run_of(purged.inputFiles()[0].rpartition("/")[0]) not in found


def test_a_half_written_start_is_written_again(spark, tmp_path, monkeypatch):
    state = BucketedState(spark, str(tmp_path), "id", 8)
    start, write = spark.range(200).selectExpr("id", "id * 2 as value"), state._overwrite

    def stop_half_way(rows, path, *columns):
        write(rows.where("id < 50"), path, *columns)
        if path == state.table_path:
            raise RuntimeError("stopped")

    monkeypatch.setattr(state, "_overwrite", stop_half_way)
    with pytest.raises(RuntimeError):
        state.initialise(start)
    monkeypatch.setattr(state, "_overwrite", write)
    state.initialise(start)
    assert state.read().count() == 200
