"""Tests for the store's atomic multi-table commits and snapshot isolation."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from seatwright import Store
from seatwright.sources import scratch
from seatwright.sources import store as store_module
from seatwright.sources.bucketing import BucketSpec
from seatwright.sources.store import ConcurrentUpdateError
from tests.comparing import rows
from tests.country import voter


def test_changes_are_invisible_until_commit(spark, store_dir):
    with Store(spark, store_dir).update() as update:
        update.replace("numbers", spark.range(2))
        assert rows(update.table("numbers")) == [(0,), (1,)]
        assert not Store(spark, store_dir).has("numbers")
    assert rows(Store(spark, store_dir).table("numbers")) == [(0,), (1,)]


def test_failed_write_aborts_entire_update(spark, store_dir):
    store = Store(spark, store_dir)
    with store.update() as update:
        update.replace("good", spark.range(1))
    with pytest.raises(Exception, match="broken row"), store.update() as update:
        update.replace("good", spark.range(5))
        update.replace(
            "bad", spark.range(1).filter("id < 0 OR raise_error('broken row')")
        )
    assert rows(Store(spark, store_dir).table("good")) == [(0,)]
    assert not Store(spark, store_dir).has("bad")


def test_reader_keeps_snapshot_until_refresh(spark, store_dir):
    store = Store(spark, store_dir)
    with store.update() as update:
        update.replace("numbers", spark.range(1))
    reader = Store(spark, store_dir)
    with store.update() as update:
        update.replace("numbers", update.table("numbers").selectExpr("id + 1 AS id"))
    assert rows(reader.table("numbers")) == [(0,)]
    assert rows(reader.refresh().table("numbers")) == [(1,)]


def test_concurrent_updates_conflict_only_on_same_table(spark, store_dir):
    with Store(spark, store_dir).update() as outer_update:
        outer_update.replace("a", spark.range(1))
        with Store(spark, store_dir).update() as inner_update:
            inner_update.replace("b", spark.range(1))
    with pytest.raises(ConcurrentUpdateError), Store(
        spark, store_dir
    ).update() as outer_update:
        outer_update.append("a", spark.range(5, 6))
        with Store(spark, store_dir).update() as inner_update:
            inner_update.append("a", spark.range(7, 8))
    assert list(map(rows, Store(spark, store_dir).tables("a", "b"))) == [
        [(0,), (7,)],
        [(0,)],
    ]


def test_branch_extends_source_without_modifying_it(spark, country, store_dir):
    source_dir = country(voters=[voter(1)])
    with Store(spark, source_dir).branch(store_dir).update() as update:
        update.append(
            "voters", Store(spark, country(voters=[voter(2)])).table("voters")
        )
    assert rows(Store(spark, store_dir).table("voters"), "voter_id") == [(1,), (2,)]
    assert Store(spark, store_dir).table("districts").count() == 4
    assert rows(Store(spark, source_dir).table("voters"), "voter_id") == [(1,)]


def test_appends_are_compacted_and_readable_from_any_position(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "APPENDS_PER_FOLDER", 4)
    store = Store(spark, store_dir)
    table_name = "counted_submissions"
    positions = []
    for submission_id in range(10):
        positions.append(store.position(table_name))
        with store.update() as update:
            update.append(
                table_name,
                spark.range(submission_id, submission_id + 1, 1, 1).toDF(
                    "submission_id"
                ),
            )
            assert rows(update.appended(table_name)) == [(submission_id,)]
    assert rows(store.table(table_name)) == [
        (submission_id,) for submission_id in range(10)
    ]
    row_counts = [
        pq.read_table(folder).num_rows
        for folder in store.manifest.tables[table_name].folders
    ]
    assert row_counts == [4, 4, 1, 1]
    min_ids = [
        min(rows(store.changes_since(table_name, position)))[0]
        for position in positions
    ]
    assert min_ids == [0, 0, 0, 0, 4, 4, 4, 4, 8, 9]
    assert store.changes_since(table_name, store.position(table_name)).isEmpty()


def test_changes_since_returns_all_rows_after_table_is_replaced(
    spark, country, store_dir
):
    store = Store(spark, country(voters=[voter(1)])).branch(store_dir)
    initial_position = store.position("voters")
    with store.update() as update:
        update.append(
            "voters", Store(spark, country(voters=[voter(2)])).table("voters")
        )
    assert rows(store.changes_since("voters", initial_position), "voter_id") == [(2,)]
    position_after_append = store.position("voters")
    with store.update() as update:
        update.replace("voters", update.table("voters"))
    assert rows(store.changes_since("voters", position_after_append), "voter_id") == [
        (1,),
        (2,),
    ]


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(
    spark, tmp_path
):
    with Store(spark, str(tmp_path / "it's a store")).update() as update:
        numbers_df = spark.range(20).selectExpr("id % 5 AS key", "id")
        update.replace_bucketed("numbers", numbers_df, BucketSpec(2, "key", ["id"]))
    counts_df = Store(spark, update.root).table("numbers").groupBy("key").count()
    assert rows(counts_df) == [(key, 4) for key in range(5)]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert not spark.catalog.listTables(pattern="seatwright*")


def test_scratch_scope_deletes_tables_unless_retained(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        with scratch.scratch_scope(spark) as inner_scope:
            retained_df = inner_scope.keep(
                scratch.materialize(spark.range(1), "dropped"), "kept"
            )
        assert (
            rows(retained_df) == [(0,)]
            and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(1), "test").inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )
