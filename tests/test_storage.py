from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, raise_error, when, xxhash64

from moodtape import files, workspace
from moodtape.sources.keyed import KeyedTable
from moodtape.sources.snapshots import SnapshotStore
from tests.rows import (
    assert_rows,
    get_executed_plan,
    collect_sorted_rows,
    snapshot,
    table,
)


def test_failed_merge_preserves_committed_data(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["id"], max_loads=2)

    expected = {}
    for load_id in range(4):
        df = spark.range(load_id, load_id + 3).withColumn("value", lit(load_id))
        open_table().merge(df)
        expected.update(dict.fromkeys(range(load_id, load_id + 3), load_id))
        failing_expr = when(col("id") > load_id, raise_error("stop")).otherwise(-1)
        with pytest.raises(Exception, match="stop"):
            open_table().merge(df.withColumn("value", failing_expr))
        assert collect_sorted_rows(open_table().read()) == sorted(expected.items())


def test_read_skips_loads_without_success_marker(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.merge(spark.range(2))
    keyed_table.merge(spark.range(5))
    (tmp_path / "0" / "1" / "_SUCCESS").unlink()
    assert keyed_table.read().count() == 2
    assert keyed_table.merge(spark.range(3)) == 1
    assert keyed_table.read().count() == 3


def test_merge_commits_when_spark_success_markers_are_disabled(
    spark, tmp_path, setting
):
    setting("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.merge(spark.range(2))
    assert keyed_table.read().count() == 2


def test_merge_is_idempotent_per_load_id_across_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["key"], combine={"total": F.sum}, max_loads=2
    )
    df = table(spark, "key string, total long", [("a", 1), ("a", 1), (None, 5)])
    for load_id in (3, 3, 7, 3, 8, 8, 7, 20):
        keyed_table.merge(df, load_id)
    assert collect_sorted_rows(keyed_table.read()) == [(None, 20), ("a", 8)]
    assert files.list_dir(spark, str(tmp_path)) == ["3", "8", "_schema"]


def test_small_loads_are_compacted_without_rewriting_large_base(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), ["id"], combine={"total": F.sum}, max_loads=2
        )

    def merge(num_rows: int) -> None:
        ids = spark.range(num_rows, numPartitions=1)
        open_table().merge(ids.withColumns({"noise": xxhash64("id"), "total": lit(1)}))

    def count_by_total():
        return collect_sorted_rows(open_table().read().groupBy("total").count())

    def get_unused_folders():
        return {
            folder.removeprefix(f"{tmp_path}/")
            for folder in open_table().unused_folders()
        }

    for num_rows in (200_000, 5_000, 3, 2, 1):
        merge(num_rows)
    assert files.list_dir(spark, str(tmp_path)) == ["0", "0_2", "0_2_4", "_schema"]
    assert get_unused_folders() == {"0/1", "0_2/3"}
    assert count_by_total() == [(1, 195_000), (2, 4_997), (3, 1), (4, 1), (5, 1)]

    for num_rows in (200_000, 0):
        merge(num_rows)
    assert get_unused_folders() == {
        "0/0",
        "0/1",
        "0_2/2",
        "0_2/3",
        "0_2_4/4",
        "0_2_4/5",
    }
    assert count_by_total() == [(2, 195_000), (3, 4_997), (4, 1), (5, 1), (6, 1)]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_small_upsert_is_merged_with_large_base_on_read(
    spark, tmp_path, setting, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    base = spark.range(20_000).select(nullif("id", lit(0)).alias("id"), xxhash64("id"))
    keyed_table.merge(base.toDF("id", "value"), unique=True)
    changes = {None: 1, 7: None, -1: 3}
    keyed_table.merge(table(spark, "id long, value long", changes.items()))
    assert_rows(keyed_table.read(), (dict(collect_sorted_rows(base)) | changes).items())
    assert ("Broadcast" in get_executed_plan(keyed_table.read())) == (
        broadcast_bytes != "-1"
    )


def test_create_fails_if_store_exists(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    df = table(spark, "snapshots", [snapshot("20:00")])
    store.create(df)
    with pytest.raises(FileExistsError, match="snapshot store"):
        store.create(df)
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(df)


def test_highest_write_id_replaces_entire_row_regardless_of_order(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.put(
        table(
            spark, "snapshots", [snapshot("20:00", 1, 0.5), snapshot("21:00", 2, 0.5)]
        )
    )
    newer = table(spark, "snapshot_writes", [snapshot("21:00", "n/a", write_id=9)])
    older = table(spark, "snapshot_writes", [snapshot("21:00", 4, 0.1, write_id=8)])
    for writes in (newer, older, newer):
        store.put(writes)
        stored = collect_sorted_rows(store.read(), "price_usd", "sentiment_score")
        assert stored == [("1", "0.5"), ("n/a", None)]


def test_put_reads_and_shuffles_only_affected_date_partitions(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 2000)
    store = SnapshotStore(spark, str(tmp_path))
    rows = [snapshot(f"2025-11-{day} 12:00", day) for day in (10, 20, 30)]
    store.create(
        table(
            spark, "snapshots", [*rows, snapshot("12:00", 0, current_ts="2025-99-99")]
        )
    )
    writes = [snapshot(f"2025-11-{day} 12:00", -day, write_id=day) for day in (10, 30)]
    writes = table(spark, "snapshot_writes", writes)
    scanned_partitions = {
        Path(file).parent.name for file in store.changes(writes).inputFiles()
    }
    assert scanned_partitions == {"section=2025-11-10", "section=2025-11-30"}

    store.put(writes)
    assert collect_sorted_rows(store.read(), "price_usd") == [
        ("-10",),
        ("-30",),
        ("0",),
        ("20",),
    ]
    unshuffled, shuffled = get_executed_plan(store.read()).split("Exchange")
    assert all(
        day in unshuffled and day not in shuffled for day in ("=2025-11-20", "=undated")
    )


@pytest.mark.parametrize(
    ("price", "fits"),
    [(0.00002, False), (1e9, False), ("n/a", False), (2.5, True), ("2.500", True)],
)
def test_put_rejects_lossy_casts_to_stored_schema(spark, tmp_path, price, fits):
    store = SnapshotStore(spark, str(tmp_path))
    df = table(spark, "snapshots", [snapshot("20:00")])
    store.create(df.withColumn("price_usd", lit(1).cast("decimal(10, 2)")))
    with (
        nullcontext()
        if fits
        else pytest.raises(Exception, match="price_usd is stored as decimal")
    ):
        store.put(df.withColumn("price_usd", lit(price)))
    assert collect_sorted_rows(store.read(), "price_usd") == [(2.5 if fits else 1,)]


def test_cleanup_removes_temp_folders_but_keeps_checkpoint_root(spark):
    root = Path(workspace.get_checkpoint_root(spark).removeprefix("file:"))
    folder = Path(workspace.create_temp_folder(spark, "probe").removeprefix("file:"))
    assert folder.parent == root and folder.exists()
    workspace.cleanup_temp_folders()
    assert root.exists() and not folder.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_owned_directory_remove_rejects_path_traversal(spark, tmp_path):
    folder = files.OwnedDirectory(spark, str(tmp_path), "own")
    for outside_path in ("..", "../other"):
        with pytest.raises(ValueError, match="not an entry"):
            folder.remove(outside_path)
