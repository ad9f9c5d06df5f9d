from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from changeflow.storage import tables
from changeflow.storage.tables import BatchFolder, KeyedTable, RunningTotals
from changeflow.storage.workspace import Workspace
from tests.helpers import assert_rows_equal, make_df

SCHEMA = "key STRING, version BIGINT, value STRING"


def test_batch_append_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    for batch_id, value in ((0, "first"), (1, "second"), (1, "replayed")):
        folder.append(make_df(spark, "value STRING", [(value,)]), batch_id)
    assert folder.batches() == [0, 1]
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [("first", 0), ("second", 1)])


def test_upsert_keeps_highest_version_regardless_of_batch_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    assert_rows_equal(table.read(), [])
    table.upsert(
        make_df(spark, SCHEMA, [("a", 5, "new"), ("b", 1, "old"), ("b", 2, "newer")]), 0
    )
    table.upsert(make_df(spark, SCHEMA, [("a", 3, "stale"), ("b", 3, None)]), 1)
    assert_rows_equal(
        KeyedTable.open(spark, str(tmp_path)).read(), [("a", 5, "new"), ("b", 3, None)]
    )
    assert_rows_equal(
        table.lookup(make_df(spark, "key STRING", [("b",), ("c",)]), before=1),
        [("b", 2, "newer")],
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, value STRING", ["id"])
    table.upsert(spark.range(4).withColumn("value", lit("before")), 0)
    failing_df = spark.range(4).withColumn(
        "value", expr("if(id < 3, 'after', raise_error('lost'))")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, 1)
    assert_rows_equal(table.read(), [(n, "before") for n in range(4)])
    assert table.next_batch() == 1


def test_compaction_preserves_rows_and_supersedes_small_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), "key BIGINT, batch BIGINT", ["key"])
    for batch_id in range(11):
        table.upsert(
            make_df(spark, table.schema, [(batch_id // 2, batch_id)]), batch_id
        )
    assert_rows_equal(table.read(), [(0, 1), (1, 3), (2, 5), (3, 7), (4, 9), (5, 10)])
    active_segments = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_segments == {
        "batches-0-0",
        "batches-1-8",
        "batches-9-9",
        "batches-10-10",
    }
    assert len(table.superseded()) == 10
    assert not active_segments & {
        Path(segment_dir).name for segment_dir in table.superseded()
    }


def test_compaction_handles_gaps_in_batch_ids(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key BIGINT, batch BIGINT", ["key"])
    for batch_id in (3, 9, 40, 2**32):
        table.upsert(make_df(spark, table.schema, [(batch_id % 2, batch_id)]), batch_id)
    assert_rows_equal(table.read(), [(1, 9), (0, 2**32)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_running_totals_ignore_replayed_batch_and_keep_null_key(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path), "key STRING, n BIGINT", ["key"])
    amounts_df = make_df(spark, totals.schema, [("a", 1), ("a", 2), (None, -4)])
    for batch_id in (0, 1, 1):
        totals.add(amounts_df, batch_id)
    assert_rows_equal(totals.read(), [("a", 6), (None, -8)])


def test_workspace_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, workspace):
    saved_df = workspace.save(spark.range(2))
    with Workspace(spark, "short-lived") as temp_workspace:
        assert temp_workspace.root.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert temp_workspace.save(spark.range(3)).count() == 3
    assert not temp_workspace.exists()
    assert saved_df.count() == 2


def test_workspace_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        Workspace(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
