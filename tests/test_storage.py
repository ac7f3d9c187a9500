"""Tests for batch tables, keyed tables and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hushgate.sources import files
from hushgate.sources.datasets import OutputFolder
from hushgate.sources.tables import INITIAL_BATCH, BatchTable, KeyedTable
from hushgate.sources.workspace import (
    IterationTable,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.support.comparing import to_tuples
from tests.support.tables import make_df

CHANGE_SCHEMA = "key string, amount bigint, deleted boolean"


def test_batch_writes_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert to_tuples(table.read()) == []
    table.write(0, spark.range(1))
    table.write(0, spark.range(5))
    table.write(1, spark.range(10, 15))
    Path(table.folder(1), "_SUCCESS").unlink()
    assert to_tuples(table.read()) == [(0,)]
    table.write(1, spark.range(10, 11))
    assert sorted(to_tuples(table.read())) == [(0,), (10,)]


def test_reading_thousands_of_batches_makes_few_py4j_calls(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.write(0, spark.range(1))
    for batch_id in range(1, 2100):
        Path(table.folder(batch_id)).mkdir(parents=True)
        Path(table.folder(batch_id), "_SUCCESS").touch()
    table.write(2100, spark.range(1, 2))
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: commands.append(command)
        or original_send(command, **kwargs),
    )
    df = table.read_with_batch()
    assert sum(command.startswith("c") for command in commands) < 200
    assert sorted(to_tuples(df)) == [(0, 0), (1, 2100)]


def test_keyed_table_preserves_all_versions_across_compactions(spark, tmp_path):
    rng = random.Random(1)
    table = KeyedTable(
        spark, str(tmp_path), "key string, amount bigint", ["key"], runs_per_level=2
    )
    expected_versions, state = {}, {}
    for batch_id in sorted(rng.sample(range(990, 1020), 19)):
        changes = [
            (key, batch_id, rng.random() < 0.4) for key in rng.sample("abcdefgh", 3)
        ]
        table.apply(batch_id, make_df(spark, CHANGE_SCHEMA, changes))
        updated_state = state | {
            key: None if deleted else amount for key, amount, deleted in changes
        }
        expected_versions[batch_id] = state = {
            key: amount for key, amount in updated_state.items() if amount is not None
        }
    table.apply(
        list(expected_versions)[1],
        make_df(spark, CHANGE_SCHEMA, [("repeated", 0, False)]),
    )
    assert files.list_partition_values(spark, str(tmp_path), "level") == [0, 1, 2, 3, 4]
    assert {
        batch_id: dict(to_tuples(table.read(batch_id + 1)))
        for batch_id in expected_versions
    } == expected_versions
    assert dict(to_tuples(table.read())) == state
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_compaction_retains_versions_above_watermark_and_skips_initial_batch(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key string, amount bigint",
        ["key"],
        "amount",
        runs_per_level=2,
    )
    table.apply(INITIAL_BATCH, make_df(spark, CHANGE_SCHEMA, [("old", 0, False)]))
    initial_files = set(table.read().inputFiles())
    table.apply(0, make_df(spark, CHANGE_SCHEMA, [("a", 1, False), ("a", 2, True)]))
    table.apply(
        1, make_df(spark, CHANGE_SCHEMA, [("a", 3, False), ("a", 4, True)]), settled=2
    )
    assert sorted(row.amount for row in table.changes.rows().collect()) == [0, 2, 3, 4]
    assert to_tuples(table.read()) == [("old", 0)] and initial_files < set(
        table.read().inputFiles()
    )


def test_read_ignores_incomplete_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, amount bigint", ["key"])
    table.apply(0, make_df(spark, CHANGE_SCHEMA, [("a", 1, False)]))
    Path(tmp_path, "level=1/group=0/batch=0").mkdir(parents=True)
    assert to_tuples(table.read()) == [("a", 1)]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    original_df = folder.write("numbers", spark.range(1))
    with pytest.raises(Exception, match="crashed"):
        folder.write("numbers", spark.range(5).filter("raise_error('crashed') IS NULL"))
    assert to_tuples(spark.read.parquet(folder.table("numbers"))) == [(0,)]
    assert to_tuples(
        folder.write("numbers", original_df.withColumn("id", col("id") + 1))
    ) == [(1,)]


def test_write_json_atomic_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_json_atomic(spark, f"{tmp_path}/note.json", {"seq": 1})
    with pytest.raises(FileExistsError):
        files.write_json_atomic(spark, f"{tmp_path}/note.json", {"seq": 2})
    assert files.read_json_file(spark, f"{tmp_path}/note.json") == {"seq": 1}


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    (unscoped_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with scratch_scope():
        (scoped_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in scoped_file
    assert files.exists(spark, unscoped_file) and not files.exists(spark, scoped_file)


def test_iteration_table_retains_only_latest_version(spark):
    state = IterationTable(spark.range(3, numPartitions=1), total=F.sum("id"))
    (initial_file,) = state.rows.inputFiles()
    state.replace(state.rows.withColumn("id", col("id") * 2))
    assert state.totals == {"total": 6} and not files.exists(spark, initial_file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
