"""Tests that table updates are atomic and scratch tables are written to the shared folder."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from deckmill.sources.files import materialize, shared_folder
from deckmill.sources.partitions import assign_partition, replace_keys
from deckmill.sources.store import ConcurrentWriteError, TableStore, Transaction
from tests.support import SimulatedCrash, assert_rows_equal


def numbers(spark, *values):
    return spark.sql(f"SELECT explode(array({', '.join(map(str, values))})) AS n")


def test_failed_transaction_publishes_nothing(spark, store):
    store.publish("a", numbers(spark, 1))
    with pytest.raises(SimulatedCrash), store.transaction() as txn:
        txn.write("a", numbers(spark, 2))
        txn.write("b", numbers(spark, 2))
        assert_rows_equal(txn.read("a"), [(2,)])
        raise SimulatedCrash
    reopened = TableStore(spark, store.root)
    assert reopened.names() == ["a"]
    assert_rows_equal(reopened.read("a"), [(1,)])


def test_publish_preserves_reader_snapshot_and_existing_files(spark, store):
    snapshot_df = store.publish("a", numbers(spark, 1))
    files_before = set(Path(store.root).rglob("*"))
    store.publish("a", numbers(spark, 2))
    assert_rows_equal(snapshot_df, [(1,)])
    assert_rows_equal(store.read("a"), [(2,)])
    assert files_before < set(Path(store.root).rglob("*"))


def test_concurrent_writes_conflict_only_on_same_table(spark, store):
    txns = [Transaction(TableStore(spark, store.root)) for _ in range(3)]
    for number, (txn, table) in enumerate(zip(txns, "aba")):
        txn.write(table, numbers(spark, number))
    txns[0].commit()
    txns[1].commit()
    with pytest.raises(ConcurrentWriteError):
        txns[2].commit()
    assert_rows_equal(store.read("a").union(store.read("b")), [(0,), (1,)])


def partition_by_tens(spark, *values):
    return assign_partition(numbers(spark, *values), "n DIV 10")


def test_replace_keys_rewrites_only_affected_partitions(spark, store):
    store.publish("a", partition_by_tens(spark, 1, 2, 13, 14, 25, "NULL"))
    before = Transaction(store).folders("a")
    with store.transaction() as txn:
        replace_keys(
            txn,
            "a",
            keys=partition_by_tens(spark, 13, 25, 39),
            rows=partition_by_tens(spark, 39),
        )
    assert_rows_equal(store.read("a"), [(1,), (2,), (14,), (39,), (None,)])
    after = Transaction(store).folders("a")
    assert after.keys() == {"0", "1", "3", "none"}
    assert {partition for partition, _ in before.items() & after.items()} == {
        "0",
        "none",
    }


def test_rejects_rows_outside_replaced_partitions(spark, store):
    store.publish("a", partition_by_tens(spark, 1, 11))
    with pytest.raises(
        ValueError, match="not being replaced"
    ), store.transaction() as txn:
        txn.write("a", partition_by_tens(spark, 2, 12), replacing=["0"])


def test_small_files_do_not_accumulate(spark, store):
    for number in range(5):
        with store.transaction() as txn:
            replace_keys(
                txn,
                "a",
                partition_by_tens(spark, number),
                partition_by_tens(spark, number),
            )
        assert len(store.read("a").inputFiles()) == 1
    assert_rows_equal(store.read("a"), [(number,) for number in range(5)])


def test_old_commits_and_unused_folders_can_be_removed(spark, store):
    store.publish("whole", numbers(spark, 1))
    store.publish("layer/parts", partition_by_tens(spark, 1, 11, 21))
    with store.transaction() as txn:
        txn.write("whole", numbers(spark, 2))
        txn.write("layer/parts", partition_by_tens(spark, 12), replacing=["1"])
        txn.alias("layer/parts", "earlier/parts")
        txn.write("layer/parts", partition_by_tens(spark, 22), replacing=["2"])
    with pytest.raises(SimulatedCrash), store.transaction() as txn:
        txn.write("layer/stopped", numbers(spark, 3))
        raise SimulatedCrash

    assert len(store.unused_folders()) == 3
    for folder in store.unused_folders():
        shutil.rmtree(folder)
    min(Path(store.root, "_commits").glob("*.json")).unlink()

    reopened = TableStore(spark, store.root)
    assert reopened.unused_folders() == []
    assert_rows_equal(reopened.read("whole"), [(2,)])
    assert_rows_equal(reopened.read("layer/parts"), [(1,), (12,), (22,)])
    assert_rows_equal(reopened.read("earlier/parts"), [(1,), (12,), (21,)])
    reopened.publish("whole", numbers(spark, 4))
    assert_rows_equal(store.read("whole"), [(4,)])


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="raw/nothing"):
        store.read("raw/nothing")


def test_scratch_tables_are_written_to_shared_folder(spark):
    (file,) = materialize(numbers(spark, 1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in file


def test_transaction_cleans_up_scratch_tables(spark, store):
    with store.transaction() as txn:
        scratch_df = txn.materialize(numbers(spark, 1), "numbers")
        folder = Path(urlparse(scratch_df.inputFiles()[0]).path).parents[1]
        txn.write("a", scratch_df)
        assert folder.exists()
    assert not folder.exists() and folder.parent.exists()
    assert_rows_equal(store.read("a"), [(1,)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
