"""Test snapshot publishing, staging tables and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from batchbook.plans.ledger.migrations import ledger_fiscal_year_restatement
from batchbook.plans.orders.hazards import reference_backfill
from batchbook.sources.books import open_snapshot
from batchbook.sources.partitions import upsert
from batchbook.sources.scratch import CHECKPOINT_DIR_KEY, materialize, new_scratch_path
from batchbook.sources.staging import read_batches, write_staging_table
from batchbook.sources.tables import Tables
from tests.support import collect_records, values


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def test_tables_become_visible_atomically_on_publish(spark, tmp_path, pairs):
    txn = open_snapshot(spark, str(tmp_path)).begin()
    txn.append("one", pairs(("a", 1)))
    txn.append("two", pairs(("b", 2)))
    assert open_snapshot(spark, str(tmp_path)).table_names == []
    txn.publish()
    assert open_snapshot(spark, str(tmp_path)).table_names == ["one", "two"]


def test_second_publish_from_same_snapshot_fails(spark, tmp_path, pairs):
    snapshot = open_snapshot(spark, str(tmp_path))
    first_txn = snapshot.begin()
    second_txn = snapshot.begin()
    first_txn.append("table", pairs(("a", 1)))
    second_txn.append("table", pairs(("a", 2)))
    first_txn.publish()
    with pytest.raises(FileExistsError):
        second_txn.publish()
    assert values(open_snapshot(spark, str(tmp_path)).read("table"), "value") == [(1,)]


def test_upsert_preserves_earlier_snapshots_and_files(spark, tmp_path, pairs):
    expected, versions, seen_paths = {}, [], set()
    for i, keys in enumerate([("a", None), ("a", "b"), (None,), ("b",)]):
        txn = open_snapshot(spark, str(tmp_path)).begin()
        upsert(txn, "table", pairs(*[(key, i) for key in keys]), ["key"])
        expected |= dict.fromkeys(keys, i)
        versions.append(
            (txn.publish(), sorted(expected.items(), key=lambda row: row[0] or ""))
        )
        assert seen_paths <= (seen_paths := set(tmp_path.rglob("*")))
    for snapshot, rows in versions:
        assert values(snapshot.read("table"), "key", "value") == rows


def test_copied_directory_reads_own_files_with_merged_schema(spark, tmp_path, pairs):
    for df in (pairs(("a", 1)).drop("value"), pairs(("b", 2))):
        txn = open_snapshot(spark, str(tmp_path / "books")).begin()
        txn.append("log", df)
        txn.publish()
    log = open_snapshot(
        spark, str(shutil.copytree(tmp_path / "books", tmp_path / "twin"))
    ).read("log")
    assert values(log, "key", "value") == [("a", None), ("b", 2)]
    assert all("/twin/" in file for file in log.inputFiles())


def test_read_batches_prunes_partitions(spark, sample_dir, tmp_path):
    cells = Tables(spark, sample_dir).order_cells
    txn = open_snapshot(spark, str(tmp_path)).begin()
    write_staging_table(txn, "cells", cells)
    batch_id = cells.first().batch_id
    batches = spark.createDataFrame([(batch_id,)], "batch_id long")
    result = read_batches(txn.publish(), "cells", batches, "cell_id")
    assert values(result, "cell_id") == values(
        cells.where(cells.batch_id == batch_id), "cell_id"
    )
    assert len({Path(file).parent for file in result.inputFiles()}) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_new_scratch_path_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=sc, conf={}), "rows")


def test_backfill_is_idempotent_and_preserves_other_columns(
    spark, sample_dir, tmp_path
):
    assert (
        not reference_backfill(spark, sample_dir, str(tmp_path))
        .where("n_changed > 0")
        .isEmpty()
    )
    assert (
        reference_backfill(spark, sample_dir, str(tmp_path))
        .where("n_changed > 0")
        .isEmpty()
    )
    before = Tables(spark, sample_dir).sales_orders.drop("reference_2", "reference_3")
    after = (
        open_snapshot(spark, str(tmp_path)).read("sales_orders").select(*before.columns)
    )
    assert after.count() == before.count() and after.exceptAll(before).isEmpty()


def test_restatement_preserves_rows_and_changes_only_fiscal_year(
    spark, sample_dir, tmp_path
):
    summary = ledger_fiscal_year_restatement(spark, sample_dir, str(tmp_path))
    changes = collect_records(summary.where("old_fiscal_year != new_fiscal_year"))
    n_changed = sum(row["n_entries"] for row in changes)
    before = Tables(spark, sample_dir).ledger_entries
    after = open_snapshot(spark, str(tmp_path)).read("restated_ledger")
    assert after.exceptAll(before).count() == n_changed > 0
    assert before.drop("fiscal_year").exceptAll(after.drop("fiscal_year")).isEmpty()
