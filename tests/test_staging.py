"""Reading or replacing a few batches avoids a full scan or rewrite of the staging table."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import concat, explode, lit, sequence, sha2
from batchbook.sources import staging
from batchbook.sources.books import open_snapshot
from batchbook.sources.partitions import MIN_PARTITIONS, upsert
from batchbook.sources.scratch import materialize
from batchbook.sources.staging import (
    BatchSelection,
    clear_batches,
    replace_batches,
    write_staging_table,
)
from tests.support import get_file_mtimes, find_plan_nodes, sum_scan_metric, values


def lines(spark, batch_ids, lines_per_batch: int = 3, version: str = "old"):
    line_numbers = explode(sequence(lit(1), lit(lines_per_batch))).alias("line")
    return batches(spark, batch_ids).select(
        "*", line_numbers, lit(version).alias("version")
    )


def batches(spark, batch_ids):
    return materialize(
        spark.createDataFrame([(batch_id,) for batch_id in batch_ids], "batch_id long")
    )


@pytest.fixture
def staged(spark, tmp_path):
    run = open_snapshot(spark, str(tmp_path)).begin()
    write_staging_table(run, "lines", lines(spark, range(80)))
    return run.publish()


def test_reload_rewrites_only_affected_partition_and_reads_need_no_join(
    spark, staged, tmp_path
):
    original_mtimes = get_file_mtimes(tmp_path)
    run = staged.begin()
    replace_batches(run, "lines", batches(spark, [7]), lines(spark, [7], 2, "new"))
    published = run.publish()

    dirs_before, dirs_after = (
        set(snapshot.tables["lines"].folders) for snapshot in (staged, published)
    )
    assert (
        len(dirs_before) == len(dirs_after) == MIN_PARTITIONS
        and len(dirs_after - dirs_before) == 1
    )
    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()
    df = published.read("lines")
    assert values(df.where("batch_id = 7"), "version") == [("new",)] * 2
    assert (df.count(), staged.read("lines").count()) == (239, 240)
    node_names = {node.nodeName().split()[0] for node in find_plan_nodes(df, "")}
    assert node_names <= {
        "Scan",
        "ColumnarToRow",
        "InputAdapter",
        "Project",
        "WholeStageCodegen",
    }


@pytest.mark.parametrize("in_same_run", [False, True])
def test_partitions_that_become_empty_are_cleared(spark, tmp_path, in_same_run):
    run = open_snapshot(spark, str(tmp_path)).begin()
    write_staging_table(run, "lines", lines(spark, range(20)))
    run = run if in_same_run else run.publish().begin()
    replace_batches(
        run, "lines", batches(spark, range(1, 20)), lines(spark, [19], 1, "new")
    )
    assert values(run.read("lines"), "batch_id", "version") == [
        *[(0, "old")] * 3,
        (19, "new"),
    ]
    clear_batches(run, "lines", batches(spark, [19]))
    assert values(run.read("lines"), "batch_id") == [(0,)] * 3
    clear_batches(run, "lines", batches(spark, [0]))
    run.publish()
    empty_df = open_snapshot(spark, str(tmp_path)).read("lines")
    assert (
        empty_df.columns == ["batch_id", "line", "version"] and empty_df.collect() == []
    )


def test_upsert_repartitions_table_with_oversized_partitions(spark, tmp_path, settings):
    def create_df(n_rows: int, salt: str):
        return spark.range(n_rows).select(
            "id", sha2(concat("id", lit(salt)), 256).alias("v")
        )

    run = open_snapshot(spark, str(tmp_path)).begin()
    upsert(run, "table", create_df(20_000, "old"), ["id"])
    run = run.publish().begin()
    settings({"spark.sql.files.maxPartitionBytes": "32k"})
    upsert(run, "table", create_df(1, "new"), ["id"])
    assert run.tables["table"].fan_out > 4 * MIN_PARTITIONS
    expected_df = create_df(20_000, "old").where("id > 0").union(create_df(1, "new"))
    assert values(run.read("table"), "id", "v") == values(expected_df, "id", "v")


def test_large_batch_selection_uses_dynamic_partition_pruning(
    spark, staged, monkeypatch
):
    monkeypatch.setattr(staging, "MOST_IDS_IN_FILTER", 1)
    df = BatchSelection(batches(spark, [3, 4])).scan(staged, "lines")
    assert "dynamicpruning" in df._jdf.queryExecution().executedPlan().toString()
    assert values(df, "batch_id") == [(3,)] * 3 + [(4,)] * 3
    assert sum_scan_metric(df, "version", "numPartitions") <= 2


def test_batch_selection_too_large_to_broadcast_returns_all_matching_rows(
    spark, staged, as_if_large, monkeypatch
):
    monkeypatch.setattr(staging, "MOST_IDS_IN_FILTER", 1)
    df = staging.read_batches(staged, "lines", batches(spark, [3, 4, 999]), "line")
    assert values(df, "batch_id") == [(3,)] * 3 + [(4,)] * 3


def test_bloom_filter_skips_row_group_for_missing_batch_within_min_max_range(
    spark, tmp_path
):
    run = open_snapshot(spark, str(tmp_path)).begin()
    write_staging_table(
        run, "lines", spark.range(0, 8_000, 2).selectExpr("id AS batch_id", "1 AS line")
    )
    snapshot = run.publish()
    column_chunks_sql = f"parquet_metadata('{tmp_path}/lines/*/*/*.parquet') WHERE path_in_schema = 'batch_id'"
    filter_size_checks = duckdb.sql(
        f"SELECT DISTINCT bloom_filter_length < 5000 FROM {column_chunks_sql}"
    ).fetchall()
    assert filter_size_checks == [(True,)]
    for batch_id, should_read in ((4_001, False), (4_000, True)):
        df = BatchSelection(batches(spark, [batch_id])).scan(snapshot, "lines")
        assert (sum_scan_metric(df, "line", "numOutputRows") > 0) == should_read
