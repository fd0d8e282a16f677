"""Skew handling distributes hot keys across tasks without changing the result."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lag,
    last,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from batchbook.functions.fingerprints import row_fingerprint
from batchbook.operators import joins, sequences
from batchbook.operators.set_similarity import find_similar_sets
from batchbook.plans.batches.repair import REPAIR_SPECS, repair_batches
from batchbook.plans.ledger.account_model import suggest_accounts
from batchbook.sizing import GROUP_LIMIT_SETTING
from batchbook.sources.books import open_snapshot
from batchbook.sources.partitions import write_partitioned_by_key, replace_rows_by_key
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables
from tests.company import MASTER_DATA, journal, journal_job, ledger, line
from tests.support import assert_same_rows, collect_records, write_tables


@pytest.fixture
def lopsided(spark):
    """Return 20,000 skewed rows in eight files: 50% have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id"))
    return materialize(spark.range(20_000, numPartitions=8).withColumn("key", key))


def max_rows_per_task(df) -> int:
    tasks_df = df.select(spark_partition_id().alias("task"))
    return max(
        row["count"] for row in collect_records(tasks_df.groupBy("task").count())
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, lopsided, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (3, "b"), (None, "c")], "key int, value string"
    )
    expected_df = lopsided.join(lookup_df, lopsided.key == lookup_df.key, how).drop(
        lookup_df.key
    )
    assert_same_rows(
        joins.salted_lookup(lopsided, lookup_df, ["key"], how, ["id"]),
        collect_records(expected_df),
    )


def test_salting_distributes_hot_key_without_aqe(as_if_large, lopsided, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    counts_df = lopsided.groupBy("key").count()
    assert (
        max_rows_per_task(joins.lookup(lopsided, counts_df, ["key"], "inner")) > 10_000
    )
    assert (
        max_rows_per_task(
            joins.salted_lookup(lopsided, counts_df, ["key"], "inner", ["id"])
        )
        < 8_000
    )


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark, settings):
    key = when(col("id") < 1_000, 0).otherwise(col("id"))
    df = materialize(spark.range(200_000).withColumn("key", key))

    def count_salts(n_partitions: int) -> int:
        settings({"spark.sql.shuffle.partitions": str(n_partitions)})
        _, replicated_df = joins.HotKeys(df, ["key"], ["id"]).salt(
            df, spark.range(1).toDF("key")
        )
        return replicated_df.count()

    assert (count_salts(4), count_salts(600)) == (1, 32)


@pytest.fixture
def heaviest_key_share(spark, monkeypatch, settings):
    """Return a function giving the largest row share of any join key in lookups whose left side has a given column."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataframe_cls, lookups = type(spark.range(0)), []
    original_join = dataframe_cls.join

    def join_spy(left_df, right_df, *args):
        keys = [
            name.removeprefix("_lookup_")
            for name in right_df.columns
            if "_lookup_" in name
        ]
        lookups.append((left_df, keys))
        return original_join(left_df, right_df, *args)

    def get_max_key_share(column: str) -> float:
        matching_lookups = [
            (df, keys) for df, keys in lookups if keys and column in df.columns
        ]
        key_counts = [df.groupBy(keys).count() for df, keys in matching_lookups]
        stats = [
            counts_df.agg(F.max("count"), F.sum("count")).first()
            for counts_df in key_counts
        ]
        return max(
            max_count / n_rows for max_count, n_rows in stats if (n_rows or 0) > 200
        )

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    return get_max_key_share


def test_account_suggestion_avoids_skew_on_hot_party(
    spark, tmp_path, heaviest_key_share
):
    rows = [
        {"party": f"C{i}" if i % 3 else "C1", "debit": 100 + i / 1e4}
        for i in range(900)
    ]
    ledger_df = Tables(
        spark, write_tables(tmp_path, ledger_entries=ledger(*rows))
    ).ledger_entries
    suggest_accounts(ledger_df, ledger_df)
    assert heaviest_key_share("entry_id") < 0.1


def test_set_similarity_avoids_skew_on_common_members_and_large_sets(
    spark, heaviest_key_share
):
    members = [
        (set_id, member) for set_id in range(300) for member in (-1, -2 - set_id)
    ]
    members += [
        (set_id, member) for set_id in (-1, -2) for member in range(300 + set_id)
    ]
    members_df = spark.createDataFrame(members, "set_id long, member long")
    sets_df = members_df.withColumn("member", row_fingerprint(col("member")))
    assert find_similar_sets(sets_df, Fraction(4, 5)).count() == 1
    assert heaviest_key_share("member") < 0.1


def test_repair_avoids_skew_on_large_journal(spark, tmp_path, heaviest_key_share):
    extra_lines = {
        i: line(i + 2, "Rosalda", (i // 2) * (-1) ** i) for i in range(4, 604)
    }
    staged = {
        "import_batches": [journal_job(1)],
        "journal_lines": journal(1, extra_lines),
    }
    tables = Tables(spark, write_tables(tmp_path, **staged, **MASTER_DATA))
    outcomes_df = repair_batches(open_snapshot(spark).begin(), REPAIR_SPECS[0], tables)
    assert outcomes_df.select("outcome", "fixes").collect() == [("repaired", "respell")]
    assert heaviest_key_share("row_id") < 0.1


def test_delete_by_key_avoids_skew_on_retained_hot_key(
    spark, lopsided, heaviest_key_share, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"})
    run = open_snapshot(spark).begin()
    write_partitioned_by_key(run, "staged", lopsided, ["key"])
    run = run.publish().begin()
    replace_rows_by_key(run, "staged", spark.range(1, 100).toDF("key"))
    assert run.read("staged").count() == 19_960
    assert heaviest_key_share("id") < 0.4


def test_aqe_splits_skewed_lookup_against_own_aggregate(
    as_if_large, lopsided, settings
):
    aqe_settings = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "skewJoin.skewedPartitionFactor": "1.5",
        "advisoryPartitionSizeInBytes": "1k",
        "forceOptimizeSkewedJoin": "false",
    }
    settings(
        {f"spark.sql.adaptive.{name}": value for name, value in aqe_settings.items()}
    )
    joined_df = joins.lookup(lopsided, lopsided.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
    aggregated_df.collect()
    assert "skew=true" in aggregated_df._jdf.queryExecution().executedPlan().toString()


def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(
    spark, lopsided, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    assert joins.prefilter_by_keys(lopsided, spark.range(3, 4).toDF("key")).count() == 1
    assert joins.prefilter_by_keys(lopsided, lopsided.select("key")) is lopsided


def test_tiled_join_matches_regular_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "PARTNERS_PER_TILE", 7)
    left_df = spark.range(90).select(nullif(col("id") % 3, lit(2)).alias("key"), "id")
    right_df = left_df.where("id < 50").toDF("key", "other")
    assert_same_rows(
        joins.join_many_to_many(left_df, right_df, ["key"]),
        collect_records(left_df.join(right_df, "key")),
    )


def test_blockwise_scan_matches_window_functions(spark, as_if_large):
    rng = random.Random(5)
    keys = ["hot"] * 8 + [None] * 4 + ["lone", "pair"]
    rows = [
        (
            key if key in ("hot", None) else f"{key} {number // 20}",
            rng.choice([None, "a", "é"]),
        )
        + (number, rng.choice([None] * 60 + [number]))
        for number, key in enumerate(rng.choices(keys, k=600))
    ]
    rows = spark.createDataFrame(
        rows, "key string, letter string, number int, rare int"
    )
    number, rare = col("number"), col("rare")
    running_aggs = {
        "position": sequences.position(),
        "sum": sequences.running_sum(number),
        "first": sequences.running_first(rare),
        "latest": sequences.running_last(rare),
        "previous": sequences.previous(number),
    }
    window_exprs = [
        row_number(),
        F.sum(number),
        first(rare, True),
        last(rare, True),
        lag(number),
    ]
    window = Window.partitionBy("key").orderBy("letter", "number")
    expected_df = rows.withColumns(
        {name: expr.over(window) for name, expr in zip(running_aggs, window_exprs)}
    )

    scanned_df = sequences.scan(rows, ["key"], ["letter", "number"], running_aggs)
    assert "_block" in scanned_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(scanned_df, collect_records(expected_df))


def test_block_count_scales_with_group_size(spark, as_if_large, settings):
    settings({"spark.sql.shuffle.partitions": "64", GROUP_LIMIT_SETTING: "100"})
    df = spark.range(250).withColumn("key", lit("hot"))
    scanned_df = sequences.scan(df, ["key"], ["id"], {"position": sequences.position()})
    rows = collect_records(scanned_df.withColumn("task", spark_partition_id()))
    assert sorted((row["id"], row["position"]) for row in rows) == list(
        enumerate(range(1, 251))
    )
    assert len({row["task"] for row in rows}) == 3
