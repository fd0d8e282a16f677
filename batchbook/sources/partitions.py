"""Copy-on-write upserts and deletes by key that rewrite only the affected partitions.

Rows are hash-partitioned and sorted by key. A replacement is an anti-join and a union over the
affected partitions, written with dynamic partition overwrite. Output goes to the run's own folder,
so published files are never modified and readers scan plain Parquet.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from batchbook.observing import write_with_metrics
from batchbook.operators.joins import HotKeys, lookup
from batchbook.sizing import estimate_input_splits, get_shuffle_partitions
from batchbook.sources.books import PARTITION, TableManifest, Run, partition_no
from batchbook.sources.scratch import materialize

MIN_PARTITIONS = 8

# Partitions start at one split each. The table is repartitioned once their average exceeds this.
MAX_SPLITS_PER_PARTITION = 4

# Lets readers skip row groups that don't contain a batch. Parquet writes the Bloom filter only for
# columns without dictionary encoding, and picks the smallest candidate size that fits the IDs seen.
BATCH_BLOOM_FILTER = {
    "parquet.enable.dictionary#batch_id": "false",
    "parquet.bloom.filter.enabled#batch_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#batch_id": "8",
    "parquet.bloom.filter.max.bytes": str(2**18),
}


def partition_for_key(key_cols: Sequence[str], n_partitions: int) -> Column:
    """Return the hash partition number for the key columns."""
    return pmod(xxhash64(*key_cols), lit(n_partitions))


def write_partitioned_by_key(
    run: Run, table: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Overwrite a table, hash-partitioned by key, and return the written rows."""
    # The output may be far smaller than its input, so start with few partitions and grow later.
    n_partitions = max(
        min(estimate_input_splits(df), get_shuffle_partitions(run.spark)),
        MIN_PARTITIONS,
    )
    update_partition_listing(
        run,
        table,
        _overwrite_partitions(
            run.own_folder(table, fresh=False), df, key_cols, n_partitions
        ),
        None,
    )
    return run.read(table)


def replace_rows_by_key(
    run: Run, table: str, keys_df: DataFrame, new_df: DataFrame | None = None
) -> None:
    """Delete all rows whose key is in ``keys_df``, then insert ``new_df`` if given."""
    key_cols = keys_df.columns
    if table not in run:
        if new_df is not None:
            write_partitioned_by_key(run, table, new_df, key_cols)
        return
    folder = run.own_folder(table, fresh=False)
    schema = run.tables[table].schema
    n_partitions = run.tables[table].fan_out
    keys_df = keys_df.select(
        *[col(name).cast(schema[name].dataType) for name in key_cols]
    )
    affected_partitions = set(
        keys_df.agg(collect_set(partition_for_key(key_cols, n_partitions))).first()[0]
    )
    if not affected_partitions:
        return
    existing_df = run.read(table, affected_partitions)
    if needs_repartition(existing_df, len(affected_partitions)) and needs_repartition(
        run.read(table), n_partitions
    ):
        existing_df = run.read(table)
        affected_partitions = None
        n_partitions = estimate_input_splits(existing_df)
    hot_keys = HotKeys(existing_df, key_cols, spread_by=["*"])
    unchanged_df = lookup(
        existing_df, keys_df, key_cols, "left_anti", match_nulls=True, hot=hot_keys
    )
    merged_df = (
        unchanged_df
        if new_df is None
        else unchanged_df.unionByName(new_df, allowMissingColumns=True)
    )
    update_partition_listing(
        run,
        table,
        _overwrite_partitions(folder, merged_df, key_cols, n_partitions),
        affected_partitions,
    )


def upsert(run: Run, table: str, df: DataFrame, key_cols: Sequence[str]) -> None:
    """Insert rows, replacing existing rows with the same key. ``df`` is computed only once."""
    df = materialize(df, run.spark) if table in run else df
    replace_rows_by_key(run, table, df.select(*key_cols), df)


def update_partition_listing(
    run: Run, table: str, written: TableManifest, replaced: Collection[int] | None
) -> None:
    """Swap the ``replaced`` partitions (all if None) for ``written`` in the table's manifest.

    Partitions that end up empty are dropped from the manifest.
    """
    previous_folders = () if replaced is None else run.tables[table].folders
    unchanged_folders = [
        folder for folder in previous_folders if partition_no(folder) not in replaced
    ]
    run.tables[table] = TableManifest(
        written.schema, (*unchanged_folders, *written.folders), written.fan_out
    )


def list_written_partitions(
    schema: StructType, folder: str, partitions: Collection[int], n_partitions: int
) -> TableManifest:
    """Build a manifest of the partitions written to a folder."""
    return TableManifest(
        schema,
        tuple(f"{folder}/{PARTITION}={n}" for n in sorted(partitions)),
        n_partitions,
    )


def needs_repartition(df: DataFrame, n_files: int) -> bool:
    """Return whether stored data exceeds `MAX_SPLITS_PER_PARTITION` splits per intended file."""
    return estimate_input_splits(df) > MAX_SPLITS_PER_PARTITION * n_files


def _overwrite_partitions(
    folder: str, df: DataFrame, key_cols: Sequence[str], n_partitions: int
) -> TableManifest:
    """Overwrite the partitions present in ``df``, keeping any others that this run wrote."""

    def write(partitioned_df: DataFrame) -> None:
        writer = partitioned_df.sortWithinPartitions(
            PARTITION, *key_cols
        ).write.options(**BATCH_BLOOM_FILTER)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            folder, "overwrite", PARTITION
        )

    # Rebalancing produces one file per partition, but splits partitions skewed by a hot key.
    partitioned_df = df.withColumn(
        PARTITION, partition_for_key(key_cols, n_partitions)
    ).hint("rebalance", PARTITION)
    _, metrics = write_with_metrics(
        partitioned_df, write, partitions=collect_set(PARTITION)
    )
    return list_written_partitions(
        df.schema, folder, metrics["partitions"], n_partitions
    )
