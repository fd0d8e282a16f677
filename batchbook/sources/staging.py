"""Staging tables in which any set of batches can be read, replaced or cleared.

They are hash-partitioned by batch ID (see `partitions`), so a few batches can be read or reloaded
without a full scan, and millions of batches don't create millions of folders.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from batchbook.operators.joins import prefilter_by_keys, salted_lookup
from batchbook.sources.books import PARTITION, Snapshot, Run
from batchbook.sources.partitions import (
    write_partitioned_by_key,
    partition_for_key,
    replace_rows_by_key,
)
from batchbook.sources.scratch import materialize

JOURNAL_STAGING = "journal_staging"
ORDER_STAGING = "order_staging"

# Maximum number of batch IDs to inline in a scan's IN predicate.
MOST_IDS_IN_FILTER = 1_000


def write_staging_table(run: Run, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a staging table and return the written rows."""
    return write_partitioned_by_key(run, table, df, ["batch_id"])


def clear_batches(run: Run, table: str, batches: DataFrame) -> None:
    """Delete all staged rows of the given batches."""
    replace_rows_by_key(run, table, batches.select("batch_id"))


def replace_batches(
    run: Run, table: str, batches: DataFrame, df: DataFrame
) -> DataFrame:
    """Replace the staged rows of the given batches with ``df`` and return the written rows."""
    if table not in run:
        return write_staging_table(run, table, df)
    df = materialize(df)
    replace_rows_by_key(run, table, batches.select("batch_id"), df)
    return df


class BatchSelection:
    """A set of batch IDs used to prune scans on a best-effort basis.

    A small set becomes a predicate pushed down to Parquet, which skips row groups by statistics,
    dictionary or Bloom filter. A larger set is broadcast and drives dynamic partition pruning on
    staging tables. A set too large to broadcast prunes nothing.
    """

    def __init__(self, batches: DataFrame):
        self._batches = batches.select(col("batch_id").cast("long"))

    @cached_property
    def _hashes(self) -> dict[int, int] | None:
        """The hash of each batch ID, or None if there are more than `MOST_IDS_IN_FILTER`."""
        hashed_df = self._batches.dropna().withColumn("hash", xxhash64("batch_id"))
        id_hashes = (
            hashed_df.orderBy("batch_id").limit(MOST_IDS_IN_FILTER + 1).collect()
        )
        return dict(id_hashes) if len(id_hashes) <= MOST_IDS_IN_FILTER else None

    def filter(self, df: DataFrame) -> DataFrame:
        """Filter by batch ID with an IN predicate, or return all rows if there are too many IDs."""
        if self._hashes is None:
            return df
        return df.where(f"batch_id IN ({', '.join(map(str, self._hashes)) or 'NULL'})")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to the selected batches, unless that would require a shuffle."""
        return (
            prefilter_by_keys(df, self._batches)
            if self._hashes is None
            else self.filter(df)
        )

    def scan(self, snapshot: Snapshot, table: str) -> DataFrame:
        """Read a staging table filtered as in `narrow`, with partition pruning."""
        manifest = snapshot.tables[table]
        if self._hashes is not None:
            partitions = {
                id_hash % manifest.fan_out for id_hash in self._hashes.values()
            }
            return self.filter(snapshot.read(table, partitions))
        keys_df = self._batches.withColumn(
            PARTITION, partition_for_key(["batch_id"], manifest.fan_out)
        )
        # Dynamic partition pruning requires a filter on the other join side, even a trivial one.
        keys_df = keys_df.where(col(PARTITION) < manifest.fan_out)
        return prefilter_by_keys(manifest.scan(snapshot.spark), keys_df).drop(PARTITION)


def read_batches(
    snapshot: Snapshot, table: str, batches: DataFrame, row_number_col: str
) -> DataFrame:
    """Read the staged rows of any number of batches, joined with the columns of ``batches``.

    ``row_number_col`` identifies the rows within a batch and is used to salt the join.
    """
    staged_df = BatchSelection(batches).scan(snapshot, table)
    return salted_lookup(staged_df, batches, ["batch_id"], "inner", [row_number_col])
