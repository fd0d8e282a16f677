"""Skew-resistant joins for data where one key holds a large share of the rows.

None of them forces a broadcast. Spark broadcasts a side when its size is under
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from batchbook.sizing import fits_broadcast, is_small_input, get_shuffle_partitions
from batchbook.sources.scratch import materialize

# A key's load is its row count divided by the average number of rows per shuffle partition.
# Keys above this threshold are salted, so there are at most four hot keys per partition.
HOT_KEY_LOAD_THRESHOLD = 0.25
SALTS_PER_LOAD = 8
SAMPLED_ROWS_PER_TASK = 200

PARTNERS_PER_TILE = 512


def not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this supports pushdown."""
    return rows.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


class HotKeys:
    """The most frequent keys of a DataFrame, for salting joins on it or on rows derived from it.

    Hot keys are detected lazily from a sample of the key columns whose size scales with the number
    of shuffle partitions. ``spread_by`` lists columns that distinguish rows with the same key.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], spread_by: Sequence[str]):
        self._rows = rows
        self._key = key
        self._spread_by = spread_by

    @cached_property
    def _negligible(self) -> bool:
        return is_small_input(self._rows)

    @cached_property
    def _hashes_by_salts(self) -> dict[int, list[int]]:
        """Hot key hashes, grouped by the number of salts they need (a power of two)."""
        n_rows = max(self._rows.count(), 1)
        n_partitions = get_shuffle_partitions(self._rows.sparkSession)
        n_sampled = min(n_rows, SAMPLED_ROWS_PER_TASK * n_partitions)
        sample = self._rows.sample(n_sampled / n_rows, seed=0)
        key_counts = sample.groupBy(xxhash64(*self._key)).count()
        hot_hashes = defaultdict(list)
        for key_hash, count in key_counts.where(
            col("count") > HOT_KEY_LOAD_THRESHOLD * n_sampled / n_partitions
        ).collect():
            load = count / n_sampled * n_partitions
            hot_hashes[2 ** math.ceil(math.log2(SALTS_PER_LOAD * load))].append(
                key_hash
            )
        return hot_hashes

    def matter_for(self, table: DataFrame) -> bool:
        """Check whether a join with ``table`` might shuffle enough rows to overload a task."""
        return not (self._negligible or fits_broadcast(table))

    def salt(self, rows: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Spread each hot key's rows over ``_salt`` values, and replicate its ``table`` rows."""
        key_cols = [
            col(name).cast(self._rows.schema[name].dataType) for name in self._key
        ]
        n_salts = lit(1)
        for salt_count, hashes in self._hashes_by_salts.items():
            n_salts = when(xxhash64(*key_cols).isin(hashes), salt_count).otherwise(
                n_salts
            )
        # The salt is deterministic, so a retried task distributes its rows the same way.
        row_salt = pmod(F.hash(spark_partition_id(), *self._spread_by), n_salts)
        return (
            rows.withColumn("_salt", row_salt),
            table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))),
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table without forcing all rows of a key through one task.

    If the table is too large to broadcast, the ``hot`` keys are salted.

    Other keys are left to adaptive query execution (AQE). AQE splits a skewed join only when both
    sides come directly from a shuffle and no later step reuses its partitioning, which isn't true
    of a plain join of lines to their own per-batch totals. A null-safe condition hashes the keys
    differently from any grouping on them, so this join gets its own shuffles. Null keys still
    never match, unless ``match_nulls`` is set.
    """
    if not match_nulls:
        table = not_null(table, *on)
        if how in ("inner", "left_semi"):
            rows = not_null(rows, *on)
    salt_cols = []
    if hot and hot.matter_for(table):
        # Spark greatly overestimates aggregate sizes. Materializing may enable a broadcast join.
        table = materialize(table)
        if not fits_broadcast(table):
            (rows, table), salt_cols = hot.salt(rows, table), ["_salt"]
    aliases = {name: f"_lookup_{name}" for name in (*on, *salt_cols)}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    joined = rows.join(table.withColumnsRenamed(aliases), condition, how)
    return joined.drop(*aliases.values(), *salt_cols)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run `lookup`, salting the hot keys of ``rows``. Use on stored data that is cheap to scan."""
    return lookup(rows, table, on, how, hot=HotKeys(rows, on, spread_by))


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows whose keys aren't in ``keys_df``, but only if that needs no shuffle.

    Callers must tolerate extra rows. This keeps a small run from shuffling a large table.
    """
    if not fits_broadcast(keys_df):
        return rows
    return rows.join(keys_df, keys_df.columns, "left_semi")


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may be duplicated on both sides.

    Such keys produce far more output rows than input rows, which AQE cannot detect. Each key's
    right-side rows are therefore salted into tiles of bounded size, joined by different tasks.
    """
    right = materialize(right)
    tile_counts = right.groupBy(*on).agg(
        ceil(F.count("*") / PARTNERS_PER_TILE).alias("_n_tiles")
    )
    all_tile_ids = explode(sequence(lit(0), col("_n_tiles") - 1))
    tile_id = pmod(xxhash64(*right.columns), "_n_tiles")
    left = lookup(left, tile_counts, on, "inner").withColumn("_tile", all_tile_ids)
    right = salted_lookup(right, tile_counts, on, "inner", right.columns).withColumn(
        "_tile", tile_id
    )
    repartitioned = left.repartition(
        get_shuffle_partitions(left.sparkSession), *on, "_tile"
    )
    return repartitioned.join(right, [*on, "_tile"]).drop("_tile", "_n_tiles")
