"""128-bit row fingerprints and order-independent group fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

FINGERPRINT_HALVES = ("high", "low")


def row_fingerprint(*values: Column) -> Column:
    """Hash the values into a fingerprint, treating null as a distinct value."""
    # Spark's hash functions skip nulls, so null flags distinguish (null, 'a') from ('a', null).
    hash_inputs = [part for value in values for part in (value.isNull(), value)]
    return struct(
        *[xxhash64(lit(half), *hash_inputs).alias(half) for half in FINGERPRINT_HALVES]
    )


def group_fingerprint(row_hash: Column) -> Column:
    """Aggregate `row_fingerprint` values into the fingerprint of a multiset of rows.

    Using a sum allows partial aggregation before the shuffle, so the group is never collected.
    """
    return struct(
        *[
            F.sum(row_hash[half].cast("decimal(20,0)")).alias(half)
            for half in FINGERPRINT_HALVES
        ]
    )
