"""Exact Jaccard set-similarity self-join.

Identical sets are deduplicated and compared once, through a representative. Candidates come from
prefix filtering: with members sorted from most to least frequent, two similar sets must share one
of their few rarest members, so only those serve as join keys and very frequent members never
generate a pair. See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (WWW 2008). Where even the rarest members are frequent, sets must also match on their
next rarest shared member.
"""

from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    xxhash64,
)

from batchbook.functions.fingerprints import group_fingerprint
from batchbook.operators.joins import (
    HotKeys,
    join_many_to_many,
    lookup,
    salted_lookup,
    union_all,
)
from batchbook.operators.sequences import position, scan
from batchbook.sources.scratch import materialize

# Buckets with more sets than this are considered for splitting before pairs are generated.
MAX_BUCKET_SIZE = 32


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs ``a`` < ``b`` that meet the threshold, with ``n_shared`` and ``similarity``.

    ``members`` has the columns ``set_id`` and ``member`` (a row fingerprint). Duplicate rows are
    counted once. The threshold must be strictly between 0 and 1.
    """
    members = materialize(members.distinct())
    sets = members.groupBy("set_id").agg(
        F.count("*").alias("size"), group_fingerprint(col("member")).alias("content")
    )
    sets = materialize(sets)
    representatives = sets.groupBy("content", "size").agg(
        F.min("set_id").alias("original"), F.count("*").alias("n_copies")
    )
    sets = salted_lookup(
        sets, representatives, ["content", "size"], "inner", ["set_id"]
    )
    sets = materialize(sets.drop("content"))
    representatives = sets.where(col("set_id") == col("original"))

    set_sizes = representatives.select("set_id", "size")
    distinct_members = salted_lookup(
        members, set_sizes, ["set_id"], "inner", ["member"]
    )
    hot_members = HotKeys(members, ["member"], ["set_id"])
    similar_pairs = _find_similar_distinct_sets(
        distinct_members, hot_members, threshold
    )
    identical_pairs = representatives.where(col("n_copies") > 1).select(
        "set_id", "set_id", "size", lit(1.0)
    )
    return _expand_duplicate_sets(similar_pairs.union(identical_pairs), sets)


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _find_similar_distinct_sets(
    members: DataFrame, hot_members: HotKeys, threshold: Fraction
) -> DataFrame:
    # A member of only one set cannot produce a pair. It would rank last, so it is safe to drop.
    rarity = members.groupBy("member").agg((-F.count("*")).alias("rarity"))
    rarity = rarity.where(col("rarity") < -1)
    shared_members = materialize(
        lookup(members, rarity, ["member"], "inner", hot=hot_members)
    )
    ranked_members = scan(
        shared_members, ["set_id"], ["rarity", "member"], {"rank": position()}
    )
    candidates = _generate_candidate_pairs(
        _build_prefix_buckets(ranked_members, threshold), threshold
    )

    members_a = shared_members.select(col("set_id").alias("a"), "member")
    members_a = salted_lookup(members_a, candidates, ["a"], "inner", ["member"])
    members_b = shared_members.select(col("set_id").alias("b"), "member")
    union_size = col("sizes") - col("n_shared")
    return (
        lookup(members_a, members_b, ["b", "member"], "left_semi")
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("n_shared"))
        .where(_meets_threshold(col("n_shared"), threshold, union_size))
        .select(
            "a", "b", "n_shared", (col("n_shared") / union_size).alias("similarity")
        )
    )


def _build_prefix_buckets(ranked_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket each set by every member that could be the rarest it shares with a similar set.

    ``reach`` is an upper bound on the set's overlap with another set in that bucket.
    """
    # Two distinct sets that meet the threshold share at least this many members.
    max_depth = max(1, floor(threshold / (1 - threshold)))
    rank, size = col("rank"), col("size")
    prefix_members = ranked_members.where(
        _meets_threshold(rank + max_depth - 1, threshold, size)
    )
    prefix_members = materialize(
        prefix_members.select("set_id", "size", "rank", "member")
    )

    # Length filter: group sets by the bit length of their size, and replicate them to lower size
    # classes that could hold a match.
    size_class = length(F.bin(size))
    min_size_class = length(F.bin(F.floor(size * float(threshold))))
    buckets = (
        prefix_members.where(_meets_threshold(rank, threshold, size))
        .withColumn("size_class", explode(sequence(min_size_class, size_class)))
        .select(
            "set_id",
            "size",
            "rank",
            rank.alias("reach"),
            (col("size_class") != size_class).alias("visiting"),
            xxhash64("member", "size_class").alias("bucket"),
        )
    )
    final_buckets = []
    for depth in range(1, max_depth):
        bucket_stats = buckets.groupBy("bucket").agg(
            F.count("*").alias("n"), F.max(size).alias("size")
        )
        oversized = bucket_stats.where(
            col("n") > greatest(size, lit(MAX_BUCKET_SIZE))
        ).drop("size")
        if oversized.isEmpty():
            break
        unsplit, buckets = _split_oversized_buckets(
            buckets, materialize(oversized), prefix_members, depth, threshold
        )
        final_buckets.append(unsplit)
    return union_all(buckets, *final_buckets)


def _split_oversized_buckets(
    buckets: DataFrame,
    oversized: DataFrame,
    prefix_members: DataFrame,
    depth: int,
    threshold: Fraction,
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets by the next shared member; return the unsplit and the new buckets.

    Splitting a bucket of highly similar sets prunes few pairs, so it is also left unsplit.
    """
    next_members = prefix_members.drop("size").toDF("set_id", "next_rank", "member")
    max_overlap = col("next_rank") + depth
    oversized_rows = salted_lookup(buckets, oversized, ["bucket"], "inner", ["set_id"])
    sub_buckets = materialize(
        salted_lookup(next_members, oversized_rows, ["set_id"], "inner", ["member"])
        .where(
            (col("next_rank") < col("rank"))
            & _meets_threshold(max_overlap, threshold, col("size"))
        )
        .withColumns({"rank": col("next_rank"), "reach": max_overlap})
        .withColumn("finer", xxhash64("bucket", "member"))
    )
    buckets_to_split = materialize(
        sub_buckets.groupBy("bucket", "n", "finer")
        .count()
        .groupBy("bucket")
        .agg(F.sum(F.pow(col("count") / col("n"), 2)).alias("share_of_pairs_left"))
        .where(col("share_of_pairs_left") < 0.5)
    )
    unsplit = salted_lookup(
        buckets, buckets_to_split, ["bucket"], "left_anti", ["set_id"]
    )
    split = salted_lookup(
        sub_buckets, buckets_to_split, ["bucket"], "left_semi", ["set_id"]
    )
    return unsplit, split.withColumn("bucket", col("finer")).select(*buckets.columns)


def _generate_candidate_pairs(buckets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs within a bucket that could meet the threshold; ``a`` is the smaller set."""
    can_match_larger = _meets_threshold(
        col("reach"), 2 * threshold / (1 + threshold), col("size")
    )
    columns = ("bucket", "set_id", "size", "reach")
    larger = buckets.select(*columns).toDF("bucket", "b", "size_b", "reach_b")
    smaller = buckets.where(~col("visiting") & can_match_larger).select(*columns)
    total_size = col("size_a") + col("size_b")
    max_overlap = least("reach_a", "reach_b")
    return (
        join_many_to_many(
            larger, smaller.toDF("bucket", "a", "size_a", "reach_a"), ["bucket"]
        )
        .where(array("size_a", "a") < array("size_b", "b"))
        .where(_meets_threshold(max_overlap, threshold, total_size - max_overlap))
        .select("a", "b", total_size.alias("sizes"))
        .distinct()
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all pairs of the sets they represent."""
    set_mapping = sets.select("original", "set_id")
    left_expanded = lookup(set_mapping.toDF("a", "copy_a"), pairs, ["a"], "inner")
    return (
        join_many_to_many(left_expanded, set_mapping.toDF("b", "copy_b"), ["b"])
        .where((col("a") != col("b")) | (col("copy_a") < col("copy_b")))
        .select(
            least("copy_a", "copy_b").alias("a"),
            greatest("copy_a", "copy_b").alias("b"),
            "n_shared",
            "similarity",
        )
    )
