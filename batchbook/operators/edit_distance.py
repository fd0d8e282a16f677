"""Exact similarity joins for strings within edit distance one or two, using only equi-joins.

An edit inserts, deletes or replaces one code point. Strings match only within the same
``scope``, such as the entity type of a name.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    get,
    greatest,
    levenshtein,
    lit,
    max_by,
    md5,
    min_by,
    overlay,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from batchbook.operators.joins import lookup
from batchbook.sources.scratch import materialize

MAX_DISTANCE = 2
N_SEGMENTS = 6

# Buckets with more names than this are split further before candidates are compared.
MAX_BUCKET_SIZE = 16


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the code point at a 1-based position. Position 0 leaves the text unchanged."""
    return when(position == 0, text).otherwise(overlay(text, lit(""), position, lit(1)))


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges (a, b) with the same connected components as all pairs at edit distance one.

    ``texts`` has one ``node`` per distinct ``scope`` and ``text``. Texts that are equal after
    deleting the same position differ only at that position, so linking each to the smallest node
    among them is enough. A bucket holds at most one text per position and alphabet character.
    """
    variants = texts.withColumn("place", explode(sequence(lit(0), F.length("text"))))
    bucketed = variants.select(
        "node",
        "scope",
        "place",
        unhex(md5(_delete_char_at(col("text"), col("place")))).alias("bucket"),
    )
    unedited_node = F.min(when(col("place") == 0, col("node")))
    neighbor = coalesce(
        unedited_node.over(Window.partitionBy("scope", "bucket")),
        F.min("node").over(Window.partitionBy("scope", "bucket", "place")),
    )
    return bucketed.select(col("node").alias("a"), neighbor.alias("b"))


def find_nearest_names(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Find the nearest of ``names`` (scope, text, name) for each of ``queries`` (scope, text).

    Returns scope, text, name, distance and ``tied`` for the queries that have a name within two
    edits. Ties resolve to the smallest name and set ``tied`` to true. Both inputs are read more
    than once.

    Two edits affect at most two of a name's six segments, so a match shares the other four.
    When many names share those segments, as numbered accounts do, the bucket is split by the
    variants of the two remaining segments with up to two deletions.
    """
    shifts = list(product((-1, 0, 1), repeat=2))
    probes = materialize(
        _assign_buckets(queries.select("scope", "text"), shifts).distinct()
    )
    name_index = (
        _assign_buckets(names, [(0, 0)])
        .drop("scope")
        .withColumnRenamed("text", "name_text")
    )
    name_index = materialize(
        lookup(name_index, probes.select("bucket"), ["bucket"], "left_semi")
    )

    bucket_flags = name_index.groupBy("bucket").agg(
        (count("*") > MAX_BUCKET_SIZE).alias("crowded")
    )
    candidates = lookup(
        _split_oversized_buckets(probes, bucket_flags),
        _split_oversized_buckets(name_index, bucket_flags),
        ["bucket"],
        "inner",
    )
    scored = candidates.withColumn(
        "distance", levenshtein("text", "name_text", MAX_DISTANCE)
    )
    min_nearest_name = min_by("name", struct("distance", "name"))
    max_nearest_name = max_by("name", struct(-col("distance"), "name"))
    return (
        scored.where(col("distance") >= 0)
        .groupBy("scope", "text")
        .agg(
            min_nearest_name.alias("name"),
            F.min("distance").cast("long").alias("distance"),
            (min_nearest_name != max_nearest_name).alias("tied"),
        )
    )


def _assign_buckets(texts: DataFrame, shifts: Sequence[tuple[int, int]]) -> DataFrame:
    """Add a ``bucket`` per omitted segment pair and shift, with the omitted segments as ``rest``.

    A shift gives how much longer each omitted segment is in this text than in the target name.
    """
    masks = [
        [*pair, *shift]
        for pair in combinations(range(N_SEGMENTS), 2)
        for shift in shifts
    ]
    first, second, first_shift, second_shift = (get("way", index) for index in range(4))
    length = F.length("text")

    def segment_start(segment: Column) -> Column:
        return (segment * col("name_length") / N_SEGMENTS).cast("int")

    gap_offsets = {
        "first_from": segment_start(first),
        "first_to": segment_start(first + 1) + first_shift,
        "second_from": segment_start(second) + first_shift,
        "second_to": segment_start(second + 1) + first_shift + second_shift,
    }
    offsets = [lit(0), *map(col, gap_offsets), length]
    head, first_gap, middle, second_gap, tail = (
        col("text").substr(begin + 1, end - begin) for begin, end in pairwise(offsets)
    )
    signature = xxhash64("name_length", first, second, head, middle, tail)
    # A text too short for a shift gets a spurious bucket, which at worst adds extra candidates.
    return (
        texts.withColumn(
            "way", explode(from_json(lit(str(masks)), "array<array<int>>"))
        )
        .withColumn("name_length", length - first_shift - second_shift)
        .withColumns(gap_offsets)
        .select(
            *texts.columns,
            struct("scope", signature.alias("shape")).alias("bucket"),
            concat(first_gap, second_gap).alias("rest"),
        )
    )


def _split_oversized_buckets(df: DataFrame, bucket_flags: DataFrame) -> DataFrame:
    """Split each oversized bucket into one per variant of ``rest`` with up to two deletions."""
    last_position = when(col("crowded"), F.length("rest")).otherwise(0)
    earlier_positions = sequence(lit(0), greatest(col("later") - 1, lit(0)))
    variant = _delete_char_at(
        _delete_char_at(col("rest"), col("later")), col("earlier")
    )
    signature = xxhash64("bucket.shape", when(col("crowded"), variant))
    return (
        lookup(df, bucket_flags, ["bucket"], "inner")
        .withColumn("later", explode(sequence(lit(0), last_position)))
        .withColumn("earlier", explode(earlier_positions))
        .withColumn("bucket", col("bucket").withField("shape", signature))
        .drop("crowded", "rest", "later", "earlier")
    )
