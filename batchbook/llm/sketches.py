"""FracMinHash sketches, which keep every shingle hash below a fixed fraction of the hash range.

Sketch size grows with text length, and all texts use the same sampling threshold. A short text's
sketch can therefore be tested for containment in a long text's, and merging the sketches of many
texts gives the sketch of their union. See Irber et al., "Lightweight compositional analysis of
metagenomes with FracMinHash and minimum metagenome covers" (2022).

A sketch is a struct of ``digest``, a hash of all the words, and ``hashes``, the sampled hashes in
sorted order. Only sketches built with the same parameters are comparable.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    size,
    transform,
    try_divide,
)
from xxhash import xxh64_hexdigest

from batchbook.llm.frames import make_text_udf
from batchbook.llm.words import shingle_hashes
from batchbook.operators.joins import salted_lookup
from batchbook.sources.scratch import materialize


def sketch(
    text: Column | str, fraction: float = 1 / 8, shingle_words: int = 5
) -> Column:
    """Compute the sketch of a full text. Null is treated as empty, which yields no hashes."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    max_hash = int(fraction * 2**64) - 1

    def compute_sketch(content: bytes) -> tuple[str, np.ndarray]:
        hashes = shingle_hashes(content, shingle_words)
        sampled_hashes, _ = np.unique(hashes[hashes <= max_hash], return_counts=True)
        return xxh64_hexdigest(hashes.tobytes()), sampled_hashes.view(np.int64)

    return make_text_udf(compute_sketch, "struct<digest string, hashes array<long>>")(
        text
    )


def serialize_sketch(sketch_col: Column) -> Column:
    """Serialize a sketch as its digest, a colon, and its comma-separated hashes in hex."""
    hashes = array_join(
        transform(sketch_col["hashes"], lambda value: F.hex(value)), ","
    )
    return concat(sketch_col["digest"], lit(":"), lower(hashes))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    If ``query`` has no sampled hashes, returns 1 if the words are identical and 0 otherwise.
    """
    return _overlap_ratio(query, reference, size(query["hashes"]))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of the two texts' shingle sets.

    If neither sketch has sampled hashes, returns 1 if the words are identical and 0 otherwise.
    """
    return _overlap_ratio(
        left, right, size(array_union(left["hashes"], right["hashes"]))
    )


def _overlap_ratio(left: Column, right: Column, denominator: Column) -> Column:
    n_shared = size(array_intersect(left["hashes"], right["hashes"]))
    digests_match = (left["digest"] == right["digest"]).cast("double")
    return coalesce(try_divide(n_shared, denominator), digests_match)


def merge_sketches(
    df: DataFrame, sketch_col: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Merge the sketches in each group, returning distinct rows of ``by`` and ``hash``.

    A group can be as large as the corpus, so its sketch is stored as rows rather than an array.
    Null sketches are ignored, and null keys form their own group.
    """
    return df.select(*by, explode(sketch_col["hashes"]).alias("hash")).distinct()


def compute_containment(
    docs: DataFrame, sketch_col: Column, merged_sketch: DataFrame
) -> DataFrame:
    """Estimate each document's containment in a merged sketch, such as that of a test set.

    Returns ``doc_id``, ``n_hashes``, ``n_shared`` and ``containment``, which is null for a text
    with no sampled hashes. Rows with the same ``doc_id``, including null, count as one document.
    """
    doc_hashes = materialize(
        docs.select("doc_id", explode_outer(sketch_col["hashes"]).alias("hash"))
    )
    reference_hashes = merged_sketch.select(
        "hash", col("hash").alias("shared")
    ).distinct()
    return (
        salted_lookup(doc_hashes, reference_hashes, ["hash"], "left", ["doc_id"])
        .distinct()
        .groupBy("doc_id")
        .agg(count("hash").alias("n_hashes"), count("shared").alias("n_shared"))
        .withColumn("containment", try_divide("n_shared", "n_hashes"))
    )
