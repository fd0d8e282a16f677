"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

Fingerprints are deduplicated before the similarity search, so only distinct ones are compared.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from batchbook.llm.frames import (
    document_key,
    pack_columns,
    make_text_udf,
    materialize_and_clean_shuffle,
    unpack_columns,
)
from batchbook.llm.hamming import find_hamming_edges
from batchbook.llm.words import shingle_hashes
from batchbook.operators.components import connected_components
from batchbook.operators.joins import salted_lookup
from batchbook.sources.scratch import materialize


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a long, with the bits that are set in over half of the shingle hashes.

    Null text and text without words have the fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_simhash, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its ids
    are null. Texts without words get no special handling. Only ``doc_id`` and ``text`` are read.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("code"))
    )
    component_ids = _min_rank_per_component(fingerprints, col("doc_id"), max_distance)
    return salted_lookup(
        fingerprints, component_ids, ["code"], "inner", ["doc_id"]
    ).select(
        "doc_id", col("code").alias("fingerprint"), col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept, nulls last; a hash of the text breaks ties.
    """
    fingerprint = simhash("text", shingle_words).alias("code")
    fingerprints = materialize(
        docs.select("doc_id", document_key().alias("key"), fingerprint)
    )
    rank = struct(col("doc_id").isNull().alias("is_unnumbered"), "doc_id", "key")
    representative_keys = _min_rank_per_component(
        fingerprints, rank, max_distance
    ).select("first.key")
    deduplicated = pack_columns(docs, key=document_key()).dropDuplicates(["key"])
    return unpack_columns(
        deduplicated.join(representative_keys.distinct(), "key", "left_semi")
    )


def _min_rank_per_component(
    fingerprints: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Return each ``code`` with the minimum rank in its connected component as ``first``."""
    vertices = materialize_and_clean_shuffle(
        fingerprints.groupBy("code").agg(F.min(rank).alias("first"))
    )
    edges = materialize_and_clean_shuffle(
        find_hamming_edges(vertices.select("code"), max_distance)
    )
    components = connected_components(edges).toDF("code", "component")
    labeled = materialize_and_clean_shuffle(vertices.join(components, "code", "left"))

    connected = labeled.where(col("component").isNotNull())
    min_ranks = connected.groupBy("component").agg(F.min("first").alias("first"))
    with_min_rank = salted_lookup(
        connected.drop("first"), min_ranks, ["component"], "inner", ["code"]
    )
    singletons = labeled.where(col("component").isNull())
    return singletons.unionByName(with_min_rank).drop("component")
