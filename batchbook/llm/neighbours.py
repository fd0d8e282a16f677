"""Maximum inner product search (MIPS) using collision-counting LSH.

Each hash function is one random projection, stored as a sorted array. A query collides with the
vectors inside a window around its own projection, and only candidates that collide under enough
hash functions are scored exactly. Widening the windows acts as virtual rehashing for a larger
radius, without rebuilding the index. See Gan et al., "Locality-sensitive hashing scheme based on
dynamic collision counting" (SIGMOD 2012), and Huang et al., "Query-aware locality-sensitive
hashing" (VLDB 2015).

An extra dimension maps a shard's vectors onto the unit sphere, where a larger inner product means
a smaller distance. Vectors are hash-partitioned by id into shards, and queries into blocks. Each
task searches one shard for one block, so task size is independent of data volume and skew.
"""

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from batchbook.llm.frames import materialize_and_clean_shuffle

SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "dimension": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.float64()),
        "sorted_projections": pa.list_(pa.float32()),
        "sorted_vectors": pa.list_(pa.int32()),
    }
)
SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

FIRST_RADIUS, LEAST_GROWTH = 0.5, 1.1

# Window half-width as a multiple of the search radius. This value best separates the collision
# rates of near and slightly farther vectors.
COLLISION_WINDOW = 1.2

# Approximate number of pages per sorted projection array. Windows are aligned to page boundaries.
N_PAGES = 256

QUERIES_PER_BATCH = 128
COMPONENTS_PER_BATCH = 2**15


class CollisionIndex(NamedTuple):
    """A materialized LSH index (one row per shard and dimension) and its build parameters."""

    shards: DataFrame
    n_shards: int
    n_projections: int
    seed: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, nonzero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    vectors = df.select(col("vec_id").cast("long"), "embedding")
    return vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)


def build_index(
    vectors: DataFrame,
    n_projections: int = 128,
    vectors_per_shard: int = 4_096,
    seed: int = 0,
) -> CollisionIndex:
    """Index the rows that pass `filter_valid_vectors`, ignoring duplicates and extra columns."""
    n_shards = math.ceil(vectors.count() / vectors_per_shard) or 1

    def index_shard(key: tuple, rows: pa.Table) -> pa.Table:
        matrix = _to_matrix(rows["embedding"])
        scaled = matrix / _row_norms(matrix).max()
        augmented = np.column_stack(
            [scaled, np.sqrt((1 - _row_norms(scaled) ** 2).clip(min=0))]
        )
        projections = (
            _generate_projections(n_projections, augmented.shape[1], seed) @ augmented.T
        )
        order = projections.argsort(axis=1)
        sorted_projections = np.take_along_axis(projections, order, axis=1).astype(
            np.float32
        )
        arrays = [
            rows["vec_id"].to_numpy(),
            matrix,
            sorted_projections,
            order.astype(np.int32),
        ]
        return pa.table(
            [[part.as_py()] for part in key] + [[arr.ravel()] for arr in arrays],
            SHARD_SCHEMA,
        )

    shards = (
        filter_valid_vectors(vectors)
        .distinct()
        .withColumns({"shard": _hash_bucket(n_shards), "dimension": size("embedding")})
        .groupBy("shard", "dimension")
        .applyInArrow(index_shard, from_arrow_schema(SHARD_SCHEMA))
    )
    return CollisionIndex(
        materialize_and_clean_shuffle(shards), n_shards, n_projections, seed
    )


def search(
    index: CollisionIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.9,
    queries_per_block: int = 4_096,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is
    the inner product of the original vectors, in double precision; ties go to the smaller id.
    Queries are also filtered with `filter_valid_vectors`. Each query is compared with indexed
    vectors of the same dimension and a different id, and all of them are returned if there are
    fewer than ``k``. An id with multiple vectors is ranked by its highest score. ``recall`` is the
    minimum probability that a true neighbour reaches the collision threshold.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError("k must be positive, and recall between 0 and 1")
    queries = materialize_and_clean_shuffle(filter_valid_vectors(queries).distinct())
    n_blocks = math.ceil(queries.count() / queries_per_block) or 1
    threshold = collision_threshold(index.n_projections, recall)
    seed = index.seed

    def search_shard(shards: pa.Table, block: pa.Table) -> pa.Table:
        results = [SEARCH_RESULT_SCHEMA.empty_table()]
        for shard_row in shards.to_struct_array():
            shard = _Shard(shard_row, seed)
            same_dim_queries = block.filter(
                pc.equal(pc.list_value_length(block[1]), shard_row["dimension"])
            )
            for batch in same_dim_queries.combine_chunks().to_batches(
                QUERIES_PER_BATCH
            ):
                results.append(
                    shard.search(
                        batch[0].to_numpy(), _to_matrix(batch[1]), k, threshold
                    )
                )
        return _select_top_k(pa.concat_tables(results), k)

    def explode_range(count: int):
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    shards = index.shards.withColumn("block", explode_range(n_blocks))
    blocks = queries.withColumn("shard", explode_range(index.n_shards))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        shards.groupBy("shard", "block")
        .cogroup(
            blocks.withColumn("block", _hash_bucket(n_blocks)).groupBy("shard", "block")
        )
        .applyInArrow(search_shard, from_arrow_schema(SEARCH_RESULT_SCHEMA))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def collision_threshold(n_projections: int, recall: float) -> int:
    """Return the collision count a vector at the search radius reaches with probability ``recall``."""
    rate = math.erf(COLLISION_WINDOW / math.sqrt(2))
    collision_dist = NormalDist(
        n_projections * rate, math.sqrt(n_projections * rate * (1 - rate))
    )
    return min(max(math.floor(collision_dist.inv_cdf(1 - recall)), 0), n_projections)


def _hash_bucket(n_buckets: int):
    return pmod(xxhash64("vec_id"), lit(n_buckets))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(float).reshape(len(lists), -1)


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(matrix, axis=1, initial=0)


def _generate_projections(count: int, dimension: int, seed: int) -> np.ndarray:
    """Generate random directions in orthogonal blocks, which reduces collision count variance."""
    rng = np.random.default_rng(seed)
    shape = (dimension, min(count, dimension))
    blocks = [
        np.linalg.qr(rng.normal(size=shape))[0].T for _ in range(0, count, dimension)
    ]
    return np.vstack(blocks)[:count] * math.sqrt(dimension)


def _count_set_bits(bitmaps: list[np.ndarray], length: int) -> np.ndarray:
    """Count how many bitmaps have each bit set, using full adders over whole bitmaps."""
    counts = np.zeros((len(bitmaps[0]), length), np.min_scalar_type(len(bitmaps)))
    for bit in range(len(bitmaps).bit_length()):
        total, carries = bitmaps.pop(), []
        while bitmaps:
            a = bitmaps.pop()
            b = bitmaps.pop() if bitmaps else 0
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & total)
            total ^= partial_sum
        counts += np.unpackbits(total, 1, length, "little") * counts.dtype.type(
            1 << bit
        )
        bitmaps = carries
    return counts


class _Shard:
    """An index shard loaded into memory for search.

    ``before[j, page]`` is a bitmap of the vectors that precede a page of the j-th sorted array,
    so the vectors in a window are the difference of two bitmaps.
    """

    def __init__(self, shard_row: pa.StructScalar, seed: int):
        self.ids, vectors, sorted_projections, order = (
            shard_row[name].values.to_numpy() for name in SHARD_SCHEMA.names[2:]
        )
        n_vectors = len(self.ids)
        self.vectors = vectors.reshape(n_vectors, -1)
        order = order.reshape(-1, n_vectors)
        self.n_repeated_ids = n_vectors - len(set(self.ids.tolist()))
        self.directions = _generate_projections(
            len(order), self.vectors.shape[1] + 1, seed
        )[:, :-1]
        self.scale = _row_norms(self.vectors).max()

        page_size = math.ceil(n_vectors / N_PAGES)
        pages = np.arange(n_vectors) // page_size
        midpoints = (np.arange(0, n_vectors, page_size) + page_size // 2).clip(
            max=n_vectors - 1
        )
        self.page_middles = sorted_projections.reshape(-1, n_vectors).take(
            midpoints, axis=1
        )
        self.before = np.zeros(
            (len(order), len(midpoints) + 1, math.ceil(n_vectors / 8)), np.uint8
        )
        for bitmaps, vector_idx in zip(self.before, order):
            np.add.at(
                bitmaps,
                (pages + 1, vector_idx // 8),
                (1 << vector_idx % 8).astype(np.uint8),
            )
        np.bitwise_or.accumulate(self.before, axis=1, out=self.before)

        rates = (np.arange(len(order) + 1) + 1) / (len(order) + 2)
        distances = [
            COLLISION_WINDOW / NormalDist().inv_cdf((1 + rate) / 2) for rate in rates
        ]
        self.growth = np.maximum(distances, LEAST_GROWTH)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, threshold: int
    ) -> pa.Table:
        """Expand each query's search radius until it contains the k-th best scored candidate.

        Until k candidates are scored, the next radius is estimated from the k-th highest
        collision count.
        """
        norms = _row_norms(queries)
        centres = self.directions @ (queries / norms[:, None]).T
        is_unscored = ids[:, None] != self.ids
        n_top = min(k + self.n_repeated_ids, len(self.ids))
        top_scores = np.full((len(ids), n_top), -np.inf)
        results = []

        active_queries = np.arange(len(ids))
        radii = np.full(len(ids), FIRST_RADIUS)
        while len(active_queries):
            counts = self._collisions(
                centres[:, active_queries], COLLISION_WINDOW * radii
            )
            is_candidate = (counts >= threshold) & is_unscored[active_queries]
            rows, columns = np.divmod(np.flatnonzero(is_candidate), len(self.ids))
            rows = active_queries[rows]
            scores = self._inner_products(queries, rows, columns)
            is_unscored[rows, columns] = False
            top_scores = _update_top_scores(top_scores, rows, scores)
            is_top = scores >= top_scores[rows, 0]
            top_matches = [ids[rows[is_top]], self.ids[columns[is_top]], scores[is_top]]
            results.append(pa.table(top_matches, SEARCH_RESULT_SCHEMA))

            kth_distance = np.sqrt(
                (2 - 2 * top_scores[:, 0] / norms / self.scale).clip(min=0)
            )[active_queries]
            growth = np.full(len(radii), LEAST_GROWTH)
            sorted_counts = np.sort(counts[np.isinf(kth_distance)], kind="stable")
            growth[np.isinf(kth_distance)] = self.growth[sorted_counts[:, -n_top]]
            is_active = (kth_distance > radii) & is_unscored[active_queries].any(axis=1)
            active_queries = active_queries[is_active]
            radii = np.minimum(radii * growth, kth_distance)[is_active]
        return _select_top_k(pa.concat_tables(results), k)

    def _collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projection windows that contain the vector."""
        edges = np.stack([centres - half_widths, centres + half_widths], axis=1).astype(
            np.float32
        )
        window_bitmaps = []
        for midpoints, prefix_bitmaps, window in zip(
            self.page_middles, self.before, edges
        ):
            start_bitmap, end_bitmap = prefix_bitmaps.take(
                midpoints.searchsorted(window), axis=0
            )
            window_bitmaps.append(start_bitmap ^ end_bitmap)
        return _count_set_bits(window_bitmaps, len(self.ids))

    def _inner_products(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ):
        n_batches = len(rows) * queries.shape[1] // COMPONENTS_PER_BATCH + 1
        batches = zip(
            np.array_split(rows, n_batches), np.array_split(columns, n_batches)
        )
        return np.hstack(
            [np.einsum("ij,ij->i", queries[q], self.vectors[v]) for q, v in batches]
        )


def _update_top_scores(
    top_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Merge new scores into each row's top scores, with the minimum first. ``rows`` must be sorted."""
    offsets = (
        np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(top_scores)))[rows]
    )
    new_scores = np.full((len(top_scores), offsets.max(initial=0) + 1), -np.inf)
    new_scores[rows, offsets] = scores
    n_top = top_scores.shape[1]
    return np.partition(np.hstack([new_scores, top_scores]), -n_top)[:, -n_top:]


def _select_top_k(results: pa.Table, k: int) -> pa.Table:
    """Return the top k distinct ids per query, keeping the highest score for each id."""
    ranked = results.to_pandas().sort_values(
        ["score", "vec_id"], ascending=[False, True]
    )
    top_k = ranked.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
    return pa.Table.from_pandas(top_k, SEARCH_RESULT_SCHEMA, preserve_index=False)
