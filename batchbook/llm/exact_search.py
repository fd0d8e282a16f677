"""Exact maximum inner product search (MIPS) using vector-approximation files (VA-files).

Each vector component is quantized to a cell index a few bits wide. Scanning the quantized vectors
gives a lower and an upper bound on every score. Candidates are then scored exactly in descending
order of their upper bound (the lower bound of their distance), until no remaining candidate can
beat the k-th best score. See Weber, Schek and Blott, "A quantitative analysis and performance study
for similarity-search methods in high-dimensional spaces" (VLDB 1998).

Vectors are hash-partitioned by id into shards, and queries into blocks. Each task searches one
shard for one block and emits k rows per query, regardless of duplicate or near-duplicate vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegralType, LongType

from batchbook.sources.scratch import materialize

QUERIES_PER_SCAN = 64

INT64_INFO = np.iinfo(np.int64)


class ApproximationFile(NamedTuple):
    """A materialized VA-file with one row per shard and vector length, and its build parameters."""

    shards: DataFrame
    n_shards: int
    bits: int
    component_type: DataType


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` where both are non-null and all components are finite."""
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    vectors = df.select(col("vec_id").cast("long"), "embedding")
    return vectors.where(col("vec_id").isNotNull() & is_finite)


def to_fixed_point(df: DataFrame, scale: int) -> DataFrame:
    """Multiply the finite vectors by ``scale`` and floor them, so scores have no rounding error."""
    fixed_point = transform(
        "embedding", lambda value: floor(value.cast("double") * scale)
    )
    return filter_finite_vectors(df).withColumn("embedding", fixed_point)


def build_approximation_file(
    vectors: DataFrame, bits: int = 5, vectors_per_shard: int = 16_384
) -> ApproximationFile:
    """Index all finite vectors, including zero and empty ones, with ``bits`` bits per component.

    Rows are deduplicated by id, keeping the greatest vector, and other columns are ignored. Each
    shard computes its own cell boundaries from all of its vectors.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number takes 1 to 8 bits")
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    component_type = LongType() if is_integral else DoubleType()
    n_shards = math.ceil(vectors.count() / vectors_per_shard) or 1
    schema = pa.schema(
        {
            "shard": pa.int64(),
            "dimension": pa.int32(),
            "cells": pa.binary(),
            "cell_lows": pa.list_(pa.float64()),
            "cell_highs": pa.list_(pa.float64()),
            "ids": pa.list_(pa.int64()),
            "vectors": pa.list_(to_arrow_type(component_type)),
        }
    )

    def build_shard(key: tuple, group: pa.Table) -> pa.Table:
        shard, dimension = (scalar.as_py() for scalar in key)
        matrix = _to_matrix(group["embedding"], dimension)
        cells, lows, highs = _quantize(matrix.astype(float), bits)
        packed = np.packbits(
            np.unpackbits(cells[..., None], 2, bits, "little")
        ).tobytes()
        arrays = [
            array.ravel() for array in (lows, highs, group["vec_id"].to_numpy(), matrix)
        ]
        return pa.table(
            [[value] for value in (shard, dimension, packed, *arrays)], schema
        )

    shards = (
        _deduplicate_vectors(vectors, component_type)
        .withColumns({"shard": _hash_bucket(n_shards), "dimension": size("embedding")})
        .groupBy("shard", "dimension")
        .applyInArrow(build_shard, from_arrow_schema(schema))
    )
    return ApproximationFile(materialize(shards), n_shards, bits, component_type)


def search_top_k(
    index: ApproximationFile,
    queries: DataFrame,
    k: int = 20,
    queries_per_block: int = 8_192,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Queries are filtered and deduplicated as in `build_approximation_file`. Each query is compared
    with every vector that has a different id, and all are returned if there are fewer than ``k``.
    If either input is empty, so is the result. The score is the inner product, with missing
    components treated as 0, and ties are broken by the smaller id. Integer vectors give exact
    scores, clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    if index.component_type == LongType() and not isinstance(
        queries.schema["embedding"].dataType.elementType, IntegralType
    ):
        raise TypeError("a file of whole numbers takes queries of whole numbers")
    n_blocks = math.ceil(queries.count() / queries_per_block) or 1
    bits = index.bits
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": to_arrow_type(index.component_type),
        }
    )

    def search_shard(shards: pa.Table, block: pa.Table) -> pa.Table:
        tables = [schema.empty_table()]
        for record in shards.to_struct_array():
            shard = _Shard(record, bits)
            for batch in block.combine_chunks().to_batches(QUERIES_PER_SCAN):
                query_matrix = _to_matrix(batch["embedding"], shard.dimension)
                results = shard.search(batch["vec_id"].to_numpy(), query_matrix, k)
                tables.append(
                    pa.table(
                        [np.concatenate(chunks) for chunks in zip(*results)], schema
                    )
                )
        return pa.concat_tables(tables)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    shards = index.shards.withColumn("block", explode_range(n_blocks))
    blocks = _deduplicate_vectors(queries, index.component_type).withColumn(
        "block", _hash_bucket(n_blocks)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        shards.groupBy("shard", "block")
        .cogroup(
            blocks.withColumn("shard", explode_range(index.n_shards)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(search_shard, from_arrow_schema(schema))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _deduplicate_vectors(df: DataFrame, component_type: DataType) -> DataFrame:
    max_embedding = (
        F.max("embedding").cast(ArrayType(component_type)).alias("embedding")
    )
    return filter_finite_vectors(df).groupBy("vec_id").agg(max_embedding)


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncating or zero-padding each to ``dimension``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    positions = np.arange(dimension)
    is_present = positions < lengths[:, None]
    matrix = np.zeros(is_present.shape, components.dtype)
    matrix[is_present] = components[
        ((np.cumsum(lengths) - lengths)[:, None] + positions)[is_present]
    ]
    return matrix


def _quantize(
    matrix: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each component's cell index, and the min and max of every cell in every dimension.

    Within a dimension, each cell holds roughly the same number of distinct values.
    """
    n_cells = 2**bits
    cells = np.empty(matrix.shape, np.uint8)
    lows, highs = np.zeros((2, matrix.shape[1], n_cells))
    for dimension, column in enumerate(matrix.T):
        distinct, ranks = np.unique(column, return_inverse=True)
        starts = np.unique(np.arange(n_cells) * len(distinct) // n_cells)
        cells[:, dimension] = np.searchsorted(starts, ranks, "right") - 1
        lows[dimension, : len(starts)] = distinct[starts]
        highs[dimension, : len(starts)] = np.maximum.reduceat(distinct, starts)
    return cells, lows, highs


class _Shard:
    """One row of an approximation file, deserialized for searching."""

    def __init__(self, record: pa.StructScalar, bits: int):
        def read_array(name: str, *shape: int) -> np.ndarray:
            return record[name].values.to_numpy().reshape(shape)

        self.ids = read_array("ids", -1)
        self.dimension = record["dimension"].as_py()
        shape = len(self.ids), self.dimension
        self._vectors = read_array("vectors", *shape)

        packed = np.frombuffer(record["cells"].as_py(), np.uint8)
        bit_planes = np.unpackbits(packed, count=math.prod(shape) * bits).reshape(
            *shape, bits
        )
        cells = np.arange(self.dimension), np.packbits(bit_planes, 2, "little")[..., 0]
        lows, highs = (
            read_array(f"cell_{bound}", self.dimension, 2**bits)
            for bound in ("lows", "highs")
        )
        # Widen the cells by more than the worst-case rounding error of an inner product.
        error_margin = (
            np.maximum(np.abs(lows), np.abs(highs)) * (self.dimension + 4) * 2.0**-50
        )
        self._centres = (lows / 2 + highs / 2)[cells].T
        self._radii = (highs / 2 - lows / 2 + error_margin)[cells].T

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple]:
        """Yield three arrays per query: its repeated id, and the ids and scores of its top k."""
        for query_id, query, lower, upper in zip(
            query_ids, queries, *self._bounds(queries)
        ):
            is_other = self.ids != query_id
            lower = lower[is_other]
            threshold = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
            candidates = np.flatnonzero(is_other & (upper >= threshold))
            candidates = candidates[np.argsort(-upper[candidates])]
            top_ids, scores = self._refine(query, candidates, upper[candidates], k)
            yield np.full(len(scores), query_id), top_ids, scores

    def _bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query and vector, using only the cells."""
        float_queries = queries.astype(float)
        midpoints = float_queries @ self._centres
        margins = np.abs(float_queries) @ self._radii
        lower = midpoints - margins
        upper = midpoints + margins
        if queries.dtype == np.int64:
            return lower.clip(INT64_INFO.min, INT64_INFO.max, lower), upper.clip(
                INT64_INFO.min, INT64_INFO.max, upper
            )
        # A sum that overflows float64 is not a valid bound, so treat the score as unbounded.
        is_finite = np.isfinite(lower) & np.isfinite(upper)
        return np.where(is_finite, lower, -np.inf), np.where(is_finite, upper, np.inf)

    def _refine(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple:
        """Score growing batches of candidates until the next upper bound is below the k-th score."""
        ids, scores, n_scored = self.ids[:0], query[:0], 0
        while n_scored < len(candidates) and (
            n_scored < k or not upper_bounds[n_scored] < scores[-1]
        ):
            batch = candidates[n_scored : n_scored + max(k, n_scored // 2)]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, self._read(batch, query))
            top_k = np.lexsort((~ids, scores))[: -k - 1 : -1]
            ids = ids[top_k]
            scores = scores[top_k]
            n_scored = n_scored + len(batch)
        return ids, scores

    def _read(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute the exact scores of the vectors at ``indices``."""
        vectors = self._vectors[indices]
        if (
            query.dtype == np.int64
            and (np.fabs(vectors) @ np.fabs(query)).max() >= INT64_INFO.max / 2
        ):
            bigint_scores = vectors.astype(object) @ query.astype(object)
            return bigint_scores.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        return (vectors * query).sum(axis=1)
