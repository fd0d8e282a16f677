"""Test collision-counting nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from batchbook.llm import neighbours
from batchbook.llm.neighbours import build_index, collision_threshold, search
from batchbook.llm.queries import nearest_embeddings
from tests.llm.corpus import table
from tests.support import read_table, collect_records, values

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results: list[dict], vectors: np.ndarray) -> float:
    for row in results:
        assert row["score"] == pytest.approx(
            vectors[row["query_id"]] @ vectors[row["vec_id"]]
        )
    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in [
            i for i in np.argsort(-vectors @ vectors[query_id]) if i != query_id
        ][:20]
    }
    assert len(results) == len(expected_pairs)
    return len(
        expected_pairs & {(row["query_id"], row["vec_id"]) for row in results}
    ) / len(expected_pairs)


def test_recall_on_sample_data(spark, sample_dir):
    rows = sorted(read_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(collect_records(nearest_embeddings(spark, sample_dir)), vectors)
        >= 0.9
    )


def test_recall_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2_000, 24)) * rng.lognormal(sigma=0.5, size=(2_000, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, vectors_per_shard=700)
    result = search(index, vectors_df.where("vec_id % 20 = 0"), queries_per_block=40)
    assert compute_recall(collect_records(result), vectors) >= 0.9


def test_verifies_only_a_small_fraction_of_vectors(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(4_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = build_index(table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA))
    shard = neighbours._Shard(index.shards.toArrow().to_struct_array()[0], index.seed)
    verified_counts = []
    original_inner_products = shard._inner_products

    def spy_inner_products(queries, rows, columns):
        verified_counts.append(len(rows))
        return original_inner_products(queries, rows, columns)

    monkeypatch.setattr(shard, "_inner_products", spy_inner_products)
    shard.search(
        np.arange(50), vectors[:50], 20, collision_threshold(index.n_projections, 0.9)
    )
    assert sum(verified_counts) < 0.1 * 50 * len(vectors) and len(verified_counts) > 1


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        *[(2, [2.0, -1.0])] * 2,
        (1, [-4.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_embeddings, 10),
        (None, [9.0, 9.0]),
        (20, [9.0]),
        (1, [-3.0, 0.0]),
    ]
    vectors = table(spark, rows, VECTORS_SCHEMA).withColumns(
        {"shard": lit("x"), "score": lit("x")}
    )
    result = search(build_index(vectors), vectors.where("vec_id = 0 OR vec_id >= 10"))
    assert values(result, *result.columns) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -3.0),
    ]


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    vectors = table(
        spark, [(vec_id, [0.1, 0.2, 0.3]) for vec_id in range(900)], VECTORS_SCHEMA
    )
    result = search(
        build_index(vectors, vectors_per_shard=256), vectors.where("vec_id = 1"), k=3
    )
    assert values(result, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_table(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert search(build_index(empty_df), empty_df).collect() == []
