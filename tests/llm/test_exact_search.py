"""Test exact top-k search against a brute-force reference. All vectors are synthetic."""

import math
import random
from itertools import starmap
from operator import mul

import numpy as np
import pytest

from batchbook.llm import exact_search
from batchbook.llm.exact_search import (
    build_approximation_file,
    to_fixed_point,
    search_top_k,
)
from batchbook.llm.queries import exact_top_scores
from tests.llm.corpus import get_executed_plan, table, with_clashing_columns
from tests.support import read_table, values

WHOLE = "vec_id long, embedding array<long>"
REAL = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    def compute_score(query_id: int, vec_id: int):
        return max(
            min(sum(starmap(mul, zip(vectors[query_id], vectors[vec_id]))), 2**63 - 1),
            -(2**63),
        )

    expected = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-compute_score(query_id, vec_id), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


def collect_neighbours(result) -> list[tuple]:
    return values(result, "query_id", "rank", "vec_id", "score")


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: [math.floor(64 * value) for value in row["embedding"]]
        for row in read_table(sample_dir, "embeddings")
    }
    result = exact_top_scores(spark, sample_dir)
    assert result.dtypes[1::2] == [("rank", "int"), ("score", "bigint")]
    assert "Cartesian" not in get_executed_plan(
        result
    ) and "Broadcast" not in get_executed_plan(result)
    assert collect_neighbours(result) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )


@pytest.mark.parametrize("bits", [1, 3, 8])
def test_duplicates_and_ties_match_brute_force_across_shards_blocks_and_bits(
    spark, bits
):
    rng = random.Random(bits)
    vectors = {
        vec_id: [rng.randint(-9, 9) for _ in range(6)] for vec_id in range(-100, 200)
    }
    vectors |= {
        vec_id: [9, 9, 9, -9, 0, rng.randint(0, 1)] for vec_id in range(-100, 200, 3)
    }
    vectors_df = table(spark, vectors.items(), WHOLE)
    result = search_top_k(
        build_approximation_file(vectors_df, bits, 70),
        vectors_df.where("vec_id % 7 = 0"),
        5,
        16,
    )
    assert collect_neighbours(result) == brute_force_top_k(
        vectors, range(-98, 200, 7), 5
    )


def test_handles_edge_case_vectors(spark):
    vectors = {
        1: [0, 0],
        2: [],
        3: [5],
        4: [1, 2, 3],
        5: [2**62, -(2**62)],
        6: [2**62, 2**62],
    }
    vectors |= {7: [2**63 - 1, 1], 8: [-(2**63), 1], 9: [1, 2**53 + 1], 10: [1] * 5_000}
    rows = [
        *vectors.items(),
        (3, [5]),
        (4, [1, 2]),
        (None, [1]),
        (11, None),
        (12, [1, None]),
    ]
    rows = with_clashing_columns(table(spark, rows, WHOLE)).selectExpr(
        "*", "1 shard", "2 block"
    )
    for k in (2, 20):
        assert collect_neighbours(
            search_top_k(build_approximation_file(rows, 1), rows, k)
        ) == brute_force_top_k(vectors, vectors, k)


def test_float_vectors_and_fixed_point_conversion(spark):
    vectors = {1: [0.5, -0.25], 2: [-0.001953125, 3.0], 3: [0.0, 0.0], 4: [0.5, -0.25]}
    invalid_rows = [(5, [math.nan, 1.0]), (6, [-math.inf, 1.0]), (7, [None, 1.0])]
    float_df = table(spark, [*vectors.items(), *invalid_rows], REAL)
    assert collect_neighbours(
        search_top_k(build_approximation_file(float_df, 1), float_df, 2)
    ) == brute_force_top_k(vectors, vectors, 2)
    fixed_point_df = to_fixed_point(float_df, 64)
    assert values(fixed_point_df, "embedding") == [
        ([-1, 192],),
        ([0, 0],),
        ([32, -16],),
        ([32, -16],),
    ]
    with pytest.raises(TypeError):
        search_top_k(build_approximation_file(fixed_point_df), float_df)


def test_empty_tables_and_single_vector_return_no_neighbours(spark):
    empty_df = table(spark, [], WHOLE)
    single_df = table(spark, [(1, [1])], WHOLE)
    for vectors, queries in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert (
            collect_neighbours(search_top_k(build_approximation_file(vectors), queries))
            == []
        )


def test_cell_bounds_prune_most_exact_vector_reads(spark, monkeypatch):
    matrix = np.floor(np.random.default_rng(0).normal(0, 8, (4_000, 64))).astype(
        np.int64
    )
    index = build_approximation_file(table(spark, enumerate(matrix.tolist()), WHOLE))
    (shard_record,) = index.shards.toArrow().to_struct_array()
    shard = exact_search._Shard(shard_record, index.bits)
    read_counts = []
    original_read = shard._read
    monkeypatch.setattr(
        shard,
        "_read",
        lambda *args: read_counts.append(len(args[0])) or original_read(*args),
    )

    lower, upper = shard._bounds(matrix[:50])
    scores = matrix[:50] @ matrix[shard.ids].T
    assert (
        (lower <= scores).all()
        and (scores <= upper).all()
        and (upper - lower).min() > 1
    )
    assert len(list(shard.search(np.arange(50), matrix[:50], 20))) == 50
    assert sum(read_counts) < 0.03 * scores.size
