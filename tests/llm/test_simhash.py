"""Test SimHash fingerprints, threshold allocation and near-duplicate groups against brute force."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from batchbook.llm import hamming
from batchbook.llm.queries import simhash_groups
from batchbook.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import read_table, collect_records, values


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(bits)] for bit_column in zip(*bits)
        ),
        2,
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    documents = read_table(sample_dir, "documents")
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in documents}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = connected_components(fingerprints, near_pairs)
    groups = simhash_groups(spark, sample_dir)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert values(groups, *groups.columns) == expected


@pytest.mark.parametrize(
    ("max_distance", "n_parts"),
    [(3, None), (3, 2), (3, 4), (6, None), (1, None), (0, None)],
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, monkeypatch, max_distance, n_parts
):
    monkeypatch.setattr(hamming, "CODES_PER_TILE", 16)
    rng = random.Random(max_distance)
    codes = [rng.getrandbits(64) for _ in range(20)]
    codes += [rng.getrandbits(14) for _ in range(200)]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    codes = set(codes)
    near_pairs = [
        (a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= max_distance
    ]

    signed_codes_df = table(
        spark, [(code - (code >> 63 << 64),) for code in codes], "code long"
    )
    edges = values(
        hamming.find_hamming_edges(signed_codes_df, max_distance, n_parts), "a", "b"
    )
    assert connected_components(
        codes, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == connected_components(codes, near_pairs)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(0).random((3, 50, 5)).cumsum(axis=2))
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for code_index, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        best = min(
            valid_allocations,
            key=lambda allocation: sum(
                c[code_index, s] for c, s in zip(costs, allocation)
            ),
        )
        assert tuple(thresholds + 1) == best


def test_groups_correlated_bits_into_same_part():
    bits = np.random.default_rng(0).integers(0, 2, (2_000, 64))
    bits[:, [30, 61]] = bits[:, [2]]
    parts = hamming.group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert {2, 30, 61} <= set(parts[0]) and sorted(sum(parts, [])) == list(range(64))


def test_handles_edge_case_rows(spark, as_if_large):
    long_text = generate_prose(1, 150_000)
    rows = [
        (5, None),
        (4, ""),
        (None, " "),
        (7, long_text),
        (6, long_text + " more"),
        (8, "Two Words"),
    ]
    rows += [
        (8, "Two Words"),
        (9, "two\twords"),
        (9, "something else"),
        *[(None, "nameless")] * 2,
    ]
    docs = with_clashing_columns(table(spark, rows))
    groups = values(find_near_duplicate_groups(docs), "fingerprint", "component_id")
    assert len(groups) == len(rows) and groups.count((0, 4)) == 3
    assert {
        fingerprint % 2**64 for fingerprint, component_id in groups if component_id == 8
    } == {reference_simhash("two words")}

    deduplicated = collect_records(drop_near_duplicates(docs).orderBy("doc_id"))
    assert [(row["doc_id"], row["text"]) for row in deduplicated] == [
        rows[i] for i in (9, 1, 4, 5, 8)
    ]
    assert preserves_clashing_columns(deduplicated)


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
