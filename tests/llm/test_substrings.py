"""Test substring deduplication against brute force, using synthetic texts with known duplicates."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from batchbook.llm import substrings
from batchbook.llm.compact_windows import (
    PassageMatchConfig,
    find_compact_windows,
    find_covered_ranges,
    sliding_jaccard,
)
from batchbook.llm.substrings import remove_repeated_passages, find_repeated_passages
from tests.llm.corpus import (
    preserves_clashing_columns,
    table,
    with_clashing_columns,
    words,
)
from tests.support import collect_records

TOKEN_LISTS = st.lists(st.integers(0, 6), max_size=25)


def joined(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


@given(st.lists(TOKEN_LISTS, min_size=1, max_size=3), st.integers(1, 5))
def test_compact_windows_cover_each_long_subsequence_once_by_min_hash(
    documents, min_width
):
    hashes = [token for document in documents for token in document]
    lengths = np.array([len(document) for document in documents])
    windows = find_compact_windows(
        np.array(hashes, np.uint32), lengths, min_width
    ).T.tolist()
    covered = [
        (start, end, pivot)
        for left, pivot, right in windows
        for start in range(left, pivot + 1)
        for end in range(max(pivot + 1, start + min_width), right + 1)
    ]
    expected = [
        (start, end, hashes.index(min(hashes[start:end]), start))
        for stop, length in zip(np.cumsum(lengths), lengths)
        for start in range(stop - length, stop)
        for end in range(start + min_width, stop + 1)
    ]
    assert sorted(covered) == expected


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=4, max_size=25)
)
def test_sliding_jaccard(pairs):
    left, right = np.array(pairs, np.uint32).T
    sets = [
        (set(left[i : i + 4]), set(right[i : i + 4])) for i in range(len(pairs) - 3)
    ]
    assert sliding_jaccard(left, right, 4).tolist() == [
        len(a & b) / len(a | b) for a, b in sets
    ]


@given(
    st.lists(st.tuples(*[st.integers(-1, 1)] * 2, *[st.integers(0, 9)] * 2)),
    st.integers(1, 3),
)
def test_find_covered_ranges_returns_positions_with_min_coverage(intervals, min_depth):
    a, b, first, length = np.array(intervals, np.int64).reshape(-1, 4).T
    ranges = zip(
        *[
            column.tolist()
            for column in find_covered_ranges([a, b], first, first + length, min_depth)
        ]
    )
    positions = [
        (a, b, i) for a, b, first, last in ranges for i in range(first, last + 1)
    ]
    coverage = Counter(
        (a, b, first + i) for a, b, first, n in intervals for i in range(n + 1)
    )
    assert sorted(positions) == sorted(
        pos for pos, depth in coverage.items() if depth >= min_depth
    )


def test_removes_exact_and_near_duplicate_passages_and_handles_edge_cases(spark):
    passage = words(0, 200)
    long_text = words(9, 120_000)
    edited = [*passage[:60], "changed", *passage[61:130], "inserted", *passage[130:]]
    rows = [
        (1, joined(words(1, 30), passage)),
        (2, joined(["😀"], [word.upper() for word in passage[:51]], words(2, 40))),
        (3, joined(words(3, 70), edited, words(4, 70))),
        (4, joined(words(5, 70), passage[:40], words(6, 70))),
        *[(5, joined(passage))] * 2,
        (6, joined(long_text, passage)),
        (7, joined(words(7, 80), words(7, 80))),
        (8, None),
        (9, ""),
        (None, joined(passage)),
        (10, joined(passage)),
        (10, "another text under the same id"),
        (None, joined(words(8, 3), passage[:60])),
    ]
    deduped = {
        2: joined(["😀"], words(2, 40)),
        3: joined(words(3, 70), words(4, 70)),
        5: "",
    }
    deduped[6] = joined(long_text) + " "
    actual = collect_records(
        remove_repeated_passages(with_clashing_columns(table(spark, rows)))
    )
    expected = [(doc_id, deduped.get(doc_id, text)) for doc_id, text in rows[:-4]]
    expected += [(None, ""), (10, ""), rows[-2], (None, joined(words(8, 3)) + " ")]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=str) == sorted(
        expected, key=str
    )
    by_id = {row["doc_id"]: row for row in actual}
    removed_span = {
        "start": 2,
        "end": 2 + len(joined(passage[:51])),
        "source_ids": [1],
        "similarity": 1.0,
    }
    assert by_id[2]["passages"] == [removed_span] and by_id[2]["n_removed_words"] == 51
    assert 0.8 <= by_id[3]["passages"][0]["similarity"] < 1
    assert preserves_clashing_columns(actual)


def test_finds_all_exact_duplicates_when_links_span_many_sources(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(substrings, "SAMPLED_SHARE", 0.3)
    monkeypatch.setattr(substrings, "RECORDS_PER_PART", 1_000)
    rng = random.Random(2)
    phrases = [words(seed, rng.randint(4, 12)) for seed in range(25)]
    texts = [
        [word for phrase in rng.choices(phrases, k=10) for word in phrase]
        for _ in range(150)
    ]
    first_doc_ids, expected = {}, set()
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 19):
            if (
                first_doc_ids.setdefault(tuple(text[start : start + 20]), doc_id)
                < doc_id
            ):
                expected |= {(doc_id, pos) for pos in range(start, start + 20)}

    config = PassageMatchConfig(passage_words=20, similarity=1)
    matches = collect_records(
        find_repeated_passages(table(spark, enumerate(map(joined, texts))), config)
    )
    actual = {
        (m["doc_id"], pos)
        for m in matches
        for pos in range(m["first_word"], m["end_word"])
    }
    assert actual == expected and len(expected) > 1_000


def test_finds_periodic_repeats_regardless_of_length_and_offset(spark):
    texts = [["of"] * 308, ["of"] * 382]
    for period in (2, 3, 8, 11):
        run = words(period, period) * 3_000
        texts += [
            run[:3_000],
            [*words(20 + period, 9), *run[1:3_500], *words(40 + period, 9)],
        ]
    texts += [["la"] * 400 + words(60, 30), words(61, 20) + ["la"] * 30 + words(60, 30)]
    first_doc_ids, expected = {}, set()
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 49):
            if (
                first_doc_ids.setdefault(tuple(text[start : start + 50]), doc_id)
                < doc_id
            ):
                expected |= {(doc_id, pos) for pos in range(start, start + 50)}

    matches = collect_records(
        find_repeated_passages(table(spark, enumerate(map(joined, texts))))
    )
    actual = {
        (m["doc_id"], pos)
        for m in matches
        for pos in range(m["first_word"], m["end_word"])
    }
    assert len(actual & expected) == len(expected) == len(actual)
    assert sum(match["doc_id"] < 8 for match in matches) < 50


def test_recall_near_similarity_threshold(spark):
    def get_shingle_sets(text: list[str]) -> list[set]:
        shingles = [tuple(text[i : i + 5]) for i in range(len(text) - 4)]
        return [set(shingles[i : i + 46]) for i in range(len(shingles) - 45)]

    rows, expected = [], set()
    for doc_id in range(400):
        original = words(doc_id, 52 + doc_id % 13)
        n_deleted, inserted = [(1, ["x"]), (0, ["x"]), (1, []), (4, ["x"] * 4)][
            doc_id % 4
        ]
        edited = [*original[:26], *inserted, *original[26 + n_deleted :]]
        rows += [(doc_id, joined(original)), (1_000 + doc_id, joined(edited))]
        pairs = product(get_shingle_sets(original), get_shingle_sets(edited))
        if any(len(a & b) >= 0.8 * len(a | b) for a, b in pairs):
            expected.add(1_000 + doc_id)

    actual = {
        match["doc_id"]
        for match in collect_records(find_repeated_passages(table(spark, rows)))
    }
    assert len(expected) == 300
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize("per_tile", [1, 512])
def test_finds_near_duplicates_made_of_common_phrases(spark, monkeypatch, per_tile):
    monkeypatch.setattr(substrings, "PARTNERS_PER_TILE", per_tile)
    monkeypatch.setattr(substrings, "RECORDS_PER_PART", 1_000)
    rng = random.Random(3)
    phrases = [words(seed, 7) for seed in range(12)]
    # Every phrase and phrase boundary first occurs in an earlier document, so each passage
    # links to many different sources.
    pairs = enumerate(product(phrases, repeat=2))
    texts = [[*words(100 + i, 25), *a, *b, *words(300 + i, 25)] for i, (a, b) in pairs]
    for i in range(100):
        text = [word for phrase in rng.choices(phrases, k=9) for word in phrase]
        n_deleted, inserted = [(1, ["x"]), (0, ["x"]), (1, [])][i % 3]
        edited = [*text[:26], *inserted, *text[26 + n_deleted :]]
        texts += [text, edited, [*edited[:36], "y", *edited[37:]]]

    shingle_ids, passages = {}, []
    for doc_id, text in enumerate(texts):
        shingles = zip(*(text[i:] for i in range(5)))
        tokens = [
            shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles
        ]
        passages += [
            (doc_id, i, set(tokens[i : i + 46])) for i in range(len(tokens) - 45)
        ]
    incidence_matrix = np.zeros((len(shingle_ids), len(passages)), np.uint8)
    for column, (_, _, tokens) in enumerate(passages):
        incidence_matrix[list(tokens), column] = 1
    sizes = incidence_matrix.sum(axis=0)
    doc_ids = np.array([doc_id for doc_id, *_ in passages])
    near_duplicates = []
    for doc_id, start, tokens in passages:
        n_shared = incidence_matrix[list(tokens)].sum(axis=0)
        if (n_shared / (len(tokens) + sizes - n_shared) >= 0.8)[doc_ids < doc_id].any():
            near_duplicates.append({(doc_id, pos) for pos in range(start, start + 50)})

    matches = collect_records(
        find_repeated_passages(table(spark, enumerate(map(joined, texts))))
    )
    actual = {
        (m["doc_id"], pos)
        for m in matches
        for pos in range(m["first_word"], m["end_word"])
    }
    # A match is trimmed to its outermost shared tokens, which excludes at most nine words.
    assert (
        sum(len(passage & actual) >= 41 for passage in near_duplicates)
        == len(near_duplicates)
        > 1_000
    )
    assert actual <= set().union(*near_duplicates)


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
