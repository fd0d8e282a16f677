"""Test threshold-scaled sketches against the exact shingle sets they approximate."""

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from batchbook.llm import sketches
from batchbook.llm.sketches import (
    containment,
    estimate_jaccard,
    sketch,
    serialize_sketch,
)
from tests.llm.corpus import table, words
from tests.support import collect_records, values


def text(*segments: tuple[int, int]) -> str:
    return " ".join(word for seed, count in segments for word in words(seed, count))


def compare_pairs(spark, pairs):
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = table(spark, indexed_pairs, "at int, a string, b string")
    a, b = sketch("a"), sketch("b")
    metrics = [
        containment(a, b),
        estimate_jaccard(a, b),
        serialize_sketch(a) == serialize_sketch(b),
    ]
    return [tuple(row)[1:] for row in sorted(pairs_df.select("at", *metrics).collect())]


def test_keeps_all_hashes_below_threshold(spark):
    tokens = words(1, 200_000)
    shingles = {" ".join(tokens[start : start + 5]) for start in range(len(tokens) - 4)}
    hashes = sorted(xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
    actual = (
        table(spark, [(1, "\n ".join(tokens).upper())])
        .select(sketch("text")["hashes"])
        .first()[0]
    )
    assert actual == [value for value in hashes if value < 2**61]


def test_containment_between_texts_of_very_different_lengths(spark):
    long_text = text((2, 50_000), (1, 2_000), (3, 50_000))
    short_texts = [text((1, 2_000)), text((1, 2_000), (4, 2_000)), text((5, 99))]
    contained, half_contained, disjoint = compare_pairs(
        spark, [(short_text, long_text) for short_text in short_texts]
    )
    assert contained == (1, pytest.approx(0.02, abs=0.005), False)
    assert half_contained[0] == pytest.approx(0.5, abs=0.08)
    assert disjoint == (0, 0, False)


def test_null_empty_and_short_texts(spark):
    pairs = [(None, ""), ("a b", "A  b"), ("a b", "a c"), (None, text((1, 99)))]
    assert compare_pairs(spark, pairs) == [
        (1, 1, True),
        (1, 1, True),
        (0, 0, False),
        (0, 0, False),
    ]


def test_merged_sketch_equals_sketch_of_union(spark, as_if_large):
    rows = [
        (1, text((1, 500))),
        (1, text((2, 500))),
        *[(None, text((3, 500)))] * 2,
        (2, None),
    ]
    docs = table(spark, rows).withColumns({"hash": lit(0), "shared": lit(0)})
    merged = sketches.merge_sketches(docs, sketch("text"), by=["doc_id"])
    row_sketches = collect_records(
        docs.select("doc_id", sketch("text")["hashes"].alias("hashes"))
    )
    expected = {
        (row["doc_id"], value) for row in row_sketches for value in row["hashes"]
    }
    assert sorted(values(merged, "doc_id", "hash"), key=str) == sorted(
        expected, key=str
    )

    reference_sketch = sketches.merge_sketches(table(spark, [rows[0]]), sketch("text"))
    containment_scores = values(
        sketches.compute_containment(docs, sketch("text"), reference_sketch),
        "doc_id",
        "containment",
    )
    assert containment_scores == [
        (None, 0),
        (1, pytest.approx(0.5, abs=0.15)),
        (2, None),
    ]
    assert (
        sketches.compute_containment(
            table(spark, []), sketch("text"), reference_sketch
        ).collect()
        == []
    )
