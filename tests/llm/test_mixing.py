"""Test source mixing against hand-computed targets and a sort-based reference sample."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from batchbook.llm.mixing import mix_sources, build_mixed_corpus
from tests.llm.corpus import preserves_clashing_columns, table, with_clashing_columns
from tests.support import collect_records

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_budget_and_meets_targets(spark):
    rng, rows = random.Random(3), []
    for source, n_words in {
        "B": 9_000,
        "a": 100,
        "b": 1_500,
        "é": 0,
        None: 1_400,
    }.items():
        rows.append((len(rows), None, source))
        while n_words:
            size = min(rng.randint(1, 40), n_words)
            rows.append((len(rows), "w\x0b" * size, source))
            n_words -= size
    mixed = collect_records(mix_sources(table(spark, rows, DOCS_SCHEMA), [1, 2, 3]))

    # With a 12,000-word budget, a and é hit their caps first, then b, then null. B gets the rest.
    targets = {"B": 3_000, "a": 300, "b": 4_500, "é": 0, None: 4_200}
    sampled_words = Counter()
    for row in mixed:
        sampled_words[row["source"]] += row["copies"] * row["size"]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["copies"] <= 3
    assert len(mixed) == len(rows)
    assert sampled_words == pytest.approx(targets, abs=20)


def test_sample_matches_reference_pareto_sampling(spark, as_if_large):
    docs = table(
        spark, [(doc_id, "two words", "s") for doc_id in range(3_000)], DOCS_SCHEMA
    )
    priority = lit([1, 3, 100])[col("doc_id") % 3]
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(7), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    mixed = mix_sources(docs.repartition(5), {"s": 1}, 1.6, priority=priority, seed=7)
    actual = collect_records(mixed.withColumn("u", uniform_draw))

    # Every document gets one copy, leaving 1,800 to sample. The highest-priority third is
    # always selected, and the remaining 800 are split 1:3 between the other priorities.
    inclusion_probs = [0.2, 0.6, 1]
    sampled_ids = {row["doc_id"] for row in actual if row["copies"] == 2}
    actual.sort(
        key=lambda row: row["u"]
        / (1 - row["u"])
        * (1 / inclusion_probs[row["doc_id"] % 3] - 1)
    )
    assert sampled_ids == {row["doc_id"] for row in actual[:1_800]}
    assert {row["copies"] for row in actual} == {1, 2}
    assert Counter(doc_id % 3 for doc_id in sampled_ids) == pytest.approx(
        {0: 200, 1: 600, 2: 1_000}, abs=40
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (1, "", None),
        (2, None, None),
        (3, "w " * 300_000, None),
    ]
    rows += [(4, "c", None), (4, "c", None), (5, "d", "out")]
    docs = with_clashing_columns(table(spark, rows, DOCS_SCHEMA))
    docs = docs.withColumns({"size": lit("mine"), "copies": lit(9)})
    mixed = build_mixed_corpus(docs, {None: 1}, budget_share=5, max_copies=2)
    actual = collect_records(mixed)
    assert Counter(row["doc_id"] for row in actual) == {None: 2, 3: 2, 4: 4}
    assert mixed.dtypes == docs.dtypes and preserves_clashing_columns(actual)


def test_empty_table(spark):
    assert mix_sources(table(spark, [], DOCS_SCHEMA), [1]).collect() == []
