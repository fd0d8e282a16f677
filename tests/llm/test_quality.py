"""Test the label model on simulated votes and the quality classifier on held-out labels."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from batchbook.llm.quality import (
    LABEL_UNCERTAINTY,
    N_FEATURES,
    classify_quality,
    drop_low_quality,
    fit_quality_model,
    extract_hashed_features,
)
from batchbook.llm.weak_labels import (
    PRIOR_RIGHT,
    PRIOR_WRONG,
    run_expectation_maximization,
    measure,
    votes,
)
from tests.llm.corpus import (
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import collect_records, values


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    return spark.read.parquet(f"{sample_dir}/documents.parquet").join(
        labels, "doc_id", "left"
    )


@pytest.fixture(scope="module")
def model(sample):
    return fit_quality_model(
        sample.where("quality IS NULL").select("text"), max_training_docs=500
    )


def test_expectation_maximization_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    accuracy_on_junk = np.array([0.6, 0.9, 0.7, 0.95, 0.8])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    vote_matrix = np.where(is_good == is_correct, 1, -1) * (
        rng.random((50_000, 5)) < 0.8
    )
    label_model = run_expectation_maximization(
        *np.unique(vote_matrix, axis=0, return_counts=True), n_steps=300
    )
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_junk == pytest.approx(accuracy_on_junk, abs=0.02)


def test_end_to_end_fit_matches_per_document_reference(spark):
    junk = ["BUY!! NOW!! ", "la la la ", "| 12 | 7 ", "{x} <y> "]
    texts = [generate_prose(i, 40 + i) + junk[i % 4] * (i % 3) * i for i in range(90)]
    docs = table(spark, enumerate(texts))
    model = fit_quality_model(docs)
    vote_matrix = [
        doc_votes
        for _, doc_votes in values(
            docs.withColumn("votes", votes("text")), "doc_id", "votes"
        )
    ]

    def estimate_accuracy(
        weights: list[float], true_label: int, labeller: int
    ) -> float:
        correct = sum(
            weight
            for weight, doc_votes in zip(weights, vote_matrix)
            if doc_votes[labeller] == true_label
        )
        incorrect = sum(
            weight
            for weight, doc_votes in zip(weights, vote_matrix)
            if doc_votes[labeller] == -true_label
        )
        return (correct + PRIOR_RIGHT) / (
            correct + incorrect + PRIOR_RIGHT + PRIOR_WRONG
        )

    def compute_likelihoods(weights: list[float], true_label: int) -> list[float]:
        accuracies = [
            estimate_accuracy(weights, true_label, labeller)
            for labeller in range(len(vote_matrix[0]))
        ]
        vote_probs = [
            {true_label: accuracy, 0: 1, -true_label: 1 - accuracy}
            for accuracy in accuracies
        ]
        return [
            (sum(weights) + 1) * math.prod(map(dict.get, vote_probs, doc_votes))
            for doc_votes in vote_matrix
        ]

    labels = [0.5 ** doc_votes.count(-1) ** 2 for doc_votes in vote_matrix]
    for _ in range(200):
        likelihood_pairs = zip(
            compute_likelihoods(labels, 1),
            compute_likelihoods([1 - label for label in labels], -1),
        )
        labels = [good / (good + bad) for good, bad in likelihood_pairs]
    assert model.label_model.good_share == pytest.approx((sum(labels) + 1) / 92)

    # Minimize the same loss with Newton's method, in the span of the document feature vectors.
    features = np.array(
        [
            np.bincount(*extract_hashed_features(text.encode()), N_FEATURES)
            for text in texts
        ]
    )
    left_vectors, singular_values, _ = np.linalg.svd(features, full_matrices=False)
    design, weights = np.column_stack(
        [left_vectors * singular_values, np.ones(90)]
    ), np.zeros(91)
    penalty = np.diag([1e-4] * 90 + [0])
    targets = LABEL_UNCERTAINTY + (1 - 2 * LABEL_UNCERTAINTY) * np.array(labels)
    for _ in range(30):
        scores = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * scores * (1 - scores) @ design / 90 + penalty
        gradient = design.T @ (scores - targets) / 90 + penalty @ weights
        weights -= np.linalg.solve(hessian, gradient)
    actual = values(classify_quality(docs, model), "doc_id", "quality_score")
    # The library stops its optimizer after 40 iterations, slightly before full convergence.
    assert np.abs(np.array(actual)[:, 1] - scores).max() < 0.05
    assert min(scores) < 0.3 and max(scores) > 0.7


def test_computes_quality_signals():
    signals = measure(b"BUY!! " * 20)
    assert (signals.capital_share, signals.doubled_marks_per_word) == (1, 1)
    assert (signals.stutter_share, signals.vocabulary_growth) == (19 / 20, 0)
    assert measure("слово другое третье ".encode() * 9).stop_word_share is None
    assert set(measure(b" \n")) == {None}


def test_held_out_accuracy(sample, model):
    predictions = values(
        classify_quality(sample.dropna(subset="quality"), model), "quality", "keep"
    )
    assert np.mean([keep for quality, keep in predictions if quality]) >= 0.98
    assert np.mean([keep for quality, keep in predictions if not quality]) <= 0.1


def test_handles_edge_case_rows(spark, model):
    # The spam at the end of this synthetic text is detected only if the full text is read.
    text_with_spam = generate_prose(2, 2_000) + " BUY!! NOW!!" * 60_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_prose(1, 200_000)),
        (5, text_with_spam),
    ]
    docs = with_clashing_columns(
        table(spark, rows + [(None, generate_prose(3, 300))] * 2)
    )
    actual = collect_records(
        classify_quality(docs.withColumn("keep", lit("old")), model).drop("text")
    )
    assert sorted((row["doc_id"] or 0, row["keep"]) for row in actual) == [
        (0, True),
        (0, True),
        (1, False),
        (2, False),
        (3, False),
        (4, True),
        (5, False),
    ]
    assert preserves_clashing_columns(actual)
    assert drop_low_quality(docs, model).columns == docs.columns


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = table(
        spark,
        [(doc_id, generate_prose(doc_id, 3 + 7 * doc_id)) for doc_id in range(60)],
    )
    assert drop_low_quality(docs).count() == 60


def test_empty_table(spark):
    assert classify_quality(table(spark, [])).collect() == []
