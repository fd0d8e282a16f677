"""A document quality classifier trained with weak supervision.

The label model combines heuristic votes into a probability for each document. These soft labels
train a logistic regression over hashed features, which can also score texts on which all labeling
functions abstain. See Ratner et al., "Data programming" (NeurIPS 2016).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, xxhash64

from batchbook.llm import weak_labels
from batchbook.llm.frames import pack_columns, make_text_udf, unpack_columns
from batchbook.llm.weak_labels import (
    LABELING_FUNCTIONS,
    N_KINDS,
    LabelingFunction,
    LabelModel,
)
from batchbook.llm.words import hash_tokens, rolling_hashes, splitmix64
from batchbook.sources.scratch import materialize

N_FEATURES = 2**15
DOCS_PER_TRAINING_TASK = 5_000

# Label smoothing gives both classes nonzero weight, even in a corpus with no low-quality documents.
LABEL_UNCERTAINTY = 1e-3

# Weight of unigram features relative to structural features, which generalize better to new sources.
WORD_WEIGHT = 0.5


def extract_hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a text's hashed features. Indices may repeat.

    The feature groups are word unigrams, character-class trigrams, and a log2-bucketed histogram
    of word trigram frequencies. Each group is scaled to a fixed L2 norm.
    """
    words = hash_tokens(text.split())
    char_classes = weak_labels.classify_characters(
        weak_labels.decode_code_points(b" %b " % text)
    ).astype(np.uint16)
    class_trigrams = (
        char_classes[:-2] * N_KINDS + char_classes[1:-1]
    ) * N_KINDS + char_classes[2:]
    _, ngram_counts = np.unique(
        rolling_hashes(words, min(3, len(words))), return_counts=True
    )
    feature_groups = [
        (*np.unique(words, return_counts=True), WORD_WEIGHT),
        (*_nonzero_counts(np.bincount(class_trigrams)), 1),
        (
            *_nonzero_counts(
                np.bincount(np.log2(ngram_counts).clip(max=4).astype(int), ngram_counts)
            ),
            1,
        ),
    ]
    indices = [
        splitmix64(keys, seed) % N_FEATURES
        for seed, (keys, _, _) in enumerate(feature_groups)
    ]
    values = [
        weight * np.sqrt(counts / counts.sum()) for _, counts, weight in feature_groups
    ]
    return np.concatenate(indices).astype(np.int32), np.concatenate(values)


def _nonzero_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.flatnonzero(counts)
    return keys.astype(np.uint64), counts[keys]


class QualityModel(NamedTuple):
    """A linear classifier and the label model that produced its training labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality, or 0 if it is null or blank."""
        weights, intercept = self.weights, self.intercept

        def predict_probability(content: bytes) -> float:
            if not content.strip():
                return 0.0
            indices, values = extract_hashed_features(content)
            return round(
                0.5 + 0.5 * math.tanh((weights[indices] @ values + intercept) / 2), 4
            )

        return make_text_udf(predict_probability, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_docs: int = 20_000,
    regularization: float = 1e-4,
) -> QualityModel:
    """Fit the label model on the full ``text`` column, then the classifier on a sample it labels.

    The sample is the ``max_training_docs`` distinct texts with the smallest hashes, so it is
    deduplicated and deterministic. If there is no non-blank text to train on, the resulting model
    scores every non-blank text 0.5.
    """
    texts = docs.select("text").where(col("text").rlike(r"\S"))
    label_model = weak_labels.fit_label_model(texts, labeling_functions)

    text_hashes = texts.select(xxhash64("text").alias("draw")).distinct()
    sampled_hashes = text_hashes.orderBy("draw").limit(max_training_docs)
    n_docs, max_hash = sampled_hashes.agg(count("*"), F.max("draw")).first()
    if not n_docs:
        return QualityModel(np.zeros(N_FEATURES), 0.0, label_model)

    n_tasks = math.ceil(n_docs / DOCS_PER_TRAINING_TASK)
    sample = texts.where(xxhash64("text") <= max_hash).distinct()
    p_good = label_model.posterior(weak_labels.votes("text", labeling_functions))
    smoothed_label = LABEL_UNCERTAINTY + (1 - 2 * LABEL_UNCERTAINTY) * p_good
    features = make_text_udf(_to_sparse_features, VectorUDT())("text")
    examples = materialize(
        sample.select(features.alias("features"), smoothed_label.alias("p_good"))
    )

    # Encode each soft label as two rows, one per class, weighted by the class probability.
    weighted_labels = stack(lit(2), lit(1.0), "p_good", lit(0.0), 1 - col("p_good"))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=regularization,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    training_data = examples.coalesce(n_tasks).select(
        "features", weighted_labels.alias("label", "weight")
    )
    lr_model = estimator.fit(training_data)
    return QualityModel(
        lr_model.coefficients.toArray(), lr_model.intercept, label_model
    )


def _to_sparse_features(text: bytes) -> dict:
    """Return the text's features in the struct layout that `VectorUDT` uses for sparse vectors."""
    raw_indices, values = extract_hashed_features(text)
    indices, inverse = np.unique(raw_indices, return_inverse=True)
    summed_values = np.bincount(inverse, values)
    return {"type": 0, "size": N_FEATURES, "indices": indices, "values": summed_values}


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` column and a ``keep`` flag for scores at or above ``threshold``.

    If no ``model`` is given, one is fitted on ``docs``. All rows are returned, including
    duplicates, and only ``text`` is read. Null and blank texts score 0. Existing ``quality_score``
    and ``keep`` columns are overwritten.
    """
    model = model or fit_quality_model(docs)
    scored = pack_columns(docs, score=model.score("text"))
    return unpack_columns(
        scored, quality_score=col("score"), keep=col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `classify_quality` would flag as ``keep``, with the schema unchanged."""
    model = model or fit_quality_model(docs)
    return docs.where(model.score("text") >= threshold)
