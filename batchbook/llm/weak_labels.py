"""Heuristic labeling functions for text quality, and a label model that estimates their accuracy.

No ground-truth labels are needed. The labeling functions overlap, so their accuracies can be
estimated from their agreement with expectation-maximization, as in Dawid and Skene, "Maximum
likelihood estimation of observer error-rates using the EM algorithm" (1979).
"""

import math
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, when

from batchbook.llm.frames import make_text_udf
from batchbook.llm.words import hash_tokens, rolling_hashes, split_words

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on are as with be by at this from have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "it": "di e il la che in a per un è del non una della con si le",
    "nl": "de het een van en in is dat op te zijn voor met niet",
    "pt": "de a o que e do da em um para com não uma os no se",
}
_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).encode().split())

LOWER, UPPER, UNCASED, DIGIT, SENTENCE_END, PUNCTUATION, SYMBOL, SPACE = range(
    N_KINDS := 8
)

# Below this word count, word-level ratios are too noisy to vote on.
SHORT_TEXT_WORDS = 15

# Prior pseudo-counts: each labeling function starts with nine correct votes and one incorrect.
PRIOR_RIGHT, PRIOR_WRONG = 9, 1


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category[0] in "LM":
        return {"Ll": LOWER, "Lu": UPPER}.get(category, UNCASED)
    if character in ".!?。！？।؟":
        return SENTENCE_END
    if category[0] == "P" and character not in "#%&*@\\_":
        return PUNCTUATION
    return DIGIT if category[0] == "N" else SYMBOL


_CHARACTER_CLASS_TABLE = np.array(
    [_classify_character(chr(code_point)) for code_point in range(0x10000)], np.uint8
)


def decode_code_points(text: bytes) -> np.ndarray:
    """Decode UTF-8 text into an array of code points."""
    return np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), np.uint32)


def classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Return each character's class. Characters outside the BMP, mostly emoji, are symbols."""
    return _CHARACTER_CLASS_TABLE.take(code_points, mode="clip")


class QualitySignals(NamedTuple):
    """Input features for the labeling functions. A signal is None if it doesn't apply."""

    symbol_share: float | None = None
    letter_share: float | None = None
    capital_share: float | None = None
    doubled_marks_per_word: float | None = None
    sentence_ends_per_word: float | None = None
    stop_word_share: float | None = None
    stutter_share: float | None = None
    repeated_phrase_share: float | None = None
    vocabulary_growth: float | None = None


def measure(text: bytes) -> QualitySignals:
    """Compute the quality signals over the whole text."""
    code_points = decode_code_points(text)
    char_classes = classify_characters(code_points)
    class_counts = np.bincount(char_classes, minlength=N_KINDS).tolist()
    n_visible = len(char_classes) - class_counts[SPACE]
    n_letters = sum(class_counts[:DIGIT])
    if not n_visible:
        return QualitySignals()
    signals = QualitySignals(symbol_share=class_counts[SYMBOL] / n_visible)
    words = split_words(text)
    if len(words) < SHORT_TEXT_WORDS:
        return signals

    hashes = hash_tokens(words)
    trigrams = rolling_hashes(hashes, 3)
    is_mark = (char_classes > DIGIT) & (char_classes < SPACE)
    is_latin = np.count_nonzero(code_points > 0x24F) < n_letters / 2
    n_stop_words = sum(map(_STOP_WORDS.__contains__, words))
    return signals._replace(
        letter_share=n_letters / n_visible,
        capital_share=class_counts[UPPER] / max(n_letters, 1),
        doubled_marks_per_word=np.count_nonzero(is_mark[1:] & is_mark[:-1])
        / len(words),
        sentence_ends_per_word=class_counts[SENTENCE_END] / len(words),
        stop_word_share=n_stop_words / len(words) if is_latin else None,
        stutter_share=np.count_nonzero(hashes[1:] == hashes[:-1]) / len(words),
        repeated_phrase_share=1 - _count_distinct(trigrams) / len(trigrams),
        vocabulary_growth=math.log(_count_distinct(hashes), len(words)),
    )


def _count_distinct(values: np.ndarray) -> int:
    return 1 + np.count_nonzero(np.diff(np.sort(values)))


class LabelingFunction(NamedTuple):
    """Votes 1 (good) if its signal is within ``typical``, -1 (junk) if outside ``plausible``."""

    signal: str
    typical: tuple[float, float]
    plausible: tuple[float, float]

    def vote(self, signals: Column) -> Column:
        """Return the vote for a `QualitySignals` struct, or 0 to abstain."""
        value = signals[self.signal]
        is_junk = ~value.between(*self.plausible)
        return when(value.between(*self.typical), 1).when(is_junk, -1).otherwise(0)


LABELING_FUNCTIONS = (
    LabelingFunction("symbol_share", (0, 0.02), (0, 0.08)),
    LabelingFunction("letter_share", (0.9, 1), (0.5, 1)),
    LabelingFunction("capital_share", (0, 0.2), (0, 0.6)),
    LabelingFunction("doubled_marks_per_word", (0, 0.1), (0, 0.5)),
    LabelingFunction("sentence_ends_per_word", (0.02, 0.4), (0.002, 0.9)),
    LabelingFunction("stop_word_share", (0.15, 0.7), (0.03, 0.9)),
    LabelingFunction("stutter_share", (0, 0.1), (0, 0.35)),
    LabelingFunction("repeated_phrase_share", (0, 0.25), (0, 0.6)),
    LabelingFunction("vocabulary_growth", (0.75, 1), (0.6, 1)),
)


def votes(
    text: Column | str, lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS
) -> Column:
    """Return an array with one vote per labeling function. All abstain on null or blank text."""
    fields = ", ".join(f"{name} double" for name in QualitySignals._fields)
    signals = make_text_udf(measure, f"struct<{fields}>")(text)
    return array(*[lf.vote(signals) for lf in lfs])


class LabelModel(NamedTuple):
    """The class prior, and each labeling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return each labeling function's good-to-junk log-likelihood ratios for votes -1, 0, 1."""
        acc_good = self.accuracy_on_good
        acc_junk = self.accuracy_on_junk
        return np.log(
            [
                (1 - acc_good) / acc_junk,
                np.ones_like(acc_good),
                acc_good / (1 - acc_junk),
            ]
        ).T

    def prior_log_odds(self) -> float:
        """Return the prior log-odds that a text is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, vote_array: Column) -> Column:
        """Return the posterior probability that a text is good, given its votes."""
        log_odds = lit(self.prior_log_odds())
        for index, log_ratios in enumerate(self.evidence().tolist()):
            log_odds += lit(log_ratios)[vote_array[index] + 1]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    docs: DataFrame,
    lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    n_steps: int = 200,
) -> LabelModel:
    """Estimate the labeling functions' accuracies from their votes on all documents.

    The model depends only on how often each vote pattern occurs, so Spark aggregates the counts
    and at most ``3 ** len(lfs)`` rows are collected to the driver.
    """
    pattern_counts = (
        docs.select(votes("text", lfs).alias("votes")).groupBy("votes").count()
    )
    rows = sorted(pattern_counts.collect())
    patterns = np.array([pattern for pattern, _ in rows], int).reshape(-1, len(lfs))
    return run_expectation_maximization(
        patterns, np.array([count for _, count in rows]), n_steps
    )


def run_expectation_maximization(
    patterns: np.ndarray, counts: np.ndarray, n_steps: int
) -> LabelModel:
    """Fit a label model with EM on vote patterns, one per row, weighted by ``counts``."""

    def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
        n_correct = weights @ (patterns == label)
        n_votes = weights @ (patterns != 0)
        return (n_correct + PRIOR_RIGHT) / (n_votes + PRIOR_RIGHT + PRIOR_WRONG)

    # Junk fails some heuristics but passes the rest, so initialize from the negative votes only.
    p_good = 0.5 ** ((patterns == -1).sum(axis=1) ** 2)
    for _ in range(n_steps):
        good_weights = counts * p_good
        junk_weights = counts * (1 - p_good)
        good_share = (good_weights.sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            float(good_share),
            estimate_accuracy(good_weights, 1),
            estimate_accuracy(junk_weights, -1),
        )
        log_ratios = model.evidence()[np.arange(patterns.shape[1]), patterns + 1]
        p_good = 1 / (1 + np.exp(-model.prior_log_odds() - log_ratios.sum(axis=1)))
    return model
