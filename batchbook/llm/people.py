"""Detect person names in Spark SQL, including names that are not in the lexicon.

A regex extracts candidates: sequences of capitalized words with their surrounding context. A
candidate preceded by a title or an introduction phrase is always accepted. The rest are scored
using corpus-wide statistics: words that commonly appear in lowercase add nothing to the score, and
context evidence is aggregated over all mentions of a candidate.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    signum,
    size,
    transform,
    when,
    xxhash64,
)

from batchbook.llm import personal_names as lexicon
from batchbook.llm.entities import (
    CAPITALIZED_WORD,
    KNOWN_GIVEN_NAMES,
    NAME_PARTICLE,
    WORD_END,
    WORD_START,
    filter_matching_lines,
)
from batchbook.llm.frames import materialize_and_clean_shuffle
from batchbook.operators.joins import prefilter_by_keys, salted_lookup


def _build_alternation(words: Iterable[str]) -> str:
    return f"(?iu:{'|'.join(words)}){WORD_END}"


TITLES = [title for titles in lexicon.TITLES.values() for title in titles]
TITLE_PATTERN = rf"(?=\p{{Lu}})(?!MS ){_build_alternation(TITLES)}\.? "
INTRODUCTION_FIRST_LETTERS = "".join(
    sorted({phrase[0] for phrase in lexicon.INTRODUCTION_PHRASES})
)
INTRODUCTION_PATTERN = f"(?=[{INTRODUCTION_FIRST_LETTERS}{INTRODUCTION_FIRST_LETTERS.upper()}]){_build_alternation(lexicon.INTRODUCTION_PHRASES)} "
NON_NAME_WORD = _build_alternation([*TITLES, *lexicon.FUNCTION_WORDS])
NAME_PART = rf"(?:\p{{Lu}}\. )*+(?:{NAME_PARTICLE}){{0,2}}(?!{NON_NAME_WORD}){CAPITALIZED_WORD}{WORD_END}"
SURNAME_FIRST = f"{NAME_PART}, (?=\\p{{Lu}}){_build_alternation(KNOWN_GIVEN_NAMES)}"

# Few positions are followed by two capitalized words, so this lookahead lets the regex skip the
# word-list alternations everywhere else.
TWO_CAPITALIZED_WORDS = rf"(?=(?:\p{{L}}++:? )?\p{{Lu}}[\p{{L}}'’]*+[.,]?[ -](?:{NAME_PARTICLE}){{0,2}}\p{{Lu}})"
PRECEDING_WORD = rf"(?:\p{{Ll}}++|{_build_alternation(lexicon.FUNCTION_WORDS)}):? "
NAME_CANDIDATE_PATTERN = (
    rf"{WORD_START}(?=\p{{LC}})(?:{INTRODUCTION_PATTERN}(?:{TITLE_PATTERN})*+{NAME_PART}"
    rf"|{TWO_CAPITALIZED_WORDS}(?:{PRECEDING_WORD})?"
    rf"(?:(?:{TITLE_PATTERN})++{NAME_PART}|{SURNAME_FIRST}|{NAME_PART}[ -]{NAME_PART}))"
    rf"(?:[ -]{NAME_PART})*+(?: {_build_alternation(lexicon.WORDS_AFTER_PERSON)})?"
)

# Every candidate contains a title or a mid-sentence capital letter, and never spans lines.
NAME_CANDIDATE_PREFILTER = rf"(?=\p{{Lu}})(?:(?<=[^.!?\s][ -])|{TITLE_PATTERN})"

# A lowercase word that is not part of an email address, URL or handle.
LOWER_CASE_WORD = r"(?<!\S)\p{Ll}++(?![\p{L}\p{N}@_]|\.\S)"

# Two uncommon words reach this score unless their context is negative. A single uncommon word
# needs additional evidence.
MIN_NAME_SCORE = 2


class DetectedNames(NamedTuple):
    """Person names detected in a corpus, split into lowercase words.

    Attributes:
        names: One row for each ``word`` of a name found in the text of a ``row_id``.
        genders: The ``gender`` of each given name (``word``), by majority vote of its titles.
    """

    names: DataFrame
    genders: DataFrame


def extract_name_candidates(text: Column) -> Column:
    """Extract candidate name spans of any length, each with its surrounding context."""
    return regexp_extract_all(
        filter_matching_lines(text, NAME_CANDIDATE_PREFILTER),
        lit(NAME_CANDIDATE_PATTERN),
        0,
    )


def detect_person_names(texts: DataFrame) -> DetectedNames:
    """Detect person names in a materialized DataFrame with ``row_id``, ``text`` and ``runs``.

    The ``runs`` column holds the output of `extract_name_candidates`.
    """
    candidates = materialize_and_clean_shuffle(
        _read(texts.select("row_id", explode("runs").alias("run")))
    )
    phrases = materialize_and_clean_shuffle(
        candidates.groupBy("words").agg(
            count("*").alias("n_mentions"),
            bool_or("is_announced").alias("is_announced"),
            signum(F.sum("context")).alias("context"),
            F.sum("femininity").alias("femininity"),
        )
    )
    names = materialize_and_clean_shuffle(_filter_person_names(phrases, texts))
    mentions = salted_lookup(
        candidates, names.select("words", "name"), ["words"], "inner", ["row_id"]
    )
    gender_votes = F.sum("femininity")
    genders = (
        names.where(size("name") > 1)
        .groupBy(col("name")[0].alias("word"))
        .agg(
            when(gender_votes > 0, "female")
            .when(gender_votes < 0, "male")
            .alias("gender")
        )
    )
    return DetectedNames(
        mentions.select("row_id", explode("name").alias("word")), genders
    )


def _read(candidates: DataFrame) -> DataFrame:
    """Parse each candidate into its distinct ``words`` and its context and gender features."""
    candidate = col("run")

    def match_flag(pattern: str) -> Column:
        return candidate.rlike(pattern).cast("int")

    stripped = regexp_replace(
        candidate,
        rf"^{INTRODUCTION_PATTERN}|{WORD_START}(?:{NON_NAME_WORD}|{NAME_PARTICLE})",
        " ",
    )
    capitalized = regexp_extract_all(stripped, lit(CAPITALIZED_WORD), 0)
    positive_cue = match_flag(
        f"^{_build_alternation(lexicon.WORDS_BEFORE_PERSON)}| {_build_alternation(lexicon.WORDS_AFTER_PERSON)}$"
    )
    negative_cue = match_flag(
        rf"^{_build_alternation(lexicon.WORDS_BEFORE_NON_PERSON)}|\p{{Lu}}{{2}}"
    )
    female, male = (
        match_flag(WORD_START + _build_alternation(lexicon.TITLES[gender]))
        for gender in ("female", "male")
    )
    return candidates.select(
        "row_id",
        array_distinct(transform(capitalized, lambda word: lower(word))).alias("words"),
        candidate.rlike(
            f"^(?:{INTRODUCTION_PATTERN}|(?:{PRECEDING_WORD})?{TITLE_PATTERN})"
        ).alias("is_announced"),
        (positive_cue - negative_cue).alias("context"),
        (female - male).alias("femininity"),
    ).where(col("is_announced") | (size("words") > 1))


def _filter_person_names(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the phrases classified as person names.

    Unless the phrase follows a title or introduction, ``name`` omits a leading common word, which
    is assumed to be capitalized only because it starts a sentence.
    """
    is_non_person = arrays_overlap("words", lit(lexicon.NON_PERSON_WORDS))
    phrases = phrases.where(col("is_announced") | ~is_non_person)
    phrases = phrases.withColumn("phrase", xxhash64("words"))
    phrase_words = phrases.select(
        "phrase", "n_mentions", posexplode("words").alias("at", "word")
    )
    candidate_counts = materialize_and_clean_shuffle(
        phrase_words.groupBy("word").agg(F.sum("n_mentions").alias("n_in_runs"))
    )
    lowercase_word = explode(regexp_extract_all("text", lit(LOWER_CASE_WORD), 0)).alias(
        "word"
    )
    lowercase_counts = (
        prefilter_by_keys(texts.select(lowercase_word), candidate_counts.select("word"))
        .groupBy("word")
        .count()
    )
    given_names = [name.lower() for name in KNOWN_GIVEN_NAMES]
    common_words = candidate_counts.join(lowercase_counts, "word").where(
        (col("count") >= col("n_in_runs")) & ~col("word").isin(given_names)
    )
    common_word_stats = (
        salted_lookup(
            phrase_words, common_words.select("word"), ["word"], "left_semi", ["phrase"]
        )
        .groupBy("phrase")
        .agg(count("*").alias("n_common"), (F.min("at") == 0).alias("opens_commonly"))
    )

    n_uncommon = size("words") - coalesce("n_common", lit(0))
    has_given_name = arrays_overlap("words", lit(given_names)).cast("int")
    score = least(n_uncommon, lit(2)) + 2 * has_given_name + col("context")
    drop_first_word = col("opens_commonly") & ~col("is_announced")
    name = F.slice("words", when(drop_first_word, 2).otherwise(1), size("words"))
    return (
        phrases.join(common_word_stats, "phrase", "left")
        .where(col("is_announced") | (score >= MIN_NAME_SCORE))
        .select("words", name.alias("name"), "femininity")
    )
