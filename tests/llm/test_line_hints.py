"""Test that prefiltering lines by hint gives the same matches as searching the full text."""

import random

from pyspark.sql.functions import col, count_if, lit, regexp_extract_all, size

from batchbook.llm.entities import STRUCTURED_PII_PATTERN, has_structured_pii
from batchbook.llm.people import NAME_CANDIDATE_PATTERN, extract_name_candidates

# All names, addresses and numbers in this test are synthetic.
PARTS = """
    the|by|said|plain|van|de la|The|Dear|Dr.|Mrs|Señora|J.|John|Miller|O'Neil|SMITH|Анна|Петрова
    |Émilé|\U00010400\U00010428\U00010429|my name is|je m'appelle|меня зовут|电话|12|Street
    |Calle|Lindenallee|jo@example.com|415-555-0100|aa:bb:cc:dd:ee:ff|abcd::ef|10.0.0.1"""
SEPARATORS = [" "] * 6 + ["\n", "\r\n", ". ", ".\n", ", ", ": ", "! ", "-", "  ", ""]


def test_line_prefilter_matches_full_text_search(spark):
    rng = random.Random(0)
    parts = [part.strip() for part in PARTS.split("|")]
    texts = [
        "".join(rng.choice(parts) + rng.choice(SEPARATORS) for _ in range(i % 12))
        for i in range(20_000)
    ]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    text = col("text")
    expected_names = regexp_extract_all(text, lit(NAME_CANDIDATE_PATTERN), 0)
    expected_has_pii = text.rlike(STRUCTURED_PII_PATTERN)

    is_mismatch = (extract_name_candidates(text) != expected_names) | (
        has_structured_pii(text) != expected_has_pii
    )
    assert docs.where(is_mismatch).take(5) == []
    assert (
        min(
            docs.agg(
                count_if(size(expected_names) > 0), count_if(expected_has_pii)
            ).first()
        )
        > 5_000
    )
