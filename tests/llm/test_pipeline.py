"""Test each corpus pipeline stage on the output of the previous stage."""

import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from batchbook.llm.bpe import Decoder, read_vocabulary
from batchbook.sources.scratch import materialize
from tests.llm.corpus import (
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import collect_records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic email address and spam text.
ADDRESS = "jo.doe@example.com"
JUNK = "BUY!! NOW!! $$$ "


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input rows followed by the output rows of each stage."""
    texts = [(i, generate_prose(i, 200)) for i in range(60)]
    texts += [(60 + i, JUNK * (20 + i)) for i in range(12)]
    texts += [
        (80, None),
        (81, ""),
        texts[0],
        (82, texts[1][1]),
        (None, generate_prose(99, 200)),
    ]
    texts += [
        (83, f"{generate_prose(83, 200)} {ADDRESS}"),
        (85, generate_prose(85, 60_000)),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 2) % 3], None)
        for doc_id, text in texts
    ]
    stage_dfs = [with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [collect_records(df) for df in stage_dfs]


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_removes_low_quality_documents_then_duplicates(stages):
    assert set(ids(stages[0]) - ids(stages[1])) == {*range(60, 72), 80, 81}
    assert ids(stages[1]) - ids(stages[2]) == {0: 1, 82: 1}


def test_pseudonymization_changes_only_pii(stages):
    original_texts = {row["doc_id"]: row["text"] for row in stages[2]}
    (changed_row,) = [
        row for row in stages[3] if row["text"] != original_texts[row["doc_id"]]
    ]
    assert re.search(r" \w\w\.\w{3}@\w{7}\.com$", changed_row["text"])
    assert ADDRESS not in changed_row["text"]
    assert ids(stages[3]) == ids(stages[2])


def test_upsamples_small_sources_up_to_three_times(stages):
    small_source_rows = [
        [row for row in rows if row["source"] != "b"] for rows in stages[3:5]
    ]
    assert ids(small_source_rows[1]) == dict.fromkeys(ids(small_source_rows[0]), 3)


def test_tokens_decode_to_mixed_corpus(stages):
    decoder = Decoder(read_vocabulary())
    decoded = [decoder.decode(np.array(row["token_ids"])) for row in stages[5]]
    assert sorted(decoded) == sorted(row["text"] for row in stages[4])
    assert all(row["is_lossless"] for row in stages[5]) and preserves_clashing_columns(
        stages[5]
    )


def test_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
