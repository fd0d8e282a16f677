"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

import hashlib
import os

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from batchbook.llm.bpe import (
    Decoder,
    Encoder,
    Tokenizer,
    encode_documents,
    read_vocabulary,
)
from batchbook.llm.queries import token_digests
from tests.llm.corpus import preserves_clashing_columns, table, with_clashing_columns
from tests.support import read_table, collect_records

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'LL",
    "\r\n",
    "aaa",
    "...",
    *" \t\x1c\x85\xa0\u2028é😀0\ua7ce",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary())


@pytest.fixture(scope="module")
def decoder():
    return Decoder(read_vocabulary())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(max_size=5)
        | st.text("aenst", max_size=30)
    )
)
def test_encode_matches_library(library, encoder, decoder, fragments):
    text = "".join(fragments)
    ids = encoder.encode(text)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert decoder.decode(ids) == text


def test_encode_matches_library_for_each_token_repeated_twice(library, encoder):
    texts = [
        library.decode([token_id]) * 2 for token_id in range(library.get_vocab_size())
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [encoder.encode(text).tolist() for text in texts] == expected


@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300)))
def test_decode_matches_library_for_arbitrary_ids(library, decoder, ids):
    assert decoder.decode(np.array(ids, np.int32)) == library.decode(
        ids, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(tokenizer_path("word_bpe_49k.json"))


def test_encodes_and_decodes_edge_case_rows(spark, library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "ab" * 200_000,
        "-" * 100_001,
        "a <|endoftext|> b",
    ]
    docs = with_clashing_columns(table(spark, [(None, text) for text in texts]))
    tokenizer = Tokenizer(spark)
    encoded = encode_documents(docs.withColumn("token_ids", lit("old")), tokenizer)
    actual = collect_records(
        encoded.withColumn("decoded", tokenizer.decode("token_ids"))
    )
    assert len(actual) == len(texts) and preserves_clashing_columns(actual)
    for row in actual:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert (row["decoded"], row["n_tokens"]) == (
            row["text"] or "",
            len(row["token_ids"]),
        )

    invalid_ids = table(spark, [(None,), ([64, None, -1, 65],)], "ids array<int>")
    assert sorted(invalid_ids.select(tokenizer.decode("ids")).collect()) == [
        ("",),
        ("ab",),
    ]
    assert encode_documents(table(spark, []), tokenizer).collect() == []


def test_token_digests_match_library_on_sample(spark, sample_dir, library):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    for row in collect_records(token_digests(spark, sample_dir)):
        text = texts.pop(row["doc_id"])
        joined_ids = ",".join(
            map(str, library.encode(text, add_special_tokens=False).ids)
        )
        assert row["ids_sha256"] == hashlib.sha256(joined_ids.encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert not texts
