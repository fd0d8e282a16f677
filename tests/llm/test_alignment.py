"""Test token alignment against both tokenizer libraries and a byte-by-byte reference."""

import hashlib
import os
import re
import sys
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from batchbook.llm.alignment import (
    ALIGNMENT_FIELDS,
    TokenizerPair,
    align_tokens,
    with_link_support,
)
from batchbook.llm.galloping import galloping_ranks, intersect_offsets
from batchbook.llm.queries import token_alignments
from tests.llm.corpus import (
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import read_table, collect_records, values

TEXTS = [
    *[
        None,
        "",
        " ",
        "a",
        "a",
        "has a ▁ of its own",
        "<|endoftext|> <s></s><unk> <0x41>",
    ],
    *[
        "  two  spaces \n\n\ttab\x00 ",
        "日本語のテキスト 😀👩‍👩‍👧",
        "it's 1234567 o'clock",
        "﻿ﬁ�",
    ],
    *[" " * 4_097 + "a", "\n" * 4_096 + "b" + " " * 2_048, generate_prose(1, 30_000)],
]


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair(spark)


@pytest.fixture(scope="module")
def by_hand():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )

    def piece_to_bytes(piece: str) -> bytes:
        is_byte = re.fullmatch("<0x[0-9A-F]{2}>", piece)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> dict:
        a_ids, b_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        if (
            not text
            or b"".join(map(piece_to_bytes, map(tokenizer_b.id_to_piece, b_ids)))
            != f" {text}".encode()
        ):
            a_ids = b_ids = []
        a_lengths = [len(tokenizer_a.id_to_token(token_id)) for token_id in a_ids]
        b_lengths = [
            len(piece_to_bytes(tokenizer_b.id_to_piece(token_id))) for token_id in b_ids
        ]
        group_ends, links = reference_alignment(a_lengths, b_lengths)
        groups = [
            "|".join(
                ",".join(map(str, ids[start + 1 : end + 1]))
                for ids, start, end in zip((a_ids, b_ids), prev_ends, curr_ends)
            )
            for prev_ends, curr_ends in pairwise([(-1, -1), *group_ends])
        ]
        pair_counts = sorted(
            Counter((a_ids[left], b_ids[right]) for left, right in links).items()
        )
        return {
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(group_ends),
            "n_links": len(links),
            "a_ids": a_ids,
            "b_ids": b_ids,
            "a_group_ends": [left for left, _ in group_ends],
            "b_group_ends": [right for _, right in group_ends],
            "a_links": [left for left, _ in links],
            "b_links": [right for _, right in links],
            "groups": ";".join(groups),
            "id_pairs": [
                {"a_id": x, "b_id": y, "n_links": count}
                for (x, y), count in pair_counts
            ],
        }

    return align


def reference_alignment(*token_lengths: list[int]) -> tuple[list, list]:
    """Return the token index pairs that end at the same byte offset, and those that overlap."""
    byte_to_token = [
        [i for i, length in enumerate(side) for _ in range(length)]
        for side in token_lengths
    ]
    links = sorted(set(zip(*byte_to_token)))
    a_ends, b_ends = (list(accumulate(side)) for side in token_lengths)
    return [
        (left, right) for left, right in links if a_ends[left] == b_ends[right]
    ], links


def support(aligned: list[dict]) -> list[tuple[int, int]]:
    links = [[tuple(pair.values()) for pair in row["id_pairs"]] for row in aligned]
    counts = Counter((a, b) for row in links for a, b, _ in row)
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            sum(n for a, b, n in row if counts[a, b] == max_counts[a]),
            sum(n * counts[a, b] for a, b, n in row),
        )
        for row in links
    ]


@given(st.sets(st.integers(1, 399)), st.sets(st.integers(1, 399), min_size=70))
def test_intersect_offsets_matches_bytewise_reference(sparse, dense):
    for boundaries in ((sparse, dense), (dense, sparse), (dense, dense)):
        ends = [np.array([*sorted(side), 400]) for side in boundaries]
        expected = reference_alignment(
            *[np.diff(side, prepend=0).tolist() for side in ends]
        )
        assert (
            tuple(list(zip(*pairs)) for pairs in intersect_offsets(*ends)) == expected
        )


def test_galloping_search_skips_most_of_longer_array():
    class ProbeCountingArray(np.ndarray):
        n_probes = 0

        def __getitem__(self, indices):
            ProbeCountingArray.n_probes += len(indices)
            return np.asarray(self)[indices]

    longer = np.arange(1, 10**6 + 1)
    shorter = np.arange(1, 201) * 5_000
    assert (
        galloping_ranks(shorter, longer.view(ProbeCountingArray)) == shorter - 1
    ).all()
    assert ProbeCountingArray.n_probes < 30 * len(shorter)


def test_all_fields_match_reference_on_edge_cases(spark, pair, by_hand):
    docs = with_clashing_columns(table(spark, enumerate(TEXTS))).selectExpr(
        "*", "'old' AS n_a"
    )
    actual = collect_records(align_tokens(docs, pair).orderBy("doc_id"))
    assert [{name: row[name] for name in ALIGNMENT_FIELDS} for row in actual] == list(
        map(by_hand, TEXTS)
    )
    assert [row["n_a"] > 0 for row in actual[:7]] == [
        False,
        False,
        True,
        True,
        True,
        False,
        True,
    ]
    assert preserves_clashing_columns(actual)


def test_tokenization_matches_library_across_code_points(spark, pair, by_hand):
    code_points = [
        *range(0x2581),
        *range(0x2582, 0xD800),
        *range(0xE000, 0x34000),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[i::8])
        for i in range(8)
    ]
    actual = align_tokens(table(spark, enumerate(texts)), pair, ["a_ids"]).orderBy(
        "doc_id"
    )
    assert [row["a_ids"] for row in collect_records(actual)] == [
        by_hand(text)["a_ids"] for text in texts
    ]


def test_handles_long_whitespace_and_invalid_utf8(spark, pair):
    docs = spark.sql("VALUES (1, repeat('\n', 3000000)), (2, cast(x'61ff' AS string))")
    actual = align_tokens(docs.toDF("doc_id", "text"), pair, ["n_a", "n_b"])
    assert values(actual, "doc_id", "n_a", "n_b") == [
        (1, 1_500_001, 3_000_001),
        (2, 0, 0),
    ]


@pytest.mark.parametrize("most_pairs_to_broadcast", [10**6, 0])
def test_link_support_counts_duplicate_rows(
    spark, pair, by_hand, as_if_large, most_pairs_to_broadcast
):
    docs = table(spark, [(None, text) for text in TEXTS]).selectExpr("*", "7 AS serial")
    aligned = align_tokens(with_clashing_columns(docs), pair, ["id_pairs"])
    actual = collect_records(with_link_support(aligned, most_pairs_to_broadcast))
    expected = [
        (text, 7, *stats)
        for text, stats in zip(TEXTS, support(list(map(by_hand, TEXTS))))
    ]
    columns = ("text", "serial", "n_best", "count_sum")
    assert Counter(tuple(map(row.get, columns)) for row in actual) == Counter(expected)
    assert preserves_clashing_columns(actual) and "id_pairs" not in actual[0]


def test_token_alignments_on_sample_and_empty_input(
    spark, sample_dir, by_hand, tmp_path
):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")
    )
    aligned = [by_hand(text) for _, text in docs]
    expected = []
    for (doc_id, _), row, stats in zip(docs, aligned, support(aligned)):
        digest = row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest()
        expected.append((doc_id, *list(row.values())[:4], *stats, digest))
    result = token_alignments(spark, sample_dir)
    assert values(result, *result.columns) == expected

    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignments(spark, str(tmp_path)).collect() == []
