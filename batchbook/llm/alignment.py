"""Align the output of two tokenizers, and count aligned token ID pairs across a corpus.

Tokenizer A is a byte-level BPE and B a SentencePiece model. Both encode the same bytes: a space
followed by the text. Token boundaries common to both split the tokens into *groups*, and two tokens
whose byte spans overlap are *linked*. Use this to transfer logits, labels or embeddings between them.
"""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from batchbook.llm.bpe import read_vocabulary
from batchbook.llm.frames import empty_if_null, pack_columns, unpack_columns
from batchbook.llm.galloping import intersect_offsets
from batchbook.llm.words import chunk_by_weight
from batchbook.operators.joins import salted_lookup
from batchbook.sources.scratch import materialize

# Byte-level pre-tokenization. Whitespace is matched in blocks so long runs can't overflow the stack.
PRETOKENIZE_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?>\s{2048})*\s+(?!\S)|\s"
)

INDEX_LIST_TYPE = pa.list_(pa.int32())
ID_PAIR_TYPE = pa.struct(
    {"a_id": pa.int32(), "b_id": pa.int32(), "n_links": pa.int32()}
)

# The output fields available for each text, with their Arrow types.
ALIGNMENT_FIELDS = {
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], pa.int64()),
    # The token IDs.
    "a_ids": INDEX_LIST_TYPE,
    "b_ids": INDEX_LIST_TYPE,
    # For each group, the index of its last token.
    "a_group_ends": INDEX_LIST_TYPE,
    "b_group_ends": INDEX_LIST_TYPE,
    # For each link, the index of its token.
    "a_links": INDEX_LIST_TYPE,
    "b_links": INDEX_LIST_TYPE,
    # The groups serialized as token IDs, e.g. "a1,a2|b1;a3|b2,b3".
    "groups": pa.string(),
    # The distinct pairs of linked token IDs.
    "id_pairs": pa.list_(ID_PAIR_TYPE),
}

# Delimiters in ``groups``: between IDs, between the A and B sides, between groups, and at the end.
SEPARATORS = (",", "|", ";", "")

TEXT_BYTES_PER_BATCH = 2**20

# Broadcast up to this many ID pairs (about 50 bytes each); above that, use a shuffle join.
MAX_BROADCAST_PAIRS = 4_000_000


class TokenizerPair:
    """Two broadcast tokenizers, whose files only need to exist on the driver.

    Defaults to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """

    def __init__(
        self, spark: SparkSession, a_path: str | None = None, b_path: str | None = None
    ):
        vocabulary = read_vocabulary(a_path)
        b_path = b_path or os.path.join(
            os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
        )
        models = (
            vocabulary.tokens,
            set(vocabulary.added.values()),
            Path(b_path).read_bytes(),
        )
        self._models = spark.sparkContext.broadcast(models)

    def align(self, text: Column | str, fields: Sequence[str]) -> Column:
        """Align the full text and return a struct of the requested `ALIGNMENT_FIELDS`."""
        models = self._models

        @arrow_udf(
            from_arrow_type(
                pa.struct({name: ALIGNMENT_FIELDS[name] for name in fields})
            )
        )
        def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            aligner = _Aligner(*models.value)
            for texts in batches:
                sizes = pc.binary_length(texts).to_numpy()
                for chunk in chunk_by_weight(sizes, TEXT_BYTES_PER_BATCH):
                    yield aligner.align(texts[chunk], fields)

        return align(empty_if_null(text).cast("binary"))


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    fields: Sequence[str] = tuple(ALIGNMENT_FIELDS),
) -> DataFrame:
    """Add the requested `ALIGNMENT_FIELDS` for each full ``text``, replacing same-named columns.

    Preserves all rows and does not shuffle. Special token strings are treated as plain text. A text
    has no tokens if it is null or empty, or if either tokenizer can't encode it losslessly.
    """
    aligned = pack_columns(docs, aligned=tokenizers.align("text", fields))
    return unpack_columns(aligned, **{name: col("aligned")[name] for name in fields})


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Count the documents that link each (``a_id``, ``b_id``) pair, as ``n_documents``.

    ``is_best`` marks the most frequent pairs per ``a_id``, including ties. Each input row counts as
    a document, even duplicates. The vocabulary sizes bound the result and each window partition.
    """
    counts = (
        aligned.select(inline("id_pairs"))
        .groupBy("a_id", "b_id")
        .agg(count("*").alias("n_documents"))
    )
    max_documents = F.max("n_documents").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", col("n_documents") == max_documents)


def with_link_support(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``id_pairs`` with corpus-wide support metrics for each row's links.

    ``n_best`` counts the links whose pair is best according to `count_id_pairs`, and ``count_sum``
    sums the document count of each link's pair. Both are 0 for rows without links. All rows and
    their other columns are preserved, regardless of their IDs.
    """
    temp_columns = {
        "serial": monotonically_increasing_id(),
        "id_pairs": col("id_pairs"),
    }
    packed = pack_columns(aligned, **temp_columns)
    packed = materialize(
        packed.withColumn("row", col("row").withField("id_pairs", lit(0)))
    )
    counts = materialize(count_id_pairs(packed))
    join_keys = ["a_id", "b_id"]

    pairs = packed.select("serial", inline("id_pairs"))
    if counts.count() <= max_broadcast_pairs:
        pairs = pairs.join(broadcast(counts), join_keys)
    else:
        pairs = salted_lookup(pairs, counts, join_keys, "inner", ["serial"])
    aggregates = {
        "n_best": F.sum(when(col("is_best"), col("n_links"))),
        "count_sum": F.sum(col("n_links") * col("n_documents")),
    }
    support = pairs.groupBy("serial").agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    output_columns = {name: coalesce(name, lit(0)) for name in aggregates}
    return unpack_columns(
        packed.join(support, "serial", "left"), **output_columns
    ).drop("id_pairs")


class _Aligner:
    """Per-task instances of both tokenizers, used to encode and align texts."""

    def __init__(self, a_tokens: list[bytes], a_special_ids: set[int], b_model: bytes):
        ranks = {
            token: token_id
            for token_id, token in enumerate(a_tokens)
            if token_id not in a_special_ids
        }
        a = tiktoken.Encoding(
            "a", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        b_tokens = [
            (
                bytes.fromhex(piece[3:5])
                if b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(b.id_to_piece(list(range(len(b)))))
        ]
        self._encoders = (lambda text: a.encode_to_numpy(f" {text}"), b.encode_as_numpy)
        self.spellings = [
            pa.array(tokens, pa.binary()) for tokens in (a_tokens, b_tokens)
        ]
        self.lengths = [
            pc.binary_length(tokens).to_numpy() for tokens in self.spellings
        ]

    @cached_property
    def written_ids(self) -> pa.Array:
        """Lookup table of every token ID as a decimal string, with each of the `SEPARATORS`."""
        ids = range(max(map(len, self.spellings)))
        return pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in SEPARATORS]
        )

    def align(self, texts: pa.Array, fields: Sequence[str]) -> pa.StructArray:
        """Align the texts in two batches, split by which tokenizer produces fewer tokens."""
        a, b = self._token_ids(texts)
        a_is_shorter = pc.less_equal(a.value_lengths(), b.value_lengths()).to_numpy(
            False
        )
        batch_indices = [np.flatnonzero(a_is_shorter), np.flatnonzero(~a_is_shorter)]
        results = [
            _AlignmentBatch(self, a.take(rows), b.take(rows)).select(fields)
            for rows in batch_indices
        ]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(batch_indices)))

    def _token_ids(self, texts: pa.Array) -> list[pa.ListArray]:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        expected_bytes = pc.binary_join_element_wise(b" ", texts, b"")
        sides, is_lossless = [], pc.not_equal(texts, b"")
        for encode, token_bytes in zip(self._encoders, self.spellings):
            ids = pa.array(
                [encode(text).astype(np.int32) for text in decoded], INDEX_LIST_TYPE
            )
            tokens = pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values))
            is_lossless = pc.and_(
                is_lossless, pc.equal(pc.binary_join(tokens, b""), expected_bytes)
            )
            sides.append(ids)
        return [
            pc.if_else(is_lossless, ids, pa.scalar([], INDEX_LIST_TYPE))
            for ids in sides
        ]


class _AlignmentBatch:
    """Texts aligned as one concatenated sequence. Each text ends on a common token boundary."""

    def __init__(self, aligner: _Aligner, *sides: pa.ListArray):
        self._aligner = aligner
        self._ids = [side.values.to_numpy() for side in sides]
        self._starts = [side.offsets.to_numpy() for side in sides]
        end_offsets = [
            np.cumsum(lengths[ids]) for lengths, ids in zip(aligner.lengths, self._ids)
        ]
        self._common, self._links = intersect_offsets(*end_offsets)
        self._group_starts = np.searchsorted(self._common[0], self._starts[0])
        self._link_starts = np.searchsorted(self._links[0], self._starts[0])

    def select(self, fields: Sequence[str]) -> pa.StructArray:
        """Compute the requested `ALIGNMENT_FIELDS` for each text."""
        builders = {
            "n_a": lambda: np.diff(self._starts[0]),
            "n_b": lambda: np.diff(self._starts[1]),
            "n_groups": lambda: np.diff(self._group_starts),
            "n_links": lambda: np.diff(self._link_starts),
            "a_ids": lambda: pa.ListArray.from_arrays(self._starts[0], self._ids[0]),
            "b_ids": lambda: pa.ListArray.from_arrays(self._starts[1], self._ids[1]),
            "a_group_ends": lambda: self._within_texts(
                0, self._common, self._group_starts
            ),
            "b_group_ends": lambda: self._within_texts(
                1, self._common, self._group_starts
            ),
            "a_links": lambda: self._within_texts(0, self._links, self._link_starts),
            "b_links": lambda: self._within_texts(1, self._links, self._link_starts),
            "groups": self._groups,
            "id_pairs": self._id_pairs,
        }
        columns = [pc.cast(builders[name](), ALIGNMENT_FIELDS[name]) for name in fields]
        return pa.StructArray.from_arrays(columns, list(fields))

    def _within_texts(
        self, side: int, indices: tuple, starts: np.ndarray
    ) -> pa.ListArray:
        text_starts = np.repeat(self._starts[side][:-1], np.diff(starts))
        return pa.ListArray.from_arrays(starts, indices[side] - text_starts)

    def _groups(self) -> pa.Array:
        a, b = (ids * len(SEPARATORS) for ids in self._ids)
        a[self._common[0]] += SEPARATORS.index("|")
        b[self._common[1]] += SEPARATORS.index(";")
        b[np.unique(self._starts[1])[1:] - 1] += SEPARATORS.index(
            ""
        ) - SEPARATORS.index(";")
        sizes = np.diff(np.column_stack(self._common), axis=0, prepend=-1)
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        interleaved = np.empty(len(is_a), np.int32)
        interleaved[is_a], interleaved[~is_a] = a, b
        id_strings = self._aligner.written_ids.take(interleaved)
        return pc.binary_join(
            pa.ListArray.from_arrays(sum(self._starts), id_strings), ""
        )

    def _id_pairs(self) -> pa.ListArray:
        a_bits, b_bits = (
            len(lengths).bit_length() for lengths in self._aligner.lengths
        )
        text_prefixes = np.arange(len(self._link_starts)) << a_bits + b_bits
        a, b = (
            ids[linked].astype(np.int64) for ids, linked in zip(self._ids, self._links)
        )
        packed_keys = (
            np.repeat(text_prefixes[:-1], np.diff(self._link_starts)) | a << b_bits | b
        )
        packed_keys, n_links = np.unique(packed_keys, return_counts=True)
        columns = (
            packed_keys >> b_bits & 2**a_bits - 1,
            packed_keys & 2**b_bits - 1,
            n_links,
        )
        pairs = pa.StructArray.from_arrays(
            [column.astype(np.int32) for column in columns], type=ID_PAIR_TYPE
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(packed_keys, text_prefixes), pairs
        )
