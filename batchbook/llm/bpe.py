"""Byte-level BPE encoding by backtracking, and decoding through an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that re-encoding the pair's bytes yields the same two tokens. The encoder takes the longest
matching token, falls back to shorter ones until one is compatible with the previous token, and
backtracks if none is. Dead-end positions are never revisited, so encoding takes linear time. See
van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

import json
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size

from batchbook.llm.frames import empty_if_null, pack_columns, unpack_columns
from batchbook.llm.words import concat_ranges

# Byte-level pre-tokenization splits a text into pieces. Merges never cross piece boundaries.
PRETOKENIZE_PATTERN = (
    " ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
CHARACTER_CLASSES = {"letter": r"\p{L}", "digit": r"\p{N}", "space": r"\s"}
NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# Letters and digits assigned after Unicode 16, which the tokenizers library treats as symbols.
RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""

# Maximum entry count and key length for each task's piece cache and token pair cache.
MEMO_ENTRIES, MEMO_KEY_LENGTH = 400_000, 32


class Vocabulary(NamedTuple):
    """A tokenizer's lookup tables and pre-tokenization patterns.

    Attributes:
        tokens: The bytes of each token, indexed by token ID.
        merges: The merged token ID for each pair of token IDs. Lower IDs merge first.
        added: The IDs of strings that always encode to one token, such as an end-of-text marker.
        piece_patterns: Pre-tokenization regexes: a faster BMP-only one, and one for all of Unicode.
    """

    tokens: list[bytes]
    merges: dict[tuple[int, int], int]
    added: dict[str, int]
    piece_patterns: tuple[str, str]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE ``tokenizer.json``, defaulting to the one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        model.get("ignore_merges"),
        *[
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    ids = model["vocab"]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = {(ids[left], ids[right]): ids[left + right] for left, right in pairs}
    is_sorted = all(a < b for a, b in pairwise(merges.values()))
    if not is_sorted or any(merged < max(pair) for pair, merged in merges.items()):
        raise ValueError(f"the ids in {path} don't follow the order of its merges")

    added = {token["content"]: token["id"] for token in added_tokens}
    unicode_to_byte = _build_unicode_to_byte_map()
    tokens = {token_id: token_str.encode() for token_str, token_id in added.items()}
    for token_str in ids.keys() - added.keys():
        tokens[ids[token_str]] = bytes(
            unicode_to_byte[character] for character in token_str
        )
    tokens_by_id = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
    patterns = _build_pretokenize_pattern(0xFFFF), _build_pretokenize_pattern(
        sys.maxunicode
    )
    return Vocabulary(tokens_by_id, merges, added, patterns)


def _build_pretokenize_pattern(max_code_point: int) -> str:
    """Expand the pattern's character classes for ``re``, which is much faster than ``regex``."""
    code_points = np.arange(max_code_point + 1, dtype="<u4")
    for hex_range in RECENT_CODE_POINTS.split():
        first, _, last = hex_range.partition("-")
        code_points[int(first, 16) : int(last or first, 16) + 1] = ord("#")
    characters = code_points.tobytes().decode("utf-32-le", "replace")
    class_ranges = {
        name: "".join(
            f"{run[0]}-{run[-1]}" for run in regex.findall(f"{char_class}+", characters)
        )
        for name, char_class in CHARACTER_CLASSES.items()
    }
    return PRETOKENIZE_PATTERN.format(**class_ranges)


def _build_unicode_to_byte_map() -> dict[str, int]:
    """Map token characters to bytes. Printable bytes map to themselves; the rest start at U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + offset): byte for offset, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


class _BoundedCache(dict):
    """A cache that computes missing values on demand and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self._compute(key)
        if len(key) <= MEMO_KEY_LENGTH:
            self[key] = value
        return value


class Encoder:
    """A backtracking BPE encoder, instantiated once per task."""

    def __init__(self, vocabulary: Vocabulary):
        tokens, self._merges, self._added, piece_patterns = vocabulary
        self._lengths = [len(token) for token in tokens]
        self._halves = {merged: pair for pair, merged in self._merges.items()}
        reachable = {
            token.decode("latin-1"): token_id
            for token_id, token in enumerate(tokens)
            if len(token) == 1 or token_id in self._halves
        }
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter = [None] * len(tokens)
        for token_str, token_id in reachable.items():
            self._matcher.add_word(token_str[::-1], token_id)
            prefixes = (token_str[:end] for end in range(len(token_str) - 1, 0, -1))
            self._shorter[token_id] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
        self._matcher.make_automaton()

        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._basic_pattern, self._full_pattern = map(re.compile, piece_patterns)
        self._compatible = _BoundedCache(self._is_compatible)
        self._encoded = _BoundedCache(self._encode_piece)

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text into token IDs."""
        is_bmp = text.isascii() or not NON_BMP_PATTERN.search(text)
        pattern = self._basic_pattern if is_bmp else self._full_pattern
        encoded = []
        for index, part in enumerate(self._added_pattern.split(text)):
            if index % 2:
                encoded.append(array("i", [self._added[part]]))
            else:
                encoded.extend(map(self._encoded.__getitem__, pattern.findall(part)))
        return np.frombuffer(b"".join(encoded), np.int32)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 byte string into a list of token IDs."""
        ids = [self.encode(text.as_py().decode(errors="replace")) for text in texts]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_piece(self, piece: str) -> bytes:
        # In the reversed piece, a match ends where its token starts. Positions count from the last byte.
        reversed_piece = piece.encode().decode("latin-1")[::-1]
        longest_match = [None] * len(reversed_piece)
        for position, token in self._matcher.iter(reversed_piece):
            if longest_match[position] is None:
                longest_match[position] = token
        lengths = self._lengths
        longest_prefix = self._shorter
        compatible = self._compatible

        token_ids, dead_ends = [], set()
        position = len(reversed_piece) - 1
        token = longest_match[position]
        while True:
            next_position = position - lengths[token]
            if next_position not in dead_ends and (
                not token_ids or compatible[token_ids[-1], token]
            ):
                token_ids.append(token)
                if next_position < 0:
                    return array("i", token_ids).tobytes()
                position = next_position
                token = longest_match[next_position]
            elif longest_prefix[token] is not None:
                token = longest_prefix[token]
            else:
                dead_ends.add(position)
                token = token_ids.pop()
                position += lengths[token]

    def _is_compatible(self, pair: tuple[int, int]) -> bool:
        """Undo both tokens' merges, latest first, checking that no earlier one crosses the boundary."""
        left, right = pair
        limit = len(self._lengths)
        while self._merges.get((left, right), limit) >= limit:
            if left in self._halves and (left > right or right not in self._halves):
                limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie here.
                limit, right = right + 1, self._halves[right][0]
            else:
                return True
        return False


class Decoder:
    """A decoder backed by a contiguous buffer of token bytes and each token's start offset."""

    def __init__(self, vocabulary: Vocabulary):
        self._bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self._offsets = np.cumsum([0, *map(len, vocabulary.tokens)])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs into text. Unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self._offsets) - 1)]
        starts = self._offsets[ids]
        content = self._bytes[concat_ranges(starts, self._offsets[ids + 1] - starts)]
        return content.tobytes().decode(errors="replace")

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs into text."""
        rows = (row.values.drop_null().to_numpy() for row in id_lists.fill_null([]))
        return pa.array(map(self.decode, rows), pa.string())


class Tokenizer:
    """Column functions for a broadcast tokenizer, whose file only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._tables = spark.sparkContext.broadcast(tuple(read_vocabulary(path)))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text into token IDs, recognizing added tokens. Null gives an empty array."""
        broadcast_vocab = self._tables

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(Encoder(Vocabulary(*broadcast_vocab.value)).encode_all, batches)

        return encode(empty_if_null(text).cast("binary"))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs, including added tokens. Null arrays and null IDs produce no text."""
        broadcast_vocab = self._tables

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(Decoder(Vocabulary(*broadcast_vocab.value)).decode_all, batches)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        broadcast_vocab = self._tables

        @arrow_udf("struct<ids array<int>, decoded string>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(*broadcast_vocab.value)
            decoder = Decoder(vocabulary)
            for ids in map(Encoder(vocabulary).encode_all, batches):
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode_all(ids)], ["ids", "decoded"]
                )

        return round_trip(empty_if_null(text).cast("binary"))


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, verify: bool = False
) -> DataFrame:
    """Tokenize each full ``text``, adding ``token_ids`` and the token count, ``n_tokens``.

    With ``verify``, ``is_lossless`` indicates whether the IDs decode to the original text. Preserves
    all rows and does not shuffle. Null and empty texts have no tokens. Existing columns with these
    names are replaced.
    """
    if verify:
        round_trip = tokenizer.round_trip("text")
        encoded = pack_columns(
            docs,
            ids=round_trip["ids"],
            same=round_trip["decoded"] == empty_if_null("text"),
        )
    else:
        encoded = pack_columns(docs, ids=tokenizer.encode("text"))
    output_columns = {"token_ids": col("ids"), "n_tokens": size("ids").cast("long")}
    return unpack_columns(
        encoded, **output_columns, **({"is_lossless": col("same")} if verify else {})
    )
