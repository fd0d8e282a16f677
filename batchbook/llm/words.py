"""Tokenization, hashing and NumPy helpers that several operators use inside their Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so that every hash can be reproduced in SQL.
SEED = 42


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def hash_tokens(tokens: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each token."""
    return np.fromiter(map(xxh64_intdigest, tokens, repeat(SEED)), np.uint64)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash each space-joined shingle of ``width`` words with XXH64; shorter texts yield one."""
    words = split_words(text)
    shifted = [words[start:] for start in range(min(width, len(words)))]
    return hash_tokens(map(b" ".join, zip(*shifted)))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply SplitMix64, a seeded pseudorandom permutation, to unsigned 64-bit values."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for start in range(1, width):
        combined *= np.uint64(0xD1342543DE82EF95)
        combined += hashes[start : start + n_windows]
    return combined


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def chunk_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``target_weight`` by at most one item."""
    chunk_ids = (np.cumsum(weights) - weights) // target_weight
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )
