"""Per-document, token-level steps of near-duplicate passage matching.

A token is the hash of a word shingle, and a passage is a fixed number of consecutive tokens. For a
given hash function, each node of the Cartesian tree over the tokens is a compact window: all
subsequences that lie in its subtree and cover its pivot have the pivot as their min-hash. See
Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation" (SIGMOD 2023).
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple
from zlib import crc32

import numpy as np

from batchbook.llm.words import concat_ranges, rolling_hashes, splitmix64, split_words

IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
SHORT_PHRASE_WORDS = 8
PASSAGES_PER_SEGMENT = 1024


class PassageMatchConfig(NamedTuple):
    """Thresholds and search parameters for near-duplicate passage matching.

    Attributes:
        passage_words: Length of the compared passages, in words. Longer duplicates are found as
            chains of passages.
        shingle_words: Number of words per token.
        similarity: Minimum Jaccard similarity between the tokens of two passages.
        n_hashes: Number of min-hash functions.
        min_collisions: Minimum number of min-hash collisions for a passage pair to be verified.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 8
    min_collisions: int = 3

    @property
    def width(self) -> int:
        """Number of tokens per passage."""
        return self.passage_words - self.shingle_words + 1

    def tokens(self, text: bytes) -> np.ndarray:
        """Tokenize the text into word shingle hashes."""
        words = split_words(text)
        return rolling_hashes(
            np.fromiter(map(crc32, words), np.uint64, len(words)), self.shingle_words
        )


def find_periodic_repeats(
    tokens: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of periodic repeats and the token offset from each passage to its last repeat.

    Where a short phrase repeats back to back, every passage except the first of each phase
    duplicates the passage one period earlier. These repeats need no separate matching, because a
    match on the first occurrence is extended to the last.
    """
    is_repeat = np.zeros(len(tokens), bool)
    repeat_offsets = np.zeros(len(tokens), np.int32)
    # Any run that contains a repeat covers one of these probe positions.
    probes = np.arange(0, len(tokens) - 1, width)[:, None]
    periods = np.arange(1, min(SHORT_PHRASE_WORDS, width) + 1)
    is_candidate_period = (
        tokens.take(probes + periods, mode="clip") == tokens[probes]
    ).any(axis=0)
    for period in periods[is_candidate_period].tolist():
        runs = find_true_runs(tokens[period:] == tokens[:-period])
        for start, stop in runs[runs[:, 1] - runs[:, 0] >= width].tolist():
            end = stop + period - width + 1
            is_repeat[start + period : end] = True
            run_offsets = np.arange(end - start)[::-1] // period * period
            repeat_offsets[start:end] = np.maximum(
                repeat_offsets[start:end], run_offsets
            )
    return is_repeat, repeat_offsets


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a (start, exclusive end) row for each run of consecutive true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2)


def find_compact_windows(
    hashes: np.ndarray, lengths: np.ndarray, min_width: int
) -> np.ndarray:
    """Return rows left, pivot and right (exclusive) for tree nodes at least ``min_width`` wide.

    ``hashes`` holds concatenated documents of the given lengths. Their Cartesian trees are built
    together, level by level from the roots. Tied minima form a chain from left to right.
    """
    candidates = _find_candidate_pivots(hashes, min_width)
    hashes = hashes[candidates]
    right = np.cumsum(lengths)
    left = right - lengths
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := right - left >= min_width).any():
        left = np.sort(left[is_wide])
        right = np.sort(right[is_wide])
        first = np.searchsorted(candidates, left)
        counts = np.searchsorted(candidates, right) - first
        offsets = np.cumsum(counts) - counts
        indices = concat_ranges(first, counts)
        values = hashes[indices]
        minima = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, offsets), counts)
        )

        pivots = candidates[indices[minima]]
        range_ids = np.searchsorted(offsets, minima, "right") - 1
        is_first = np.diff(range_ids, prepend=-1) > 0
        starts = np.where(is_first, left[range_ids], np.roll(pivots, 1) + 1)
        levels.append(np.array([starts, pivots, right[range_ids]]))
        left = np.concatenate([starts, pivots[np.roll(is_first, -1)] + 1])
        right = np.concatenate([pivots, right])
    nodes = np.hstack(levels)
    return nodes[:, nodes[2] - nodes[0] >= min_width]


def _find_candidate_pivots(hashes: np.ndarray, min_width: int) -> np.ndarray:
    """Return the positions that could be the minimum of a window at least ``min_width`` wide.

    With blocks of half that width, such a window fully covers the pivot's block or an adjacent one.
    """
    block_size = (min_width + 1) // 2
    block_minima = np.minimum.reduceat(hashes, np.arange(0, len(hashes), block_size))
    thresholds = np.maximum(
        block_minima, np.maximum(np.roll(block_minima, 1), np.roll(block_minima, -1))
    )
    return np.flatnonzero(hashes <= np.repeat(thresholds, block_size)[: len(hashes)])


def iter_window_signatures(
    texts: list[bytes], rules: PassageMatchConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each window's signature, text index, pivot, first and last passage, per hash function.

    Passages are identified by their first token, and all positions are relative to their own text.
    Windows that contain only periodic repeats (see `find_periodic_repeats`) are skipped.
    """
    tokenized = [rules.tokens(text) for text in texts]
    tokens = splitmix64(np.concatenate(tokenized))
    lengths = np.array([len(doc) for doc in tokenized])
    offsets = np.cumsum(lengths) - lengths
    is_repeat = np.concatenate(
        [find_periodic_repeats(doc, rules.width)[0] for doc in tokenized]
    )
    n_non_repeats = np.cumulative_sum(~is_repeat, include_initial=True)
    for multiplier in splitmix64(np.arange(rules.n_hashes, dtype=np.uint64)) | 1:
        hashes = tokens * multiplier
        left, pivot, right = find_compact_windows(
            (hashes >> 32).astype(np.uint32), lengths, rules.width
        )
        first = np.maximum(left, pivot - rules.width + 1)
        last = np.minimum(pivot, right - rules.width)
        has_non_repeat = n_non_repeats[last + 1] > n_non_repeats[first]
        pivot, first, last = (
            pivot[has_non_repeat],
            first[has_non_repeat],
            last[has_non_repeat],
        )
        text_index = np.searchsorted(offsets, pivot, "right") - 1
        yield hashes[pivot], text_index, *(
            pos - offsets[text_index] for pos in (pivot, first, last)
        )


def find_covered_ranges(
    keys: list[np.ndarray], first: np.ndarray, last: np.ndarray, min_depth: int
) -> list[np.ndarray]:
    """Return keys and inclusive bounds of ranges covered by at least ``min_depth`` same-key intervals."""
    order = np.lexsort(keys)
    sorted_keys = np.array(keys)[:, order]
    is_group_start = np.append(
        True, (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
    )[: len(order)]
    group_bits = np.cumsum(is_group_start) - 1 << 32
    # Start events sort before end events at the same position, so that adjacent ranges merge.
    events = np.sort(
        np.append(
            (group_bits | first[order]) * 2, (group_bits | last[order] + 1) * 2 + 1
        )
    )
    is_end = events & 1
    starts, ends = (
        (events[np.cumsum(1 - 2 * is_end) == min_depth - is_end] >> 1).reshape(-1, 2).T
    )
    starts, ends = starts[starts < ends], ends[starts < ends]
    return [
        *sorted_keys[:, is_group_start][:, starts >> 32],
        starts % 2**32,
        ends % 2**32 - 1,
    ]


def sliding_jaccard(
    left_tokens: np.ndarray, right_tokens: np.ndarray, width: int
) -> np.ndarray:
    """Return the Jaccard similarity of each aligned pair of passages of 32-bit tokens."""
    n_passages = len(left_tokens) - width + 1

    def count_distinct(*sequences: np.ndarray) -> np.ndarray | int:
        # A token is a duplicate in every passage that also contains its previous occurrence.
        packed = np.sort(
            (np.array(sequences, np.int64) << 31 | np.arange(len(left_tokens))).ravel()
        )
        duplicates = (packed[1:] - packed[:-1] < width).nonzero()[0]
        if not len(duplicates):
            return width * len(sequences)
        prev_pos = packed[duplicates] % 2**31
        next_pos = packed[duplicates + 1] % 2**31
        deltas = np.bincount(
            np.maximum(next_pos - width + 1, 0), minlength=len(left_tokens) + 1
        )
        deltas -= np.bincount(prev_pos + 1, minlength=len(left_tokens) + 1)
        return width * len(sequences) - deltas[:n_passages].cumsum()

    union_size = np.broadcast_to(count_distinct(left_tokens, right_tokens), n_passages)
    return (
        count_distinct(left_tokens) + count_distinct(right_tokens) - union_size
    ) / union_size


def verify(text: bytes, leads: list[dict], rules: PassageMatchConfig) -> tuple:
    """Verify a document's ``leads``, each a range of its passages from ``first`` to ``last``.

    A lead with ``source_tokens`` is a candidate pair. Where it meets the similarity threshold, it
    produces a match: (first word, end word, source ID, similarity). Overlapping matches with the
    same source are merged.
    A lead without ``source_tokens`` marks suspected duplicates, which are returned as segments for
    `prefix_filter`. Periodic repeats and exact copies of a source are excluded, since an earlier
    passage already represents them. A passage is flagged as unresolved unless it has a match or
    other matches already remove all of its words.
    """
    tokens, width = rules.tokens(text), rules.width
    is_repeat, repeat_offsets = find_periodic_repeats(tokens, width)
    end_words = np.arange(len(tokens)) + repeat_offsets + rules.passage_words
    repeat_ends = np.where(repeat_offsets > 0, end_words, 0)
    is_suspect, is_resolved, is_exact_copy = np.zeros((3, len(tokens)), bool)
    raw_matches = []
    for lead in leads:
        first, end = lead["first"], lead["last"] + 1
        if lead["source_tokens"] is None:
            is_suspect[first:end] = True
            continue
        doc_tokens = tokens[first : end + width - 1].astype(np.uint32)
        source_tokens = np.frombuffer(lead["source_tokens"], np.uint32)
        similar_segments = list(
            _find_similar_segments(doc_tokens, source_tokens, rules)
        )
        if similar_segments:
            n_mismatches = np.cumulative_sum(
                doc_tokens != source_tokens, include_initial=True
            )
            is_exact_copy[first:end] |= n_mismatches[width:] == n_mismatches[:-width]
        for passages, token_span, similarity in similar_segments:
            is_resolved[first:end][passages] = True
            end_word = first + token_span.stop + rules.shingle_words - 1
            end_word = max(end_word, int(repeat_ends[first:end][passages].max()))
            raw_matches.append(
                (lead["source_id"], first + token_span.start, end_word, similarity)
            )

    matches = _merge_matches_by_source(raw_matches)
    is_retained = np.ones(len(tokens) + rules.shingle_words - 1, bool)
    for first_word, end_word, *_ in matches:
        is_retained[first_word:end_word] = False
    n_retained = np.cumulative_sum(is_retained, include_initial=True)
    is_resolved |= n_retained.take(end_words, mode="clip") == n_retained[: len(tokens)]

    segments = []
    for start, stop in find_true_runs(
        is_suspect & ~is_exact_copy & ~is_repeat
    ).tolist():
        for first in range(start, stop, PASSAGES_PER_SEGMENT):
            end = min(first + PASSAGES_PER_SEGMENT, stop)
            token_bytes = tokens[first : end + width - 1].tobytes()
            is_unresolved = ~is_resolved[first:end]
            segments.append(
                (
                    first,
                    token_bytes,
                    repeat_offsets[first:end].tobytes(),
                    is_unresolved.tobytes(),
                )
            )
    return matches, segments


def _find_similar_segments(
    doc_tokens: np.ndarray, source_tokens: np.ndarray, rules: PassageMatchConfig
) -> Iterator[tuple[slice, slice, float]]:
    """Yield (passage range, token span, Jaccard similarity) for each run of similar passages.

    The token span is trimmed to the outermost shared tokens.
    """
    if doc_tokens.tobytes() == source_tokens.tobytes():
        yield slice(None), slice(0, len(doc_tokens)), 1.0
        return
    doc_list = doc_tokens.tolist()
    source_list = source_tokens.tolist()
    distinct = set(doc_list)
    min_distinct_per_passage = rules.width - (len(doc_list) - len(distinct))
    if (
        len(distinct.intersection(source_list)) + 1
        <= rules.similarity * min_distinct_per_passage
    ):
        return

    similarities = np.concatenate(
        [[0], sliding_jaccard(doc_tokens, source_tokens, rules.width), [0]]
    )
    boundaries = np.flatnonzero(np.diff(similarities >= rules.similarity)).tolist()
    for start, stop in batched(boundaries, 2):
        segment = slice(start, stop + rules.width - 1)
        shared = set(doc_list[segment]).intersection(source_list[segment])
        doc_span, source_span = (
            _trim_segment(tokens, segment, shared) for tokens in (doc_list, source_list)
        )
        yield slice(start, stop), doc_span, len(shared) / len(
            {*doc_list[doc_span], *source_list[source_span]}
        )


def _trim_segment(tokens: list[int], segment: slice, shared: set[int]) -> slice:
    positions = range(segment.start, segment.stop)
    first, last = (
        next(i for i in order if tokens[i] in shared)
        for order in (positions, positions[::-1])
    )
    return slice(first, last + 1)


def _merge_matches_by_source(raw_matches: list[tuple]) -> list[tuple]:
    matches = []
    for source_id, first, end, similarity in sorted(raw_matches):
        if matches and matches[-1][2] == source_id and first <= matches[-1][1]:
            first, prev_end, _, prev_similarity = matches.pop()
            end = max(end, prev_end)
            similarity = min(similarity, prev_similarity)
        matches.append((first, end, source_id, similarity))
    return matches


def cut_out(text: bytes, matches: list[dict] | None) -> tuple | None:
    """Remove the matches, which must be sorted, from the text.

    Returns the remaining text, the number of words removed and the merged passages, or None if
    there are no matches.
    """
    if not matches:
        return None
    merged = []
    for match in matches:
        if not merged or match["first_word"] > merged[-1][1]:
            merged.append([match["first_word"], match["end_word"], []])
        merged[-1][1] = max(merged[-1][1], match["end_word"])
        merged[-1][2].append(match)

    in_word = IS_WORD_BYTE.take(np.frombuffer(b" %b " % text, np.uint8))
    boundaries = np.append(np.flatnonzero(in_word[1:] != in_word[:-1]), len(text))
    retained_chunks = []
    passages = []
    byte_offset = 0
    char_offset = 0
    for first, end, members in merged:
        start_byte = boundaries[2 * first]
        end_byte = boundaries[2 * end - 1]
        next_word_byte = boundaries[2 * end]
        retained_chunks.append(text[byte_offset:start_byte].decode(errors="replace"))
        start_char = char_offset + len(retained_chunks[-1])
        end_char = start_char + len(text[start_byte:end_byte].decode(errors="replace"))
        source_ids = sorted({member["source_id"] for member in members} - {None})
        passages.append(
            (
                start_char,
                end_char,
                source_ids,
                min(member["similarity"] for member in members),
            )
        )
        byte_offset = next_word_byte
        char_offset = end_char + next_word_byte - end_byte
    retained_chunks.append(text[byte_offset:].decode(errors="replace"))
    return (
        "".join(retained_chunks),
        sum(end - first for first, end, _ in merged),
        passages,
    )
