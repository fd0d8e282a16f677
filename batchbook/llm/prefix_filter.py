"""Vectorized prefix filtering for an exact similarity join between passages.

When tokens are globally ordered from rarest to most frequent, two similar passages must share a
token among their first few (their prefixes). Only passages with a common prefix token are
compared, so boilerplate phrases generate almost no candidate pairs. See Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection" (WWW 2008).

A segment holds consecutive passages starting at position ``first``. It stores their ``tokens``
and, for each passage, ``reach`` (how far its repeats extend) and ``is_open`` (whether it still
needs a match). Each step processes many segments at once as a single token array.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from batchbook.llm.compact_windows import PassageMatchConfig
from batchbook.llm.words import (
    concat_ranges,
    rolling_hashes,
    splitmix64,
    chunk_by_weight,
)

# The passages of an index entry must fit in a 64-bit mask, one bit each.
PASSAGES_PER_ENTRY = 60
TOKENS_PER_BATCH = 2**19

# Per-token statistics, and the reducer that merges each one across partitions.
TOKEN_STATS_REDUCERS = {
    # Occurrence count, and the lowest and highest id of the documents containing the token.
    "n": np.add,
    "low": np.minimum,
    "high": np.maximum,
    # Highest id of a document containing the token in an unmatched passage, or 0 if none.
    "last_open": np.maximum,
    # Lower bound on the distinct token count of passages containing the token.
    "fewest": np.minimum,
}
TOKEN_STATS_DTYPE = np.dtype(
    [(name, "i8") for name in ("token", *TOKEN_STATS_REDUCERS, "part")]
)


def flatten_binary_column(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and the value count of each row."""
    lengths = (
        pc.binary_length(column).to_numpy().astype(np.int64) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(column.to_pylist()), dtype), lengths


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _sliding_counts(
    entering: np.ndarray, leaving: np.ndarray, width: int
) -> np.ndarray:
    n_entered, n_exited = (
        np.cumulative_sum(mask, include_initial=True) for mask in (entering, leaving)
    )
    return n_entered[width:] - n_exited[:-width]


class _Passages:
    """Concatenated rows of 32-bit tokens. A passage is identified by its first token's position."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, width: int):
        self.tokens = tokens
        self.lengths = lengths
        self.width = width
        self.starts = _starts(lengths)
        self.counts = lengths - width + 1
        self.row_of = np.repeat(np.arange(len(lengths)), lengths)
        codes = self.row_of << 32 | tokens
        self.order = np.argsort(codes, kind="stable")
        self.sorted_codes = codes[self.order]
        # A token repeated within a passage enters and leaves the sliding window's set only once.
        is_repeat = (np.diff(self.sorted_codes) == 0) & (np.diff(self.order) < width)
        self.enters, self.leaves = np.ones((2, len(tokens)), bool)
        self.enters[self.order[1:][is_repeat]] = self.leaves[
            self.order[:-1][is_repeat]
        ] = False
        self.sizes = self.n_distinct(True)

    def n_distinct(self, mask: np.ndarray | bool) -> np.ndarray:
        """Count the distinct tokens selected by ``mask`` in each passage."""
        return _sliding_counts(self.enters & mask, self.leaves & mask, self.width)


class _Segments(_Passages):
    """Segments whose tokens are encoded as indices into ``vocabulary``."""

    def __init__(self, rows: pa.Table, width: int):
        hashes, lengths = flatten_binary_column(rows["tokens"], np.int64)
        self.vocabulary, token_ids = np.unique(hashes, return_inverse=True)
        super().__init__(token_ids, lengths, width)
        self.doc_of = rows["doc_id"].to_numpy()[self.row_of]
        self.passages = concat_ranges(self.starts, self.counts)
        self.open_passages = self.passages[
            flatten_binary_column(rows["is_open"], bool)[0]
        ]


def compute_token_stats(rows: pa.Table, rules: PassageMatchConfig) -> np.ndarray:
    """Return a `TOKEN_STATS_DTYPE` record for each distinct token in one partition (``part``)."""
    segments = _Segments(rows, rules.width)
    min_sizes = np.minimum.reduceat(
        segments.sizes[segments.passages], _starts(segments.counts)
    )
    order = np.argsort(segments.tokens)
    doc_ids = segments.doc_of[order]
    group_starts = _find_run_starts(segments.tokens[order])
    n_open = np.bincount(
        segments.open_passages + rules.width, minlength=len(doc_ids) + rules.width
    )
    n_open = n_open.cumsum()
    in_open_passage = (n_open[rules.width :] > n_open[: -rules.width])[order]
    stat_inputs = (
        np.ones_like(doc_ids),
        doc_ids,
        doc_ids,
        doc_ids * in_open_passage,
        min_sizes[segments.row_of[order]],
    )
    stats = np.empty(len(group_starts), TOKEN_STATS_DTYPE)
    stats["token"], stats["part"] = segments.vocabulary, rows["part"][0].as_py()
    for (name, reducer), values in zip(TOKEN_STATS_REDUCERS.items(), stat_inputs):
        stats[name] = reducer.reduceat(values, group_starts)
    return stats


def merge_token_stats(stats: np.ndarray) -> np.ndarray:
    """Replace each partition's stats with global totals, keeping tokens found in multiple documents."""
    stats = stats.take(np.argsort(stats["token"]))
    group_starts = _find_run_starts(stats["token"])
    n_partitions = np.diff(group_starts, append=len(stats))
    for name, reducer in TOKEN_STATS_REDUCERS.items():
        stats[name] = np.repeat(
            reducer.reduceat(stats[name], group_starts), n_partitions
        )
    return stats.compress(stats["low"] < stats["high"])


def apply_prefix_filter(
    rows: pa.Table, global_stats: np.ndarray, rules: PassageMatchConfig
) -> pa.Table:
    """Generate the join keys for matching each segment's passages against other documents.

    Passages whose tokens all appear in ``global_stats`` are returned in ``wholes`` as a first word,
    end word and hash. Each item in ``entries`` has a prefix token, a size, a flag marking it as a
    source or a probe, and the offset, count and hash of its passages. For a source, the size is its
    distinct token count; for a probe, it is the maximum size of a matching source. The hash ignores
    tokens that are unique to one document, so entries with equal hashes have the same matches. The
    output ``tokens`` are truncated to 32 bits.
    """
    segments = _Segments(rows, rules.width)
    passages = segments.passages
    tokens = segments.vocabulary[segments.tokens]
    token_stats = np.zeros(len(segments.vocabulary), TOKEN_STATS_DTYPE)
    token_stats[np.searchsorted(segments.vocabulary, global_stats["token"])] = (
        global_stats
    )
    is_unshared = token_stats["n"][segments.tokens] == 0
    hashes = rolling_hashes(
        splitmix64(np.where(is_unshared, 0, tokens).view(np.uint64)), rules.width
    )
    hashes = splitmix64(hashes + segments.sizes.view(np.uint64)).view(np.int64)
    reach = np.zeros_like(hashes)
    reach[passages] = flatten_binary_column(rows["reach"], np.int32)[0]
    offsets = np.arange(len(tokens)) - segments.starts[segments.row_of]
    bounds = np.append(segments.starts, len(tokens))

    def group_by_segment(
        token_positions: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        order = np.argsort(token_positions)
        values = pa.StructArray.from_arrays(
            [field[order] for field in fields.values()], list(fields)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions[order], bounds), values
        )

    positions = passages[segments.n_distinct(is_unshared)[passages] == 0]
    first_words = (
        rows["first"].to_numpy()[segments.row_of[positions]] + offsets[positions]
    )
    end_words = first_words + reach[positions] + rules.passage_words
    exact_candidates = group_by_segment(
        positions, first_word=first_words, end_word=end_words, hash=hashes[positions]
    )

    source_entries = _build_index_entries(segments, token_stats, passages, True, rules)
    probe_entries = _build_index_entries(
        segments, token_stats, segments.open_passages, False, rules
    )
    token, size, positions, count = np.hstack([source_entries, probe_entries])
    hashes_with_reach = splitmix64((hashes + reach).view(np.uint64)).view(np.int64)
    hash_cumsum = np.cumulative_sum(hashes_with_reach, include_initial=True)
    entries = group_by_segment(
        positions,
        token=token,
        size=size,
        is_source=np.arange(len(positions)) < source_entries.shape[1],
        offset=offsets[positions],
        count=count,
        hash=hash_cumsum[positions + count]
        - hash_cumsum[positions]
        + hashes[positions],
    )
    truncated_tokens = [
        chunk.tobytes() for chunk in np.split(tokens.astype(np.uint32), bounds[1:-1])
    ]
    passthrough_columns = {name: rows[name] for name in ("doc_id", "first", "reach")}
    return pa.table(
        passthrough_columns
        | {"tokens": truncated_tokens, "wholes": exact_candidates, "entries": entries}
    )


def _build_index_entries(
    segments: _Segments,
    token_stats: np.ndarray,
    passages: np.ndarray,
    is_source: bool,
    rules: PassageMatchConfig,
) -> np.ndarray:
    """Group consecutive passages that share a prefix token and size into index entries.

    Returns an array with four rows: token, size, first passage and passage count.
    """

    def has_candidate_doc(tokens: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        if is_source:
            return token_stats["last_open"][tokens] > doc_ids
        return (token_stats["low"][tokens] < doc_ids) & (token_stats["n"][tokens] > 0)

    width = rules.width
    frequency_order = np.argsort(token_stats["n"], kind="stable")
    ranks = sliding_window_view(
        np.argsort(frequency_order).astype(np.int32)[segments.tokens], width
    )
    min_overlap = np.ceil(rules.similarity * segments.sizes - 1e-9).astype(np.int64)
    n_matchable = segments.n_distinct(
        has_candidate_doc(segments.tokens, segments.doc_of)
    )
    passages = passages[n_matchable[passages] >= min_overlap[passages]]

    shape = (len(token_stats), width + 1, len(segments.tokens))
    keys = [np.empty(0, np.int64)]
    for batch in chunk_by_weight(np.full(len(passages), width), TOKENS_PER_BATCH):
        positions = passages[batch]
        sorted_ranks = np.sort(ranks[positions])
        max_misses = segments.sizes[positions] - min_overlap[positions]
        is_distinct = np.diff(sorted_ranks, prepend=np.int32(-1)) > 0
        n_rarer = is_distinct.cumsum(axis=1, dtype=np.int32) - 1
        row, column = np.nonzero(is_distinct & (n_rarer <= max_misses[:, None]))
        positions = positions[row]
        rank = sorted_ranks[row, column]
        # Positional filter: two passages can only overlap from their rarest shared token onward.
        size = segments.sizes[positions]
        max_overlap = size - n_rarer[row, column]
        max_union = (max_overlap / max(rules.similarity, 0.5 / width) + 1e-9).astype(
            np.int64
        )
        max_size = np.minimum(max_union + max_overlap - size, width)
        can_match = has_candidate_doc(frequency_order[rank], segments.doc_of[positions])
        can_match &= token_stats["fewest"][frequency_order[rank]] <= max_size
        fields = (rank, size if is_source else max_size, positions)
        keys.append(np.ravel_multi_index([field[can_match] for field in fields], shape))

    keys = np.sort(np.concatenate(keys))
    rank, size, positions = np.unravel_index(keys, shape)
    run_starts = _find_run_starts(
        keys + segments.row_of[positions] - np.arange(len(keys))
    )
    run_offsets = concat_ranges(
        np.zeros_like(run_starts), np.diff(run_starts, append=len(keys))
    )
    is_entry_start = run_offsets % PASSAGES_PER_ENTRY == 0
    is_entry_start[1:] |= np.diff(keys) != 1
    entry_starts = np.flatnonzero(is_entry_start)
    token = segments.vocabulary[frequency_order[rank[entry_starts]]]
    return np.array(
        [
            token,
            size[entry_starts],
            positions[entry_starts],
            np.diff(entry_starts, append=len(keys)),
        ]
    )


def match_entries(
    rows: pa.Table, rules: PassageMatchConfig
) -> Iterator[list[np.ndarray]]:
    """Yield matches as arrays of entry hash, first word, end word, source document and similarity.

    ``rows`` must contain complete tiles, sorted by ``tile`` and document, with each document's
    source entries last. Word offsets are relative to the entry. Each probe passage is compared with
    the preceding sources in batches of doubling size (1, 2, 4, ...) until one matches.
    """
    entries = _IndexEntries(rows, rules)
    tiles, doc_ids, hashes, is_source = (
        rows[name].to_numpy() for name in ("tile", "doc_id", "hash", "is_source")
    )
    reach = np.zeros(len(entries.tokens), np.int64)
    reach[concat_ranges(entries.starts, entries.counts)] = flatten_binary_column(
        rows["reach"], np.int32
    )[0]
    sources = np.flatnonzero(is_source)
    stops = np.cumsum(is_source) - is_source
    cursors = stops[np.searchsorted(tiles, tiles)]
    stride = 1
    is_unmatched = np.zeros(len(entries.tokens), bool)
    is_unmatched[
        concat_ranges(entries.starts[~is_source], entries.counts[~is_source])
    ] = True

    while True:
        n_unmatched = np.add.reduceat(is_unmatched, entries.starts)
        active = np.flatnonzero((n_unmatched > 0) & (cursors < stops))
        if not len(active):
            return
        n_candidates = np.minimum(stops[active] - cursors[active], stride)
        for batch in chunk_by_weight(
            n_candidates * n_unmatched[active] * rules.width, TOKENS_PER_BATCH
        ):
            probes = np.repeat(active[batch], n_candidates[batch])
            candidates = sources[
                concat_ranges(cursors[active[batch]], n_candidates[batch])
            ]
            probe_passages, source_passages = entries.first_similar(
                probes, candidates, is_unmatched
            )
            if not len(probe_passages):
                continue
            is_unmatched[probe_passages] = False
            probe = entries.row_of[probe_passages]
            source = entries.row_of[source_passages]
            start, stop, similarity = entries.trimmed(probe_passages, source_passages)
            word_offset = probe_passages - entries.starts[probe]
            first_words = word_offset + start
            end_words = (
                word_offset + stop + reach[probe_passages] + rules.shingle_words - 1
            )
            is_new_pair = (np.diff(probe) != 0) | (np.diff(source) != 0)
            span_starts = np.flatnonzero(
                np.append(True, is_new_pair | (first_words[1:] > end_words[:-1]))
            )
            yield [
                hashes[probe[span_starts]],
                np.minimum.reduceat(first_words, span_starts),
                np.maximum.reduceat(end_words, span_starts),
                doc_ids[source[span_starts]],
                np.minimum.reduceat(similarity, span_starts),
            ]
        cursors[active] += n_candidates
        stride *= 2


class _IndexEntries(_Passages):
    """Index entries with a 64-bit mask per token, marking the passages that contain it."""

    def __init__(self, rows: pa.Table, rules: PassageMatchConfig):
        super().__init__(*flatten_binary_column(rows["tokens"], np.uint32), rules.width)
        self._similarity = rules.similarity
        offsets = np.arange(len(self.tokens)) - self.starts[self.row_of]
        last_passage = np.minimum(offsets, self.counts[self.row_of] - 1)
        bitmasks = (2 << last_passage) - (1 << np.maximum(offsets - self.width + 1, 0))
        group_starts = _find_run_starts(self.sorted_codes)
        self._codes = self.sorted_codes[group_starts]
        self._bits = np.bitwise_or.reduceat(bitmasks[self.order], group_starts)

    def _holders(self, entries: np.ndarray, positions: np.ndarray) -> np.ndarray:
        codes = entries << 32 | self.tokens[positions]
        indices = np.searchsorted(self._codes[:-1], codes)
        return np.where(self._codes[indices] == codes, self._bits[indices], 0)

    def _is_enough(
        self, overlap: np.ndarray, probe_passages: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        probe_size = self.sizes[probe_passages]
        source_size = self.sizes[self.starts[sources]]
        overlap = np.minimum(overlap, np.minimum(probe_size, source_size))
        return overlap / (probe_size + source_size - overlap) >= self._similarity

    def first_similar(
        self, probes: np.ndarray, sources: np.ndarray, is_unmatched: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return newly matched probe passages and the best passage of each one's first matching source."""
        lengths = self.lengths[sources]
        positions = concat_ranges(self.starts[sources], lengths)
        pair_starts = _starts(lengths)
        bitmasks = self._holders(np.repeat(probes, lengths), positions)
        overlap_bound = np.add.reduceat(bitmasks != 0, pair_starts)

        pair = np.repeat(np.arange(len(probes)), self.counts[probes])
        probe_passages = concat_ranges(self.starts[probes], self.counts[probes])
        is_candidate = is_unmatched[probe_passages] & self._is_enough(
            overlap_bound[pair], probe_passages, sources[pair]
        )
        pair = pair[is_candidate]
        probe_passages = probe_passages[is_candidate]
        if not len(probe_passages):
            return probe_passages, probe_passages

        sources, lengths = sources[pair], lengths[pair]
        flat_idx = concat_ranges(pair_starts[pair], lengths)
        counts = self.counts[sources]
        is_shared = (
            bitmasks[flat_idx]
            & np.repeat(1 << probe_passages - self.starts[probes[pair]], lengths)
            != 0
        )
        entering, leaving = (
            is_shared & mask[positions][flat_idx] for mask in (self.enters, self.leaves)
        )
        overlap = _sliding_counts(entering, leaving, self.width)[
            concat_ranges(_starts(lengths), counts)
        ]
        sort_keys = (
            concat_ranges(np.zeros_like(counts), counts) - overlap * PASSAGES_PER_ENTRY
        )
        neg_max_overlap, best_offset = np.divmod(
            np.minimum.reduceat(sort_keys, _starts(counts)), PASSAGES_PER_ENTRY
        )
        is_similar = self._is_enough(-neg_max_overlap, probe_passages, sources)
        probe_passages, first_match = np.unique(
            probe_passages[is_similar], return_index=True
        )
        return (
            probe_passages,
            (self.starts[sources] + best_offset)[is_similar][first_match],
        )

    def trimmed(
        self, probe_passages: np.ndarray, source_passages: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Trim each pair to its outermost shared tokens.

        Returns the probe's start and end offsets and the Jaccard similarity of the trimmed pair.
        """
        offsets = np.arange(self.width)
        trimmed_tokens = []
        for own, other in (
            (source_passages, probe_passages),
            (probe_passages, source_passages),
        ):
            positions = own[:, None] + offsets
            entry = self.row_of[other, None]
            is_shared = (
                self._holders(entry, positions) >> other[:, None] - self.starts[entry]
                & 1
            )
            start = is_shared.argmax(axis=1)
            stop = self.width - is_shared[:, ::-1].argmax(axis=1)
            trimmed_tokens.append(
                self.tokens[
                    own[:, None] + offsets.clip(start[:, None], stop[:, None] - 1)
                ]
            )
        other, own, union_size = (
            np.count_nonzero(np.diff(np.sort(tokens)), axis=1) + 1
            for tokens in (*trimmed_tokens, np.hstack(trimmed_tokens))
        )
        return start, stop, (own + other - union_size) / union_size
